"""Tests for message validation and classification. Bodies are synthetic, many corrupt by design."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col

from tallyard.functions import bodies
from tallyard.functions.values import parse_integer, parse_timestamp
from tallyard.operators import messages
from tallyard.operators.messages import ListenerSettings, Loader, MessageTypes
from tallyard.session import create_local_df
from tests.support import (
    DATA,
    END,
    ERROR,
    assert_same_rows,
    make_message_body,
    make_queue_df,
    collect_rows,
)

SALES_ONLY_SETTINGS = ListenerSettings([Loader("Sales")])

EXPECTED_CLASSIFICATIONS = {
    make_message_body("<Sales/>"): ("routed", 7, "Sales"),
    "<Data><Sales/><Params><Z>9</Z><D>7</D></Params><Aaa/></Data>": (
        "routed",
        9,
        "Sales",
    ),
    "<Data><Params/><Params><D>5</D></Params><Sales/></Data>": ("routed", 5, "Sales"),
    make_message_body("<Sales/>", "1<x>2</x><!-- 3 -->&#52;"): ("routed", 124, "Sales"),
    make_message_body("<p:Sales/>", "\n -2147483648\t"): ("routed", -(2**31), "Sales"),
    "<Data xmlns='urn:d'><Sales/></Data>": ("routed", None, "Sales"),
    make_message_body("<Sales/>", ""): ("routed", 0, "Sales"),
    make_message_body("<Sales/>", "0" * 49 + "12"): ("routed", 1, "Sales"),
    make_message_body("<Sales/>", "4.2"): ("bad_device_id", None, "Sales"),
    make_message_body("", 2**31): ("bad_device_id", None, None),
    make_message_body("<![CDATA[<Sales/>]]>"): ("no_payload", 7, None),
    "<Other><Sales/></Other>": ("no_payload", None, None),
    make_message_body("<Refund/><Sales/>"): ("no_handler", 7, "Refund"),
    make_message_body(f"<{'S' * 51}/>"): ("no_handler", 7, "S" * 50),
    make_message_body("<Params/><Sales/>"): ("routed", 7, "Sales"),
    make_message_body("<Sales-2/>"): ("no_handler", 7, "Sales-2"),
    make_message_body("<Salesé/>"): ("no_handler", 7, "Salesé"),
    make_message_body("<Sales>"): ("malformed_xml", None, None),
    "<Data><Sales></Data>": ("malformed_xml", None, None),
}

WELL_FORMED_XML = [
    "<a/>  \n",
    "<?xml version='1.1'?><a/>",
    '<?xml version="1.0" encoding="no-such-encoding"?><a>é</a>',
    "<!-- <!DOCTYPE a> --><?target data?><u:a x:y='>'><![CDATA[&]]>&#x1F600;</u:a>",
    "<a>" * 50_000 + "</a>" * 50_000,
]

MALFORMED_XML = [
    None,
    "",
    "<a>",
    "<a/><a/>",
    "<a/>junk",
    " <?xml version='1.0'?><a/>",
    *(f'<?xml version="{version}"?><a/>' for version in ("2.0", "abc", "", "1.")),
    "<a>&</a>",
    "<a>&undefined;</a>",
    "<a>&#0;</a>",
    "<a>]]></a>",
    "<a b='1' b='2'/>",
    "<a>\x0b</a>",
    "<a/>".encode("utf-16-le").decode(),
    "<!DOCTYPE a><a/>",
    "<!DOCTYPE a [<!ENTITY x SYSTEM 'file:///made/up'>]><a>&x;</a>",
    "<a>" + "x" * 3_000_000 + "</b>",
]


def make_data_queue(spark, texts):
    return make_queue_df(spark, *(("c", DATA, text) for text in texts))


def test_assigns_outcome_device_id_and_entity(spark):
    outcomes_df = messages.judge_messages(
        make_data_queue(spark, EXPECTED_CLASSIFICATIONS), SALES_ONLY_SETTINGS
    )
    assert collect_rows(outcomes_df, "outcome", "device_id", "entity") == list(
        EXPECTED_CLASSIFICATIONS.values()
    )
    assert outcomes_df.where("(outcome = 'routed') <> (detail IS NULL)").isEmpty()


@pytest.mark.parametrize(
    ("texts", "verdict"), [(WELL_FORMED_XML, True), (MALFORMED_XML, False)]
)
def test_validates_xml_well_formedness(spark, texts, verdict):
    queue_df = make_data_queue(spark, texts)
    assert collect_rows(messages.validate_xml(queue_df), "well_formed") == [
        (verdict,)
    ] * len(texts)
    outcomes = set(
        collect_rows(messages.judge_messages(queue_df, SALES_ONLY_SETTINGS), "outcome")
    )
    assert outcomes == {("no_payload" if verdict else "malformed_xml",)}


def test_fast_path_matches_full_parser_on_fuzzed_bodies(spark):
    """Simple bodies take a fast path; a leading XML comment forces the full parser."""
    rng, texts = Random(0), []
    fragments = [
        "",
        "",
        "<",
        ">",
        "/",
        "&",
        " ",
        ":",
        "7",
        "é",
        "<a/>",
        "<Params/>",
        "&#48;",
    ]
    for _ in range(4_000):
        text = "<Data><Params><Id>12</Id><Train>3</Train></Params><Sales n='1'><a/></Sales></Data>"
        start = rng.randrange(len(text))
        texts.append(
            text[:start] + rng.choice(fragments) + text[start + rng.randrange(3) :]
        )

    def classify_with_prefix(prefix):
        queue_df = make_data_queue(spark, [prefix + text for text in texts])
        return collect_rows(
            messages.judge_messages(queue_df, SALES_ONLY_SETTINGS),
            "outcome",
            "device_id",
            "entity",
        )

    unprefixed_results = classify_with_prefix("")
    assert unprefixed_results == classify_with_prefix("<!---->")
    assert {"routed", "bad_device_id", "no_handler"} <= {
        outcome for outcome, _, _ in unprefixed_results
    }


def test_invalid_utf8_is_reported_without_raising(spark):
    raw_df = create_local_df(spark, [(b"<a>\xff</a>",)], "body binary")
    (parse_error,) = raw_df.select(
        bodies.xml_problem(col("body").cast("string"))
    ).first()
    assert "not well-formed" in parse_error


def test_parses_errors_and_formats_notice(spark):
    texts = [
        '<Error xmlns="urn:e"><Code>-84</Code><Code>1</Code><Description>5%s</Description></Error>',
        "<Error><Code> </Code></Error>",
        "<Error>",
    ]
    parsed_df = messages.parse_errors(
        make_queue_df(spark, *(("c", ERROR, text) for text in texts))
    )
    assert collect_rows(parsed_df, "error_code", "description", "notice") == [
        (-84, "5%s", "Service broker error received. Error -84:5%s. (%PROC%)"),
        (0, None, "Service broker error received. Error 0:(null). (%PROC%)"),
        (None, None, "Service broker error received. Error (null):(null). (%PROC%)"),
    ]


def test_message_type_names_are_configurable(spark):
    queue_df = make_queue_df(
        spark, *(("c", name, None) for name in ("d", "e", "x", "D", DATA, END))
    )
    classified_df = messages.classify_messages(
        queue_df, MessageTypes(data="d", error="e", end_dialog="x")
    )
    assert [row.kind for row in classified_df.collect()] == [
        "data",
        "error",
        "end_dialog",
        *["other"] * 3,
    ]


def test_rejects_invalid_loaders():
    with pytest.raises(ValueError, match="name of a payload"):
        Loader("../Sales")
    with pytest.raises(ValueError, match="needs a shape"):
        Loader("Sales", load=lambda df: df)
    with pytest.raises(ValueError, match="at most one loader"):
        ListenerSettings([Loader("Sales"), Loader("Sales")])


def test_next_messages_returns_first_n_per_conversation(spark):
    queue_df = make_queue_df(spark, *((handle, DATA, None) for handle in "abaa"))
    first_messages_df = messages.next_messages(queue_df, count=2).drop(
        "enqueued_at", "message_type", "body"
    )
    assert_same_rows(first_messages_df, [(1, "a", 2), (3, "a", 1), (2, "b", 0)])


def test_integer_and_timestamp_parsing_is_strict(spark):
    integer_cases = {
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1\n": None,
        "٤": None,
    }
    text_df = create_local_df(spark, zip(integer_cases), "text string")
    assert (
        dict(collect_rows(text_df.select("text", parse_integer(col("text")))))
        == integer_cases
    )

    timestamp_cases = {"2016-02-29T23:59:59": datetime(2016, 2, 29, 23, 59, 59)}
    timestamp_cases |= dict.fromkeys(
        ["2015-02-29T00:00:00", "2016-01-01T00:00:60", "0000-01-01T00:00:00"]
    )
    timestamp_cases |= dict.fromkeys(
        ["2016-01-01T00:00:00Z", "2016-1-1T00:00:00", "2016-01-01 00:00:00"]
    )
    text_df = create_local_df(spark, zip(timestamp_cases), "text string")
    assert (
        dict(collect_rows(text_df.select("text", parse_timestamp(col("text")))))
        == timestamp_cases
    )
