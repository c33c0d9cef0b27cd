"""Tests for vectorized parsing of simple XML bodies, using synthetic and corrupted input."""

from __future__ import annotations

from random import Random
from xml.etree.ElementTree import fromstring

import pyarrow as pa
from pyspark.sql.functions import col

from tallyard.functions.bodies import read_envelope, shape
from tallyard.functions.plain_bodies import is_simple_body
from tallyard.session import create_local_df
from tests.support import make_message_body

SALES = make_message_body(
    '<Sales><Sale id="1" uid="a/"><Line sku="x"/></Sale>\n<Sale/><Sales/></Sales>'
)
TYPICAL_BODIES = [
    SALES,
    make_message_body('<Status at="" id="2"/><Sales><Sale id="3"/></Sales>', ""),
    '<Data><Sales><Line sku="y"/></Sales><Params/><Params><A/><B>4</B></Params></Data>',
    "<Data><Params><A>1<x>2</x>3</A></Params><Empty/></Data>",
    "<Data/>",
]
XML_SCHEMAS = {
    "Sales": shape(Sale=shape("id", Line=shape("sku"))),
    "Status": shape("at", "id"),
    "Empty": shape(),
    "Unsent": shape(Item=shape("id")),
}


def test_is_simple_body_accepts_only_known_tags():
    expected_by_body = {
        SALES: True,
        make_message_body('<Sales><Sale/><Sale id="22" uid=""/></Sales>', 123): True,
        make_message_body('<Sales><Sale id="1" id="1"/></Sales>'): False,
        make_message_body('<Sales><Sale id="&#49;" uid=""/></Sales>'): False,
        SALES + SALES: False,
        SALES[:-1]: False,
        None: False,
    }
    is_simple = is_simple_body(
        pa.array(list(expected_by_body)).cast(pa.binary()), [fromstring(SALES)]
    )
    assert is_simple.tolist() == list(expected_by_body.values())


def test_vectorized_parsing_matches_xml_parser(spark):
    """A leading XML comment disables the fast path, so every body goes through the XML parser."""
    rng, bodies = Random(0), []
    fragments = [
        "",
        "",
        *"<>/&=\"' \t\r\n:7é\0",
        "]]>",
        " id=",
        ' id="5"',
        "<Sale/>",
        "&#48;",
    ]
    for _ in range(8_000):
        body = rng.choice(TYPICAL_BODIES)
        start = rng.randrange(len(body))
        corrupted = (
            body[:start] + rng.choice(fragments) + body[start + rng.randrange(3) :]
        )
        bodies.append(rng.choice([body, corrupted, corrupted]))

    def parse_envelopes(prefix):
        df = create_local_df(
            spark, [(prefix + body,) for body in bodies], "body string"
        )
        parsed_rows = df.select(read_envelope(col("body"), XML_SCHEMAS)).collect()
        return [
            (envelope.problem is None, *envelope[1:]) for (envelope,) in parsed_rows
        ]

    assert parse_envelopes("") == parse_envelopes("<!---->")
