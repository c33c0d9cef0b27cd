"""Test URL rules and the trained classifier. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallyard.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tallyard.session import create_local_df
from tests.llm.texts import generate_text
from tests.support import get_physical_plan, collect_rows

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "org", "/fr/"),
]


def make_labelled_urls(spark, seed):
    """Generate URLs labelled as blocked for 'casino' in the host or 'pills' in the path only."""
    rng = Random(seed)
    rows = [(None, True), ("http://a.example/", None)]
    for _ in range(400):
        host, path = rng.choices(["casino", "pills", "garden", "news"], k=2)
        url = (
            f"http://{generate_text(rng, 1)}-{host}.example/{path}/{rng.randrange(999)}"
        )
        rows.append((url, host == "casino" or path == "pills"))
    return create_local_df(spark, rows, LABELLED_SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(make_labelled_urls(spark, 0))


def test_classifies_held_out_urls_without_python_udfs_or_shuffles(spark, model):
    classified_df = classify_urls(make_labelled_urls(spark, 1).dropna(), model)
    assert classified_df.where((col("verdict") == BLOCK) != col("blocked")).count() <= 4
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "Exchange")
    )


def test_url_parsing_and_rule_matching_with_edge_cases_and_column_name_collisions(
    spark, model
):
    long_path = "/en/" + "x" * 200_000
    expected = [
        (
            "https://WWW.Example.NET/en/A?q=/x#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("x://net/a\nb://c", "net", "/a\nb://c", "net/"),
        ("http://example.net?a/b", "example.net", "", None),
        ("http://Ü@example.net:80/", "Ü@example.net:80", "/", None),
        (
            "http://casino.example.org/fr/pills",
            "casino.example.org",
            "/fr/pills",
            "org/fr/",
        ),
        (f"http://example.net{long_path}", "example.net", long_path, "example.net/en/"),
        ("example.net/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages_df = create_local_df(
        spark, [row[:1] for row in expected], "url string"
    ).withColumns(
        dict.fromkeys(["host", "rule", "features", "probability", "prediction"], lit(1))
    )
    classified_df = classify_urls(pages_df, model, RULES)
    assert collect_rows(classified_df, "url", "host", "path", "rule") == expected
    verdict_by_rule = {rule.name: rule.verdict for rule in RULES}
    for rule, probability, verdict in collect_rows(
        classified_df, "rule", "block_probability", "verdict"
    ):
        assert verdict == verdict_by_rule.get(
            rule, BLOCK if probability >= 0.5 else ALLOW
        )
    assert classify_urls(pages_df.limit(0), model, RULES).isEmpty()


def test_equal_length_rules_prefer_longer_host_then_block(spark, model):
    pages_df = create_local_df(spark, [("http://a.b/cd",)], "url string")
    tied_rules = [
        UrlRule(ALLOW, "b", "/cd"),
        UrlRule(BLOCK, "a.b", "/"),
        UrlRule(ALLOW, "a.b", "/"),
    ]
    assert collect_rows(
        classify_urls(pages_df, model, tied_rules), "rule", "verdict"
    ) == [("a.b/", BLOCK)]


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("http://a.example/", True)], BLOCK)]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, rows, verdict
):
    classified_df = classify_urls(
        make_labelled_urls(spark, 1),
        fit_url_model(create_local_df(spark, rows, LABELLED_SCHEMA)),
    )
    assert set(collect_rows(classified_df, "verdict")) == {(verdict,)}
