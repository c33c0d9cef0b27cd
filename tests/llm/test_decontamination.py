"""Test the positional index and decontamination against a brute-force scan of every text."""

from __future__ import annotations

from random import Random

import pytest

from tallyard.llm.decontamination import drop_contaminated, find_contamination
from tallyard.llm.positional_index import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    build_index,
    get_indexed_documents,
    search,
    tokenize_words,
)
from tallyard.session import with_default_settings, create_local_df
from tallyard.sources.scratch import stage
from tests.llm.texts import (
    awkward,
    documents,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"


def find_matches_with_slop(tokens, terms, slop):
    """Yield (start, stop) spans, greedily matching from each occurrence of the first term."""
    for start in (pos for pos, word in enumerate(tokens) if [word] == terms[:1]):
        window = iter(enumerate(tokens[start : start + len(terms) + slop], start + 1))
        stops = [
            next((stop for stop, word in window if word == term), None)
            for term in terms
        ]
        if None not in stops:
            yield start, stops[-1]


@pytest.mark.parametrize("slop", [0, 1, 4])
def test_search_matches_brute_force_scan(spark, slop):
    rng = Random(slop)
    texts = [" ".join(rng.choices("aaaabbcD", k=rng.randrange(25))) for _ in range(60)]
    queries = [rng.choices("aabcd", k=rng.randrange(7)) for _ in range(60)]
    queries += [["a", "nowhere"], ["a", None], ["a", ""]]
    index_df = stage(build_index(make_documents_df(spark, texts), segment_bytes=200))
    queries_df = create_local_df(
        spark, enumerate(queries), "query_id bigint, terms array<string>"
    )
    expected = [
        (doc_id, query_id, *span)
        for doc_id, text in enumerate(texts)
        for query_id, terms in enumerate(queries)
        for span in find_matches_with_slop(words(text), terms, slop)
    ]
    with with_default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        matches_df = search(index_df, queries_df, slop).join(
            get_indexed_documents(index_df), list(DOCUMENT_KEY)
        )
        assert_same_rows(
            matches_df.select("key.id", "query_id", "start", "stop"), expected
        )


def test_index_and_queries_use_same_tokenization(spark):
    docs_df = make_documents_df(spark, awkward(300))
    expected = [words(text, WORD_PATTERN) for text in awkward(300)]
    assert collect_rows(docs_df.select(tokenize_words("text"))) == list(zip(expected))
    result_df = find_contamination(docs_df, docs_df.toDF("item_id", "text"), width=2)
    expected_counts = [
        (doc_id, len(tokens), len(tokens)) for doc_id, tokens in enumerate(expected)
    ]
    assert_same_rows(result_df.select("doc_id", "n_words", "n_hit"), expected_counts)


def test_ngram_overlap_threshold_and_matched_item_ids(spark):
    rng = Random(0)
    item_words = generate_text(rng, 20, "de").split()
    other_text = generate_text(rng, 13, "es")
    ngram = " ".join(item_words[2:15])
    items = [
        (10, " ".join(item_words)),
        (9, ngram),
        (9, ngram),
        (None, other_text),
        (3, "Q; A"),
        (4, None),
    ]
    cases = [
        (f"{generate_text(rng, 247)} {ngram}", 13, [9, 10], True),
        (f"{generate_text(rng, 248)} {ngram}", 13, [9, 10], False),
        (" ".join(item_words[:12]), 0, [], False),
        (" ".join(item_words[12:]), 0, [], False),
        (",\n".join(item_words * 2), 40, [9, 10], True),
        (f"{other_text} q a", 15, [3], True),
        (" ".join([*item_words[:6], "aside", *item_words[6:13]]), 0, [], False),
    ]
    docs_df = make_documents_df(spark, [case[0] for case in cases])
    items = create_local_df(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(docs_df, items).select(
        "doc_id", "n_hit", "item_ids", "contaminated"
    )
    assert_same_rows(
        result_df, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    )
    assert_same_rows(
        drop_contaminated(docs_df, items, slop=1).select("doc_id"), [(1,), (2,), (3,)]
    )


def test_finds_all_matches_of_high_frequency_passage(spark):
    passage = generate_text(Random(0), 13, "de")
    docs_df = make_documents_df(
        spark, [f"{n} {passage}" if n % 3 == 0 else f"{n} clean" for n in range(9_000)]
    )
    items_df = create_local_df(
        spark, [(1, passage), (2, passage), (3, "4 clean")], ITEM_SCHEMA
    )
    hits = {4: (2, [3]), **dict.fromkeys(range(0, 9_000, 3), (13, [1, 2]))}
    result_df = find_contamination(docs_df, items_df).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert_same_rows(result_df, [(n, *hits.get(n, (0, []))) for n in range(9_000)])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows, "segment number key n_hit contaminated text_hash")
    items_df = create_local_df(
        spark, [(1, rows[6][1]), (2, " ".join(words(rows[8][1])[-13:]))], ITEM_SCHEMA
    )
    hits = [0, 0, 0, 0, 0, 0, 40, 40, 13, 0]
    expected = [
        (n, len(words(text, WORD_PATTERN)), hit)
        for (n, text), hit in zip(rows, hits, strict=True)
    ]
    assert_same_rows(
        find_contamination(docs_df, items_df).select("doc_id", "n_words", "n_hit"),
        expected,
    )
    assert_same_rows(
        drop_contaminated(docs_df, items_df),
        collect_rows(docs_df)[:6] + collect_rows(docs_df)[8:],
    )


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, ["a b", None])
    items_df = create_local_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
    assert_same_rows(drop_contaminated(docs_df, items_df.limit(0)), docs_df)
