"""Test prefix token counts against encoding each prefix with the tokenizers library."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tallyard.llm.token_counts import max_prefix_chars, count_tokens, tokens_in_prefix
from tallyard.llm.vocabulary import read_vocabulary, tokenizer_path
from tests.llm.texts import awkward, documents, make_documents_df, make_edge_case_rows
from tests.support import collect_rows


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request, tokenizer_dir):
    return tokenizer_path(request.param, tokenizer_dir)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_reference_tokenizer(spark, path, count):
    counts_df = count_tokens(
        make_documents_df(spark, awkward(1_000)), read_vocabulary(path), 4, "text", True
    )
    prefix_cols = tokens_in_prefix("prefix_tokens", 7), max_prefix_chars(
        "prefix_tokens", 2
    )
    rows = collect_rows(counts_df.drop("doc_id"), "*", *prefix_cols)
    for (
        text,
        n_tokens,
        fit_chars,
        fit_tokens,
        prefix_counts,
        tokens_in_7_chars,
        chars_in_2_tokens,
    ) in rows:
        expected = [count(text[:end]) for end in range(len(text) + 1)]
        assert [0, *prefix_counts] == expected, repr(text)
        assert (n_tokens, fit_tokens, tokens_in_7_chars) == (
            expected[-1],
            expected[fit_chars],
            count(text[:7]),
        )
        for token_limit, max_chars in ((4, fit_chars), (2, chars_in_2_tokens)):
            assert max_chars == max(
                end
                for end, token_count in enumerate(expected)
                if token_count <= token_limit
            )


def test_handles_edge_case_rows_and_column_name_collisions(spark, path, count):
    docs_df = documents(spark, make_edge_case_rows(), "n_tokens fit_chars")
    vocabulary = read_vocabulary(path)
    rows = count_tokens(docs_df, vocabulary, limit=2048).collect()
    assert [(row.doc_id, row.n_tokens) for row in rows] == [
        (doc_id, count(text)) for doc_id, text in make_edge_case_rows()
    ]
    for row in rows:
        assert count((row.text or "")[: row.fit_chars]) == row.fit_tokens <= 2048
    assert count_tokens(docs_df.limit(0), vocabulary, limit=0).isEmpty()
    assert collect_rows(
        count_tokens(docs_df.limit(2), vocabulary, limit=0), "n_tokens"
    ) == [(0,), (0,)]
