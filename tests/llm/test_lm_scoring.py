"""Test context-tree weighting (CTW) scores against a recursive reference implementation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tallyard.llm.context_tree import log_kt_probability
from tallyard.llm.lm_scoring import MAX_COMMON_WORD_BYTES, fit_corpus_model, score_texts
from tests.llm.texts import (
    documents,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows

TRAINING_TEXTS = [generate_text(Random(seed), 20) for seed in range(6)] + [
    "",
    None,
    "Ünïcode THE",
    "Ünïcode THE",
]
QUERY_TEXTS = ["the sting", "", None, "unseen 漢 bytes", "Ünïcode the"]


def bit_contexts(text, depth):
    """Yield (bit prefix, preceding bytes, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[pos - depth : pos][::-1], int(bits[bit_index])


def log_weighted(events):
    """Return a node's weighted log probability from its (remaining context, bit) events."""
    bit_counts, log_kt = [0, 0], 0.0
    for _, bit in events:
        log_kt += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return log_kt
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    return np.logaddexp(log_kt, sum(map(log_weighted, children.values()))) - math.log(2)


def reference_scores(text, depth):
    trees = defaultdict(list)
    for prefix, *event in (
        entry
        for train_text in TRAINING_TEXTS
        for entry in bit_contexts(train_text, depth)
    ):
        trees[prefix].append(event)
    log_probs = (
        log_weighted([*trees[prefix], event]) - log_weighted(trees[prefix])
        for prefix, *event in bit_contexts(text, depth)
    )
    counts = Counter(
        token for train_text in TRAINING_TEXTS for token in [*words(train_text), ""]
    )
    token_counts = [counts[token] for token in [*words(text), ""]]
    base_score = sum(
        math.log10((c + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
        for c in token_counts
    )
    return (
        len(token_counts),
        np.count_nonzero(token_counts),
        counts.total(),
        base_score,
        sum(log_probs) / math.log(10),
    )


def test_kt_probability_is_accurate_for_small_and_large_counts():
    counts = [0, 1, 2, 255, 256, 510, 511, 512, 513, 10_000, 10**9, 10**14]
    for zeros, ones in ((zeros, ones) for zeros in counts for ones in counts):
        log_denominator = math.lgamma(zeros + ones + 1)
        expected = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - log_denominator
            - math.log(math.pi)
        )
        actual = log_kt_probability(np.array([[zeros, ones]], float))[0]
        assert actual == pytest.approx(expected, abs=1e-14 * (1 + log_denominator))


@pytest.mark.parametrize(
    ("depth", "common_keys"), [(2, 0), (4, 20), (5, 200), (6, 10_000)]
)
def test_scores_match_reference_for_any_common_key_limit(spark, depth, common_keys):
    model = fit_corpus_model(
        make_documents_df(spark, TRAINING_TEXTS), depth=depth, common_keys=common_keys
    )
    assert max(len(model.tree.common), len(model.words.common)) <= common_keys
    scored_rows = sorted(
        score_texts(make_documents_df(spark, QUERY_TEXTS), model).collect()
    )
    for row, text in zip(scored_rows, QUERY_TEXTS, strict=True):
        assert row[1:6] == pytest.approx(reference_scores(text, depth), rel=1e-9)


def test_score_is_independent_of_other_texts_in_batch(spark):
    model = fit_corpus_model(
        make_documents_df(spark, TRAINING_TEXTS), depth=6, common_keys=200
    )
    scored_rows = sorted(
        score_texts(
            make_documents_df(spark, QUERY_TEXTS * 60).coalesce(1), model
        ).collect()
    )
    expected = [reference_scores(text, 6)[-1] for text in QUERY_TEXTS] * 60
    assert [row.score for row in scored_rows] == pytest.approx(expected, rel=1e-9)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = documents(spark, make_edge_case_rows(), "key count row id score")
    model = fit_corpus_model(docs_df)
    scores_df = score_texts(docs_df, model)
    expected = [
        (doc_id, *[len(words(text)) + 1] * 2) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(scores_df.select("doc_id", "n_tokens", "n_known"), expected)
    assert score_texts(docs_df.limit(0), model).isEmpty()

    held_out_df = make_documents_df(
        spark, [generate_text(Random(9), 200), generate_text(Random(9), 200, "de")]
    )
    in_domain_bpb, out_of_domain_bpb = (
        row.bits_per_byte for row in sorted(score_texts(held_out_df, model).collect())
    )
    assert in_domain_bpb < 2 and out_of_domain_bpb > 6


def test_long_word_is_in_vocabulary_but_not_broadcast(spark):
    long_word = "x" * (MAX_COMMON_WORD_BYTES + 1)
    docs_df = make_documents_df(spark, [f"{long_word} short {long_word}"] * 3)
    model = fit_corpus_model(docs_df)
    assert sorted(model.words.common["key"].to_pylist()) == [b"", b"short"]
    assert_same_rows(
        score_texts(docs_df, model).select("n_tokens", "n_known"), [(4, 4)] * 3
    )


def test_empty_model_scores_eight_bits_per_byte(spark):
    scores_df = score_texts(
        make_documents_df(spark, QUERY_TEXTS),
        fit_corpus_model(make_documents_df(spark, [])),
    )
    assert_same_rows(
        scores_df.select("n_known", "base_score", "bits_per_byte"), [(0, 0.0, 8.0)] * 5
    )
