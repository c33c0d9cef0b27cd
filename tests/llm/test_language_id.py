"""Test language identification on synthetic languages."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import language_id
from tallyard.llm.arrays import RaggedArray
from tallyard.llm.language_id import CharNgramModel, LanguageModels, extract_char_ngrams
from tallyard.session import create_local_df
from tests.llm.texts import (
    SYLLABLES,
    documents,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

LABELLED_SCHEMA = "text string, lang string"


def to_ragged(*texts):
    return RaggedArray.from_bytes(pa.array(texts))


def train_character_model(text):
    return CharNgramModel.from_counts(
        *np.unique(extract_char_ngrams(to_ragged(text)).values, return_counts=True)
    )


@pytest.fixture(scope="module")
def models(spark):
    rng = Random(0)
    rows = [
        (generate_text(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(60)
    ]
    invalid_rows = [("zzz", None), (None, "en"), ("123", "digits")]
    return language_id.fit_language_models(
        create_local_df(spark, rows + rows[:5] + invalid_rows, LABELLED_SCHEMA)
    )


def test_cross_entropy_matches_kneser_ney_reference():
    training_text = generate_text(Random(0), 300)
    text = "the wherly zebra"
    padded = f"   {training_text} "
    counts = {4: Counter(padded[n : n + 4] for n in range(len(padded) - 3))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def kneser_ney_prob(ngram):
        if not ngram:
            return 1 / 65_536
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.1,
            ),
            0.9,
        )
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return kneser_ney_prob(ngram[1:])
        discounted_count = max(ngram_counts[ngram] - discount, 0)
        return (
            discounted_count
            + discount * len(successor_counts) * kneser_ney_prob(ngram[1:])
        ) / sum(successor_counts)

    bits = [
        -math.log2(kneser_ney_prob(f"   {text} "[n : n + 4]))
        for n in range(len(text) + 1)
    ]
    english_model = LanguageModels(
        ("en",), (train_character_model(training_text),), np.zeros(1), np.ones(1)
    )
    sizes, entropies = english_model.cross_entropies(
        to_ragged("1. THE wherly,  Zebra!")
    )
    assert (sizes[0], entropies[0, 0]) == (
        len(bits),
        pytest.approx(np.mean(bits), rel=1e-5),
    )


@pytest.mark.parametrize("context", ["the", " in", "qqq"])
def test_probabilities_sum_to_one(context):
    packed_context = sum(
        ord(char) << 16 * offset for offset, char in enumerate(reversed(context), 1)
    )
    suffix_levels = language_id.build_suffix_levels(
        np.uint64(packed_context) + np.arange(1, 65_536, dtype=np.uint64)
    )
    assert train_character_model(generate_text(Random(0), 300)).probabilities(
        suffix_levels
    ).sum() == pytest.approx(1, abs=1e-4)


def test_classifies_and_accepts_held_out_texts(spark, models):
    rng = Random(5)
    rows = [
        (generate_text(rng, size, lang), lang)
        for lang in SYLLABLES
        for size in range(4, 100)
    ]
    predictions_df = language_id.identify_language(
        create_local_df(spark, rows, LABELLED_SCHEMA), models
    )
    assert models.languages == ("de", "en", "es")
    assert predictions_df.where(
        "lang_pred != lang OR rejected OR score NOT BETWEEN 0.6 AND 1"
    ).isEmpty()
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_rejects_unseen_languages(spark, models):
    unseen_texts = [
        5 * "привет как дела сегодня ",
        5 * "kaksi pientä kissaa nukkuu pöydällä ",
    ]
    unseen_texts.append(30 * "\U00010400\U00010401")
    predictions_df = language_id.identify_language(
        make_documents_df(spark, unseen_texts), models
    )
    assert all(
        row.rejected and row.lang_pred in models.languages
        for row in predictions_df.collect()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, models):
    docs_df = documents(spark, make_edge_case_rows(), "score rejected lang_pred place")
    predictions = collect_rows(
        language_id.identify_language(docs_df, models), "lang_pred", "score", "rejected"
    )
    assert predictions[:4] == [("und", 0, True)] * 4
    assert [(lang, rejected) for lang, _, rejected in predictions[4:9]] == [
        ("en", False)
    ] * 5
    assert (
        collect_rows(language_id.drop_rejected(docs_df, models))
        == collect_rows(docs_df)[4:9]
    )
    assert language_id.identify_language(docs_df.limit(0), models).isEmpty()


def test_breaks_ties_alphabetically(spark):
    identical_models = language_id.fit_language_models(
        create_local_df(spark, [("abc", "y"), ("abc", "x")], LABELLED_SCHEMA)
    )
    predictions_df = language_id.identify_language(
        make_documents_df(spark, ["abc"]), identical_models
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [("x", 0.5)]


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_models = language_id.fit_language_models(
        create_local_df(spark, [], LABELLED_SCHEMA)
    )
    predictions_df = language_id.identify_language(
        make_documents_df(spark, ["abc", "1\u0301"]), empty_models
    )
    assert_same_rows(
        predictions_df["doc_id", "lang_pred", "rejected"],
        [(0, "und", 0), (1, "und", 1)],
    )


def test_per_language_limits_cap_model_size(spark):
    rng = Random(0)
    labelled_df = create_local_df(
        spark, [(generate_text(rng, 50), "en") for _ in range(100)], LABELLED_SCHEMA
    )
    capped_models = language_id.fit_language_models(
        labelled_df, texts_per_language=20, grams_per_language=30
    )
    assert 30 <= len(capped_models.models[0].grams) <= 30 * language_id.NGRAM_ORDER
