"""Test the predefined text queries on sample data against SQL or the tokenizers library."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyard.llm import queries
from tallyard.llm.vocabulary import tokenizer_path
from tests.support import assert_same_rows, read_records, run_sql


@pytest.fixture(scope="module")
def folder(sample_root):
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        sorted(
            (d["doc_id"], d["text"] or "") for d in read_records(folder, "documents")
        )
    )


def encode_texts(texts, tokenizer_name, tokenizer_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name, tokenizer_dir))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: np.array(encoding.ids, "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "jaccard_groups", "warc_round_trip"]
)
def test_query_matches_reference_sql(spark, folder, name):
    actual = getattr(queries, name)(spark, folder)
    expected = run_sql(folder, queries.get_result_sql(name))
    assert actual.toArrow().schema.types == expected.schema.types
    assert actual.columns == expected.schema.names
    assert_same_rows(actual, [row.values() for row in expected.to_pylist()])


def test_predicts_languages_of_held_out_documents(spark, folder):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_records(folder, "documents")}
    rows = queries.predict_languages(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    eval_rows = [
        row for row in rows if row.held_out and labels[row.doc_id] and row.score
    ]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in eval_rows]) > 0.97
    assert np.mean([row.rejected for row in eval_rows]) < 0.01


def test_word_frequency_scores_match_reference_sql(spark, folder, texts):
    held_out_ids = [doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0]
    query = queries.get_result_sql("word_frequency_scores")
    held_out_sql = f"SELECT unnest({held_out_ids}) AS doc_id"
    expected = run_sql(folder, f"WITH held_out AS ({held_out_sql}) FROM ({query})")
    scores = queries.compute_lm_scores(spark, folder).toArrow().sort_by("doc_id")
    for name, column in zip(
        expected.schema.names, expected.sort_by("doc_id").columns, strict=True
    ):
        assert scores[name].to_pylist() == pytest.approx(column.to_pylist(), rel=1e-10)
    assert (
        0
        < scores["bits_per_byte"].to_numpy().min()
        < np.median(scores["bits_per_byte"])
        < 3
    )


def test_context_tree_outperforms_word_frequency_baseline_on_larger_corpus(
    spark, sample_root
):
    held_out_rows = (
        queries.compute_lm_scores(spark, f"{sample_root}/sf0.1")
        .where("held_out")
        .collect()
    )
    assert np.mean([row.score > row.base_score for row in held_out_rows]) > 0.8


def test_compute_token_counts(spark, folder, texts, tokenizer_dir):
    ids_by_doc = encode_texts(texts, queries.WORD_VOCABULARY, tokenizer_dir)
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(
        queries.compute_token_counts(spark, folder).drop("fit_chars", "fit_tokens"),
        expected,
    )


def test_bpe_round_trip(spark, folder, texts, tokenizer_dir):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in encode_texts(
            texts, queries.BYTE_VOCABULARY, tokenizer_dir
        ).items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected)


def test_token_file_round_trip(spark, folder, texts, tokenizer_dir):
    token_ids = encode_texts(texts, queries.BYTE_VOCABULARY, tokenizer_dir).values()
    ids_with_eos = [np.append(ids, np.uint32(2)) for ids in token_ids]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = zip(
        texts, offsets, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos)
    )
    assert_same_rows(queries.token_file_round_trip(spark, folder), expected)
