"""Predefined jobs that take ``(spark, data_dir)`` and each apply one operator to a whole table.

They return digests and counts instead of texts and ids, so that runs are easy to compare.
Where a result can be expressed in SQL, ``sql/`` has an equivalent DuckDB query on the same tables.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
)

from tallyard.llm import bpe, language_id, token_files, warc
from tallyard.llm.decontamination import find_contamination
from tallyard.llm.frames import sanitize_text
from tallyard.llm.jaccard import SimilarityConfig, find_similar_groups
from tallyard.llm.lm_scoring import fit_corpus_model, score_texts
from tallyard.llm.token_counts import count_tokens
from tallyard.llm.vocabulary import read_vocabulary, tokenizer_path
from tallyard.sources.scratch import new_scratch_path, stage
from tallyard.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 2


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language ID models on 75% of the documents and predict the language of all of them."""
    columns = "doc_id", "text", "lang", _is_held_out(4, 2)
    docs = read_table(spark, data_dir, "documents").select(*columns)
    models = language_id.fit_language_models(docs.where(~col("held_out")))
    return language_id.identify_language(docs, models).drop("text", "lang")


def compute_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and find where to truncate it to fit the context window."""
    vocabulary = read_vocabulary(tokenizer_path(WORD_VOCABULARY))
    return count_tokens(
        _read_documents(spark, data_dir), vocabulary, CONTEXT_TOKENS
    ).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "fit_chars",
        "fit_tokens",
    )


def compute_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a context tree model on 90% of the documents and score all of them."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(10, 0)
    scores_df = score_texts(docs, fit_corpus_model(docs.where(~held_out)))
    return scores_df.select("doc_id", held_out, *scores_df.columns[1:])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    vocabulary = read_vocabulary(tokenizer_path(BYTE_VOCABULARY))
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), vocabulary, packed="<u4"
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    overlap_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and summarize each page."""
    pages_df = read_table(spark, data_dir, "pages")
    output_dir = new_scratch_path(spark, "warc")
    warc.write_warc(pages_df, output_dir)
    records_df = warc.read_warc(spark, output_dir).where(
        ~col("record_type").eqNullSafe("warcinfo")
    )
    summary_df = records_df.select(
        "record_id",
        "refers_to_record",
        col("page_id").cast(pages_df.schema["page_id"].dataType),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
    )
    resolved_df = warc.resolve_revisits(
        stage(summary_df, "records"), "payload_bytes", "payload_digest"
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, read them back, and summarize each document."""
    vocabulary_path = tokenizer_path(BYTE_VOCABULARY)
    output_dir = new_scratch_path(spark, "tokens")
    encoded_df = bpe.encode_with_library(
        _read_documents(spark, data_dir), vocabulary_path, packed="<u2"
    )
    token_files.write_token_files(
        encoded_df, output_dir, packed="<u2", end_id=END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, output_dir, packed="<u4").select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 over three-word shingles."""
    return find_similar_groups(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )


def get_result_sql(name: str) -> str:
    """Return the DuckDB reference query with the given name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
