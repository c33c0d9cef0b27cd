"""Corpus preprocessing: language filtering, deduplication, decontamination and BPE tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last only filter rows and
preserve every column, including extra ones. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tallyard.llm import bpe
from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tallyard.llm.language_id import drop_rejected, fit_language_models
from tallyard.llm.vocabulary import read_vocabulary, tokenizer_path
from tallyard.sources.scratch import stage, temporary_stages
from tallyard.sources.tables import read_table

NEAR_DUPLICATES = SimilarityConfig(shingle_words=5, threshold=0.8)
VOCABULARY = "byte_bpe_50k.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the ``lang`` labels and drop documents that match none of them.

    Null texts and texts with no letters are dropped. Rows with a null label are classified as usual.
    """
    return drop_rejected(docs, fit_language_models(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ``doc_id`` per cluster."""
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, packed as little-endian uint16.

    ``round_trip`` is true if the ids decode to the exact input text; null is treated as empty.
    """
    encoded_df = bpe.encode_and_decode(
        docs, read_vocabulary(tokenizer_path(VOCABULARY)), packed="<u2"
    )
    is_lossless = encoded_df["decoded"] == coalesce("text", lit(""))
    return encoded_df.withColumn("round_trip", is_lossless).drop("text", "decoded")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_transform) = PIPELINE_STAGES
    with temporary_stages(spark, free_shuffles=True) as persist_result:
        for name, transform in filter_stages:
            docs = stage(transform(spark, docs, sf_dir), name)
        return persist_result(final_transform(spark, docs, sf_dir), final_name)
