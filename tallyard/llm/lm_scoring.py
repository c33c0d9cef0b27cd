"""Score texts by how well they compress under a context-tree model trained on a corpus."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, log10

from tallyard.llm.context_tree import fit_context_tree
from tallyard.llm.key_sums import KeyCounts, KeyWeights, count_keys, sum_weights
from tallyard.llm.words import WHITESPACE, split_words
from tallyard.sources.scratch import temporary_stages

SMOOTHING = 0.1

# Longer words are excluded from the map-side lookup table, so its size in bytes is bounded too.
MAX_COMMON_WORD_BYTES = 64

_tokenize = partial(split_words, separators=WHITESPACE, end_mark=True)


@dataclass(frozen=True)
class CorpusModel:
    """A context-tree model and a unigram baseline trained on the same corpus."""

    tree: KeyWeights
    words: KeyWeights
    train_tokens: int


def fit_corpus_model(
    train_docs: DataFrame,
    text: str = "text",
    depth: int = 5,
    common_keys: int = 1 << 20,
) -> CorpusModel:
    """Fit a model by counting ``depth``-byte contexts and words across all training texts.

    Nothing is sampled or pruned, and both tables stay distributed. At most ``common_keys`` contexts
    and a quarter as many words are sent to the tasks; this limit does not affect scores. Null texts
    are treated as empty and duplicate rows are counted each time. A model trained on an empty
    corpus assigns probability 0.5 to every bit.
    """
    word_counts = count_keys(train_docs, text, _tokenize, "binary", common_keys // 4)
    tree = fit_context_tree(train_docs, text, depth, common_keys)
    return CorpusModel(tree, _compute_word_weights(word_counts), word_counts.total)


def score_texts(
    docs: DataFrame, model: CorpusModel, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's id, ``score`` (the log10 probability of its text) and ``bits_per_byte``.

    ASCII letters are lowercased, and the end-of-text marker counts as one extra byte.
    ``base_score`` is the log10 probability under the smoothed unigram baseline. It covers
    ``n_tokens`` tokens (the words plus the end-of-text marker), of which ``n_known`` appear among
    the ``train_tokens`` training tokens. Null texts are scored as empty. Each row produces one
    output row, even if its id is null or duplicated. Other columns are ignored.
    """
    with temporary_stages(docs.sparkSession, free_shuffles=True) as persist:
        sums = sum_weights(
            docs, id_column, text, {"tree": model.tree, "word": model.words}
        )
        scores = sums.select(
            col("id").alias(id_column),
            col("word_keys").alias("n_tokens"),
            col("word_known").alias("n_known"),
            lit(model.train_tokens).cast("bigint").alias("train_tokens"),
            col("word_sum").alias("base_score"),
            col("tree_sum").alias("score"),
            (-math.log2(10) * col("tree_sum") / col("tree_keys")).alias(
                "bits_per_byte"
            ),
        )
        return persist(scores, "scores")


def _compute_word_weights(counts: KeyCounts) -> KeyWeights:
    smoothed_total = counts.total + SMOOTHING * (counts.distinct + 1)
    weight = log10((col("count") + SMOOTHING) / smoothed_total)

    def add_weights(rows: DataFrame) -> DataFrame:
        rows_with_counts = rows.join(counts.table, "key", "left").fillna(0, "count")
        return rows_with_counts.withColumn("weight", weight)

    common_words = counts.table.where(
        counts.is_common & (length("key") <= MAX_COMMON_WORD_BYTES)
    )
    common_weights = common_words.select(
        "key", weight.alias("weight"), "count"
    ).toArrow()
    return KeyWeights(_tokenize, "binary", common_weights.combine_chunks(), add_weights)
