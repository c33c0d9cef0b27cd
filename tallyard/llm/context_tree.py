"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens 1995).

Each byte is decomposed into eight binary decisions. Each decision has a tree whose nodes are the
contexts of 0, 1, 2, ... preceding bytes, and each node has a Krichevsky-Trofimov (KT) estimate from
its counts. A node weights its own estimate by how well it fits the training data relative to its
children combined, which yields a mixture over all tree shapes up to the maximum depth.

The model is fully determined by the count table of the longest contexts. Each tree is partitioned
by the three most recent bytes into branches that are computed independently, each with at most
``256 ** (depth - 2)`` entries. Only the upper tree (``crown``) is collected to the driver. It holds
the observed nodes with up to two bytes of context, at most about 17 million for any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from tallyard.llm.arrays import (
    RaggedArray,
    look_up,
    lengths_to_offsets,
    run_start_mask,
    windows,
)
from tallyard.llm.frames import ColumnBatch, map_batches, align_batches_to_groups
from tallyard.llm.key_sums import KeyWeights, count_keys
from tallyard.sources.scratch import stage

# This byte never occurs in UTF-8. It marks the end of a text and pads the context at its start.
BOUNDARY = 0xFF
BRANCH_DEPTH = 3
MIN_DEPTH, MAX_DEPTH = 2, 6

_LOG_GAMMA = np.array([math.lgamma(n / 2) for n in range(1, 1025)])


class TreeLevel(NamedTuple):
    """The context-tree nodes at one depth.

    A node id packs the decision (a leading 1, then the byte's earlier bits) followed by the
    context, most recent byte first. Ids are sorted, and a parent's id is its child's ``>> 8``.
    ``below`` is the log probability that a node's children assign to its bits.
    """

    nodes: np.ndarray
    counts: np.ndarray
    below: np.ndarray

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's weighted log probability and the mixture weight of its KT estimate."""
        log_kt = log_kt_probability(self.counts)
        log_total = np.logaddexp(log_kt, self.below)
        return log_total - math.log(2), np.exp(log_kt - log_total)

    def estimates(self) -> np.ndarray:
        """Return each node's KT probabilities that the next bit is 0 and 1."""
        return (self.counts + 0.5) / (self.counts[:, :1] + self.counts[:, 1:] + 1)

    def parents(self, log_probs: np.ndarray) -> tuple[TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent in it."""
        is_first_child = run_start_mask(self.nodes >> 8)
        starts = np.flatnonzero(is_first_child)
        sums = np.add.reduceat(self.counts, starts), np.add.reduceat(log_probs, starts)
        return TreeLevel(self.nodes[starts] >> 8, *sums), np.cumsum(is_first_child) - 1


class UpperTree:
    """The top ``height`` levels of the trees, built from a complete ``level`` up to the roots."""

    def __init__(self, level: TreeLevel, height: int):
        self.levels = []
        for _ in range(height):
            log_probs, weight = level.weigh()
            self.levels.append((level.nodes, weight, *level.estimates().T))
            level = level.parents(log_probs)[0]

    def mix(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mixture terms ``(upper_prob, branch_weight)`` for nodes of the lowest level.

        ``P(bit) = upper_prob[bit] + branch_weight * P_branch(bit)``. An unseen node has probability
        0.5 for both bits and a mixture weight of 0.5.
        """
        upper_prob = np.zeros((2, len(nodes)))
        branch_weight = np.ones(len(nodes))
        for level_nodes, *stats in self.levels:
            weight, *estimates = (
                look_up(level_nodes, stat, nodes, 0.5) for stat in stats
            )
            upper_prob = weight * np.array(estimates) + (1 - weight) * upper_prob
            branch_weight *= 1 - weight
            nodes = nodes >> 8
        return upper_prob, branch_weight


def log_kt_probability(counts: np.ndarray) -> np.ndarray:
    """Return the natural log of the KT probability of a sequence with these counts of 0s and 1s."""
    zeros, ones = counts.T
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma of positive multiples of 0.5 by table lookup, else Stirling's series."""
    indices = (2 * values).astype(np.int64) - 1
    logs = _LOG_GAMMA.take(indices, mode="clip")
    out_of_range = np.flatnonzero(indices >= len(_LOG_GAMMA))
    x = values[out_of_range]
    correction = math.log(math.tau) / 2 + (1 - 1 / (30 * x * x)) / (12 * x)
    logs[out_of_range] = (x - 0.5) * np.log(x) - x + correction
    return logs


def byte_grams(depth: int, texts: RaggedArray) -> pa.ListArray:
    """Return an n-gram with ``depth`` context bytes for each byte and for the end of each text.

    ASCII letters are lowercased. Each n-gram is packed into an integer whose highest byte is the
    prediction target and whose lowest is the oldest context byte.
    """
    lowercased = np.frombuffer(texts.values.tobytes().lower() + bytes(8), np.uint8)
    padded = np.insert(lowercased, np.repeat(texts.offsets, depth), BOUNDARY)
    starts = lengths_to_offsets(texts.lengths + depth)
    ngrams = windows(padded, "<i8")[: starts[-1]] & (1 << 8 * (depth + 1)) - 1
    # Only the first boundary byte after a text is a prediction target.
    is_target = np.ones(len(ngrams), bool)
    is_target[starts[1:, None] - np.arange(1, depth)] = False
    return RaggedArray.from_lengths(ngrams[is_target], texts.lengths + 1).to_lists()


def fit_context_tree(
    train_df: DataFrame, text_column: str, depth: int, common_keys: int
) -> KeyWeights:
    """Fit the model on all texts; an n-gram's weight is the log10 probability of its last byte."""
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between {MIN_DEPTH} and {MAX_DEPTH}")
    extract_ngrams = partial(byte_grams, depth)
    counts = count_keys(train_df, text_column, extract_ngrams, "bigint", common_keys)
    upper_tree = _build_upper_tree(counts.table, depth)

    def predict(ngrams: DataFrame) -> DataFrame:
        predict_fn = partial(_predict_log_probs, depth, upper_tree)
        schema = "key bigint, weight double, count bigint"
        return map_batches(_partition_by_branch(ngrams, depth), predict_fn, schema)

    def join_weights(df: DataFrame) -> DataFrame:
        query_keys = (
            df.select("key")
            .distinct()
            .withColumns({"count": lit(0), "asked": lit(True)})
        )
        ngrams = counts.table.withColumn("asked", lit(False)).unionByName(query_keys)
        return df.join(stage(predict(ngrams), "code-lengths"), "key")

    common_weights = predict(
        counts.table.withColumn("asked", counts.is_common)
    ).toArrow()
    return KeyWeights(
        extract_ngrams, "bigint", common_weights.combine_chunks(), join_weights
    )


def _branch_depth(depth: int) -> int:
    return min(depth, BRANCH_DEPTH)


def _partition_by_branch(ngrams: DataFrame, depth: int) -> DataFrame:
    branch_depth = _branch_depth(depth)
    branch = shiftright("key", 8 * (depth - branch_depth)) % (1 << 8 * branch_depth)
    return (
        ngrams.withColumn("branch", branch)
        .repartition("branch")
        .sortWithinPartitions("branch")
    )


def _build_upper_tree(counts: DataFrame, depth: int) -> UpperTree:
    schema = "node bigint, zeros double, ones double, below double"
    roots = map_batches(
        _partition_by_branch(counts, depth),
        partial(_compute_branch_roots, depth),
        schema,
    )
    totals = (
        roots.groupBy("node").sum("zeros", "ones", "below").toArrow().sort_by("node")
    )
    nodes, zeros, ones, child_log_probs = (
        column.to_numpy() for column in totals.columns
    )
    return UpperTree(
        TreeLevel(nodes, np.column_stack([zeros, ones]), child_log_probs),
        _branch_depth(depth),
    )


def _propagate_branches(
    ngrams: pa.RecordBatch, depth: int, decision: int
) -> tuple[TreeLevel, np.ndarray, np.ndarray, np.ndarray]:
    """Propagate one of the eight bit decisions from the leaves of complete branches upwards.

    Returns the upper tree's lowest level and, for each n-gram, its node index in that level, its
    target bit and that bit's probability within the branch.
    """
    keys = ngrams["key"].to_numpy()
    symbols = keys >> 8 * depth
    contexts = keys & ((1 << 8 * depth) - 1)
    bits = symbols >> (7 - decision) & 1
    leaves = (symbols | 256) >> (8 - decision) << 8 * depth | contexts
    nodes, node_idx = np.unique(leaves, return_inverse=True)
    counts = np.bincount(
        2 * node_idx + bits, ngrams["count"].to_numpy(), 2 * len(nodes)
    ).reshape(-1, 2)

    level = TreeLevel(nodes, counts, log_kt_probability(counts))
    probs = level.estimates()[node_idx, bits]
    for _ in range(depth - _branch_depth(depth) + 1):
        log_probs, weight = level.weigh()
        probs += weight[node_idx] * (level.estimates()[node_idx, bits] - probs)
        level, parent_idx = level.parents(log_probs)
        node_idx = parent_idx[node_idx]
    return level, node_idx, bits, probs


def _compute_branch_roots(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for ngrams in align_batches_to_groups(batches, "branch"):
        for decision in range(8):
            level = _propagate_branches(ngrams, depth, decision)[0]
            yield level.nodes, *level.counts.T, level.below


def _predict_log_probs(
    depth: int, crown: UpperTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for ngrams in align_batches_to_groups(batches, "branch"):
        log_probs = np.zeros(len(ngrams))
        for decision in range(8):
            level, node_idx, bits, probs = _propagate_branches(ngrams, depth, decision)
            upper_prob, branch_weight = crown.mix(level.nodes)
            log_probs += np.log10(
                upper_prob[bits, node_idx] + branch_weight[node_idx] * probs
            )
        keys = ngrams["key"].to_numpy()
        is_query = ngrams["asked"].to_numpy(zero_copy_only=False)
        key_idx = np.unique(keys, return_inverse=True)[1]
        key_counts = np.bincount(key_idx, ngrams["count"].to_numpy()).astype(np.int64)
        yield keys[is_query], log_probs[is_query], key_counts[key_idx[is_query]]
