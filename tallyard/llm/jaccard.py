"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Similar sets fall in the same or adjacent *size bands* and share several of their rarest
   shingles (an extended prefix filter). Most nodes share too few with any other and are pruned.
3. Each remaining node is assigned a *cell*, a blocking key made of its band and its most frequent
   prefix shingle. Two cells are a candidate pair only if their nodes share enough prefix shingles.
   Each cell is then merged into its most frequent candidate, which colocates near-duplicates.
4. Each cell pair is split into bounded-size *tiles*, which :mod:`tallyard.llm.tiles` compares.

As a result, each node pair belongs to at most one tile, node pairs are never shuffled, and
candidates are never capped. Shingles are compared by 56-bit hash and whole sets by 128-bit digest.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyard.llm.arrays import RaggedArray, ragged_arange
from tallyard.llm.components import connected_components
from tallyard.llm.frames import (
    ColumnBatch,
    map_batches,
    document_join_key,
    temp_column_name,
    sanitize_text,
    with_arrow_columns,
    with_salted_group_extreme,
)
from tallyard.llm.shingle_sets import Shingler, fit_shingler
from tallyard.llm.tiles import LEFT, RIGHT, all_links, spanning_links
from tallyard.sources.scratch import stage, temporary_stages

# Extend the minimal prefix by one shingle for every this many shingles of required overlap.
_SPARE_EVERY = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and partitioning settings; the latter do not affect results.

    Words are split on whitespace and ASCII letters are lowercased. A document with fewer than
    ``shingle_words`` words has one shingle. Each side of a tile is limited to roughly ``tile_sets``
    sets and ``tile_shingles`` shingles. Larger corpora benefit from more ``counters`` for
    estimating shingle frequency.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_sets: int = 1024
    tile_shingles: int = 1 << 21
    counters: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.exact_threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similar_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (its component's minimum id).

    Null or wordless texts have an empty shingle set and match nothing. Each row is evaluated on its
    own text and produces one output row, even if its id is null or duplicated. A component with
    only null ids has a null ``component_id``. Other columns are ignored, and empty input produces
    empty output.
    """
    with temporary_stages(docs.sparkSession, free_shuffles=True) as persist:
        rows = (
            _SimilarityJoin(docs, rule, id_column, text)
            .rows_with_roots()
            .select("key.id", "size", "root")
        )
        groups = with_salted_group_extreme(rows, "root", F.min, "id", "component_id")
        output_cols = (
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            "component_id",
        )
        return persist(groups.select(*output_cols), "groups")


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and the class of each row.

    A class contains documents with identical shingle sets, and its ``class_id`` is their minimum
    id. Pairs have the columns ``left_id``, ``right_id``, ``n_shared`` and ``jaccard``. Edge cases
    are handled as in :func:`find_similar_groups`, which is much cheaper when a text has many
    near-duplicates, since the number of pairs grows quadratically.
    """
    with temporary_stages(docs.sparkSession, free_shuffles=True) as persist:
        join = _SimilarityJoin(docs, rule, id_column, text)
        rows = join.rows_with_nodes().select("node", "key.id")
        classes = persist(
            with_salted_group_extreme(rows, "node", F.min, "id", "class_id"), "classes"
        )
        class_ids = classes.select("node", "class_id").distinct()
        pairs = (
            join.links()
            .join(class_ids, "node")
            .join(class_ids.toDF("other", "other_id"), "other")
            .select(
                least("class_id", "other_id").alias("left_id"),
                greatest("class_id", "other_id").alias("right_id"),
                "n_shared",
                (col("n_shared") / col("n_union")).alias("jaccard"),
            )
        )
        return persist(pairs, "pairs"), classes.select(
            col("id").alias(id_column), "class_id"
        )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the lowest-id row of each group from :func:`find_similar_groups`, with all its columns.

    Null ids sort last. Wordless documents are all retained, since each forms its own group. Rows
    with the same id and text are deduplicated to one row.
    """
    key_col = temp_column_name()
    with temporary_stages(docs.sparkSession, free_shuffles=True) as persist:
        rows = _SimilarityJoin(docs, rule, id_column, text).rows_with_roots()
        min_key = F.min(struct(col("key.id").isNull(), "key"))["key"].alias(key_col)
        retained_keys = persist(
            rows.groupBy("root").agg(min_key).select(key_col), "staying"
        )
    keyed_docs = docs.withColumn(key_col, document_join_key(id_column, text))
    return (
        keyed_docs.join(retained_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


class _SimilarityJoin:
    """Materialized stages of a similarity join: per-row sketches and candidate cell pairs."""

    def __init__(
        self, docs: DataFrame, rule: SimilarityConfig, id_column: str, text: str
    ):
        self.rule = rule
        self.threshold = rule.exact_threshold
        texts = docs.select(
            document_join_key(id_column, text).alias("key"),
            sanitize_text(text).alias("text"),
        )
        shingler = fit_shingler(docs, text, rule.shingle_words, rule.counters)
        sketches = with_arrow_columns(
            texts,
            col("text"),
            partial(_compute_sketches, shingler, self.threshold),
            "size bigint, digest binary, rarest array<bigint>",
        )
        indexed_sketches = sketches.drop("text").withColumn(
            "row", monotonically_increasing_id()
        )
        self.sketches = stage(indexed_sketches, "sketches")

        shared_shingles = stage(self._shared_shingles(), "shared")
        hosts, self.cell_pairs = _assign_host_cells(
            stage(self._cell_pairs(shared_shingles), "cell-pairs")
        )
        members = (
            shared_shingles.where("is_first")
            .join(hosts, "cell")
            .select("node", col("host").alias("cell"), "size")
            .join(self.sketches.select(col("row").alias("node"), "key"), "node")
        )
        member_texts = texts.join(members, "key").drop("key").dropDuplicates(["node"])
        shingle_fn = partial(_compute_shingle_sets, shingler)
        shingle_sets = with_arrow_columns(
            member_texts, col("text"), shingle_fn, "elements binary"
        )
        self.members = stage(shingle_sets.drop("text"), "members")

    def rows_with_nodes(self) -> DataFrame:
        """Return each row's ``key``, ``size`` and ``node``. Each empty set gets its own node."""
        rows = with_salted_group_extreme(
            self.sketches.drop("rarest"), "digest", F.min, "row", "first"
        )
        node = when(col("size") > 0, col("first")).otherwise(col("row"))
        return rows.select("key", "size", node.alias("node"))

    def links(self) -> DataFrame:
        """Return all node pairs that meet the similarity threshold."""
        assignments = self.members.select(
            "node", "cell", "size", col("node").alias("label")
        )
        tiles = self._tiles(
            assignments, self._crowded(assignments), self.cell_pairs, _explode_all_tiles
        )
        schema = "node bigint, other bigint, n_shared bigint, n_union bigint"
        return map_batches(tiles, partial(all_links, self.threshold), schema)

    def rows_with_roots(self) -> DataFrame:
        """Return each row's ``key``, ``size`` and ``root`` (the minimum node of its component).

        An oversized cell is usually one large cluster of near-duplicates, so comparing all of its
        tiles would be too expensive. The first pass compares its chunks against its first chunk
        only. The resulting cluster then shares one label, and the second pass compares only nodes
        that are not already known to be connected.
        """
        assignments = self.members.select(
            "node", "cell", "size", col("node").alias("label")
        )
        oversized_cells = self._crowded(assignments)
        roots = connected_components(
            self._span(
                assignments, oversized_cells, self.cell_pairs, _explode_first_tiles
            )
        )
        if oversized_cells.count():
            assignments, pairs = self._unsettled(assignments, oversized_cells, roots)
            new_edges = self._span(
                assignments, self._crowded(assignments), pairs, _explode_all_tiles
            )
            if new_edges.count():
                roots = connected_components(new_edges.union(roots))
        rows = self.rows_with_nodes().join(roots, "node", "left")
        return rows.select("key", "size", coalesce("root", "node").alias("root"))

    def _shared_shingles(self) -> DataFrame:
        """Return the prefix shingles used for candidate generation, each with its node's cell.

        Similar nodes share more than ``slack`` prefix shingles. Half of that slack is used to skip
        the most frequent shingles, which come from boilerplate, and the remaining required overlap
        is ``needed``. ``reach`` is the largest set size for which the shingle can be part of that
        overlap.
        """
        nodes = self.sketches.groupBy("digest").agg(
            F.min("row").alias("node"),
            first("size").alias("size"),
            first("rarest").alias("rarest"),
        )
        postings = nodes.select(
            "node", "size", posexplode("rarest").alias("pos", "shingle")
        )
        shingle_counts = postings.groupBy("shingle").agg(count("*").alias("holders"))
        repeated_shingles = stage(shingle_counts.where(col("holders") > 1), "repeated")

        num, den = self.threshold.as_integer_ratio()
        slack = expr(f"size * {num} div {den} * {num} div {den} div {_SPARE_EVERY}")
        own_slack_sql = f"(size * {num} div {den} + 1) div {_SPARE_EVERY}"
        max_match_size = expr(
            f"(size - pos + {own_slack_sql}) * {num + den} div {num} - size"
        )
        n_skipped = floor(slack / 2)
        band = _size_band(col("size"), self.threshold)

        node_window = Window.partitionBy("node")
        frequency_window = node_window.orderBy(desc("holders"), "shingle")
        # Cell ids increase with shingle frequency and leave headroom to be doubled.
        frequency_bits = shiftleft(floor(4 * log2("holders")), 54)
        cell = frequency_bits + shiftrightunsigned(xxhash64("shingle", band), 10)
        ranked = postings.join(repeated_shingles, "shingle").withColumns(
            {
                "place": row_number().over(frequency_window) - n_skipped,
                "cell": first(cell).over(frequency_window),
                "shared": count("*").over(node_window),
            }
        )
        return ranked.where((col("shared") > slack) & (col("place") > 0)).select(
            "shingle",
            "node",
            "size",
            "cell",
            band.alias("band"),
            max_match_size.alias("reach"),
            (slack + 1 - n_skipped).alias("needed"),
            (col("place") == 1).alias("is_first"),
        )

    def _cell_pairs(self, shared_shingles: DataFrame) -> DataFrame:
        """Return candidate cell pairs as ``left`` and ``right``, including self-pairs."""
        cell_stats = shared_shingles.groupBy("shingle", "band", "cell").agg(
            struct(
                "cell",
                count("*").alias("nodes"),
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
                F.min("needed").alias("needed"),
            ).alias("b")
        )
        band_probes = cell_stats.select(
            "shingle",
            posexplode(array("band", col("band") + 1)).alias("step", "band"),
            col("b").alias("a"),
        )
        return (
            band_probes.join(cell_stats, ["shingle", "band"])
            .where("step = 1 OR a.cell < b.cell OR (a.cell = b.cell AND a.nodes > 1)")
            .where("a.size <= b.reach AND b.size <= a.reach")
            .groupBy(col("a.cell").alias("left"), col("b.cell").alias("right"))
            .agg(
                (count("*") >= F.min(greatest("a.needed", "b.needed"))).alias("enough")
            )
            .where("enough")
            .drop("enough")
        )

    def _crowded(self, assignments: DataFrame) -> DataFrame:
        """Return the cells too large for one side of a tile, with their number of ``chunks``."""
        rule = self.rule
        load = greatest(count("*") / rule.tile_sets, F.sum("size") / rule.tile_shingles)
        chunk_counts = assignments.groupBy("cell").agg(
            least(ceil(load), count("*")).alias("chunks")
        )
        return stage(chunk_counts.where(col("chunks") > 1), "crowded")

    def _tiles(
        self,
        assignments: DataFrame,
        oversized_cells: DataFrame,
        pairs: DataFrame,
        explode_tiles: Callable,
    ) -> DataFrame:
        """Return the shingle sets for each tile from ``explode_tiles``, partitioned by tile."""
        for side in ("left", "right"):
            pairs = pairs.join(
                oversized_cells.toDF(side, f"{side}_chunks"), side, "left"
            )

        def build_side(cell_col: str, chunk_col: str, side: int) -> Column:
            join_keys = col(cell_col).alias("cell"), col(chunk_col).cast(
                "bigint"
            ).alias("chunk")
            return struct(*join_keys, lit(side).alias("side"))

        is_diagonal = (col("left") == col("right")) & (col("i") == col("j"))
        sides = when(
            is_diagonal, array(build_side("left", "i", LEFT | RIGHT))
        ).otherwise(
            array(build_side("left", "i", LEFT), build_side("right", "j", RIGHT))
        )
        tile = xxhash64("left", "i", "right", "j").alias("tile")
        tile_chunks = explode_tiles(pairs.fillna(1)).select(tile, inline(sides))
        return (
            assignments.join(oversized_cells, "cell", "left")
            .withColumn("chunk", pmod(xxhash64("node"), coalesce("chunks", lit(1))))
            .join(tile_chunks, ["cell", "chunk"])
            .join(self.members.select("node", "elements"), "node")
            .select("tile", "side", "label", "elements")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )

    def _span(
        self,
        assignments: DataFrame,
        oversized_cells: DataFrame,
        pairs: DataFrame,
        explode_tiles: Callable,
    ) -> DataFrame:
        tiles = self._tiles(assignments, oversized_cells, pairs, explode_tiles)
        compare = partial(spanning_links, self.threshold)
        return stage(map_batches(tiles, compare, "node bigint, other bigint"), "links")

    def _unsettled(
        self, assignments: DataFrame, oversized_cells: DataFrame, roots: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split each partially compared cell into two subcells: its largest component and the rest.

        Returns their nodes, labelled by component, and the subcell pairs still to be compared.
        """
        left, right = (
            self.cell_pairs.join(
                oversized_cells.select(col("cell").alias(side)), side, "left_semi"
            )
            for side in ("left", "right")
        )
        pairs = stage(left.unionByName(right).distinct(), "open-pairs")
        cells = pairs.select(explode(array("left", "right")).alias("cell"))
        nodes = assignments.join(cells, "cell", "left_semi").join(roots, "node", "left")
        nodes = nodes.withColumn("label", coalesce("root", "node"))
        component_sizes = nodes.groupBy("cell", "label").count()
        largest_components = stage(
            component_sizes.groupBy("cell").agg(
                max_by("label", "count").alias("family")
            )
        )

        subcell = 2 * col("cell") + (col("label") == col("family")).cast("int")
        reassigned = nodes.join(largest_components, "cell").select(
            "node", subcell.alias("cell"), "size", "label"
        )
        for side in ("left", "right"):
            pairs = pairs.join(largest_components.toDF(side, f"{side}_family"), side)
            pairs = pairs.withColumn(f"in_{side}", explode(array(lit(0), lit(1))))
        return reassigned, (
            pairs.where("in_left + in_right < 2 OR left_family != right_family")
            .where("`left` != `right` OR in_left <= in_right")
            .selectExpr(
                "2 * `left` + in_left AS `left`", "2 * `right` + in_right AS `right`"
            )
        )


def _assign_host_cells(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each cell's ``host`` (the max id of itself and its candidates) and the host pairs."""
    min_cell = least("left", "right")
    max_cell = greatest("left", "right")
    host_candidates = pairs.select(
        explode(array("left", "right")).alias("cell"), max_cell.alias("host")
    )
    hosts = stage(
        host_candidates.groupBy("cell").agg(F.max("host").alias("host")), "hosts"
    )
    for side in ("left", "right"):
        pairs_with_host = pairs.join(hosts.toDF(side, "host"), side)
        pairs = pairs_with_host.drop(side).withColumnRenamed("host", side)
    ordered_pairs = pairs.select(min_cell.alias("left"), max_cell.alias("right"))
    return hosts, stage(ordered_pairs.distinct(), "host-pairs")


def _size_band(size: Column, threshold: Fraction) -> Column:
    """Bucket sizes by a ratio just over ``1 / threshold``, so similar sets are at most one band apart."""
    return floor(log(size) / (1e-6 - math.log(threshold)))


def _explode_all_tiles(pairs: DataFrame) -> DataFrame:
    first_j = when(col("left") == col("right"), col("i")).otherwise(0)
    rows = pairs.withColumn("i", explode(sequence(lit(0), col("left_chunks") - 1)))
    return rows.withColumn("j", explode(sequence(first_j, col("right_chunks") - 1)))


def _explode_first_tiles(pairs: DataFrame) -> DataFrame:
    last_j = when(col("left") == col("right"), col("right_chunks") - 1).otherwise(0)
    return pairs.withColumn("i", lit(0)).withColumn(
        "j", explode(sequence(lit(0), last_j))
    )


def _compute_sketches(
    shingler: Shingler, threshold: Fraction, column: pa.Array
) -> Iterator[ColumnBatch]:
    """Yield each set's size, digest and prefix (enough rarest shingles to overlap any similar set)."""
    for sets in map(shingler.sets, RaggedArray.from_bytes(column).slices()):
        sizes = sets.lengths
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = sizes - min_overlap + 1 + min_overlap // _SPARE_EVERY
        prefix_indices = ragged_arange(
            sets.offsets[:-1], np.minimum(prefix_lengths, sizes)
        )
        digests = [hashlib.sha256(elements).digest()[:16] for elements in sets]
        prefixes = RaggedArray(
            sets.values[prefix_indices.values].view(np.int64), prefix_indices.offsets
        )
        yield sizes, digests, prefixes.to_lists()


def _compute_shingle_sets(
    shingler: Shingler, column: pa.Array
) -> Iterator[ColumnBatch]:
    for texts in RaggedArray.from_bytes(column).slices():
        yield [shingler.sets(texts).to_bytes("<u8")]
