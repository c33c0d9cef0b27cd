"""A distributed positional inverted index, with exact phrase and proximity search.

The corpus is indexed in segments of whole documents, so building needs no shuffle and posting lists
stay short even for the most frequent terms. Each row holds the delta-encoded word positions (gaps)
of one term in one segment. The empty term stores the segment's document boundaries.

Words are runs of digits, ASCII letters and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    col,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
)

from tallyard.llm.arrays import (
    SLICE_SIZE,
    RaggedArray,
    chunk_row_ranges,
    lengths_to_offsets,
    run_start_mask,
)
from tallyard.llm.frames import (
    ColumnBatch,
    ascii_lower,
    map_batches,
    document_join_key,
    sanitize_text,
)
from tallyard.llm.words import NON_ALPHANUMERIC, split_words
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Composite key that uniquely identifies an indexed document.
DOCUMENT_KEY = ("segment", "number")

# A posting packs the word position into this many low bits, and the term id into the high bits.
_POSITION_BITS = 34


def tokenize_words(text: Column | str) -> Column:
    """Split a text into words the same way as the index does, for building queries."""
    return regexp_extract_all(ascii_lower(sanitize_text(text)), lit(WORD_PATTERN), 0)


def build_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    segment_bytes: int = 32 * SLICE_SIZE,
) -> DataFrame:
    """Build posting lists for every word in the corpus. Write them to a table before searching.

    Each row is a separate document, even if its id is null or duplicated. A null text has no words,
    a text longer than ``segment_bytes`` gets its own segment, and other columns are ignored.
    """
    keyed_df = docs.select(
        document_join_key(id_column, text).alias("key"),
        sanitize_text(text).alias("text"),
    )
    key_type = keyed_df.schema["key"].dataType.simpleString()
    return map_batches(
        keyed_df,
        partial(_index_batches, segment_bytes),
        "segment bigint, term string, count int, gaps binary,"
        f" documents array<struct<key: {key_type}, n_words: bigint>>",
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``segment``, ``number``, ``key`` (id, text hash) and ``n_words``."""
    exploded_df = index.select(
        "segment", posexplode("documents").alias("number", "document")
    )
    return exploded_df.select(*DOCUMENT_KEY, "document.*")


def search(index: DataFrame, queries: DataFrame, slop: int = 0) -> DataFrame:
    """Search an index for queries with columns ``query_id`` (bigint) and ``terms``.

    A match contains the terms in order within one document, with at most ``slop`` other words
    between them in total; 0 requires the exact phrase. One row is returned per matching occurrence
    of the first term, with ``query_id``, ``segment``, ``number``, and the word positions ``start``
    and ``stop`` (exclusive, as early as possible). Queries with no terms or a null term never match.

    Only the posting lists of the query terms are shuffled. Each query is routed to the segments
    that contain its rarest term and streamed against their lists, so neither side has to be small.
    """
    if not 0 <= slop < 1 << 31:
        raise ValueError("slop must be a non-negative 32-bit number")
    query_terms_df = queries.select(
        "query_id", explode(array_distinct("terms")).alias("term")
    )
    terms_df = (
        query_terms_df.select("term")
        .union(index.sparkSession.range(1).select(lit("")))
        .distinct()
    )
    postings_df = index.drop("documents").join(
        stage(terms_df, "terms"), "term", "left_semi"
    )
    postings_df = stage(postings_df, "postings")

    total = F.sum("count").alias("total")
    frequencies_df = postings_df.where(col("term") != "").groupBy("term").agg(total)
    rarest_df = (
        skew_aware_join(
            query_terms_df, frequencies_df, ["term"], spread_by=["query_id"]
        )
        .groupBy("query_id")
        .agg(F.min(struct("total", "term")).alias("rarest"))
        .where(col("rarest.total").isNotNull())
        .select("query_id", "rarest.term")
    )
    routed_df = queries.join(rarest_df, "query_id").join(
        postings_df.select("segment", "term"), "term"
    )
    partitioned_df = (
        postings_df.select("segment", "term", "gaps")
        .unionByName(
            routed_df.select("segment", "query_id", "terms"), allowMissingColumns=True
        )
        .repartition("segment")
        .sortWithinPartitions("segment", asc_nulls_first("query_id"))
    )
    schema = "query_id bigint, segment bigint, number int, start bigint, stop bigint"
    return map_batches(partitioned_df, partial(_search_segments, slop), schema)


class _Segment:
    """The posting lists of one segment, decoded into a single sorted array."""

    def __init__(self, posting_lists: pa.RecordBatch):
        self.terms = posting_lists["term"]
        gaps = RaggedArray.from_bytes(posting_lists["gaps"], "<u4")
        prefix_sums = lengths_to_offsets(gaps.values)
        bases = (np.arange(len(gaps)) << _POSITION_BITS) - prefix_sums[
            gaps.offsets[:-1]
        ]
        self.lists = RaggedArray(
            prefix_sums[1:] + np.repeat(bases, gaps.lengths), gaps.offsets
        )
        self.postings = np.append(self.lists.values, np.iinfo(np.int64).max)
        self.bounds = np.append(
            0, self._positions(np.array([self.terms.index("").as_py()])).values
        )

    def matches(
        self, terms: pa.ListArray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches as arrays of query index in ``terms``, document number, start and stop."""
        term_ids = pc.index_in(terms.flatten(), self.terms).fill_null(-1).to_numpy()
        queries = RaggedArray.from_lengths(
            term_ids.astype(np.int64), terms.value_lengths().to_numpy()
        )
        eligible_idx = np.flatnonzero(queries.sums(queries.values < 0) == 0)
        queries = queries.take(eligible_idx)
        list_sizes = self.lists.lengths[queries.values]
        by_rarity = np.lexsort((list_sizes, queries.row_numbers()))
        cumulative_cost = lengths_to_offsets(
            list_sizes[by_rarity[queries.offsets[:-1]]] * (slop + 1)
        )
        for first, last in chunk_row_ranges(cumulative_cost, SLICE_SIZE):
            query_idx, start = self._intersect(
                queries, by_rarity, np.arange(first, last), slop
            )
            stop = start + queries.lengths[query_idx]
            if slop:
                query_idx, start, stop = self._follow(queries, query_idx, start, slop)
            doc_idx = np.searchsorted(self.bounds, start, "right") - 1
            within_doc, doc_start = (
                stop <= self.bounds[doc_idx + 1],
                self.bounds[doc_idx],
            )
            columns = (
                eligible_idx[query_idx],
                doc_idx,
                start - doc_start,
                stop - doc_start,
            )
            yield tuple(column[within_doc] for column in columns)

    def _intersect(
        self,
        queries: RaggedArray,
        by_rarity: np.ndarray,
        chunk_idx: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists, rarest first, shifting each by its term's offset in the query.

        Returns query indices and starts where each term is within ``slop`` of its expected position.
        """
        anchors = by_rarity[queries.offsets[chunk_idx]]
        positions = self._positions(queries.values[anchors])
        query_idx = np.repeat(chunk_idx, positions.lengths)
        start = positions.values - np.repeat(
            anchors - queries.offsets[chunk_idx], positions.lengths
        )
        lengths = queries.lengths
        for rank in range(1, lengths[chunk_idx].max()):
            term_idx = by_rarity[
                queries.offsets[query_idx] + np.minimum(rank, lengths[query_idx] - 1)
            ]
            expected = start + term_idx - queries.offsets[query_idx]
            within_slop = (
                self._next(queries.values[term_idx], expected - slop) <= expected + slop
            )
            query_idx = query_idx[within_slop]
            start = start[within_slop]
        return query_idx, start

    def _follow(
        self,
        queries: RaggedArray,
        query_idx: np.ndarray,
        max_start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match terms in order, from each first-term position up to ``slop`` before a candidate."""
        bases = queries.values[queries.offsets[query_idx]] << _POSITION_BITS
        windows = np.column_stack([bases + max_start - slop, bases + max_start + 1])
        window_bounds = np.searchsorted(self.postings, windows)
        first_postings = RaggedArray(self.postings, window_bounds.ravel()).take(
            2 * np.arange(len(query_idx))
        )
        pairs = (
            np.repeat((query_idx << _POSITION_BITS) - bases, first_postings.lengths)
            + first_postings.values
        )
        query_idx, start = np.divmod(np.unique(pairs), 1 << _POSITION_BITS)
        stop, lengths = start + 1, queries.lengths
        for offset in range(1, lengths[query_idx].max(initial=0)):
            active = lengths[query_idx] > offset
            term_ids = queries.values[queries.offsets[query_idx[active]] + offset]
            stop[active] = (
                np.minimum(self._next(term_ids, stop[active]), 1 << _POSITION_BITS) + 1
            )
            within_slop = stop - start <= lengths[query_idx] + slop
            query_idx = query_idx[within_slop]
            start = start[within_slop]
            stop = stop[within_slop]
        return query_idx, start, stop

    def _positions(self, term_ids: np.ndarray) -> RaggedArray:
        postings = self.lists.take(term_ids)
        return RaggedArray(
            postings.values & ((1 << _POSITION_BITS) - 1), postings.offsets
        )

    def _next(self, term_ids: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``min_position``, or a value far past the segment."""
        bases = term_ids << _POSITION_BITS
        return (
            self.postings[np.searchsorted(self.postings, bases + min_position)] - bases
        )


def _index_batches(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    segment_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = RaggedArray.from_bytes(batch["text"])
        for start, stop in chunk_row_ranges(texts.offsets, segment_bytes):
            terms, gaps, n_words = _build_postings(texts.between(start, stop))
            keys = batch["key"][start:stop]
            doc_structs = pa.StructArray.from_arrays(
                [keys, n_words], ["key", "n_words"]
            )
            documents = pa.ListArray.from_arrays([0, len(doc_structs)], doc_structs)
            yield [segment_id], [""], [len(doc_structs)], [
                n_words.astype("<u4").tobytes()
            ], documents
            for first, last in chunk_row_ranges(gaps.offsets, SLICE_SIZE // 4):
                chunk = gaps.between(first, last)
                size = last - first
                columns = (
                    np.full(size, segment_id),
                    terms[first:last],
                    chunk.lengths,
                    chunk.to_bytes(),
                )
                yield *columns, pa.nulls(size, documents.type)
            segment_id += 1


def _build_postings(texts: RaggedArray) -> tuple[pa.Array, RaggedArray, np.ndarray]:
    """Return a segment's terms, each term's delta-encoded positions, and each text's word count."""
    words = pa.concat_arrays(
        [split_words(chunk, NON_ALPHANUMERIC) for chunk in texts.slices()]
    )
    encoded = words.values.dictionary_encode()
    postings = encoded.indices.to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(np.bincount(postings))
    postings <<= 32
    postings += np.arange(len(postings), dtype=np.uint32)
    postings.sort()
    positions = postings.astype(np.uint32)
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return (
        encoded.dictionary,
        RaggedArray(gaps, offsets),
        np.diff(words.offsets.to_numpy()),
    )


def _search_segments(
    slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Buffer each segment's posting lists, which must come first, then stream its query batches."""
    for segment_id, group in groupby(
        _split_by_segment(batches), lambda batch: batch["segment"][0].as_py()
    ):
        posting_lists, segment = [], None
        for batch in group:
            n_lists = batch["query_id"].null_count
            posting_lists.append(batch[:n_lists].select(["term", "gaps"]))
            if queries := batch[n_lists:]:
                segment = segment or _Segment(pa.concat_batches(posting_lists))
                posting_lists = []
                for query_idx, *location in segment.matches(queries["terms"], slop):
                    yield queries["query_id"].take(query_idx), np.full(
                        len(query_idx), segment_id
                    ), *location


def _split_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = [
            *np.flatnonzero(run_start_mask(batch["segment"].to_numpy())),
            len(batch),
        ]
        yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))
