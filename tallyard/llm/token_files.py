"""Compact token id files, Huffman-coded using corpus-wide token frequencies.

The files in a folder store documents in ascending id order, and each can be read independently.
All numbers are little-endian::

    file    "TYTOKEN1", token count of all earlier files (u64), code table size (u32),
            a code length per token id (u8), then frames
    frame   document, block and byte counts (u32 each), token count (u64),
            CRC-32 of the frame body (u32), id per document (i64), token count per document (u32),
            end bit offset per block, relative to its document (u32), the encoded bytes

Documents are byte-aligned, and a block holds up to 256 tokens of one document. The block end
offsets (checkpoints) let blocks be decoded in parallel, and a slice be read without decoding the
data before it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.llm.arrays import (
    SLICE_SIZE,
    RaggedArray,
    chunk_row_ranges,
    lengths_to_offsets,
    ragged_arange,
    run_start_mask,
)
from tallyard.llm.file_sets import (
    make_attempt_filename,
    resolve_output_folder,
    open_output_stream,
    repartition_paths,
    read_manifest_paths,
    open_input_file,
    write_manifest,
)
from tallyard.llm.frames import ColumnBatch, map_batches, with_range_bucket
from tallyard.llm.huffman import (
    IDS_PER_BLOCK,
    HuffmanCode,
    count_blocks,
    compute_code_lengths,
)
from tallyard.session import shuffle_partitions
from tallyard.sources.scratch import stage, temporary_stages

MAGIC = b"TYTOKEN1"
MAX_TOKEN_ID = (1 << 24) - 1

_FILE_HEADER_FORMAT = "<8sQI"
_FRAME_HEADER_FORMAT = "<IIIQI"
_NULL_ID = -(2**63)


class _Frame(NamedTuple):
    doc_ids: np.ndarray
    sizes: np.ndarray
    block_starts: np.ndarray
    block_sizes: np.ndarray
    data: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokens_column: str = "token_ids",
    id_column: str = "doc_id",
    packed: str | None = None,
    end_id: int | None = None,
    max_bits: int = 18,
    file_count: int | None = None,
) -> DataFrame:
    """Write each row's token ids, followed by ``end_id`` if given, and return the manifest.

    ``tokens_column`` is an integer array or, if ``packed`` is set, binary data of that NumPy dtype.
    It is evaluated once, and documents are encoded before the single shuffle that sorts them.
    Writes at most ``file_count`` files (default: one per shuffle partition), none for empty input.

    A null array is treated as empty, while a null or negative token id fails the job. Null document
    ids sort first. Rows with duplicate document ids are all written, ordered deterministically by
    content. Other columns are ignored, and a folder that already has committed files is rejected.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    file_count = file_count or shuffle_partitions(spark)
    unpack = partial(_iter_id_slices, packed, end_id)
    with temporary_stages(spark, free_shuffles=True):
        df = docs.select(
            col(id_column).cast("bigint").alias("doc_id"),
            col(tokens_column).alias("ids"),
        )
        df = with_range_bucket(stage(df, "token-ids"), "doc_id", file_count, "file")
        counts, file_sizes = _count_token_ids(df, unpack, file_count)
        code_lengths = compute_code_lengths(counts, max_bits)
        encoded_df = map_batches(
            df,
            partial(_encode_batches, unpack, code_lengths),
            "file int, doc_id bigint, size bigint, checkpoints binary, data binary",
        )
        sorted_df = encoded_df.repartitionById(file_count, "file").sortWithinPartitions(
            "file", "doc_id", "size", "data"
        )
        file_stats_df = map_batches(
            sorted_df,
            partial(_write_files, folder, code_lengths, lengths_to_offsets(file_sizes)),
            "name string, start bigint, n_tokens bigint, n_documents bigint, n_bytes bigint",
        )
        return write_manifest(file_stats_df, folder)


def read_token_files(
    spark: SparkSession, folder: str, packed: str | None = None
) -> DataFrame:
    """Read each document as ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an ``array<int>`` or, if ``packed`` is set, binary data of that NumPy dtype.
    A corrupt frame fails the job instead of returning incorrect ids.
    """

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for code, start, frame in _read_frames(path, 0, 2**64):
                values = code.decode_blocks(
                    frame.data, frame.block_starts, frame.block_sizes
                )
                ids = RaggedArray.from_lengths(values, frame.sizes)
                doc_ids = pa.array(frame.doc_ids, mask=frame.doc_ids == _NULL_ID)
                token_ids = ids.to_bytes(packed) if packed else ids.to_lists()
                yield doc_ids, start + ids.offsets[:-1], ids.lengths, token_ids

    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids "
    paths_df = repartition_paths(read_manifest_paths(spark, folder))
    return map_batches(
        paths_df, decode_files, schema + ("binary" if packed else "array<int>")
    )


def read_token_slice(path: str, start: int, stop: int) -> np.ndarray:
    """Read one file's token ids at corpus offsets ``[start, stop)``, for use in a training loop."""
    chunks = [np.empty(0, np.uint32)]
    for code, frame_start, frame in _read_frames(path, start, stop):
        bounds = frame_start + lengths_to_offsets(frame.block_sizes)
        block_indices = np.flatnonzero((bounds[1:] > start) & (bounds[:-1] < stop))
        ids = code.decode_blocks(
            frame.data,
            frame.block_starts[block_indices],
            frame.block_sizes[block_indices],
        )
        positions = ragged_arange(
            bounds[block_indices], frame.block_sizes[block_indices]
        ).values
        chunks.append(ids[(positions >= start) & (positions < stop)])
    return np.concatenate(chunks)


def _iter_id_slices(
    packed: str | None, end_id: int | None, column: pa.Array
) -> Iterator[RaggedArray]:
    all_ids = (
        RaggedArray.from_bytes(column, packed)
        if packed
        else RaggedArray.from_lists(column)
    )
    for ids in all_ids.slices(SLICE_SIZE // 4):
        values = ids.values.astype(np.int64)
        if end_id is not None:
            values = np.insert(values, ids.offsets[1:], end_id)
        if values.min(initial=0) < 0 or values.max(initial=0) > MAX_TOKEN_ID:
            raise ValueError(f"token ids must lie between 0 and {MAX_TOKEN_ID}")
        yield RaggedArray.from_lengths(values, ids.lengths + (end_id is not None))


def _count_token_ids(
    df: DataFrame, unpack: partial, file_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count occurrences per token id and tokens per file, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        counts = np.zeros(0, np.int64)
        file_sizes = np.zeros(file_count, np.int64)
        for batch in batches:
            doc_sizes = [np.empty(0, np.int64)]
            for ids in unpack(batch["ids"]):
                prev_counts = counts
                counts = np.bincount(ids.values, minlength=len(counts))
                counts[: len(prev_counts)] += prev_counts
                doc_sizes.append(ids.lengths)
            np.add.at(file_sizes, batch["file"].to_numpy(), np.concatenate(doc_sizes))
        totals = np.concatenate([file_sizes, counts])
        yield np.flatnonzero(totals), totals[totals > 0]

    totals_df = (
        map_batches(df, count_partition, "slot int, total bigint")
        .groupBy("slot")
        .sum("total")
    )
    slots, sums = (column.to_numpy() for column in totals_df.toArrow().columns)
    totals = np.zeros(slots.max(initial=file_count) + 1, np.int64)
    totals[slots] = sums
    return totals[file_count:], totals[:file_count]


def _encode_batches(
    unpack: partial, lengths: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    code = HuffmanCode(lengths)
    for batch in batches:
        offset = 0
        for ids in unpack(batch["ids"]):
            data, checkpoints = code.encode(ids)
            rows = batch.slice(offset, len(ids))
            offset = offset + len(ids)
            encoded = checkpoints.to_bytes("<u4"), data.to_bytes()
            yield rows["file"], rows["doc_id"], ids.lengths, *encoded


def _write_files(
    folder: str,
    lengths: np.ndarray,
    starts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for file_id, frames in groupby(
        _split_into_frames(batches), lambda frame: frame["file"][0].as_py()
    ):
        name = make_attempt_filename(file_id, ".tokens")
        doc_count = 0
        with open_output_stream(f"{folder}/{name}") as stream:
            stream.write(
                struct.pack(_FILE_HEADER_FORMAT, MAGIC, starts[file_id], len(lengths))
            )
            stream.write(lengths.tobytes())
            for frame in frames:
                stream.write(_pack_frame(frame))
                doc_count += len(frame)
            size = stream.tell()
        yield [name], [starts[file_id]], [starts[file_id + 1] - starts[file_id]], [
            doc_count
        ], [size]


def _split_into_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into single-file frames with few enough blocks to decode in one call."""
    for batch in batches:
        bounds = [*np.flatnonzero(run_start_mask(batch["file"].to_numpy())), len(batch)]
        for file_rows in (batch[start:stop] for start, stop in zip(bounds, bounds[1:])):
            block_offsets = lengths_to_offsets(
                count_blocks(file_rows["size"].to_numpy())
            )
            yield from (
                file_rows[start:stop]
                for start, stop in chunk_row_ranges(
                    block_offsets, SLICE_SIZE // IDS_PER_BLOCK
                )
            )


def _pack_frame(rows: pa.RecordBatch) -> bytes:
    doc_ids = rows["doc_id"].fill_null(_NULL_ID).to_numpy().astype("<i8")
    sizes = rows["size"].to_numpy()
    checkpoints = RaggedArray.from_bytes(rows["checkpoints"], "<u4").values
    data = RaggedArray.from_bytes(rows["data"]).values
    body = b"".join([doc_ids, sizes.astype("<u4"), checkpoints, data])
    header_fields = (
        len(rows),
        len(checkpoints),
        len(data),
        sizes.sum(),
        zlib.crc32(body),
    )
    return struct.pack(_FRAME_HEADER_FORMAT, *header_fields) + body


def _read_frames(
    path: str, start: int, stop: int
) -> Iterator[tuple[HuffmanCode, int, _Frame]]:
    """Yield the Huffman code, token offset and contents of each frame touching a token range."""
    with open_input_file(path) as file:
        header = file.read(struct.calcsize(_FILE_HEADER_FORMAT))
        magic, frame_start, code_size = struct.unpack(_FILE_HEADER_FORMAT, header)
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        code = HuffmanCode(np.frombuffer(file.read(code_size), np.uint8))
        while frame_start < stop and (
            header := file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
        ):
            doc_count, block_count, size, token_count, checksum = struct.unpack(
                _FRAME_HEADER_FORMAT, header
            )
            size += 12 * doc_count + 4 * block_count
            if frame_start + token_count < start:
                file.seek(size, 1)
            elif zlib.crc32(body := file.read(size)) == checksum:
                yield code, frame_start, _unpack_frame(body, doc_count, block_count)
            else:
                raise ValueError(f"{path} is damaged after id {frame_start}")
            frame_start += token_count


def _unpack_frame(body: bytes, doc_count: int, block_count: int) -> _Frame:
    sizes = np.frombuffer(body, "<u4", doc_count, 8 * doc_count).astype(np.int64)
    block_ends = np.append(
        0, np.frombuffer(body, "<u4", block_count, 12 * doc_count).astype(np.int64)
    )
    block_indices = ragged_arange(0, count_blocks(sizes))
    doc_indices = block_indices.row_numbers()
    doc_byte_offsets = lengths_to_offsets(
        -(-block_ends[block_indices.offsets[1:]] // 8) * (sizes > 0)
    )
    return _Frame(
        np.frombuffer(body, "<i8", doc_count),
        sizes,
        8 * doc_byte_offsets[doc_indices]
        + block_ends[:-1] * (block_indices.values > 0),
        np.minimum(
            sizes[doc_indices] - IDS_PER_BLOCK * block_indices.values, IDS_PER_BLOCK
        ),
        np.frombuffer(body, np.uint8, offset=12 * doc_count + 4 * block_count),
    )
