"""Write pages to WARC archives and read archives back, reassembling segmented records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    octet_length,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyard.llm.file_sets import (
    make_attempt_filename,
    resolve_output_folder,
    open_output_stream,
    repartition_paths,
    read_manifest_paths,
    open_input_stream,
    write_manifest,
)
from tallyard.llm.frames import (
    ColumnBatch,
    map_batches,
    salt,
    sanitize_text,
    with_arrow_columns,
)
from tallyard.llm.warc_format import (
    encode_chunks,
    format_record,
    parse_records,
    parse_response,
    format_response_header,
)
from tallyard.operators.skew import skew_aware_join

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps column names to the WARC header fields they are read from.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "content_type": "content-type",
    "segment_number": "warc-segment-number",
    "segment_origin": "warc-segment-origin-id",
    "total_length": "warc-segment-total-length",
}
_METADATA_COLUMNS = ["path", *list(_HEADER_FIELDS)[:-3]]
_BATCH_BYTES = 4 << 20
_URL_SAFE_CHARS = "".join(map(chr, range(0x21, 0x7F)))


@dataclass(frozen=True)
class WarcLayout:
    """Size thresholds for writing WARC records, all in bytes.

    A block longer than ``segment`` is split into continuation records, which may span files. A
    payload longer than ``chunk`` uses chunked transfer encoding with that chunk size. A file rolls
    over once it reaches ``file``. Identical payloads of at least ``revisit`` are deduplicated.
    """

    segment: int = 16 << 10
    chunk: int = 4 << 10
    file: int = 1 << 30
    revisit: int = 1_000


def write_warc(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    layout: WarcLayout = WarcLayout(),
    date: datetime | None = None,
) -> DataFrame:
    """Write every row to ``.warc.gz`` files, one gzip member per record, and return the manifest.

    Among any number of rows with the same large payload, the one with the highest id is written as
    the response and the rest as revisit records. Ties are broken by URL, and only one of a set of
    duplicate rows becomes the response. Null HTML is written as an empty payload and a null URL as
    ``about:blank``; a null id sorts lowest and is omitted from its record. Other columns are
    ignored. Empty input writes no files, and a folder that already has committed files is rejected.
    """
    folder = resolve_output_folder(pages.sparkSession, folder)
    stamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        col(id_column).alias("page_id"),
        sanitize_text(coalesce(col(url), lit("about:blank"))).alias("url"),
        sanitize_text(html).cast("binary").alias("payload"),
    )
    file_stats_df = map_batches(
        _plan_records(df, layout.revisit),
        partial(_write_files, folder, layout, stamp),
        "name string, n_records bigint, n_bytes bigint",
    )
    return write_manifest(file_stats_df, folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records in a folder written by :func:`write_warc`; see :func:`read_archives`."""
    return read_archives(read_manifest_paths(spark, folder))


def read_archives(paths_df: DataFrame) -> DataFrame:
    """Read the plain or gzipped archives in the ``path`` column, one row per reassembled record.

    Returns the header fields plus ``n_segments``, ``http_status``, ``payload`` and ``problem``.
    The payload is the transfer-decoded body for an HTTP response, null for a revisit, and the
    content block for any other record.

    Corrupt records are flagged instead of failing the job. Their payload is null and ``problem`` is
    ``bad_header``, ``truncated``, ``missing_segment``, ``conflicting_segments``, ``wrong_length``,
    ``bad_http`` or ``bad_chunks``. A file with a truncated gzip stream produces a final row with
    ``bad_gzip``.
    """
    schema = ", ".join(
        f"{name} string" for name in ["path", *_HEADER_FIELDS, "problem"]
    )
    repartitioned_df = repartition_paths(paths_df.select("path"))
    records = reassemble_segments(
        map_batches(repartitioned_df, _read_files, f"{schema}, block binary")
    )

    is_valid = col("problem").isNull()
    is_response = col("record_type") == "response"
    is_http = is_response & col("content_type").ilike("application/http%")
    parsed_df = with_arrow_columns(
        records,
        when(is_valid & is_http, col("block")),
        _parse_responses,
        "http_status int, body binary, http_problem string",
    )
    raw_payload = when(is_valid & (col("record_type") != "revisit"), col("block"))
    return parsed_df.select(
        *_METADATA_COLUMNS,
        "n_segments",
        "http_status",
        when(is_http, col("body")).otherwise(raw_payload).alias("payload"),
        coalesce("problem", "http_problem").alias("problem"),
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Merge continuation records into their origin record, across files and in any input order.

    Only segmented records are shuffled, grouped by origin record id. Segments must be numbered
    consecutively from 1, and their lengths must sum to the total declared by the last one. Exact
    duplicate segments are deduplicated.
    """
    segment_number = col("segment_number").try_cast("int")
    is_segmented = segment_number.isNotNull() | col("record_type").eqNullSafe(
        "continuation"
    )
    segment = struct(segment_number.alias("number"), "block")
    grouped_df = (
        records.where(is_segmented)
        .groupBy(coalesce("segment_origin", "record_id").alias("origin"))
        .agg(
            sort_array(collect_list(segment)).alias("parts"),
            F.min(when(segment_number == 1, struct(*_METADATA_COLUMNS))).alias("first"),
            F.max(col("total_length").try_cast("bigint")).alias("total"),
            F.min("problem").alias("problem"),
        )
        .withColumn(
            "parts",
            F.filter("parts", lambda part, i: ~part.eqNullSafe(get("parts", i - 1))),
        )
    )
    segment_numbers = col("parts.number")
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    has_gap = (segment_numbers != sequence(lit(1), F.size(segment_numbers))) | col(
        "total"
    ).isNull()
    problem = (
        when(
            F.size(array_distinct(segment_numbers)) < F.size(segment_numbers),
            "conflicting_segments",
        )
        .when(has_gap, "missing_segment")
        .when(octet_length("block") != col("total"), "wrong_length")
    )
    merged_df = grouped_df.withColumn("block", block).select(
        *(
            col("origin" if n == "record_id" else f"first.{n}").alias(n)
            for n in _METADATA_COLUMNS
        ),
        F.size(segment_numbers).alias("n_segments"),
        coalesce("problem", problem).alias("problem"),
        "block",
    )
    return (
        records.where(~is_segmented)
        .withColumn("n_segments", lit(1))[merged_df.columns]
        .union(merged_df)
    )


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Copy ``inherited_columns`` and the page id (as ``refers_to``) from responses to revisits.

    These are null if the response is missing from ``records``. The input is scanned more than once,
    so stage it if it is read directly from archives. Skewed join keys (responses with very many
    revisits) are salted.
    """
    is_revisit = col("record_type") == "revisit"
    responses_df = (
        records.where(col("record_type") == "response")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.min(struct("page_id", *inherited_columns)).alias("response"))
    )
    joined_df = skew_aware_join(
        records.where(is_revisit), responses_df, ["refers_to_record"], ["record_id"]
    )
    response_columns = {name: col("response")[name] for name in inherited_columns}
    revisits_df = joined_df.withColumns(
        {**response_columns, "refers_to": col("response.page_id")}
    ).drop("response")
    non_revisits_df = records.where(~is_revisit.eqNullSafe(True))
    return non_revisits_df.unionByName(revisits_df, allowMissingColumns=True)


def _plan_records(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each row a record key, and each revisit its response's key, in one salted shuffle."""
    page = struct("page_id", "url")
    keyed_df = df.withColumns({"digest": sha2("payload", 256), "salt": salt(df, page)})
    is_large = octet_length("payload") >= min_revisit_bytes
    canonical_df = (
        keyed_df.where(is_large)
        .groupBy("digest", "salt")
        .agg(F.max(page).alias("owner"))
        .withColumn("owner", F.max("owner").over(Window.partitionBy("digest")))
    )
    duplicate_window = Window.partitionBy("digest", "salt", "page_id", "url").orderBy(
        lit(0)
    )
    is_revisit = is_large & ((col("owner") != page) | (col("copy") > 1))
    return (
        keyed_df.join(canonical_df, ["digest", "salt"], "left")
        .withColumn("copy", row_number().over(duplicate_window))
        .select(
            _record_key(page, col("copy")),
            when(is_revisit, _record_key(col("owner"), lit(1))),
            col("page_id").cast("string"),
            "url",
            "payload",
        )
        .toDF("name", "response_name", "page_id", "url", "payload")
    )


def _record_key(page: Column, copy_number: Column) -> Column:
    """Build the unique, deterministic key from which a record's id is derived."""
    return concat_ws(" ", "digest", copy_number, to_json(page))


def _make_record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _write_files(
    folder: str, layout: WarcLayout, stamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    sub_batches = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    rows = (row for batch in sub_batches for row in batch.to_pylist())
    records = (record for row in rows for record in _format_page(layout, stamp, **row))
    for first_record in records:
        name = make_attempt_filename(TaskContext.get().partitionId(), ".warc.gz")
        with open_output_stream(f"{folder}/{name}") as stream:
            for count, record in enumerate(
                chain([_format_warcinfo(name, stamp), first_record], records)
            ):
                stream.write(gzip.compress(record, compresslevel=3, mtime=0))
                if count and stream.tell() >= layout.file:
                    break
            size = stream.tell()
        yield [name], [count], [size]


def _format_warcinfo(name: str, stamp: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": stamp,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return format_record(fields, b"software: tallyard\r\n")


def _format_page(
    layout: WarcLayout,
    stamp: str,
    name: str,
    response_name: str | None,
    page_id: str | None,
    url: str,
    payload: bytes,
) -> Iterator[bytes]:
    """Yield a page's serialized record, followed by any continuation records."""
    chunked = response_name is None and len(payload) > layout.chunk
    block = format_response_header(len(payload), chunked)
    if response_name is None:
        block += encode_chunks(payload, layout.chunk) if chunked else payload
    segments = [
        block[start : start + layout.segment]
        for start in range(0, len(block), layout.segment)
    ]

    origin_id = _make_record_id(name)
    common_fields = {
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(url, safe=_URL_SAFE_CHARS),
    }
    fields = {
        "WARC-Type": "revisit" if response_name else "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "Page-ID": page_id and quote(page_id, safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Profile": response_name and IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": response_name and _make_record_id(response_name),
        "WARC-Segment-Number": 1 if len(segments) > 1 else None,
        "Content-Type": "application/http;msgtype=response",
    }
    yield format_record(fields, segments[0])
    for segment_number, segment in enumerate(segments[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(f"{name} {segment_number}"),
            **common_fields,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield format_record(fields, segment)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    rows, buffered_bytes = [], 0
    for path in (
        path for batch in batches for path in batch["path"].drop_null().to_pylist()
    ):
        for fields, block, problem in _read_file(path):
            rows.append(
                (path, *map(fields.get, _HEADER_FIELDS.values()), problem, block)
            )
            buffered_bytes += len(block) + 500
            if buffered_bytes >= _BATCH_BYTES:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _read_file(path: str) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    with io.BufferedReader(open_input_stream(path), 1 << 14) as stream:
        try:
            yield from parse_records(stream)
        except OSError as error:
            # Anything but a decompression error is a storage error; re-raise so the task retries.
            if not any(
                marker in str(error) for marker in ("zlib", "compressed stream")
            ):
                raise
            yield {}, b"", "bad_gzip"


def _parse_responses(blocks: pa.Array) -> Iterator[ColumnBatch]:
    for start in range(0, len(blocks), 1024):
        batch = blocks.slice(start, 1024).to_pylist()
        null_row = (None, None, None)
        yield list(zip(*(null_row if b is None else parse_response(b) for b in batch)))
