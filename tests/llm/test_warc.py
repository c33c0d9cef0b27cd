"""Test WARC round trips and hand-built archives. All pages and corrupt data are synthetic."""

from __future__ import annotations

import gzip
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyard.llm import warc
from tallyard.llm.warc_format import decode_chunks, encode_chunks
from tallyard.session import create_local_df
from tallyard.sources.scratch import stage
from tests.llm.texts import generate_text
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 404 Not Found\r\nTRANSFER-ENCODING: Chunked\r\n\r\n"
RECORD_BLOCK = (
    HTTP_HEADERS
    + b"4;note=1\r\nab\r\n\r\nA\r\n\xff\xfe\x000\r\n\r\nyz\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"ab\r\n\xff\xfe\x000\r\n\r\nyz"


def segment(origin_id, segment_number, block, total=None):
    first_headers = f"WARC-Type: response\r\nWARC-Record-ID: <{origin_id}>\r\n"
    first_headers += "Content-Type:\r\n application/http"
    continuation_headers = (
        f"warc-type: continuation\r\nWARC-Segment-Origin-ID: <{origin_id}>"
    )
    lines = [
        "WARC/1.0",
        first_headers if segment_number == 1 else continuation_headers,
        f"WARC-Segment-Number: {segment_number}",
    ]
    lines += [f"WARC-Segment-Total-Length: {total}"] * bool(total)
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return header.encode() + block + b"\r\n\r\n"


def make_segments(origin_id, block=RECORD_BLOCK, total=None):
    parts = [block[start : start + 8] for start in range(0, len(block), 8)]
    total_lengths = [None] * (len(parts) - 1) + [total or len(block)]
    return [
        segment(origin_id, n, *args)
        for n, args in enumerate(zip(parts, total_lengths), 1)
    ]


def read(spark, archive_dir):
    return warc.read_archives(
        create_local_df(spark, zip(map(str, archive_dir.iterdir())), "path string")
    )


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_size):
    encoded = encode_chunks(payload, chunk_size)
    assert decode_chunks(encoded) == payload
    assert decode_chunks(encoded[:-5]) is None


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    records = [
        *make_segments("whole"),
        *make_segments("twice") * 2,
        *make_segments("no first")[1:],
        *make_segments("no last")[:-1],
        *(record for n, record in enumerate(make_segments("gap")) if n != 3),
        *make_segments("length", total=5),
        *make_segments("conflict"),
        segment("conflict", 2, b"12345678"),
        *make_segments("chunks", HTTP_HEADERS + b"9\r\nshort\r\n0\r\n\r\n"),
        *make_segments("http", b"this is no response at all"),
    ]
    Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    assert len(make_segments("whole")) > 10
    assert_same_rows(
        read(spark, tmp_path).select("record_id", "http_status", "payload", "problem"),
        [
            ("<whole>", 404, PAYLOAD, None),
            ("<twice>", 404, PAYLOAD, None),
            ("<no first>", None, None, "missing_segment"),
            ("<no last>", None, None, "missing_segment"),
            ("<gap>", None, None, "missing_segment"),
            ("<length>", None, None, "wrong_length"),
            ("<conflict>", None, None, "conflicting_segments"),
            ("<chunks>", 404, None, "bad_chunks"),
            ("<http>", None, None, "bad_http"),
        ],
    )


def test_reports_corrupt_files(spark, tmp_path):
    valid_record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    (tmp_path / "a.warc").write_bytes(
        b"junk\n"
        + valid_record.replace(b": 2", b": x")
        + valid_record
        + valid_record[:-5]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(valid_record)[:20])
    (tmp_path / "c.warc.gz").write_bytes(b"not packed at all")
    problems = ["bad_header", "truncated", "bad_gzip", "bad_gzip"]
    expected = [(b"ok", None), *((None, problem) for problem in problems)]
    assert_same_rows(read(spark, tmp_path).select("payload", "problem"), expected)


@pytest.mark.parametrize(
    "layout", [warc.WarcLayout(), warc.WarcLayout(700, 99, 30_000)], ids=str
)
def test_edge_case_pages_round_trip(spark, tmp_path, layout):
    duplicate_html = "é" * 500
    long_html = generate_text(Random(0), 200_000)
    pages = [
        (1, "http://a.example/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n0\r\n", None),
        (2, None, None, None),
        (3, "", "", None),
        (4, "u", "x" * 999, None),
        (5, "u", "x" * 999, None),
        (6, "u", long_html, None),
        (None, "u", duplicate_html, "900"),
        (900, "u", duplicate_html, None),
        (900, "u", duplicate_html, "900"),
        *((page_id, "u", duplicate_html, "900") for page_id in range(10, 300)),
    ]
    pages_df = create_local_df(spark, [page[:3] for page in pages], PAGE_SCHEMA)
    colliding_columns = dict.fromkeys(["digest", "payload", "salt", "owner"], lit(1))
    archive_dir = str(tmp_path / "the 100% archive")
    manifest_df = warc.write_warc(
        pages_df.withColumns(colliding_columns), archive_dir, layout=layout
    )
    records_df = stage(
        warc.read_warc(spark, archive_dir).where("record_type != 'warcinfo'")
    )
    assert_same_rows(
        warc.resolve_revisits(records_df, "payload").select(
            "page_id", "payload", "refers_to"
        ),
        [
            (page_id and str(page_id), (html or "").encode(), refers_to)
            for page_id, _, html, refers_to in pages
        ],
    )
    assert records_df.select("record_id").distinct().count() == len(pages)
    assert (
        records_df.where("page_id = '6'").first().n_segments
        > len(long_html) / layout.segment
    )
    assert (
        manifest_df.agg(F.max("n_bytes")).first()[0] < layout.file + 2 * layout.segment
    )


def test_reads_only_committed_files_and_refuses_to_overwrite(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        warc.read_warc(spark, str(tmp_path))
    (tmp_path / "000000-lost-attempt.warc.gz").write_bytes(
        gzip.compress(make_segments("stray")[0])
    )
    assert warc.write_warc(
        create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert collect_rows(warc.read_warc(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        warc.write_warc(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path))
