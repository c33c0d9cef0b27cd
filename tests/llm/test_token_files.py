"""Test Huffman codes against exhaustive search, and lossless round trips through token files."""

from __future__ import annotations

from itertools import accumulate, combinations_with_replacement
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyard.llm.arrays import RaggedArray
from tallyard.llm.huffman import HuffmanCode, compute_code_lengths
from tallyard.llm.token_files import (
    read_token_slice,
    read_token_files,
    write_token_files,
)
from tallyard.session import create_local_df
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, token_ids array<int>"


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=8), st.integers(3, 7))
def test_length_limited_codes_are_optimal(counts, limit):
    candidates = combinations_with_replacement(range(1, limit + 1), len(counts))
    valid_lengths = (
        lengths for lengths in candidates if sum(0.5**length for length in lengths) <= 1
    )
    min_cost = min(
        np.dot(sorted(counts, reverse=True), lengths) for lengths in valid_lengths
    )
    unused_symbol_length, *lengths = compute_code_lengths(
        np.array([0, *counts]), limit
    ).tolist()
    assert (
        unused_symbol_length == 0
        and max(lengths) <= limit
        and sum(0.5**length for length in lengths) <= 1
    )
    assert np.dot(counts, lengths) == min_cost


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8))
    data, checkpoints = code.encode(
        RaggedArray.from_lengths(np.array([0, 1, 3, 4, 4]), [4, 0, 1])
    )
    assert [f"{byte:08b}" for byte in data.values] == [
        "11001111",
        "00000000",
        "10000000",
    ]
    assert [end_offsets.tolist() for end_offsets in checkpoints] == [[9], [], [2]]


@pytest.mark.parametrize("end_id", [None, 2])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, end_id):
    rng = Random(0)

    def generate_ids(count):
        return [min(int(rng.paretovariate(0.4)), 70_000) for _ in range(count)]

    rows = [(None, [7]), (-5, None), (0, []), (1, [4, 4]), (1, [4, 4]), (1, [5, 5, 5])]
    rows += [
        (10 + n, generate_ids(size))
        for n, size in enumerate([255, 256, 257, 0, 512, 1_100_000])
    ]
    rows += [(2**62 + n, generate_ids(rng.randrange(600))) for n in range(50)]
    docs_df = create_local_df(spark, rng.sample(rows, len(rows)), DOCUMENT_SCHEMA)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["file", "ids", "size", "start"], lit("theirs"))
    )
    manifest = write_token_files(
        docs_df, str(tmp_path), end_id=end_id, file_count=4
    ).collect()

    stored_ids = [(ids or []) + [end_id] * (end_id is not None) for _, ids in rows]
    offsets = accumulate(map(len, stored_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, stored_ids)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)

    token_stream = [token for ids in stored_ids for token in ids]
    paths = sorted(f"{tmp_path}/{file.name}" for file in manifest)
    for start, stop in [
        (0, 3),
        (250, 1_300),
        (700_000, 700_001),
        (1_100_000, 2_000_000),
        (9, 9),
    ]:
        slices = [read_token_slice(path, start, stop) for path in paths]
        assert np.concatenate(slices).tolist() == token_stream[start:stop]

    probabilities = np.unique(token_stream, return_counts=True)[1] / len(token_stream)
    bits_per_token = (
        8 * sum(file.n_bytes - 70_001 for file in manifest) / len(token_stream)
    )
    assert bits_per_token < 0.5 - np.dot(probabilities, np.log2(probabilities))


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [3] * 300)]])
def test_empty_and_single_symbol_inputs_round_trip(spark, tmp_path, rows):
    write_token_files(create_local_df(spark, rows, DOCUMENT_SCHEMA), str(tmp_path))
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).select("doc_id", "token_ids"), rows
    )


def test_invalid_ids_and_corrupt_files_raise(spark, tmp_path):
    with pytest.raises(Exception, match="token ids must lie between"):
        write_token_files(
            create_local_df(spark, [(1, [None])], DOCUMENT_SCHEMA), str(tmp_path)
        )
    write_token_files(
        create_local_df(spark, [(1, [1, 2, 3])], DOCUMENT_SCHEMA),
        str(tmp_path),
        file_count=1,
    )
    (file,) = tmp_path.glob("*.tokens")
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(ValueError, match="damaged"):
        read_token_slice(str(file), 0, 3)
