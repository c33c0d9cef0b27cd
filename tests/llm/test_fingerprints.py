"""Test one-permutation MinHash against exact Jaccard similarity."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm.arrays import RaggedArray
from tallyard.llm.fingerprints import (
    MinHashConfig,
    add_fingerprint,
    fingerprint_to_hex,
    densify,
    estimate_jaccard,
)
from tallyard.llm.words import hash_words
from tallyard.session import create_local_df
from tests.llm.texts import (
    awkward,
    documents,
    make_edge_case_rows,
    generate_text,
    shingles,
    words,
)
from tests.support import collect_rows


def test_word_hashes_are_consistent_and_collision_free():
    texts = [
        *awkward(500),
        " ".join("x" * size + suffix for size in range(30) for suffix in "xy\0"),
    ]
    hashes = hash_words(RaggedArray.from_bytes(pa.array(texts)))
    assert hashes.lengths.tolist() == [len(words(text)) for text in texts]
    pairs = set(
        zip((word for text in texts for word in words(text)), hashes.values.tolist())
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len(set(hashes.values.tolist()))
    )


def test_densify_copies_first_filled_bin_in_probe_order():
    settings, rng = MinHashConfig(), Random(0)
    texts = pa.array([generate_text(rng, size) for size in (1, 6, 40, 400)])
    minima = settings.minima(RaggedArray.from_bytes(texts))
    probe_orders = settings.probe_orders()
    for sparse, dense in zip(
        minima.tolist(), densify(minima, probe_orders).tolist(), strict=True
    ):
        filled_bins = {i for i, value in enumerate(sparse) if value < 2**64 - 1}
        source_bins = [
            next(b for b in [i, *probes] if b in filled_bins)
            for i, probes in enumerate(probe_orders)
        ]
        assert dense == [sparse[source_bin] for source_bin in source_bins]


@pytest.mark.parametrize(
    "settings",
    [MinHashConfig(), MinHashConfig(1024, 1), MinHashConfig(256, 8)],
    ids=str,
)
def test_jaccard_estimate_is_unbiased(spark, settings):
    rng, pairs = Random(0), []
    for _ in range(300):
        prefix = generate_text(rng, rng.choice([0, 10, 50, 500]))
        text_a, text_b = (
            f"{prefix} {generate_text(rng, rng.choice([5, 50]))}" for _ in range(2)
        )
        set_a = shingles(text_a, 5)
        set_b = shingles(text_b, 5)
        pairs.append((text_a, text_b, len(set_a & set_b) / len(set_a | set_b)))
    pairs_df = create_local_df(spark, pairs, "a string, b string, exact double")
    pairs_df = add_fingerprint(
        add_fingerprint(pairs_df, "a", "a", settings), "b", "b", settings
    )
    exact, estimated = np.array(
        collect_rows(pairs_df.select("exact", estimate_jaccard("a", "b", settings)))
    ).T
    assert abs(np.mean((estimated - exact)[exact > 0.1])) < 0.01
    assert np.abs(estimated - exact).max() < 0.16
    assert 0 <= estimated.min() and estimated.max() <= 1


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = documents(spark, make_edge_case_rows(), "fingerprint")
    result_df = add_fingerprint(docs_df).select(
        fingerprint_to_hex("fingerprint"), estimate_jaccard(*["fingerprint"] * 2)
    )
    fingerprints, self_similarities = zip(*collect_rows(result_df))
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
    ]
    assert set(self_similarities) == {1} and set(map(len, fingerprints)) == {256}
    assert add_fingerprint(docs_df.limit(0)).isEmpty()


def test_rejects_config_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        MinHashConfig(bins=100)
