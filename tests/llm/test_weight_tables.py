"""Test weight table lookups against a Python dictionary."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm.weight_tables import build_weight_table


@pytest.mark.parametrize("size", [0, 1, 2, 1_023, 1_024, 50_000])
@pytest.mark.parametrize(
    ("kind", "key_of"),
    [
        (pa.int64(), int),
        (pa.int64(), lambda n: n << 40),
        (pa.binary(), lambda n: b"%d" % n),
    ],
)
def test_lookup_returns_stored_weights_and_nan_for_missing_keys(size, kind, key_of):
    rng = Random(size)
    lookup_keys = [key_of(number) for number in range(2 * size + 3)]
    weights = {key: -rng.random() for key in rng.sample(lookup_keys, size)}
    columns = pa.array(list(weights), kind), pa.array(
        list(weights.values()), pa.float64()
    )
    table = build_weight_table(pa.table(list(columns), names=["key", "weight"]))
    expected = [weights.get(key, np.nan) for key in lookup_keys]
    np.testing.assert_array_equal(
        table.weights_of(pa.array(lookup_keys, kind)), expected
    )
    assert not len(table.weights_of(pa.array([], kind)))
