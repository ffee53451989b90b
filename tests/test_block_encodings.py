"""Tests that block serialisation picks a suitable encoding for each column and is lossless."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tripmart.operators import blocks


def test_running_means_compress_below_raw_size():
    means = np.cumsum(np.random.default_rng(1).integers(0, 80, 20_000)) / np.arange(
        1, 20_001
    )
    assert len(blocks._serialise_block(pa.table({"mean": means}))) < 0.85 * means.nbytes


@pytest.mark.parametrize("distinct", [10, 700, 1000])
def test_doubles_round_trip_exactly_at_any_cardinality(distinct):
    values = [
        -0.0,
        float("nan"),
        float("-inf"),
        5e-324,
        None,
        *(1 + n % distinct / 7 for n in range(1000)),
    ]
    deserialised = blocks._deserialise_block(
        blocks._serialise_block(pa.table({"value": values}))
    )
    assert repr(deserialised["value"].to_pylist()) == repr(values)
