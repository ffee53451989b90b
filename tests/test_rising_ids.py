"""Check that increasing IDs are delta-encoded when shuffled and staged, so their size is independent of their range."""

from __future__ import annotations

from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart.operators import blocks
from tripmart.operators.numbering import number_rows_by_quantile


def test_block_encodes_increasing_ids_compactly():
    ids = 10**12 + np.cumsum(np.random.default_rng(3).integers(1, 9, 20_000))
    assert len(blocks._serialise_block(pa.table({"id": ids}))) < 0.5 * len(ids)


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None],
        [-(2**63), None, -1, 2**63 - 1],
        [2**63 - 1, -(2**63)],
        [*range(3000), -(2**63), 2**62],
    ],
)
def test_extreme_and_null_ids_round_trip(ids):
    table = pa.table({"id": pa.array(ids, pa.int64())})
    assert (
        blocks._deserialise_block(blocks._serialise_block(table))["id"].to_pylist()
        == ids
    )


def test_numbered_table_stores_ids_and_row_numbers_compactly(spark):
    numbered = number_rows_by_quantile(
        spark.range(0, 300_000, 3), ["id"], F.col("id").cast("double"), "number"
    )
    assert (
        numbered.total == numbered.rows.filter("number = id / 3 + 1").count() == 100_000
    )
    row_groups_by_file = [
        pq.read_metadata(urlparse(path).path).to_dict()["row_groups"]
        for path in numbered.rows.inputFiles()
    ]
    sizes = [
        column["total_compressed_size"]
        for row_groups in row_groups_by_file
        for group in row_groups
        for column in group["columns"]
    ]
    assert 0 < sum(sizes) < 0.25 * numbered.total
