"""Check that training models together collects one aggregate per model, regardless of the shard count."""

from __future__ import annotations

from operator import add

import numpy as np
from pyspark.sql import functions as F

from tests.support import create_df
from tripmart.operators import shards
from tripmart.operators.boosting import BoostTask, fit_boosted_trees
from tripmart.operators.tree_search import BoostSettings


def test_multilevel_merge_preserves_shard_order(spark, monkeypatch):
    monkeypatch.setattr(shards, "_FAN_IN", 2)
    packed = shards.Shards.pack(
        spark.range(9), F.col("id"), 9, lambda table: table["id"].to_pylist()
    )
    totals = packed.summarise_parts(lambda ids: [(ids[0] % 2, ids), (2, ids)], add)
    assert sorted(totals) == [
        (0, [0, 2, 4, 6, 8]),
        (1, [1, 3, 5, 7]),
        (2, list(range(9))),
    ]


def test_collected_bytes_do_not_grow_with_shard_count(spark, monkeypatch):
    a, b = np.random.default_rng(6).random((2, 4000))
    df = create_df(spark, position=np.arange(1, 4001), a=a, b=b, y=100 * a * b)
    tasks = [
        BoostTask(
            BoostSettings(12, 0.2, max_depth=3, row_share=0.8, seed=seed), 3000, 4000
        )
        for seed in range(6)
    ]
    original_to_arrow = type(df).toArrow
    collected_sizes = []

    def spy_to_arrow(result_df):
        collected_sizes.append((table := original_to_arrow(result_df)).nbytes)
        return table

    def fit_and_measure(shard_rows):
        collected_sizes.clear()
        fits = fit_boosted_trees(df, ["a", "b"], "y", "position", tasks, shard_rows)
        return [(fit.ensemble.to_nodes(), fit.check_error) for fit in fits], max(
            collected_sizes
        )

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    (one_shard_fits, one_shard_bytes), (eight_shard_fits, eight_shard_bytes) = (
        fit_and_measure(4000),
        fit_and_measure(500),
    )
    assert (
        one_shard_fits == eight_shard_fits and eight_shard_bytes < 1.5 * one_shard_bytes
    )
