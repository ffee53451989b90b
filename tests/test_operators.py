"""Test the relational operators against brute-force implementations on skewed data with a hot key."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_pandas, create_df
from tripmart.features.recent import LONG_WINDOW, compute_window_features
from tripmart.operators.codes import build_codes, extend_codes, with_codes
from tripmart.operators.histogram import compute_histogram
from tripmart.operators.history import lag_column_names, with_history
from tripmart.operators.numbering import number_rows
from tripmart.operators.quantiles import Distributions, group_medians
from tripmart.operators.repeats import deduplicate_with_counts, content_digest
from tripmart.operators.skew import find_hot_keys, fits_broadcast, lookup_join
from tripmart.session import overridden_settings

ROWS = 3000


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return data where key 0 has about half of the rows but is absent from the middle 10% of positions."""
    rng = np.random.default_rng(1)
    position = np.arange(1, ROWS + 1)
    is_hot = (rng.random(ROWS) < 0.55) & ~((position > 1350) & (position < 1650))
    return pd.DataFrame(
        {
            "position": position,
            "key": np.where(is_hot, 0, rng.integers(1, 200, ROWS)),
            "kind": rng.choice(["a", "b", "rare"], ROWS, p=[0.6, 0.39, 0.01]),
            "value": rng.integers(0, 4000, ROWS) / 8,
        }
    ).sample(frac=1, random_state=2)


def largest_partition_share(df) -> float:
    sizes = to_pandas(
        df.withColumn("partition", F.spark_partition_id())
    ).partition.value_counts()
    return sizes.max() / sizes.sum()


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(3)
    columns = {
        "whole": rng.integers(-20, 80, 5000).astype(float),
        "wide": rng.standard_cauchy(5000) * 1e6,
        "narrow": 1000 + rng.random(5000) * 1e-9,
        "tiny": rng.normal(size=5000) * 1e-200,
        "clumped": np.where(
            rng.random(5000) < 0.4, 7.25, 7.25 + rng.normal(size=5000) ** 9 * 1e-6
        ),
    }
    probabilities = [0, 0.05, 0.25, 0.33, 0.5, 0.999, 1]
    actual = Distributions(create_df(spark, **columns), list(columns)).quantiles(
        probabilities
    )
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, probabilities), rtol=1e-13
        )


def test_quantiles_skip_nulls_and_fall_back_for_all_null_columns(spark):
    df = create_df(
        spark, some=[1.0, None, 2.0, 3.0, 10.0], none=pa.nulls(5, pa.float64())
    )
    distributions = Distributions(df, ["some", "none"])
    assert distributions.quantiles([0.25, 0.75]) == {
        "some": [1.75, 4.75],
        "none": [None, None],
    }
    assert distributions.medians({"some": 0.0, "none": 60.0}) == {
        "some": 2.5,
        "none": 60.0,
    }
    assert (
        distributions.count("some"),
        distributions.missing("some"),
        distributions.missing("none"),
    ) == (4, 1, 5)


def test_group_medians_are_exact(spark, skewed, as_if_large):
    data = skewed.assign(
        value=np.where(skewed.key % 2, skewed.value - 250, 5 + skewed.value * 1e-7)
    )
    actual = to_pandas(
        group_medians(create_df(spark, **data), ["key"], "value", "median")
    ).set_index("key")["median"]
    np.testing.assert_array_equal(
        actual.sort_index(), data.groupby("key").value.median()
    )


def test_row_numbering_is_consecutive_and_spreads_hot_key(spark, skewed, as_if_large):
    numbered = number_rows(
        create_df(spark, **skewed), ["key", F.desc("position")], "number"
    )
    expected = skewed.sort_values(["key", "position"], ascending=[True, False])
    actual = to_pandas(numbered.rows).sort_values("number")
    assert list(actual.number) == list(range(1, ROWS + 1)) and numbered.total == ROWS
    assert list(actual.position) == list(expected.position)
    assert largest_partition_share(numbered.rows) < 0.45


def test_row_numbering_restarts_per_group(spark, skewed, as_if_large):
    numbered = number_rows(
        create_df(spark, **skewed), ["position"], "number", within="kind"
    )
    actual = to_pandas(numbered.rows).sort_values("position")
    assert list(actual.number) == list(actual.groupby("kind").cumcount() + 1)
    assert numbered.group_sizes == skewed.kind.value_counts().to_dict()


@pytest.mark.parametrize("partitions", [16, 64])
def test_sliced_history_matches_unsliced_window(spark, skewed, as_if_large, partitions):
    """With 64 partitions, a slice has fewer hot-key rows than the maximum lag, so lags span several slices."""
    df = create_df(spark, **skewed)
    with overridden_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        hot_keys = find_hot_keys(df, ["key"])
    with overridden_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        means = {"key_mean": [], "kind_mean": ["kind"]}
        history_df = with_history(
            df,
            hot_keys,
            position="position",
            value="value",
            means=means,
            lags=LONG_WINDOW,
        )
        actual = to_pandas(
            history_df.withColumns(
                compute_window_features(lag_column_names(LONG_WINDOW))
            )
        ).sort_values("position")
        assert hot_keys.hashes and largest_partition_share(history_df) < 0.3

    ordered = skewed.sort_values("position")
    expected = {
        "lag_1": lambda lagged: lagged,
        "lag_7": lambda lagged: lagged.shift(6),
        "rolling_mean_7": lambda lagged: lagged.rolling(7, 1).mean(),
        "rolling_mean_14": lambda lagged: lagged.rolling(14, 1).mean(),
        "rolling_max_7": lambda lagged: lagged.rolling(7, 1).max(),
        "rolling_min_7": lambda lagged: lagged.rolling(7, 1).min(),
        "rolling_std_7": lambda lagged: lagged.rolling(7, 2).std(),
        "key_mean": lambda lagged: lagged.expanding().mean(),
        "kind_mean": lambda lagged: lagged.expanding().mean(),
    }
    for name, statistic in expected.items():
        values = ordered.groupby(["key", *means.get(name, [])]).value
        np.testing.assert_allclose(
            actual[name],
            values.transform(lambda group, func=statistic: func(group.shift())),
            atol=1e-8,
        )


def test_lookup_join_on_large_table_spreads_hot_keys(spark, skewed, as_if_large):
    df = create_df(spark, **skewed).withColumn("key", F.nullif("key", F.lit(5)))
    lookup_df = spark.range(150).selectExpr(
        "id AS key", "id * 2 AS twice", "if(id > 3, string(id), NULL) AS label"
    )
    with overridden_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
        assert largest_partition_share(joined_df) < 0.25


def test_only_tables_within_threshold_are_broadcast(spark):
    df = spark.range(10_000).selectExpr("id", "repeat('x', 100) AS name")
    with overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        assert [
            fits_broadcast(df.where(f"id < {num_rows}")) for num_rows in (0, 100, 200)
        ] == [True, True, False]


def test_category_codes_use_code_point_order_and_are_stable_when_extended(spark):
    codes = build_codes(
        create_df(spark, name=["b", "a", None, "b", "Z", "é"]), ["name"]
    )
    extended_codes = extend_codes(
        codes, create_df(spark, name=["b", "B", "A"]), ["name"]
    )
    input_df = create_df(spark, name=["Z", "a", "b", "é", "A", "B", "unseen", None])
    assert dict(
        with_codes(input_df, extended_codes, {"name": "code"}).collect()
    ) == dict(zip(to_pandas(input_df).name, [0, 1, 2, 3, 4, 5, -1, -1]))


@pytest.mark.parametrize("values", [[0.0, 1.0, 1.0, 2.5, 4.0], [7.0, 7.0]])
def test_histogram_matches_numpy(spark, values):
    actual = to_pandas(
        compute_histogram(create_df(spark, value=[*values, None]), "value", 4, "count")
    ).sort_values("bin_no")
    counts, edges = np.histogram(values, 4)
    assert (list(actual["count"]), list(actual.bin_start)) == (
        list(counts),
        list(edges[:-1]),
    )


def test_digest_and_deduplication_distinguish_null_empty_and_shifted_values(spark):
    df = create_df(
        spark,
        a=["x", None, "x", "", 'x","', "null", "x"],
        b=[None, "x", "", "x", "", "x", '","'],
    )
    assert df.select(content_digest(["a", "b"])).distinct().count() == 7
    duplicated_df = df.withColumn("row_id", F.explode(F.lit([5, 3])))
    assert deduplicate_with_counts(duplicated_df, keep=[]).collect() == [(3, 2)] * 7
