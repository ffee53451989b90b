"""Integrity checks for constraints that Parquet tables can't enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.warehouse.schema import DIMENSIONS, MAX_NAME_LENGTH

_ORPHAN_CHECKS = {
    "dim_date": "orphan_date",
    "dim_route": "orphan_route",
    "dim_transport_mode": "orphan_mode",
    "dim_location": "orphan_location",
}
_LENGTH_LIMITED_COLUMNS = {"dim_route": "route_name", "dim_location": "location_name"}


def check_integrity(
    dimensions: Mapping[str, DataFrame], facts_df: DataFrame
) -> DataFrame:
    """Return one row per table and check, with the number of violating rows.

    Rows are pre-aggregated by key before any join, so even a heavily skewed key joins as a single row.
    """
    reports = [_check_dimension(name, dim_df) for name, dim_df in dimensions.items()]
    has_null_key = " OR ".join(
        f"{dimension.key} IS NULL" for dimension in DIMENSIONS.values()
    )
    reports += [
        _count_violations(
            "fact_transport",
            _tally(facts_df, ["fact_id"]),
            {"duplicate_key": "weight > 1"},
        ),
        _count_violations(
            "fact_transport",
            facts_df.withColumn("weight", F.lit(1)),
            {"null_key": has_null_key},
        ),
    ]
    for name, dim_df in dimensions.items():
        key = DIMENSIONS[name].key
        dim_keys_df = dim_df.select(key, F.lit(True).alias("known")).distinct()
        fact_keys_df = _tally(facts_df, [key]).join(dim_keys_df, key, "left")
        reports.append(
            _count_violations(
                "fact_transport",
                fact_keys_df,
                {_ORPHAN_CHECKS[name]: f"{key} IS NOT NULL AND known IS NULL"},
            )
        )
    return reduce(DataFrame.unionByName, reports).selectExpr(
        "table_name",
        "check_name",
        "checked_rows",
        "violations",
        "violations = 0 AS passed",
    )


def _tally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("weight"))


def _check_dimension(name: str, dim_df: DataFrame) -> DataFrame:
    surrogate_key, natural_keys = DIMENSIONS[name]
    # Wrap the surrogate and natural keys in structs to make the joins null-safe.
    counts_df = _tally(
        dim_df.select(
            F.struct(surrogate_key).alias("key"), F.struct(*natural_keys).alias("names")
        ),
        ["key", "names"],
    )
    joined_df = counts_df
    for column in ("key", "names"):
        joined_df = joined_df.join(
            counts_df.groupBy(column).agg(F.sum("weight").alias(f"rows_with_{column}")),
            column,
        )
    checks = {"duplicate_key": "rows_with_key > 1 OR rows_with_names > 1"}
    if name in _LENGTH_LIMITED_COLUMNS:
        checks["name_too_long"] = (
            f"char_length(names.{_LENGTH_LIMITED_COLUMNS[name]}) > {MAX_NAME_LENGTH}"
        )
    return _count_violations(name, joined_df, checks)


def _count_violations(
    table_name: str, df: DataFrame, checks: Mapping[str, str]
) -> DataFrame:
    """Count violations per check by summing ``weight``, the number of table rows that each row of ``df`` represents."""
    check_exprs = ", ".join(
        f"struct('{check}' AS check_name, coalesce(sum(weight) FILTER (WHERE {condition}), 0) AS violations)"
        for check, condition in checks.items()
    )
    totals_df = df.selectExpr(
        "coalesce(sum(weight), 0) AS checked_rows", f"array({check_exprs}) AS outcomes"
    )
    return totals_df.selectExpr(
        f"'{table_name}' AS table_name", "checked_rows", "inline(outcomes)"
    )
