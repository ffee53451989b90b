"""Dictionary encoding of categorical columns as integer codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numeric import recode
from tripmart.operators.blocks import join_in_buckets
from tripmart.operators.numbering import number_rows
from tripmart.operators.skew import lookup_join


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.unpivot([], list(columns), "column_name", "category")
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("trips"))
    )


def _assign_codes(
    categories_df: DataFrame, start_codes: Mapping[str, int]
) -> DataFrame:
    numbered_df = number_rows(
        categories_df, ["category"], "number", within="column_name"
    ).rows
    code = F.col("number") - 1 + recode(F.col("column_name"), start_codes, 0)
    return numbered_df.select("column_name", "category", code.alias("code"), "trips")


def build_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their row counts and 0-based codes in Unicode code point order."""
    return _assign_codes(_count_categories(df, columns), {})


def extend_codes(
    codes_df: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Append codes for unseen values to ``codes_df``. Existing codes are preserved, so fitted models stay valid."""
    next_codes = dict(codes_df.groupBy("column_name").agg(F.max("code") + 1).collect())
    unseen_df = _count_categories(df, columns).join(
        codes_df, ["column_name", "category"], "left_anti"
    )
    return codes_df.unionByName(_assign_codes(unseen_df, next_codes))


def get_column_codes(codes_df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return the lookup table for one column, with categories in ``column`` and codes in ``output_col``."""
    return codes_df.filter(F.col("column_name") == column).selectExpr(
        f"category AS {column}", f"code AS {output_col}"
    )


def with_codes(
    df: DataFrame,
    codes_df: DataFrame,
    output_cols: Mapping[str, str],
    unknown: int = -1,
    *,
    in_blocks: bool = True,
) -> DataFrame:
    """Add a code column for each input-to-output pair in ``output_cols``; null and unseen values get ``unknown``.

    ``in_blocks`` compresses the shuffles. Use it only for a few columns: long chains of such joins exhaust the heap.
    """
    encoded_df = df
    join_options = {"shuffle_join": join_in_buckets} if in_blocks else {}
    for column, output_col in output_cols.items():
        encoded_df = lookup_join(
            encoded_df,
            get_column_codes(codes_df, column, output_col),
            [column],
            df,
            **join_options,
        )
    return encoded_df.fillna(unknown, list(output_cols.values()))
