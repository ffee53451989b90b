"""Equal-width histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.tables import create_literal_df


def compute_histogram(
    df: DataFrame, column: str, num_bins: int, count_col: str, *aggregates: Column
) -> DataFrame:
    """Count the values of ``column`` in equal-width bins between its minimum and maximum, keeping empty bins.

    A value on an edge goes to the upper bin, except the maximum. A constant column uses the range
    of its value +/- 0.5, and a column with no non-null values gives an empty result. Additional
    ``aggregates`` are computed per bin.
    """
    non_null_df = df.filter(F.col(column).isNotNull())
    low, high = non_null_df.agg(F.min(column), F.max(column)).first()
    if low is None:
        low, high, num_bins = 0.0, 1.0, 0
    elif low == high:
        low, high = low - 0.5, high + 0.5

    edges = [low + i * (high - low) / max(num_bins, 1) for i in range(num_bins + 1)]
    all_bins_df = create_literal_df(
        df.sparkSession,
        zip(range(num_bins), edges, edges[1:]),
        "bin_no int, bin_start double, bin_end double",
    )
    bin_no = F.least(
        F.floor(num_bins * (F.col(column) - low) / (high - low)), F.lit(num_bins - 1)
    ).cast("int")
    counts_df = non_null_df.groupBy(bin_no.alias("bin_no")).agg(
        F.count("*").alias(count_col), *aggregates
    )
    return all_bins_df.join(counts_df, "bin_no", "left").fillna(0, [count_col])
