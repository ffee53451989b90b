"""Fixed-date annual holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import month_day_key


def with_holidays(df: DataFrame, date_column: str, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and ``holiday_name`` by joining ``holidays`` on the ``MM-DD`` of ``date_column``.

    The join key is unique and has four digits, so the lookup has at most 10,000 rows and is safe to broadcast.
    """
    holiday_lookup = holidays.filter(
        F.col("month_day").rlike(r"\A\d\d-\d\d\z")
    ).selectExpr(
        "try_cast(replace(month_day, '-') AS int) AS _month_day",
        "1 AS is_holiday",
        "holiday_name",
    )
    keyed_df = df.withColumn("_month_day", month_day_key(date_column))
    return (
        keyed_df.join(F.broadcast(holiday_lookup), "_month_day", "left")
        .drop("_month_day")
        .fillna({"is_holiday": 0})
    )
