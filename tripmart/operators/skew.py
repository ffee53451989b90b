"""Hot key detection and skew-resistant lookup joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import get_shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.tripmart.skew.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 50_000
_SHARES_PER_PARTITION = 4
_MAX_ROWS_PER_TASK = 100_000
_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than ``fair_share`` rows, identified by hash.

    A hash collision only causes a regular key to be treated as hot, which doesn't affect results.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    fair_share: int
    total_rows: int

    @property
    def is_hot(self) -> Column:
        if not self.hashes:
            return F.lit(False)
        return F.expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )


def rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the row count threshold above which a key is considered hot."""
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
    return max(
        min_hot_rows,
        min(
            _MAX_ROWS_PER_TASK,
            total_rows // (_SHARES_PER_PARTITION * get_shuffle_partitions(spark)),
        ),
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], total_rows: int | None = None
) -> HotKeys:
    """Find hot keys by row count. There are at most four per shuffle partition, or one per 100,000 rows."""
    total_rows = rows.count() if total_rows is None else total_rows
    threshold = rows_per_task(rows.sparkSession, total_rows)
    if total_rows <= threshold:
        return HotKeys(tuple(keys), (), threshold, total_rows)
    hot_key_counts = (
        rows.groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    )
    return HotKeys(
        tuple(keys),
        tuple(sorted(key_hash for key_hash, _ in hot_key_counts)),
        threshold,
        total_rows,
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which for a stored table is based on its file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether ``table`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate ignores filters, so a table that seems too large is measured. That scan is far
    cheaper than needlessly shuffling the rows that look it up.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    if estimate_size_bytes(table) <= threshold:
        return True
    string_cols = [F.col(name).cast("string") for name in table.columns]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_FIELD * len(
        string_cols
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _plain_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, left_rows: int
) -> DataFrame:
    return left.join(right, keys, how)


def two_scan_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    shuffle_join: Callable[..., DataFrame] = _plain_join,
) -> DataFrame:
    """Like ``lookup_join``, for ``rows`` that are cheaper to rescan than to shuffle: hot-key rows skip the shuffle."""
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, "left")
    hot_keys = find_hot_keys(rows, keys)
    hot_joined_df = rows.filter(hot_keys.is_hot).join(
        F.broadcast(table.filter(hot_keys.is_hot)), keys, "left"
    )
    return hot_joined_df.unionByName(
        shuffle_join(
            rows.filter(~hot_keys.is_hot), table, keys, "left", hot_keys.total_rows
        )
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
    shuffle_join: Callable[..., DataFrame] = _plain_join,
) -> DataFrame:
    """Left join ``rows`` to a stored lookup ``table`` that has one row per join key.

    A small table is broadcast. For a large one, only the hot-key entries are broadcast; rows with hot
    keys are salted, so they spread across partitions and pass through the shuffle join unmatched. Hot keys
    are detected in ``key_source``, if given: a table with the same keys as ``rows`` that is cheaper to scan.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, "left")
    hot_keys = find_hot_keys(rows if key_source is None else key_source, keys)
    if not hot_keys.hashes:
        return shuffle_join(rows, table, keys, "left", hot_keys.total_rows)

    lookup_df = table.select(
        *keys,
        F.struct(*[name for name in table.columns if name not in keys]).alias("_entry"),
    )
    hot_lookup_df = lookup_df.filter(hot_keys.is_hot).withColumnRenamed(
        "_entry", "_hot_entry"
    )
    left_salt = F.when(hot_keys.is_hot, F.xxhash64(*rows.columns)).otherwise(0)
    right_salt = F.when(~hot_keys.is_hot, F.lit(0).cast("bigint"))
    salted_dfs = rows.withColumn("_scatter", left_salt), lookup_df.withColumn(
        "_scatter", right_salt
    )
    return (
        shuffle_join(*salted_dfs, [*keys, "_scatter"], "left", hot_keys.total_rows)
        .join(F.broadcast(hot_lookup_df), keys, "left")
        .withColumn("_entry", F.coalesce("_entry", "_hot_entry"))
        .select(*keys, *[name for name in rows.columns if name not in keys], "_entry.*")
    )
