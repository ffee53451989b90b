"""Incremental, insert-only merges of deliveries into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.numbering import number_rows
from tripmart.operators.repeats import content_digest
from tripmart.operators.skew import lookup_join
from tripmart.sources import filesystem
from tripmart.sources.scratch import stage
from tripmart.sources.store import TableStore
from tripmart.sources.tables import SCHEMAS, read_table, table_path


def _get_max_row_id(df: DataFrame) -> int:
    return df.agg(F.max("row_id")).first()[0] or 0


class MergedTable:
    """A stored copy of a raw table export, extended with delivered rows and deduplicated by content.

    If the export in the data directory is later replaced, the delivered rows carry over to the new one.
    """

    def __init__(self, store: TableStore, data_dir: str, table: str):
        self.name = f"{table}_merged"
        self._output = store
        self._data_dir = data_dir
        self._table = table
        self._content = [name for name in SCHEMAS[table].names if name != "row_id"]

    def exists(self) -> bool:
        return self._output.exists(self.name)

    def version(self) -> str:
        return self._output.version(self.name)

    def raw_rows(self) -> DataFrame:
        return self._rows().select("row_id", *self._content)

    def start(self) -> None:
        """If the table is missing or stale, write the deduplicated rows with the digest used as the merge key."""
        if not (store := self._store()).is_current(self.name):
            agg_exprs = F.min("row_id").alias("row_id"), F.bool_or(
                "is_delivered"
            ).alias("is_delivered")
            store.replace(
                self.name,
                self._stored_form(self._rows().groupBy(*self._content).agg(*agg_exprs)),
            )

    def merge(self, delivered_df: DataFrame) -> DataFrame:
        """Append delivered rows with new content and return the merge outcome for each input line.

        Matching reads only the stored digests, and existing rows are never rewritten. New rows get the next
        available row IDs. The merge is atomic and idempotent, so a retry inserts no duplicates.
        """
        self.start()
        target_df = self._output.read(self.name)
        line_position = F.struct("file_id", "line_no")
        hashed_df = delivered_df.withColumn("digest", content_digest(self._content))
        digests_df = stage(
            hashed_df.groupBy("digest")
            .agg(F.min(line_position).alias("first_place"))
            .join(
                target_df.selectExpr(
                    "digest", "row_id AS matched_row_id", "true AS is_stored"
                ),
                "digest",
                "left",
            )
        )
        outcome = F.when(F.col("is_stored"), "present").when(
            line_position == F.col("first_place"), "inserted"
        )
        classified_df = lookup_join(hashed_df, digests_df, ["digest"]).withColumn(
            "outcome", outcome.otherwise("repeat")
        )

        inserts = number_rows(
            classified_df.filter("outcome = 'inserted'"),
            ["file_id", "line_no"],
            "number",
        )
        if inserts.total:
            new_columns = {
                "row_id": F.try_add("number", F.lit(_get_max_row_id(target_df))),
                "is_delivered": F.lit(True),
            }
            self._store().append(
                self.name, self._stored_form(inserts.rows.withColumns(new_columns))
            )
        row_count = F.lit(self._output.read(self.name).count()).cast("bigint")
        return classified_df.select(
            "file_id",
            "line_no",
            "outcome",
            "matched_row_id",
            row_count.alias("stored_rows"),
        )

    def _store(self) -> TableStore:
        fingerprint = filesystem.get_path_fingerprint(
            self._output.spark, table_path(self._data_dir, self._table)
        )
        return self._output.made_from({"export": fingerprint} if fingerprint else {})

    def _stored_form(self, df: DataFrame) -> DataFrame:
        return df.select(
            "row_id",
            *self._content,
            content_digest(self._content).alias("digest"),
            "is_delivered",
        )

    def _rows(self) -> DataFrame:
        if self._store().is_current(self.name):
            return self._output.read(self.name).drop("digest")
        export_df = read_table(
            self._output.spark, self._data_dir, self._table
        ).withColumn("is_delivered", F.lit(False))
        if not self.exists():
            return export_df
        delivered_df = (
            self._output.read(self.name).filter("is_delivered").drop("digest")
        )
        row_id_offset = (
            _get_max_row_id(export_df)
            + 1
            - (delivered_df.agg(F.min("row_id")).first()[0] or 0)
        )
        return export_df.unionByName(
            delivered_df.withColumn("row_id", F.col("row_id") + row_id_offset)
        )
