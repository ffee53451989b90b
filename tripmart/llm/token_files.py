"""Parquet storage for a tokenized corpus, with support for partial reads.

``<path>/tokens`` holds one row per document, sharded in ascending ``doc_id`` order. Token ids are stored
in a list column, alongside small delta-encoded columns with the document's offsets in its shard.
``<path>/shards`` is written last and records each shard's offset in the corpus. Every column except the
token ids is sorted, so readers can use row group statistics and page indexes to seek to a document or
token position. Column pruning skips the token id pages when they are not selected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.documents import select_id_and_text
from tripmart.llm.tokenizing import load_tokenizer
from tripmart.llm.words import split_batches

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, shard_end long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, n_documents long, n_tokens long, first_token long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and size settings for the token files.

    Dictionary encoding uses only as many bits per id as the row group's vocabulary requires, while delta
    encoding lets a page be read without a dictionary page. A page is the smallest unit a reader can decode.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_documents: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding: {self.encoding}")
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Each row is a whole document, so page sizes must be checked far more often than for typical rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenFileReader:
    """Reader for a corpus written by ``write_token_files``."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def stored_rows(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        # Safe to broadcast: with one row per file, the shard index is smaller than the file listing needed to plan a scan.
        return tokens_df.join(
            F.broadcast(self.shards().select("shard", "first_token")), "shard"
        ).selectExpr(
            "doc_id",
            "first_token + shard_start AS start",
            "shard_end - shard_start AS n_tokens",
            "ids",
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` and column pruning are pushed down to the Parquet scan.
        """
        return self._placed(self.stored_rows())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens at corpus positions ``[start, end)`` as ``doc_id``, ``start`` and ``ids`` per document."""
        overlapping_shards_df = self.shards().filter(
            f"first_token < {end} AND first_token + n_tokens > {start}"
        )
        first_shard, last_shard = overlapping_shards_df.selectExpr(
            "min(struct(shard, first_token))", "max(struct(shard, first_token))"
        ).first()
        predicate = "false"
        if first_shard and start < end:
            predicate = (
                f"(shard > {first_shard.shard} OR shard = {first_shard.shard} AND shard_end > {start - first_shard.first_token}) AND "
                f"(shard < {last_shard.shard} OR shard = {last_shard.shard} AND shard_start < {end - last_shard.first_token})"
            )
        slice_offset = F.greatest(F.lit(start) - F.col("start"), F.lit(0))
        slice_length = F.least(F.lit(end) - F.col("start"), "n_tokens") - slice_offset
        return self._placed(self.stored_rows().filter(predicate)).select(
            "doc_id",
            (F.col("start") + slice_offset).alias("start"),
            F.slice("ids", slice_offset + 1, slice_length).alias("ids"),
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFileReader:
    """Tokenize each document, append ``end_id``, and write the token ids to a new directory in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort last. Rows that share a ``doc_id``
    are ordered by text hash, and duplicate rows are all written. Empty input produces readable files with
    no rows. Spark's commit protocol discards output from lost executors. The write fails if a corpus
    already exists at ``path``. Other columns are ignored.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches):
            ids = tokenizer.get().encode(batch["text"], end_id)
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            shard_columns = {
                "shard": batch["shard"],
                "shard_start": offsets[:-1],
                "shard_end": offsets[1:],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **shard_columns, "ids": ids}
            )

    # Identical rows are interchangeable, so breaking ties by source partition lets a heavily duplicated row span shards.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    (
        select_id_and_text(docs)
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", F.spark_partition_id().alias("shard"), "text")
        .mapInArrow(tokenize_shard, _TOKENS_SCHEMA)
        .write.options(**layout.writer_options())
        .parquet(f"{path}/tokens")
    )
    reader = TokenFileReader(docs.sparkSession, path)
    size_aggs = F.count("*").alias("n_documents"), F.max("shard_end").alias("n_tokens")
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df = (
        reader.stored_rows()
        .groupBy("shard")
        .agg(*size_aggs)
        .withColumn("first_token", first_token)
    )
    shards_df.write.parquet(f"{path}/shards")
    return reader


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(batch["ids"].offsets.to_numpy())
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return documents.mapInArrow(
        compute_checksums, documents.drop("ids").schema.add("ids_crc32", "long")
    )
