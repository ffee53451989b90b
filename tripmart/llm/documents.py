"""Document DataFrame helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import eager_shuffle_cleanup
from tripmart.sources.filesystem import OwnedDirectory
from tripmart.sources.scratch import stage

# Intermediate results are shuffled without the text and joined back on this key. It is never null,
# and distinguishes different texts that share an id.
DOCUMENT_KEY = ["key_id", "key_text"]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def _passthrough_struct() -> Column:
    return F.struct("*").dropFields("text").alias("row")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY``, ``doc_id`` and ``text``, nesting input columns in ``row`` to avoid name collisions."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())).alias(
            "key_id"
        ),
        F.xxhash64(text_or_empty()).alias("key_text"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        _passthrough_struct(),
    )


def unwrap_documents(
    rows: DataFrame, docs: DataFrame, **result_columns: Column
) -> DataFrame:
    """Reverse ``wrap_documents``: restore the columns of ``docs``, then overwrite or append ``result_columns``."""
    result_columns = {"text": F.col("text")} | result_columns
    columns = {name.lower(): F.col("row")[name].alias(name) for name in docs.columns}
    return rows.select(
        *(
            columns
            | {name: column.alias(name) for name, column in result_columns.items()}
        ).values()
    )


def rewrite_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace the text of ``docs`` with the text produced by ``operator``, dropping its other output columns.

    If there is an ``n_chars`` column, it is recomputed for rows whose text length changed.
    """
    result = operator(
        docs.select(
            "doc_id",
            "text",
            _passthrough_struct(),
            F.length("text").alias("length_before"),
        )
    )
    if "n_chars" not in docs.columns:
        return unwrap_documents(result, docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.length("text") != F.col("length_before"), length).otherwise(
        F.col("row.n_chars")
    )
    return unwrap_documents(result, docs, n_chars=n_chars)


def settle(rows: DataFrame, staging_dir: OwnedDirectory | None = None) -> DataFrame:
    """Materialise ``rows`` in the shared staging directory and immediately clean up the upstream shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return stage(rows, staging_dir)
