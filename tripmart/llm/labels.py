"""Training labels and the held-out evaluation fold for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_FOLDS = 5


def is_held_out() -> Column:
    """Check whether ``doc_id`` hashes into the 20% of ids held out for evaluation. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
    ).eqNullSafe(0)


def get_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and a binary ``label`` for documents outside the held-out fold.

    Null ids and labels other than 0 or 1 are ignored. Repeated labels are deduplicated, and documents
    with conflicting labels are dropped.
    """
    return (
        labels.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col(label_column).try_cast("int").alias("label"),
        )
        .filter(
            F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~is_held_out()
        )
        .groupBy("doc_id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .filter("label IS NOT NULL")
    )


def with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1 where ``score >= threshold``."""
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
