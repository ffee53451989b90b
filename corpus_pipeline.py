"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory.
Every stage except the last preserves its input columns. See each stage's operator in ``tripmart.llm``
for how it handles null, empty and very long texts, null and duplicate IDs, and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.documents import rewrite_text, settle
from tripmart.llm.queries import pack_for_training, read_table, toxicity_model
from tripmart.llm.sanitising import sanitise
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.substring_dedup import remove_duplicate_substrings
from tripmart.llm.toxicity import drop_toxic
from tripmart.sources.scratch import create_scratch_dir, scratch_scope


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), threshold=0.5)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 35 or more words. Documents that become empty are retained."""
    return rewrite_text(docs, lambda df: remove_duplicate_substrings(df, window=35))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask direct identifiers (PII) and the terms that could reveal them."""
    return rewrite_text(docs, sanitise)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum and its position in a sequence."""
    return pack_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_dir = create_scratch_dir(spark, stage_name)
        with scratch_scope():
            docs = settle(stage_fn(spark, docs, sf_dir), output_dir)
    return docs
