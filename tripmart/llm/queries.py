"""Jobs that run the corpus operators on a directory of tables with their production settings.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Where an operator
returns long texts or token ids, its job reports sizes and checksums so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    identifiers,
    neighbours,
    packing,
    piece_transducer,
    quality_classifier,
    quality_rules,
    sanitising,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
)
from tripmart.llm.documents import settle, text_or_empty
from tripmart.llm.labels import get_training_labels, with_prediction
from tripmart.llm.segments import resolve_tokenizer_path
from tripmart.llm.words import WORD_PATTERN
from tripmart.sources.scratch import create_scratch_dir

# DuckDB equivalent of ``repeated_passages``, using a brute-force count of every sliding window.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS place,
           unnest([array_to_string(words[i : i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM texts
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_words, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the count removed in duplicate runs of 35+ words, and the SHA-256 of the rest."""
    deduplicated_df = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=35
    )
    remaining_text = F.array_join(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), " "
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids from the 32k SentencePiece model, and whether they round-trip to its text."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    encoded_df = piece_transducer.encode_documents(
        read_table(spark, data_dir, "documents"), model_path
    )
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, excluding itself, for each vector whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        k=20,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality; 0.3 or higher passes. Training excludes the held-out fold."""
    statistics_df = settle(
        quality_classifier.compute_document_statistics(
            read_table(spark, data_dir, "documents")
        )
    )
    labels_df = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    model = quality_classifier.fit_discriminant(statistics_df, labels_df)
    return with_prediction(
        quality_classifier.score_quality(statistics_df, model), threshold=0.3
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as byte-level token ids, and return each document's location and checksum from the files."""
    output_files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir or create_scratch_dir(spark, "tokens").path,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
    )
    return token_files.with_checksums(output_files.documents())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group at Hamming distance up to 3."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures, its distances from its language's references, and whether it is kept."""
    return quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return packing.pack_documents(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        capacity=2048,
        end_id=1,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and its position in a packed sequence of 2,048 tokens."""
    chunks_df = pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels_df = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic; 0.5 or higher is flagged. Training excludes the held-out fold."""
    scores_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return with_prediction(scores_df, threshold=0.5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's direct identifier counts by kind, the SHA-256 of their spans, and all masked spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitising.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )
