"""A toxicity classifier based on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is represented by the word itself and its character n-grams, hashed into an embedding table. A
text is the average of its word vectors, which feeds a linear softmax layer. The embeddings and softmax are
trained jointly. Misspelled or inflected out-of-vocabulary words still share most n-grams with known words.

A few words can make a long text toxic, so unweighted training tends to overfit to the remaining words.
Each embedding is therefore scaled by the evidence that its subword is associated with the toxic label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.documents import select_id_and_text, text_or_empty
from tripmart.llm.segments import WorkerSingleton
from tripmart.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    WordSpans,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_text_slices,
    split_batches,
    split_words,
    to_utf8_buffer,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARAMETERS_SCHEMA = "buckets array<long>, embeddings array<double>, weights array<double>, bias array<double>"
_CONFIDENCE_Z_SCORE = 3.0


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters. Training uses at most ``sample_rows`` texts and ``sample_bytes`` per label."""

    shortest_gram: int = 3
    longest_gram: int = 7
    bucket_bits: int = 22
    dimensions: int = 8
    epochs: int = 150
    learning_rate: float = 0.3
    penalty: float = 2e-6
    sample_rows: int = 4000
    sample_bytes: int = 16 << 20


def _hash_subwords(
    vocabulary: pa.Array, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and hash bucket of each subword, using ``<`` and ``>`` as word boundary markers."""
    padded_words = pc.binary_join_element_wise("<", vocabulary, ">", "")
    code_points = np.frombuffer(
        to_utf8_buffer(padded_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    offsets = sizes_to_offsets(pc.utf8_length(padded_words).to_numpy())
    char_to_word = offsets_to_row_indices(offsets)
    word_indices = []
    hashes = []
    ngram_hashes = code_points * _HASH_MULTIPLIER
    for ngram_size in range(2, settings.longest_gram + 1):
        ngram_hashes = (
            ngram_hashes[:-1] ^ ngram_hashes[:-1] >> 29 ^ code_points[ngram_size - 1 :]
        ) * _HASH_MULTIPLIER
        if ngram_size >= settings.shortest_gram:
            within_word = np.flatnonzero(
                char_to_word[: len(ngram_hashes)] == char_to_word[ngram_size - 1 :]
            )
            word_indices.append(char_to_word[within_word])
            hashes.append(ngram_hashes[within_word])
    word_hashes = np.ones(len(vocabulary), np.uint64)
    np.add.at(word_hashes, word_indices[0], hashes[0] ^ hashes[0] >> 29)
    buckets = (
        np.concatenate([word_hashes * _HASH_MULTIPLIER, *hashes])
        >> 64 - settings.bucket_bits
    )
    return np.concatenate([np.arange(len(vocabulary)), *word_indices]), buckets.astype(
        np.int64
    )


def _tokenize(
    texts: pa.Array, settings: Settings
) -> tuple[WordSpans, np.ndarray, np.ndarray, np.ndarray]:
    """Split on whitespace and punctuation, returning the words, their lowercased codes and the ``_hash_subwords`` output."""
    words = split_words(texts, WHITESPACE_AND_PUNCTUATION)
    codes, vocabulary = words.encoded(fold_case=True)
    return words, codes, *_hash_subwords(vocabulary, settings)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """Trained parameters. Row ``i`` of ``embeddings`` corresponds to ``buckets[i]``; all other embeddings are zero."""

    settings: Settings
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def bucket_margins(self) -> np.ndarray:
        """Return each bucket's logit margin.

        The output layer is linear, so embeddings can be projected once instead of averaged for every text.
        """
        margins = np.zeros(1 << self.settings.bucket_bits)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins


def _predict_probabilities(
    texts: pa.Array, margins: np.ndarray, bias: np.ndarray, settings: Settings
) -> np.ndarray:
    words, codes, word_indices, buckets = _tokenize(texts, settings)
    word_margins = np.bincount(word_indices, margins[buckets])
    mean_margins = np.bincount(
        offsets_to_row_indices(words.bounds), word_margins[codes], len(texts)
    ) / np.maximum(words.counts, 1)
    return _softmax(bias + np.outer(mean_margins, [0, 1]))[:, 1]


class _BagOfSubwords(NamedTuple):
    """A sparse text-by-bucket matrix in COO format, holding subword counts divided by the text's word count."""

    text: np.ndarray
    bucket: np.ndarray
    share: np.ndarray


def _compute_bucket_evidence(
    sample: list[pa.RecordBatch], settings: Settings
) -> np.ndarray:
    """Return how far each bucket's toxic rate exceeds the base rate over all words, clipped at 0.

    The bucket's rate is estimated by the lower bound of its Wilson score interval. Each word counts once
    per text, so a stem gains more evidence from many distinct forms than from one repeated form.
    """
    bucket_counts = np.zeros((2, 1 << settings.bucket_bits), np.float32)
    word_totals = np.zeros(2)
    for batch in sample:
        words, codes, word_indices, buckets = _tokenize(batch["text"], settings)
        text_indices, term_codes, _ = words.tally(codes)
        for label in (0, 1):
            doc_frequencies = np.bincount(
                term_codes, batch["label"].to_numpy()[text_indices] == label
            )
            bucket_counts[label] += np.bincount(
                buckets, doc_frequencies[word_indices], bucket_counts.shape[1]
            )
            word_totals[label] += doc_frequencies.sum()
    clean_counts, toxic_counts = bucket_counts
    error_term = _CONFIDENCE_Z_SCORE * np.sqrt(
        toxic_counts * clean_counts / np.maximum(toxic_counts + clean_counts, 1)
        + _CONFIDENCE_Z_SCORE**2 / 4
    )
    wilson_lower_bound = (toxic_counts + _CONFIDENCE_Z_SCORE**2 / 2 - error_term) / (
        toxic_counts + clean_counts + _CONFIDENCE_Z_SCORE**2
    )
    return np.maximum(
        wilson_lower_bound - word_totals[1] / max(word_totals.sum(), 1), 0
    )


def _build_subword_bags(
    sample: list[pa.RecordBatch], wanted: np.ndarray, settings: Settings
) -> _BagOfSubwords:
    chunks = []
    for row_offset, batch in zip(
        sizes_to_offsets([batch.num_rows for batch in sample]), sample
    ):
        words, codes, word_indices, buckets = _tokenize(batch["text"], settings)
        text_indices, term_codes, term_counts = words.tally(codes)
        subword_counts = np.bincount(word_indices, wanted[buckets]).astype(np.int64)
        buckets_by_word = buckets[wanted[buckets]][
            np.argsort(word_indices[wanted[buckets]], kind="stable")
        ]
        packed_keys = (
            np.repeat(row_offset + text_indices, subword_counts[term_codes]) << 32
            | buckets_by_word[
                concat_ranges(
                    sizes_to_offsets(subword_counts)[term_codes],
                    subword_counts[term_codes],
                )
            ]
        )
        packed_keys, key_indices = np.unique(packed_keys, return_inverse=True)
        frequencies = np.bincount(
            key_indices,
            np.repeat(
                term_counts / words.counts[text_indices], subword_counts[term_codes]
            ),
        )
        chunks.append((packed_keys >> 32, packed_keys & 0xFFFFFFFF, frequencies))
    return _BagOfSubwords(*map(np.concatenate, zip(*chunks)))


def _fit_with_adam(
    bags: _BagOfSubwords, n_buckets: int, labels: np.ndarray, settings: Settings
) -> list[np.ndarray]:
    """Fit the embeddings, weights and bias jointly by minimizing regularized cross-entropy with Adam.

    Samples are weighted so that both classes contribute equally, regardless of class size.
    """
    weights = np.random.default_rng(0).normal(size=(settings.dimensions, 2))
    embeddings = np.zeros((n_buckets, settings.dimensions))
    bias = np.zeros(2)
    parameters = [embeddings, weights, bias]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    for epoch, learning_rate in enumerate(
        np.linspace(settings.learning_rate, 0, settings.epochs, endpoint=False), 1
    ):
        margins = embeddings @ (weights[:, 1] - weights[:, 0])
        mean_margins = np.bincount(
            bags.text, bags.share * margins[bags.bucket], len(labels)
        )
        errors = (
            _softmax(bias + np.outer(mean_margins, [0, 1]))[:, 1] - labels
        ) * sample_weights
        margin_gradients = (
            np.bincount(bags.bucket, bags.share * errors[bags.text], n_buckets)
            + settings.penalty * margins
        )
        logit_gradients = np.outer(margin_gradients, [-1, 1])
        gradients = (
            logit_gradients @ weights.T,
            embeddings.T @ logit_gradients,
            errors.sum() * np.array([-1, 1]),
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                learning_rate
                * first_moment
                / (1 - 0.9**epoch)
                / (np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-8)
            )
    return parameters


def _train_partition(
    batches: Iterable[pa.RecordBatch], settings: Settings
) -> Iterator[pa.RecordBatch]:
    sample = list(split_batches(batches))
    labels = np.concatenate(
        [np.empty(0, int), *(batch["label"].to_numpy() for batch in sample)]
    )
    if not 0 < labels.sum() < len(labels):
        return
    evidence = _compute_bucket_evidence(sample, settings)
    text_indices, bucket_indices, frequencies = _build_subword_bags(
        sample, evidence > 0, settings
    )
    buckets, bucket_indices = np.unique(bucket_indices, return_inverse=True)
    # Zero out buckets that occur in only one toxic text, since they do not generalize.
    scale = (
        evidence[buckets]
        / (evidence.max() or 1)
        * (np.bincount(bucket_indices, labels[text_indices]) > 1)
    )
    embeddings, weights, bias = _fit_with_adam(
        _BagOfSubwords(
            text_indices, bucket_indices, frequencies * scale[bucket_indices]
        ),
        len(buckets),
        labels,
        settings,
    )
    parameters = {
        "buckets": buckets,
        "embeddings": embeddings * scale[:, None],
        "weights": weights,
        "bias": bias,
    }
    if scale.any():
        yield pa.record_batch(
            {name: [values.ravel()] for name, values in parameters.items()}
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Sample distinct, untruncated texts in ``doc_id`` hash order, up to the per-label row and byte limits."""
    texts_df = select_id_and_text(docs)
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    matched_labels_df = labels.join(texts_df.select("doc_id").distinct(), "doc_id")
    clean_df, toxic_df = (
        matched_labels_df.filter(f"label = {label}")
        .orderBy(sample_order)
        .limit(settings.sample_rows)
        for label in (0, 1)
    )
    label_window = Window.partitionBy("label").orderBy(sample_order)
    return (
        texts_df.join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .filter(F.octet_length("text") <= settings.sample_bytes)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("label", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("bytes_so_far", F.sum(F.octet_length("text")).over(label_window))
        .filter(F.col("bytes_so_far") <= settings.sample_bytes)
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> ToxicityModel:
    """Train the classifier on the documents labeled in ``labels``, as returned by ``get_training_labels``.

    Training runs in a single task on a bounded sample. Duplicate texts count once, and if several texts
    share an id, only the first in sort order is used. If either class is missing or no subword is associated
    with toxic texts, the returned model scores every text as approximately 0.
    """
    sample_df = (
        _sample_training_data(docs, labels, settings)
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    parameters_table = (
        sample_df.select("label", "text")
        .mapInArrow(partial(_train_partition, settings=settings), _PARAMETERS_SCHEMA)
        .toArrow()
    )
    if not parameters_table.num_rows:
        return ToxicityModel(
            settings,
            np.empty(0, int),
            np.empty((0, 1)),
            np.zeros((1, 2)),
            np.array([0.0, -20.0]),
        )
    buckets, embeddings, weights, bias = (
        column[0].values.to_numpy() for column in parameters_table.columns
    )
    return ToxicityModel(
        settings,
        buckets,
        embeddings.reshape(-1, settings.dimensions),
        weights.reshape(-1, 2),
        bias,
    )


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    margins = WorkerSingleton(spark, model.bucket_margins)
    bias = model.bias
    settings = model.settings

    def score(texts: pa.Array) -> pa.Array:
        chunks = [
            _predict_probabilities(texts[row_slice], margins.get(), bias, settings)
            for row_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(chunks))

    return F.arrow_udf(score, "double")(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each row is toxic, based only on its full text.

    A null or empty text averages to the zero vector, so its score depends only on the bias. Rows are scored
    independently, so null ids and duplicate rows are allowed. An existing ``score`` column is overwritten and
    other columns pass through. Empty input returns no rows.
    """
    return docs.withColumn("score", _build_score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. A score equal to the threshold counts as toxic."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)
