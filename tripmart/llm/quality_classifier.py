"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text features. Spark aggregates their moments over all
labelled documents; the covariances are shrunk towards the pooled covariance and towards a diagonal matrix,
then factorised once. Scoring needs only two Mahalanobis distances, computed from the cached Cholesky factors.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import select_id_and_text
from tripmart.llm.words import (
    WordSpans,
    bytes_isin,
    offsets_to_row_indices,
    iter_text_slices,
    split_words,
)

TEXT_FEATURES = (
    "words",
    "word_length",
    "symbols",
    "punctuation",
    "shouted_words",
    "short_words",
    "stutters",
    "repeated_phrases",
    "top_word",
)
_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(
    character for character in string.punctuation if character not in _PUNCTUATION
)
_SHORT_WORD_LENGTH = 3
# Ratios are smoothed with a pseudo-count of this many words of typical prose, so that short texts
# don't produce extreme values and the features are defined for empty texts.
_PRIOR_WORDS, _PRIOR_WORD_LENGTH = 20, 5


def _count_distinct_trigrams(words: WordSpans, word_ids: np.ndarray) -> np.ndarray:
    """Count the distinct word trigrams in each text."""
    text_idx = offsets_to_row_indices(words.bounds)
    hashes = text_idx[2:].astype(np.uint64)
    for shifted_ids in (word_ids[:-2], word_ids[1:-1], word_ids[2:]):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + shifted_ids.astype(np.uint64)
    within_text = text_idx[:-2] == text_idx[2:]
    return np.bincount(
        text_idx[2:][within_text][np.unique(hashes[within_text], return_index=True)[1]],
        minlength=len(words.counts),
    )


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``TEXT_FEATURES`` per text. Sizes are log-transformed; ratios use a variance-stabilising arcsine transform."""
    words = split_words(texts)
    word_ids, vocabulary = words.encoded()
    text_idx = offsets_to_row_indices(words.bounds)
    n_words = words.counts
    lengths = pc.utf8_length(vocabulary).to_numpy()
    is_all_caps = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False) & (
        lengths > 2
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, word_values, len(texts))

    def count_characters(charset: str) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(bytes_isin(words.data, charset.encode())),
                words.text_bounds,
            )
        )

    def arcsine_ratio(
        count: np.ndarray,
        total: np.ndarray,
        prior_rate: float,
        pseudo_count: int = _PRIOR_WORDS,
    ) -> np.ndarray:
        return np.arcsin(
            np.sqrt((count + prior_rate * pseudo_count) / (total + pseudo_count))
        )

    n_characters = sum_per_text(lengths[word_ids])
    prior_characters = _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    term_text_idx, _, term_counts = words.tally(word_ids)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, term_text_idx, term_counts)
    repeats_previous_word = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(text_idx, prepend=-1) == 0
    )
    features = {
        "words": np.log(n_words + _PRIOR_WORDS),
        "word_length": np.log(
            (n_characters + prior_characters) / (n_words + _PRIOR_WORDS)
        ),
        "symbols": arcsine_ratio(
            count_characters(_SYMBOLS), n_characters, 0.005, prior_characters
        ),
        "punctuation": arcsine_ratio(
            count_characters(_PUNCTUATION), n_characters, 0.03, prior_characters
        ),
        "shouted_words": arcsine_ratio(
            sum_per_text(is_all_caps[word_ids]), n_words, 0.01
        ),
        "short_words": arcsine_ratio(
            sum_per_text((lengths <= _SHORT_WORD_LENGTH)[word_ids]), n_words, 0.4
        ),
        "stutters": arcsine_ratio(sum_per_text(repeats_previous_word), n_words, 0.01),
        "repeated_phrases": arcsine_ratio(
            np.maximum(n_words - 2, 0) - _count_distinct_trigrams(words, word_ids),
            n_words,
            0.01,
        ),
        "top_word": arcsine_ratio(top_word_count, n_words, 0.06),
    }
    return np.column_stack([features[name] for name in TEXT_FEATURES])


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    values = np.concatenate(
        [_compute_text_statistics(texts[rows]) for rows in iter_text_slices(texts)]
    ).ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(TEXT_FEATURES), values
    )


def compute_document_statistics(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``statistics`` of its full text. Null and empty texts get the prior values."""
    statistics = F.arrow_udf(_compute_statistics_array, "array<double>")("text")
    return select_id_and_text(docs_df).select("doc_id", statistics.alias("statistics"))


class Gaussian(NamedTuple):
    """A class-conditional Gaussian. ``whitening`` is the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of prior times density, up to an additive constant shared by all classes."""
        mahalanobis = np.square(
            np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        ).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    poor: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def fit_discriminant(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QuadraticDiscriminant:
    """Fit the classifier on the rows from ``compute_document_statistics`` labelled by ``get_training_labels``.

    Each class covariance is blended with the pooled covariance by ``pooling``, and then with the overall
    feature variances by ``shrinkage``. This keeps it invertible for constant features and for classes with a
    single row. If either class is missing, every text's score is the smoothed fraction of good labels.
    """
    n_features = len(TEXT_FEATURES)
    feature_pairs = list(combinations_with_replacement(range(n_features), 2))
    feature_cols = [F.col("statistics")[i] for i in range(n_features)]
    moments_df = (
        statistics_df.join(labels_df, "doc_id")
        .groupBy("label")
        .agg(
            F.count("*"),
            F.array(*map(F.avg, feature_cols)),
            F.array(
                *[F.avg(feature_cols[i] * feature_cols[j]) for i, j in feature_pairs]
            ),
        )
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    for label, count, mean, second_moments in moments_df.collect():
        counts[label], means[label] = count, mean
        for (i, j), second_moment in zip(feature_pairs, second_moments):
            covariances[label, i, j] = covariances[label, j, i] = (
                second_moment - mean[i] * mean[j]
            )
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QuadraticDiscriminant(
            *(
                Gaussian(np.zeros(n_features), np.eye(n_features), log_prior)
                for log_prior in log_priors
            )
        )

    class_fractions = counts / counts.sum()
    pooled_cov = np.tensordot(class_fractions, covariances, 1)
    variances = (
        np.diag(pooled_cov)
        + class_fractions @ np.square(means - class_fractions @ means)
        + 1e-6
    )
    shrunk_covs = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled_cov
    ) + shrinkage * np.diag(variances)
    return QuadraticDiscriminant(
        *map(
            Gaussian, means, np.linalg.inv(np.linalg.cholesky(shrunk_covs)), log_priors
        )
    )


def score_quality(statistics_df: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for each row from ``compute_document_statistics``.

    Identical texts get identical scores regardless of their ids, which may be null or duplicated. Other
    columns are ignored, and empty input produces no rows.
    """

    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                features.flatten().to_numpy().reshape(-1, len(TEXT_FEATURES))
            )
        )

    return statistics_df.select(
        "doc_id", F.arrow_udf(score_batch, "double")("statistics").alias("score")
    )
