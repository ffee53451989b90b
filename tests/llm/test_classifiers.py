"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    count_row_values,
    documents,
    make_low_quality_text,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
    insert_insults,
)
from tripmart.llm.labels import get_training_labels, with_prediction
from tripmart.llm.quality_classifier import (
    compute_document_statistics,
    fit_discriminant,
    score_quality,
)
from tripmart.llm.toxicity import (
    Settings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_training_labels(spark, rows):
    return get_training_labels(
        spark.createDataFrame(list(rows), "doc_id long, mark int"), "mark"
    )


def flip_held_out_labels(true_labels: dict[int, int]) -> list[tuple[int, int]]:
    """Invert the labels of the held-out fold so that any leakage into training lowers accuracy."""
    return [(doc_id, label ^ held_out(doc_id)) for doc_id, label in true_labels.items()]


def held_out_accuracy(predictions_df, true_labels: dict[int, int]) -> float:
    return np.mean(
        [
            row.predicted == true_labels[row.doc_id]
            for row in predictions_df.filter("held_out").collect()
        ]
    )


def assert_edge_case_rows_scored(scores_df) -> None:
    predictions = with_prediction(scores_df, 0.5).collect()
    assert sorted(map(str, (row.doc_id for row in predictions))) == sorted(
        str(doc_id) for doc_id, _ in make_edge_case_documents()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all(
        row.held_out == (row.doc_id is not None and held_out(row.doc_id))
        for row in predictions
    )
    assert (
        len({row.score for row in predictions if row.doc_id in (9001, 9002, 9003)}) == 1
    )


def test_training_labels_exclude_invalid_conflicting_and_held_out_rows(spark):
    train_ids = [doc_id for doc_id in range(20) if not held_out(doc_id)]
    rows = [
        (train_ids[0], 1),
        (train_ids[0], 1),
        (train_ids[1], 0),
        (train_ids[1], 1),
        (train_ids[2], None),
        (train_ids[3], 7),
        (train_ids[4], 0),
        (None, 1),
    ]
    rows.append((next(filter(held_out, range(99))), 1))
    assert dict(make_training_labels(spark, rows).collect()) == {
        train_ids[0]: 1,
        train_ids[4]: 0,
    }


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(1)
    true_labels = {n: int(n % 5 > 0) for n in range(600)}
    rows = [
        (
            n,
            (
                make_prose(n, rng.randint(5, 400))
                if is_high_quality
                else make_low_quality_text(n, rng.randint(60, 400))
            ),
        )
        for n, is_high_quality in true_labels.items()
    ]
    return compute_document_statistics(documents(spark, rows)).cache(), true_labels


def test_quality_model_generalises_without_label_leakage(spark, graded):
    stats_df, true_labels = graded
    model = fit_discriminant(
        stats_df, make_training_labels(spark, flip_held_out_labels(true_labels))
    )
    assert (
        held_out_accuracy(
            with_prediction(score_quality(stats_df, model), 0.3), true_labels
        )
        > 0.98
    )
    edge_case_stats_df = compute_document_statistics(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert_edge_case_rows_scored(score_quality(edge_case_stats_df, model))


def test_quality_scores_match_regularised_gaussian_posterior(spark, graded):
    stats_df, true_labels = graded
    model = fit_discriminant(
        stats_df,
        make_training_labels(spark, true_labels.items()),
        pooling=0.3,
        shrinkage=0.6,
    )
    train_rows = [row for row in stats_df.collect() if not held_out(row.doc_id)]
    features = np.array([row.statistics for row in train_rows])
    labels = np.array([true_labels[row.doc_id] for row in train_rows])
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_covariance = sum(
        len(group) * np.cov(group.T, bias=True) for group in features_by_class
    ) / len(features)
    densities = []
    for group in features_by_class:
        covariance = 0.4 * (
            0.7 * np.cov(group.T, bias=True) + 0.3 * pooled_covariance
        ) + 0.6 * np.diag(features.var(axis=0) + 1e-6)
        centred = features - group.mean(axis=0)
        squared_distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            (len(group) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    np.testing.assert_allclose(
        model.probabilities(features), densities[1] / sum(densities), atol=1e-7
    )


def test_quality_model_handles_single_class_and_empty_input(spark, graded):
    stats_df, _ = graded
    positive_labels = [(n, 1) for n in range(50) if not held_out(n)][:8]
    scores_df = score_quality(
        stats_df,
        fit_discriminant(stats_df, make_training_labels(spark, positive_labels)),
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx([0.9] * 600)
    empty_df = compute_document_statistics(documents(spark, []))
    assert score_quality(
        empty_df, fit_discriminant(empty_df, make_training_labels(spark, []))
    ).isEmpty()


@pytest.fixture(scope="module")
def moderated(spark):
    rng = random.Random(2)
    true_labels = {n: int(n % 7 == 0) for n in range(700)}
    texts = {n: make_prose(n, rng.randint(20, 400)) for n in true_labels}
    docs = documents(
        spark,
        [
            (n, insert_insults(text, n) if true_labels[n] else text)
            for n, text in texts.items()
        ],
    )
    return (
        docs,
        true_labels,
        train_toxicity_model(
            docs,
            make_training_labels(spark, flip_held_out_labels(true_labels)),
            Settings(sample_rows=300),
        ),
    )


def test_toxicity_model_generalises_without_label_leakage(moderated):
    docs, true_labels, model = moderated
    assert (
        held_out_accuracy(
            with_prediction(score_toxicity(docs, model), 0.5), true_labels
        )
        > 0.98
    )


def test_toxicity_model_detects_unseen_misspellings_via_subwords(spark, moderated):
    # Deliberate misspellings of the placeholder insults.
    rows = [
        (1, f"{make_prose(1, 40)} Numbskul, {make_prose(2, 10)} blockheeads!"),
        (2, f"{make_prose(1, 40)} {make_prose(2, 10)}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert count_row_values(drop_toxic(docs, moderated[2]), "doc_id", "score") == {
        (2, "mine"): 1
    }


def test_toxicity_model_handles_edge_cases_and_degenerate_training_data(
    spark, moderated
):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    assert_edge_case_rows_scored(score_toxicity(docs, moderated[2]))
    labels = [
        (doc_id, int(doc_id in (9001, 9002, 9003)))
        for doc_id, _ in make_edge_case_documents()
    ]
    assert drop_toxic(
        docs, train_toxicity_model(docs, make_training_labels(spark, labels))
    ).count() == len(make_edge_case_documents())
    empty_df = documents(spark, [])
    assert score_toxicity(
        empty_df, train_toxicity_model(empty_df, make_training_labels(spark, []))
    ).isEmpty()
