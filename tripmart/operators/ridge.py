"""Single-pass ridge regression using tall-and-skinny QR (Demmel et al., 2012).

MLlib averages the loss and rescales the target, so its regularisation parameter is not equivalent. It
also solves the normal equations, which square the condition number: one extreme outlier, repeated
across a route's lag features, is enough to make the solution numerically meaningless.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.operators.shards import as_numpy, summarise_rows

# Above this condition number even QR loses accuracy, so a second pass refines the solution in extended precision.
_MAX_CONDITION_NUMBER = 1e6


class RidgeFit(NamedTuple):
    intercept: float
    weights: list[float]
    rows: int


def fit_ridge(
    df: DataFrame, features: Sequence[str], target: str, penalty: float
) -> RidgeFit:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared weights.

    The intercept isn't penalised, and a constant feature gets a weight of exactly 0.
    If the input is empty, all coefficients are 0.
    """
    training_df = df.select(*features, target)
    summary = summarise_rows(training_df, _compute_qr_summary, _merge_qr_summaries)
    if summary is None:
        return RidgeFit(0.0, [0.0] * len(features), 0)
    r_factor, col_min, col_max, row_count = summary

    # Solve for the intercept (index 0) and the non-constant features only.
    active_idx = np.append(0, np.flatnonzero(col_min[:-1] < col_max[:-1]))
    penalty_rows = math.sqrt(penalty) * np.eye(
        len(active_idx) - 1, len(active_idx) + 1, k=1
    )
    penalised_r = np.linalg.qr(
        np.vstack([r_factor[:, [*active_idx, -1]], penalty_rows]), mode="r"
    )[: len(active_idx)]
    lhs = penalised_r[:, :-1]
    coefficients = np.zeros(len(features) + 1)
    coefficients[active_idx] = np.linalg.solve(lhs, penalised_r[:, -1])

    if np.linalg.cond(lhs / np.linalg.norm(lhs, axis=0)) > _MAX_CONDITION_NUMBER:
        neg_gradient = summarise_rows(
            training_df, lambda batch: _error_gradient(batch, coefficients), add
        )
        neg_gradient[1:] -= penalty * coefficients[1:]
        coefficients[active_idx] += np.linalg.solve(
            lhs, np.linalg.solve(lhs.T, neg_gradient[active_idx].astype(float))
        )
    return RidgeFit(float(coefficients[0]), coefficients[1:].tolist(), row_count)


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([np.ones(batch.num_rows), *as_numpy(batch.columns)])


def _error_gradient(batch: pa.RecordBatch, coefficients: np.ndarray) -> np.ndarray:
    columns = _columns(batch).astype(np.longdouble)
    return columns[:-1] @ (columns[-1] - coefficients @ columns[:-1])


def _compute_qr_summary(batch: pa.RecordBatch) -> tuple:
    """Return the batch's R factor (which preserves squared errors), column minima and maxima, and row count."""
    columns = _columns(batch)
    return (
        np.linalg.qr(columns.T, mode="r"),
        columns.min(axis=1),
        columns.max(axis=1),
        batch.num_rows,
    )


def _merge_qr_summaries(first: tuple, second: tuple) -> tuple:
    r_factors, minima, maxima, counts = zip(first, second)
    return (
        np.linalg.qr(np.vstack(r_factors), mode="r"),
        np.minimum(*minima),
        np.maximum(*maxima),
        sum(counts),
    )
