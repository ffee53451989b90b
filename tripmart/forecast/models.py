"""Fitted demand models. Each stores its features and category encodings and scores as a Column expression."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.features.matrix import ModelLineage
from tripmart.operators.trees import Ensemble


@dataclass(frozen=True)
class DemandModel:
    name: str
    features: tuple[str, ...]
    settings: dict[str, Any]
    train_rows: int
    origin: ModelLineage

    def output(self) -> Column:
        """Return the raw model output for each row, which may be negative."""
        raise NotImplementedError

    def prediction(self) -> Column:
        """Return the predicted demand: the raw output clipped to a minimum of 0."""
        return F.greatest(self.output(), F.lit(0.0))

    def importances(self) -> dict[str, float]:
        """Return normalised feature importances, uniform if the model has no importance measure."""
        return dict.fromkeys(self.features, 1 / len(self.features))


@dataclass(frozen=True)
class LinearModel(DemandModel):
    intercept: float
    weights: dict[str, float]

    def output(self) -> Column:
        terms = [f"{weight!r}d * {name}" for name, weight in self.weights.items()]
        return F.expr(" + ".join([f"{self.intercept!r}d", *terms]))


@dataclass(frozen=True)
class TreeModel(DemandModel):
    ensemble: Ensemble

    def output(self) -> Column:
        return self.ensemble.output(self.features)

    def importances(self) -> dict[str, float]:
        gains = self.ensemble.split_gains(len(self.features))
        return (
            dict(zip(self.features, (gains / gains.sum()).tolist()))
            if gains.any()
            else super().importances()
        )
