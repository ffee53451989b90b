"""Model registry. Stores each model's JSON metadata, category encodings and, for tree models, a node table."""

from __future__ import annotations

import threading
import uuid
from datetime import UTC, datetime
from typing import Any

from tripmart.features.columns import TARGET
from tripmart.features.matrix import CategoryEncodings, ModelLineage
from tripmart.forecast.models import DemandModel, LinearModel, TreeModel
from tripmart.operators.trees import Ensemble
from tripmart.sources.store import TableStore

BEST_MODEL_ALIAS = "best"


class ModelNotFoundError(LookupError):
    """Raised when no model is saved under the requested name."""


class ModelRegistry:
    def __init__(self, store: TableStore):
        self._store = store
        self._saving_codes = threading.Lock()

    def exists(self, name: str = BEST_MODEL_ALIAS) -> bool:
        return self._store.exists(name)

    def names(self) -> list[str]:
        """Return the names of all saved models, excluding the best-model alias."""
        return [name for name in self._store.names() if name != BEST_MODEL_ALIAS]

    def best_name(self) -> str | None:
        return self.describe()["model_name"] if self.exists() else None

    def save(self, model: DemandModel, metrics: dict[str, Any] | None = None) -> None:
        """Save a model under its name, with optional per-split evaluation ``metrics``."""
        encodings = model.origin.codes
        with self._saving_codes:
            if not self._store.exists(f"codes/{encodings.version}"):
                self._store.replace(f"codes/{encodings.version}", encodings.table)
        metadata = {
            "model_name": model.name,
            "target": TARGET,
            "features": list(model.features),
            "settings": model.settings,
            "train_rows": model.train_rows,
            "codes": encodings.version,
            "last_fitted_day": model.origin.last_day,
            "saved_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "metrics": metrics or {},
        }
        if isinstance(model, TreeModel):
            # Write a new table on every save, because the best-model alias may still reference an earlier one.
            nodes_table = f"nodes/{model.name}-{uuid.uuid4().hex}"
            self._store.replace(
                nodes_table,
                self._store.spark.createDataFrame(model.ensemble.to_nodes()),
            )
            metadata["trees"] = {
                "base": model.ensemble.base,
                "count": len(model.ensemble.trees),
                "nodes": nodes_table,
            }
        else:
            metadata["linear"] = {
                "intercept": model.intercept,
                "weights": model.weights,
            }
        self._store.write_document(model.name, metadata)

    def promote(self, name: str) -> None:
        """Promote a saved model to best. Later saves under the same name do not affect the promoted version."""
        self._store.write_document(BEST_MODEL_ALIAS, self.describe(name))

    def describe(self, name: str = BEST_MODEL_ALIAS) -> dict[str, Any]:
        if not self.exists(name):
            raise ModelNotFoundError(
                f"no model '{name}' is saved in {self._store.root}; train one first"
            )
        return self._store.read_document(name)

    def validation_error(self, name: str = BEST_MODEL_ALIAS) -> float | None:
        """Return the validation MAE used for model selection, or None if the model or metric is missing."""
        return (
            self.describe(name)["metrics"].get("val", {}).get("mae")
            if self.exists(name)
            else None
        )

    def load(self, name: str = BEST_MODEL_ALIAS) -> DemandModel:
        metadata = self.describe(name)
        encodings = CategoryEncodings(
            metadata["codes"], self._store.read(f"codes/{metadata['codes']}")
        )
        lineage = ModelLineage(encodings, metadata["last_fitted_day"])
        base_args = (
            metadata["model_name"],
            tuple(metadata["features"]),
            metadata["settings"],
            metadata["train_rows"],
            lineage,
        )
        if "linear" in metadata:
            return LinearModel(*base_args, **metadata["linear"])
        nodes = self._store.read(metadata["trees"]["nodes"]).toArrow()
        return TreeModel(
            *base_args, Ensemble.from_nodes(metadata["trees"]["base"], nodes)
        )
