"""The imputed feature matrix used for model training."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.features.columns import (
    ENCODED_FEATURES,
    FEATURES,
    HISTORY_FEATURES,
    ROUTE_KEY,
    TARGET,
)
from tripmart.features.demand import build_features_and_medians
from tripmart.features.timeline import SplitSizes, Timeline
from tripmart.operators.codes import with_codes
from tripmart.operators.quantiles import Distributions, group_medians
from tripmart.session import run_concurrently
from tripmart.sources.scratch import stage
from tripmart.sources.store import TableStore

CODES_TABLE = "category_codes"
MATRIX_TABLE = "training_matrix"
MATRIX_SUMMARY = "training_matrix_summary"


@dataclass(frozen=True)
class DemandStatistics:
    """Median and sample standard deviation of passengers (0 if undefined), and staged per-route medians."""

    median: float
    deviation: float
    route_medians: DataFrame

    @classmethod
    def of(cls, trips: DataFrame) -> DemandStatistics:
        return cls(
            *run_concurrently(
                trips.sparkSession,
                lambda: Distributions(trips, [TARGET]).quantile(
                    TARGET, 0.5, default=0.0
                ),
                lambda: trips.agg(F.stddev_samp(TARGET)).first()[0] or 0.0,
                lambda: stage(group_medians(trips, ROUTE_KEY, TARGET, "route_median")),
            )
        )


class CategoryEncodings(NamedTuple):
    """A versioned set of label encodings for the categorical columns."""

    version: str
    table: DataFrame

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Encode the categorical columns of ``df``, replacing any existing codes. Unseen categories map to 0."""
        return with_codes(
            df.drop(*ENCODED_FEATURES.values()), self.table, ENCODED_FEATURES, unknown=0
        )


class ModelLineage(NamedTuple):
    """The encodings a model was trained with, and the ISO date of its latest training trip."""

    codes: CategoryEncodings
    last_day: str | None


@dataclass(frozen=True)
class TrainingMatrix:
    """The persisted feature matrix with its feature names, encodings, and the size and end date of each split."""

    rows: DataFrame
    features: tuple[str, ...]
    codes: CategoryEncodings
    sizes: SplitSizes
    last_days: dict[str, str]

    @classmethod
    def of(
        cls, df: DataFrame, summary: dict[str, Any], codes: CategoryEncodings
    ) -> TrainingMatrix:
        sizes = SplitSizes.of(
            sum(split["trips"] for split in summary["splits"].values())
        )
        last_days = {
            name: split["last_date"] for name, split in summary["splits"].items()
        }
        return cls(df, tuple(summary["features"]), codes, sizes, last_days)

    def split(self, *names: str) -> DataFrame:
        return self.rows.filter(F.col("split").isin(*names))

    def origin(self, last_fitted_split: str = "train") -> ModelLineage:
        return ModelLineage(self.codes, self.last_days.get(last_fitted_split))

    def coded_with(self, codes: CategoryEncodings) -> TrainingMatrix:
        """Return the matrix re-encoded for a model that was trained with ``codes``."""
        if codes.version == self.codes.version:
            return self
        return replace(self, rows=codes.applied_to(self.rows), codes=codes)


def build_imputed_features(
    timeline: Timeline,
    codes: CategoryEncodings,
    holidays: DataFrame,
    train_stats: DemandStatistics,
) -> DataFrame:
    """Build all features, imputing missing history from training statistics to avoid leakage from later splits.

    ``filled_cells`` counts the imputed values in a row. Bit i of ``filled_mask`` is set if the i-th
    history feature was imputed.
    """
    features_df = build_features_and_medians(
        timeline, codes.table, holidays, train_stats.route_medians
    )
    columns = features_df.drop("route_median").columns
    median_expr = f"coalesce(route_median, {train_stats.median!r}d)"
    fill_exprs = dict.fromkeys(HISTORY_FEATURES, median_expr) | {
        "rolling_std_7": f"{train_stats.deviation!r}d"
    }
    mask_expr = " + ".join(
        f"if({name} IS NULL, {1 << bit}, 0)"
        for bit, name in enumerate(HISTORY_FEATURES)
    )
    return features_df.selectExpr(
        *[
            (
                f"coalesce({name}, {fill_exprs[name]}) AS {name}"
                if name in fill_exprs
                else name
            )
            for name in columns
        ],
        f"bit_count({mask_expr}) AS filled_cells",
        f"{mask_expr} AS filled_mask",
    )


def summarise_matrix(df: DataFrame) -> dict[str, Any]:
    """Return the feature list, the features imputed in every row, and each split's size and date range."""
    split_stats = (
        df.groupBy("split")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("string(min(trip_date)) AS first_date"),
            F.expr("string(max(trip_date)) AS last_date"),
            F.expr("bit_and(filled_mask) AS always_filled"),
        )
        .collect()
    )
    return {
        "features": list(FEATURES),
        "always_null_features": [
            name
            for bit, name in enumerate(HISTORY_FEATURES)
            if all(row.always_filled >> bit & 1 for row in split_stats)
        ],
        "splits": {
            row.split: {
                name: row[name] for name in ("trips", "first_date", "last_date")
            }
            for row in split_stats
        },
    }


def store_matrix(
    store: TableStore, df: DataFrame, codes: CategoryEncodings
) -> TrainingMatrix:
    """Write the imputed features together with their summary."""
    with store.together() as transaction:
        transaction.write_document(
            MATRIX_SUMMARY, summarise_matrix(transaction.replace(MATRIX_TABLE, df))
        )
    return load_matrix(store, codes)


def load_matrix(store: TableStore, codes: CategoryEncodings) -> TrainingMatrix:
    return TrainingMatrix.of(
        store.read(MATRIX_TABLE), store.read_document(MATRIX_SUMMARY), codes
    )
