"""Binned, sharded training data used by both tree learners."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.bin_sums import NUM_BINS, bundle_features, iter_row_blocks
from tripmart.operators.shards import Shards, as_numpy
from tripmart.operators.trees import TreeStructure

# Values are pre-aggregated into log-scale bands of relative width about 1 / _BAND_RESOLUTION. A band never spans bins.
_BAND_RESOLUTION = 4096
# Below this shard size, the overhead outweighs the gain from extra parallelism.
_SMALL_SHARD_ROWS = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Settings = TypeVar("Settings")


class FitTask(NamedTuple, Generic[Settings]):
    """Train on the rows at positions 1 to ``fit_through`` and validate on the following rows up to ``check_through``."""

    settings: Settings
    fit_through: int
    check_through: int


class TrainingStats(NamedTuple):
    """Statistics over all of a task's training rows.

    ``edges`` holds the upper bound of each bin per feature. ``grid`` is the quantisation step, a power of two
    whose multiples sum exactly, so target and residual sums don't depend on how the rows are sharded.
    """

    edges: np.ndarray
    mean: float
    grid: float

    def on_features(self, structure: TreeStructure) -> TreeStructure:
        """Return ``structure`` with its bin indices converted back to feature thresholds."""
        return structure._replace(
            threshold=self.edges[structure.feature, structure.threshold]
        )


def quantise(values: np.ndarray, step: float) -> np.ndarray:
    return np.rint(values / step) * step


def hash_random_bits(
    positions: np.ndarray, seed: int, tree_index: int, num_bits: int
) -> np.ndarray:
    """Return a pseudorandom ``num_bits``-bit integer per row by hashing its position with the seed and tree index."""
    hashes = positions.astype(np.uint64)
    offset = np.uint64(hash((seed, tree_index)) % 2**64)
    for block in iter_row_blocks(len(hashes)):
        block_hashes = hashes[block]
        block_hashes += offset
        block_hashes *= _HASH_MULTIPLIER
        block_hashes ^= block_hashes >> 32
        block_hashes *= _HASH_MULTIPLIER
        block_hashes >>= 64 - num_bits
    return hashes.view(np.int64)


def plan_shard_layout(
    num_rows: int, shard_rows: int, num_cores: int, most_copies: int
) -> tuple[int, int]:
    """Return the shard and replica counts that balance load across cores, using the fewest shards of at most ``shard_rows``."""
    num_shards = math.ceil(num_rows / shard_rows)
    while True:
        num_replicas = max(1, min(most_copies, num_cores // num_shards))
        if (
            num_shards * num_replicas % num_cores == 0
            or num_rows // (num_shards + 1) < _SMALL_SHARD_ROWS
        ):
            return num_shards, num_replicas
        num_shards += 1


@dataclass(frozen=True)
class BinnedDataset:
    """Shards holding ``places`` (row positions), ``target``, and ``bins`` and ``bundles`` per training cutoff in ``fitted``.

    Bins have shape (features, rows) and cover only the rows read by tasks with that cutoff. With fewer shards than
    cores, each shard has ``copies`` replicas, indexed by ``copy``, and a learner distributes its trees across them.
    """

    shards: Shards
    copies: int
    fitted: dict[int, TrainingStats]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        position: str,
        tasks: Sequence[FitTask],
        *,
        shard_rows: int,
        most_copies: int,
    ) -> BinnedDataset:
        """Bin and shard ``df``. The ``position`` column must hold consecutive row numbers starting at 1."""
        if min(task.fit_through for task in tasks) < 1:
            raise ValueError("there are no rows to fit on")
        total_rows = max(task.check_through for task in tasks)
        df = df.filter(F.col(position) <= total_rows).select(
            position, target, *features
        )
        cutoffs = F.explode(F.lit(sorted({task.fit_through for task in tasks})))
        stats_by_cutoff = _compute_training_stats(
            df.withColumn("_end", cutoffs).filter(F.col(position) <= F.col("_end")),
            features,
            target,
        )
        max_positions = {
            cutoff: max(
                task.check_through for task in tasks if task.fit_through == cutoff
            )
            for cutoff in stats_by_cutoff
        }

        def build_shard_state(shard: pa.Table) -> dict:
            sort_order = np.argsort(shard[position].to_numpy())
            positions = shard[position].to_numpy()[sort_order]
            bins = {}
            bundles = {}
            for cutoff, stats in stats_by_cutoff.items():
                num_train_rows, num_rows = np.searchsorted(
                    positions, [cutoff, max_positions[cutoff]], side="right"
                )
                bins[cutoff] = np.empty((len(features), num_rows), np.uint8)
                for feature_bins, edges, name in zip(
                    bins[cutoff], stats.edges, features
                ):
                    feature_bins[:] = np.searchsorted(
                        edges[:-1], *as_numpy([shard[name]])
                    )[sort_order[:num_rows]]
                bundles[cutoff] = list(
                    map(tuple, bundle_features(bins[cutoff][:, :num_train_rows]))
                )
            target_values = as_numpy([shard[target]])[0][sort_order]
            return {
                "copy": 0,
                "places": positions,
                "target": target_values,
                "bins": bins,
                "bundles": bundles,
            }

        num_shards, num_replicas = plan_shard_layout(
            total_rows,
            shard_rows,
            df.sparkSession.sparkContext.defaultParallelism,
            most_copies,
        )
        shards = Shards.pack(df, F.col(position), num_shards, build_shard_state)
        if num_replicas > 1:
            shards = shards.copied(
                num_replicas, lambda replica_id, state: state | {"copy": replica_id}
            )
        return cls(shards, num_replicas, stats_by_cutoff)


def _compute_training_stats(
    train_df: DataFrame, features: Sequence[str], target: str
) -> dict[int, TrainingStats]:
    """Compute approximately equal-frequency bin edges and target statistics per training cutoff, without sampling.

    Each edge is the midpoint between adjacent bins, so slight feature drift doesn't move a value across it.
    The target is summed as a decimal so the result doesn't depend on summation order.
    """
    values_df = train_df.select(
        "_end",
        F.posexplode(F.array(*features).cast("array<double>")).alias(
            "feature", "value"
        ),
    )
    band_key = F.signum("value"), F.floor(_BAND_RESOLUTION * F.log(F.abs("value")))
    feature_window = Window.partitionBy("_end", "feature")
    midpoint_rank = (
        F.sum("size").over(feature_window.orderBy("top")) - F.col("size") / 2
    )
    bin_bounds = F.min("bottom").alias("bottom"), F.max("top").alias("top")
    next_lower_bound = F.coalesce(
        F.lead("bottom").over(feature_window.orderBy("top")), "top"
    )
    edges_df = (
        values_df.groupBy("_end", "feature", *band_key)
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("bottom"),
            F.max("value").alias("top"),
        )
        .withColumn(
            "bin",
            F.floor(NUM_BINS * midpoint_rank / F.sum("size").over(feature_window)),
        )
        .groupBy("_end", "feature", "bin")
        .agg(*bin_bounds)
        .withColumn("edge", (F.col("top") + next_lower_bound) / 2)
        .groupBy("_end", "feature")
        .agg(F.sort_array(F.collect_list("edge")))
    )
    edges: dict[int, list[np.ndarray]] = {}
    for cutoff, _, feature_edges in sorted(edges_df.collect()):
        edges.setdefault(cutoff, []).append(
            np.pad(feature_edges, (0, NUM_BINS - len(feature_edges)), "edge")
        )

    decimal_target = F.col(target).cast("decimal(18, 6)")
    return {
        cutoff: TrainingStats(
            np.array(edges[cutoff]),
            float(mean),
            2.0 ** (math.ceil(math.log2(float(abs_sum) + 1)) - 46),
        )
        for cutoff, mean, abs_sum in train_df.groupBy("_end")
        .agg(F.avg(decimal_target), F.sum(F.abs(decimal_target)))
        .collect()
    }
