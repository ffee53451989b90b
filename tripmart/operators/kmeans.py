"""K-means in which all restarts and cluster counts share each pass over the data.

MLlib fits one initialisation at a time, so a sweep of seven values of k with ten restarts would scan the data
over a thousand times. Here k-means|| (Bahmani et al., 2012) samples candidates from all points once, and every
point is aggregated into the Voronoi cell of its nearest candidate. Runs are initialised on those cells and then
perform Lloyd's iterations on all points together. The same cells are used to compute silhouette scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.shards import Shards, as_numpy

# A run has converged when at most this fraction of the points is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 1000
SEEDING_ROUNDS, CANDIDATES_PER_ROUND = 3, 512

# Prefer large shards, but split smaller tables into a few shards so that they still use several cores.
_SMALL_SHARD_POINTS = 2048
_FEW_SHARDS = 8
_LARGE_SHARD_POINTS = 2**17
_POINTS_PER_CHUNK = 512


class Clustering(NamedTuple):
    """An assignment of points to their nearest centre, with each cluster's size and mean."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    def cluster_of(self, features: Sequence[str]) -> Column:
        distances_sql = ", ".join(
            " + ".join(
                f"pow({name} - {value!r}d, 2)" for name, value in zip(features, centre)
            )
            for centre in self.centres.tolist()
        )
        return F.expr(
            f"int(array_position(array({distances_sql}), array_min(array({distances_sql})))) - 1"
        )


class KMeansSearch:
    """K-means model search over standardised points, which should be cheap to scan; ``key`` identifies a point."""

    def __init__(
        self,
        points: DataFrame,
        features: Sequence[str],
        key: Sequence[str],
        max_clusters: int,
        seed: int,
    ):
        features = list(features)
        self.seed = seed
        self.size = points.count()
        self.max_clusters = 0
        if not self.size:
            return

        def prepare_shard(shard: pa.Table) -> tuple[np.ndarray, int]:
            shard = shard.sort_by("draw")
            return np.column_stack(as_numpy(shard.select(features).columns)), abs(
                shard["draw"][0].as_py()
            )

        min_shards = min(_FEW_SHARDS, math.ceil(self.size / _SMALL_SHARD_POINTS))
        num_shards = max(min_shards, math.ceil(self.size / _LARGE_SHARD_POINTS))
        hashed_df = points.select(
            *features, F.xxhash64(F.lit(seed), *key).alias("draw")
        )
        self._shards = Shards.pack(hashed_df, F.col("draw"), num_shards, prepare_shard)

        self._candidates = np.empty((0, len(features)))
        take_sample = partial(
            _take_first_distinct, wanted=max(CANDIDATES_PER_ROUND, max_clusters)
        )
        for _ in range(SEEDING_ROUNDS):
            draw_keys = partial(_draw_sampling_keys, candidates=self._candidates)
            sample = self._shards.summarise(
                lambda shard, draw_keys=draw_keys: take_sample(draw_keys(*shard)),
                take_sample,
            )
            self._candidates = np.vstack([self._candidates, sample[:, 1:]])
        cells = self._cells([self._candidates[:1]])[0][0]
        # Rounding may leave a near-duplicate candidate with no points. It can still initialise a cluster.
        self._weights = np.maximum(cells[:, 0], 1e-9)
        self._cell_means = np.where(
            cells[:, :1] > 0, cells[:, 2:] / self._weights[:, None], self._candidates
        )
        self.max_clusters = min(max_clusters, len(self._candidates))

    def best_of(
        self, cluster_counts: Sequence[int], starts: int
    ) -> dict[int, Clustering]:
        """For each cluster count, return the converged clustering with the lowest inertia among ``starts`` runs."""
        active_runs = {
            (k, start): self._settled_start(
                k, np.random.default_rng([self.seed, k, start])
            )
            for k in cluster_counts
            for start in range(starts)
        }
        results: dict[tuple[int, int], Clustering] = {}
        for _ in range(MAX_ITERATIONS):
            if not active_runs:
                break
            steps = {
                run: (centres, results[run].centres if run in results else None)
                for run, centres in active_runs.items()
            }
            for run, (totals, num_reassigned) in self._shards.summarise(
                _make_lloyd_step(steps), _add_by_key
            ).items():
                if not num_reassigned or (
                    num_reassigned <= CONVERGENCE_TOLERANCE * self.size
                    and results[run].sizes.all()
                ):
                    del active_runs[run]
                else:
                    results[run] = _build_clustering(active_runs[run], totals)
                    active_runs[run] = self._next_centres(results[run])
        if active_runs:
            raise RuntimeError(
                f"{len(active_runs)} k-means starts have not converged after {MAX_ITERATIONS} passes"
            )

        def ranking_key(clustering: Clustering) -> tuple[bool, float]:
            return not clustering.sizes.all(), clustering.inertia

        return {
            k: min((results[k, start] for start in range(starts)), key=ranking_key)
            for k in cluster_counts
        }

    def silhouettes(self, clusterings: Mapping[int, Clustering]) -> dict[int, float]:
        """Return each clustering's mean Euclidean silhouette, scoring every point against all members of every cluster.

        Members are approximated by their cell's size, mean and radius. A point's mean distance to them lies between
        its distance d to their mean and sqrt(d^2 + radius^2), so the error is small for small cells.
        """
        if not clusterings:
            return {}
        summaries = list(
            zip(
                clusterings.values(),
                self._cells(
                    [clustering.centres for clustering in clusterings.values()]
                ),
            )
        )

        def sum_silhouettes(shard: tuple) -> np.ndarray:
            return sum(
                np.array([_silhouette_sum(points, *pair) for pair in summaries])
                for points in _iter_chunks(shard[0])
            )

        return dict(
            zip(
                clusterings,
                (self._shards.summarise(sum_silhouettes, add) / self.size).tolist(),
            )
        )

    def _cells(self, centre_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each set of centres, sum the points' ``_moments`` by cluster and nearest candidate."""
        candidates = self._candidates

        def compute_cell_totals(shard: tuple) -> list[np.ndarray]:
            points, num_cells = shard[0], len(candidates)
            cell_ids = _find_nearest_chunked(points, candidates)
            moments = _moments(points)
            flat_totals = (
                _totals(
                    moments,
                    _find_nearest_centres(points, centres) * num_cells + cell_ids,
                    len(centres) * num_cells,
                )
                for centres in centre_sets
            )
            return [
                totals.reshape(-1, num_cells, len(moments)) for totals in flat_totals
            ]

        return self._shards.summarise(
            compute_cell_totals, lambda first, second: list(map(add, first, second))
        )

    def _settled_start(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Initialise centres with greedy k-means++, then run Lloyd's algorithm to convergence on the weighted cells."""
        cells, weights = self._cell_means, self._weights
        centres = cells[rng.choice(len(cells), 1, p=weights / weights.sum())]
        min_sq_distances = _squared_distances(cells, centres)[:, 0]
        while len(centres) < k:
            sampling_weights = weights * min_sq_distances + np.finfo(float).tiny
            trials = cells[
                rng.choice(len(cells), 3, p=sampling_weights / sampling_weights.sum())
            ]
            trial_sq_distances = np.minimum(
                min_sq_distances[:, None], _squared_distances(cells, trials)
            )
            best_trial = (weights @ trial_sq_distances).argmin()
            centres = np.vstack([centres, trials[best_trial]])
            min_sq_distances = trial_sq_distances[:, best_trial]
        moments = _moments(cells) * weights
        for _ in range(MAX_ITERATIONS):
            new_centres = self._next_centres(
                _build_clustering(
                    centres, _totals(moments, _find_nearest_centres(cells, centres), k)
                )
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return centres

    def _next_centres(self, clustering: Clustering) -> np.ndarray:
        """Return the cluster means, relocating each empty cluster to the candidate farthest from its nearest centre."""
        centres = clustering.means.copy()
        has_centre = clustering.sizes > 0
        for empty_cluster in np.flatnonzero(~has_centre):
            min_sq_distances = _squared_distances(
                self._candidates, centres[has_centre]
            ).min(axis=1)
            centres[empty_cluster], has_centre[empty_cluster] = (
                self._candidates[min_sq_distances.argmax()],
                True,
            )
        return centres


def _draw_sampling_keys(
    points: np.ndarray, seed: int, candidates: np.ndarray
) -> np.ndarray:
    """Prefix points with random keys for weighted sampling. Points far from all candidates tend to get smaller keys."""
    weights = np.ones(len(points))
    if len(candidates):
        weights = (
            (points - candidates[_find_nearest_chunked(points, candidates)]) ** 2
        ).sum(axis=1)
    draws = np.random.default_rng([seed, len(candidates)]).exponential(size=len(points))
    return np.column_stack(
        [draws[weights > 0] / weights[weights > 0], points[weights > 0]]
    )


def _take_first_distinct(*races: np.ndarray, wanted: int) -> np.ndarray:
    keyed_points = np.vstack(races)
    keyed_points = keyed_points[np.argsort(keyed_points[:, 0])]
    return keyed_points[
        np.sort(np.unique(keyed_points[:, 1:], axis=0, return_index=True)[1])[:wanted]
    ]


def _iter_chunks(points: np.ndarray) -> Iterator[np.ndarray]:
    return (
        points[start : start + _POINTS_PER_CHUNK]
        for start in range(0, len(points), _POINTS_PER_CHUNK)
    )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    sq_distances = points @ (-2 * others.T)
    sq_distances += (others**2).sum(axis=1)
    sq_distances += (points**2).sum(axis=1)[:, None]
    return np.maximum(sq_distances, 0, out=sq_distances)


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ (-2 * centres.T) + (centres**2).sum(axis=1)).argmin(axis=1)


def _find_nearest_chunked(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [_find_nearest_centres(chunk, candidates) for chunk in _iter_chunks(points)]
    )


def _moments(points: np.ndarray) -> np.ndarray:
    """Stack rows of ones, squared norms and coordinates. Summed per cluster, they give its size, inertia and mean."""
    return np.vstack([np.ones(len(points)), (points**2).sum(axis=1), points.T])


def _totals(moments: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    return np.column_stack([np.bincount(labels, moment, k) for moment in moments])


def _build_clustering(centres: np.ndarray, totals: np.ndarray) -> Clustering:
    sizes = totals[:, 0]
    sums_of_squares = totals[:, 1]
    sums = totals[:, 2:]
    means = sums / np.where(sizes > 0, sizes, 1)[:, None]
    return Clustering(
        centres,
        sizes,
        means,
        max(0.0, float(sums_of_squares.sum() - (sums * means).sum())),
    )


def _make_lloyd_step(
    steps: Mapping[tuple, tuple[np.ndarray, np.ndarray | None]],
) -> Callable[[tuple], dict]:
    """Build a per-shard function that returns each run's cluster totals and number of reassigned points."""

    def summarise_shard(shard: tuple) -> dict:
        points = shard[0]
        moments = _moments(shard[0])
        stats_by_run = {}
        for run, (centres, previous_centres) in steps.items():
            labels = _find_nearest_centres(points, centres)
            num_reassigned = (
                len(points)
                if previous_centres is None
                else (labels != _find_nearest_centres(points, previous_centres)).sum()
            )
            stats_by_run[run] = (_totals(moments, labels, len(centres)), num_reassigned)
        return stats_by_run

    return summarise_shard


def _add_by_key(first: dict, second: dict) -> dict:
    return {key: tuple(map(add, values, second[key])) for key, values in first.items()}


def _distance_sums(points: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Estimate each point's total distance to the members of ``cells``, assuming that each cell is isotropic."""
    cells = cells[cells[:, 0] > 0]
    sizes = cells[:, 0]
    means = cells[:, 2:] / cells[:, :1]
    sq_radii = np.maximum(cells[:, 1] / sizes - (means**2).sum(axis=1), 0)
    sq_distances = _squared_distances(points, means)
    sq_distances += (1 - 1 / points.shape[1]) * sq_radii
    return np.sqrt(sq_distances, out=sq_distances) @ sizes


def _silhouette_sum(
    points: np.ndarray, clustering: Clustering, cells: np.ndarray
) -> float:
    labels = _find_nearest_centres(points, clustering.centres)
    intra_distance = np.zeros(len(points))
    inter_distance = np.full(len(points), np.inf)
    for cluster_id in np.flatnonzero(clustering.sizes).tolist():
        is_member = labels == cluster_id
        mean_distance = _distance_sums(points, cells[cluster_id]) / np.maximum(
            clustering.sizes[cluster_id] - is_member, 1
        )
        intra_distance = np.where(is_member, mean_distance, intra_distance)
        inter_distance = np.where(
            is_member, inter_distance, np.minimum(inter_distance, mean_distance)
        )
    max_distance = np.maximum(intra_distance, inter_distance)
    is_valid = (
        (clustering.sizes[labels] > 1) & (max_distance > 0) & np.isfinite(max_distance)
    )
    return float(
        (
            (inter_distance[is_valid] - intra_distance[is_valid])
            / max_distance[is_valid]
        ).sum()
    )
