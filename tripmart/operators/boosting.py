"""Histogram-based gradient-boosted regression trees, trained for many hyperparameter settings at once.

MLlib scans the data once per tree level and model, which adds up to tens of thousands of scans in a
hyperparameter search, and it supports neither a maximum leaf count nor early-stopping patience. Here all
models share each pass and successive trees are pipelined: the oldest get their leaf values while newer ones
each grow by one level, using the current residuals of the preceding trees. In each pass, every shard
computes the following per model:

1. the validation error after each newly finished tree;
2. per-leaf residual sums and row counts for trees whose structure is final, plus their leaf co-occurrence
   counts, which give exactly the same leaf values as fitting the trees sequentially;
3. residual sums and row counts per leaf, feature and bin for trees that are still growing.

Spark aggregates the per-shard sums, and all splits, leaf values and stopping decisions use the global totals.
Residuals are quantised so that addition is exact, which makes the trees independent of how rows are sharded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count, groupby, takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tripmart.operators.bin_sums import (
    bin_sums,
    pack_values_and_counts,
    iter_row_blocks,
)
from tripmart.operators.binned import (
    BinnedDataset,
    FitTask,
    TrainingStats,
    quantise,
    hash_random_bits,
)
from tripmart.operators.leaves import LeafFinder, factorize_keys
from tripmart.operators.shards import Shards
from tripmart.operators.tree_search import BoostSettings, DraftTree, TreeBuilder
from tripmart.operators.trees import Ensemble, TreeStructure, Tree

# Scores are checkpointed to the shards at this interval. Between checkpoints, tasks reapply the newer trees.
_PASSES_PER_CHECKPOINT = 12
_RANDOM_BITS = 24
# A shard stores one score per row and model, up to this limit.
_MAX_SCORES_PER_SHARD = 12_000_000
_SMALL_MODEL_ROWS = 2**16
_MAX_DIRECT_MERGE_RESULTS = 24

BoostTask = FitTask[BoostSettings]


class BoostResult(NamedTuple):
    """A fitted model and its validation mean absolute error, with negative predictions clipped to 0."""

    ensemble: Ensemble
    check_error: float | None


class _PassPlan(NamedTuple):
    """The work for one model in one pass.

    ``unapplied`` holds the finished trees missing from the checkpointed scores. The last ``unmeasured`` of
    them have not been evaluated yet.
    """

    task: BoostTask
    base: float
    grid: float
    unapplied: list[tuple[np.ndarray, np.ndarray]]
    unmeasured: int
    drafts: list[DraftTree]


class _TrainingRows(NamedTuple):
    """A model's training rows within one shard. ``finder`` also covers the validation rows that follow them."""

    places: np.ndarray
    bins: np.ndarray
    bundles: list[tuple]
    finder: LeafFinder

    def leaves_in(self, draft: DraftTree) -> np.ndarray:
        return self.finder.leaf_of(TreeStructure(*draft.nodes), len(self.places))


def fit_boosted_trees(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    position: str,
    tasks: Sequence[BoostTask],
    shard_rows: int = 2**19,
) -> list[BoostResult]:
    """Fit one model per task with squared-error loss. ``position`` must hold consecutive row numbers starting at 1."""
    if min(task.settings.rounds for task in tasks) < 1:
        raise ValueError("a model needs at least one tree")
    shard_rows = min(shard_rows, _MAX_SCORES_PER_SHARD // len(tasks))
    # Models vary in cost and stop at different times, so only parallelise across models for small datasets.
    is_small_dataset = max(
        task.check_through for task in tasks
    ) <= _SMALL_MODEL_ROWS * len(tasks)
    max_replicas = len(tasks) if is_small_dataset else 1
    dataset = BinnedDataset.of(
        rows,
        features,
        target,
        position,
        tasks,
        shard_rows=shard_rows,
        most_copies=max_replicas,
    )
    fit_states = [_FitState(task, dataset.fitted[task.fit_through]) for task in tasks]
    shards = dataset.shards
    num_replicas = dataset.copies
    pass_counter = count(1)
    while plans := {
        model_id: fit_state.next_order()
        for model_id, fit_state in enumerate(fit_states)
        if not fit_state.finished
    }:
        shards, model_sums = _run_pass(
            shards,
            num_replicas,
            plans,
            checkpoint := next(pass_counter) % _PASSES_PER_CHECKPOINT == 0,
        )
        for model_id, sums in model_sums:
            fit_states[model_id].record(plans[model_id], iter(sums), checkpoint)
    shards.release()
    return [fit_state.result() for fit_state in fit_states]


def _run_pass(
    shards: Shards, num_replicas: int, plans: dict[int, _PassPlan], checkpoint: bool
) -> tuple[Shards, Iterable[tuple]]:
    """Run one pass and return the shards and each model's totals. Sums are merged on the driver only if there are few."""
    num_unique_shards = shards.count // num_replicas
    if (
        num_unique_shards > 1
        and num_unique_shards * len(plans) > _MAX_DIRECT_MERGE_RESULTS
    ):
        model_sums = shards.summarise_parts(
            lambda state: _iter_model_sums(state, plans, num_replicas, {}), _add_sums
        )
        if checkpoint:
            scoring_plans = {
                model_id: plan._replace(unmeasured=0, drafts=[])
                for model_id, plan in plans.items()
            }
            shards, _ = shards.advance(
                lambda _, state: _update_shard(state, scoring_plans, num_replicas),
                _merge_model_sums,
            )
        return shards, model_sums
    if checkpoint:
        shards, model_sums = shards.advance(
            lambda _, state: _update_shard(state, plans, num_replicas),
            _merge_model_sums,
        )
    else:
        model_sums = shards.summarise(
            lambda state: _update_shard(state, plans, num_replicas)[1],
            _merge_model_sums,
        )
    return shards, model_sums.items()


@dataclass
class _FitState:
    """The training state of one model between passes."""

    task: BoostTask
    rows: TrainingStats
    growing: list[TreeBuilder] = field(default_factory=list)
    trees: list[Tree] = field(default_factory=list)
    unapplied: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    errors: list[float] = field(default_factory=list)
    kept: int = 0
    finished: bool = False

    def next_order(self) -> _PassPlan:
        settings = self.task.settings
        num_started = len(self.trees) + len(self.growing)
        trees_per_pass = max(1, round(settings.rate_per_pass / settings.learning_rate))
        for round_no in range(
            num_started, min(num_started + trees_per_pass, settings.rounds)
        ):
            self.growing.append(TreeBuilder(round_no, len(self.rows.edges), settings))
        drafts = [builder.draft() for builder in self.growing]
        num_unevaluated = len(self.trees) - len(self.errors)
        return _PassPlan(
            self.task,
            self.rows.mean,
            self.rows.grid,
            self.unapplied,
            num_unevaluated,
            drafts,
        )

    def record(
        self, plan: _PassPlan, sums: Iterator[np.ndarray], is_checkpointed: bool
    ) -> None:
        """Update the state from a pass's totals, consumed in the order ``_compute_shard_sums`` yields them."""
        self._track_errors(next(sums))
        if is_checkpointed:
            self.unapplied = []
        first_new_index = len(self.trees)
        for draft in _complete(plan.drafts):
            residual_sums, row_counts = next(sums), next(sums)
            for previous_tree in self.trees[first_new_index:]:
                residual_sums = (
                    residual_sums - next(sums).astype(float) @ previous_tree.value
                )
            self.trees.append(
                _finalise_tree(
                    TreeStructure(*draft.nodes),
                    residual_sums,
                    row_counts,
                    self.task.settings,
                )
            )
            self.unapplied.append((draft.nodes, self.trees[-1].value))
            del self.growing[0]
        for builder in self.growing:
            if builder.wanted:
                builder.grow(np.stack([next(sums), next(sums)], axis=1))

    def _track_errors(self, error_sums: np.ndarray) -> None:
        """Record validation errors tree by tree, so early stopping doesn't depend on how many trees a pass finishes."""
        settings = self.task.settings
        num_validation_rows = self.task.check_through - self.task.fit_through
        patience = settings.patience if num_validation_rows else None
        for error in error_sums / max(num_validation_rows, 1):
            self.errors.append(float(error))
            if patience is None or not self.kept or error < self.errors[self.kept - 1]:
                self.kept = len(self.errors)
            if (
                len(self.errors) == settings.rounds
                or len(self.errors) - self.kept == patience
            ):
                self.finished = True
                return

    def result(self) -> BoostResult:
        trees = [
            tree._replace(shape=self.rows.on_features(tree.shape))
            for tree in self.trees[: self.kept]
        ]
        has_validation = self.task.check_through > self.task.fit_through
        return BoostResult(
            Ensemble(self.rows.mean, trees),
            self.errors[self.kept - 1] if has_validation else None,
        )


def _complete(drafts: list[DraftTree]) -> Iterator[DraftTree]:
    """Yield the leading drafts whose structure is final."""
    return takewhile(lambda draft: not draft.wanted, drafts)


def _finalise_tree(
    shape: TreeStructure,
    residual_sums: np.ndarray,
    rows: np.ndarray,
    settings: BoostSettings,
) -> Tree:
    """Build a tree from ``shape`` with its leaf values, computing node covers and split gains bottom-up."""
    sums = residual_sums.tolist()
    counts = np.maximum(rows, 1.0).tolist()
    gains = np.zeros(len(sums))
    for node, _, _, left, right in reversed(shape.splits()):
        sums[node], counts[node] = (
            sums[left] + sums[right],
            counts[left] + counts[right],
        )
        mean_diff = sums[left] / counts[left] - sums[right] / counts[right]
        gains[node] = mean_diff**2 * counts[left] * counts[right] / counts[node]
    return Tree(
        shape, settings.leaf_values(residual_sums, rows), np.array(counts), gains
    )


def _update_shard(
    state: dict, plans: dict[int, _PassPlan], num_replicas: int
) -> tuple[dict, dict]:
    """Return the shard state with updated scores for the models assigned to this replica, and those models' sums."""
    scores: dict[int, np.ndarray] = {}
    model_sums = dict(_iter_model_sums(state, plans, num_replicas, scores))
    return state | {"scores": scores}, model_sums


def _iter_model_sums(
    state: dict, plans: dict[int, _PassPlan], num_replicas: int, scores: dict
) -> Iterator[tuple[int, list]]:
    """Yield the sums for each model assigned to this shard replica, writing its current scores to ``scores``."""
    finders: dict[tuple[int, int], LeafFinder] = {}
    for model_id, plan in plans.items():
        if model_id % num_replicas == state["copy"]:
            num_rows = np.searchsorted(
                state["places"], plan.task.check_through, side="right"
            )
            scores[model_id] = (
                state["scores"][model_id].copy()
                if "scores" in state
                else np.full(num_rows, plan.base)
            )
            # Models trained on the same rows tend to split on the same thresholds, so they share cached comparisons.
            cutoff = plan.task.fit_through
            finder = finders.setdefault(
                (cutoff, num_rows), LeafFinder(state["bins"][cutoff][:, :num_rows])
            )
            yield model_id, list(
                _compute_shard_sums(plan, state, scores[model_id], finder)
            )


def _add_sums(first: list, second: list) -> list:
    return list(map(partial(np.add, dtype=float), first, second))


def _merge_model_sums(first: dict, second: dict) -> dict:
    return (
        first
        | second
        | {
            model_id: _add_sums(first[model_id], second[model_id])
            for model_id in first.keys() & second
        }
    )


def _compute_shard_sums(
    plan: _PassPlan, state: dict, scores: np.ndarray, finder: LeafFinder | None = None
) -> Iterator[np.ndarray]:
    """Yield one model's sums for one shard, as listed in the module docstring. Updates ``scores`` in place."""
    settings, grid = plan.task.settings, plan.grid
    num_train_rows = np.searchsorted(
        state["places"], plan.task.fit_through, side="right"
    )
    bins = state["bins"][plan.task.fit_through][:, : len(scores)]
    target = state["target"][: len(scores)]
    finder = finder or LeafFinder(bins)
    error_sums = []
    previous_nodes = None
    for i, (nodes, values) in enumerate(plan.unapplied):
        if not np.array_equal(nodes, previous_nodes):
            previous_nodes = nodes
            leaves = finder.leaf_of(TreeStructure(*nodes))
        _add_leaf_values(scores, values, leaves)
        if i >= len(plan.unapplied) - plan.unmeasured:
            error_sums.append(
                quantise(
                    np.abs(
                        target[num_train_rows:] - np.maximum(scores[num_train_rows:], 0)
                    ),
                    grid,
                ).sum()
            )
    yield np.array(error_sums)

    rows = _TrainingRows(
        state["places"][:num_train_rows],
        bins[:, :num_train_rows],
        state["bundles"][plan.task.fit_through],
        finder,
    )
    residuals = quantise((target - scores)[:num_train_rows], grid)
    drafts = [
        draft._replace(values=quantise(draft.values, grid)) for draft in plan.drafts
    ]
    if complete_drafts := list(_complete(drafts)):
        yield from _compute_leaf_sums(complete_drafts, rows, residuals, settings)
    for _, draft_group in groupby(
        drafts[len(complete_drafts) :],
        lambda draft: (draft.nodes.tobytes(), draft.wanted),
    ):
        draft_group = list(draft_group)
        leaves = rows.leaves_in(draft_group[0])
        if draft_group[0].wanted:
            yield from _build_histograms(draft_group, rows, residuals, leaves, settings)
        if (values := sum(draft.values for draft in draft_group)).any():
            _add_leaf_values(residuals, -values, leaves)


def _add_leaf_values(
    totals: np.ndarray, values: np.ndarray, leaves: np.ndarray
) -> None:
    for block in iter_row_blocks(len(totals)):
        totals[block] += values.take(leaves[block], mode="clip")


def _subsample_rows(
    places: np.ndarray, settings: BoostSettings, round_no: int
) -> np.ndarray:
    if settings.row_share >= 1:
        return np.ones(len(places), bool)
    is_sampled = np.empty(len(places), bool)
    threshold = int(settings.row_share * 2**_RANDOM_BITS)
    for block in iter_row_blocks(len(places)):
        np.less(
            hash_random_bits(places[block], settings.seed, round_no, _RANDOM_BITS),
            threshold,
            out=is_sampled[block],
        )
    return is_sampled


def _group_by_leaves(
    drafts: list[DraftTree], rows: _TrainingRows
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group rows that reach the same leaves in all ``drafts``. Return each row's group ID and, per draft, each group's leaf."""
    group_ids = np.zeros(len(rows.places), np.int64)
    key_range = 1
    leaves_by_structure = {}
    for draft in drafts:
        if (structure_key := draft.nodes.tobytes()) not in leaves_by_structure:
            if key_range * len(draft.values) >= 2**63:
                group_ids, key_range = factorize_keys(group_ids)[1], len(group_ids)
            leaves_by_structure[structure_key] = rows.leaves_in(draft)
            key_range *= len(draft.values)
            group_ids *= len(draft.values)
            group_ids += leaves_by_structure[structure_key]
    representative_rows, group_ids = factorize_keys(group_ids)
    return group_ids, [
        leaves_by_structure[draft.nodes.tobytes()]
        .take(representative_rows)
        .astype(np.intp)
        for draft in drafts
    ]


def _compute_leaf_sums(
    drafts: list[DraftTree],
    rows: _TrainingRows,
    residuals: np.ndarray,
    settings: BoostSettings,
) -> Iterator[np.ndarray]:
    """Yield each draft's per-leaf residual sums and row counts, then its leaf co-occurrence counts with each earlier draft.

    Only the draft's sampled rows are included. Finally, the drafts' values are subtracted from ``residuals`` in place.
    """
    group_ids, leaves_by_draft = _group_by_leaves(drafts, rows)
    full_totals = np.zeros(len(leaves_by_draft[0]), complex)
    np.add.at(full_totals, group_ids, pack_values_and_counts(residuals))
    for i, (draft, leaves) in enumerate(zip(drafts, leaves_by_draft)):
        out_of_bag = np.flatnonzero(
            ~_subsample_rows(rows.places, settings, draft.round_no)
        )
        num_nodes = len(draft.values)
        totals = full_totals.copy()
        np.subtract.at(
            totals,
            group_ids.take(out_of_bag),
            pack_values_and_counts(residuals.take(out_of_bag)),
        )
        counts = totals.imag.copy()
        yield np.bincount(leaves, totals.real, num_nodes)
        yield np.bincount(leaves, counts, num_nodes)
        for previous_draft, previous_leaves in zip(drafts[:i], leaves_by_draft):
            width = len(previous_draft.values)
            yield np.bincount(
                leaves * width + previous_leaves, counts, num_nodes * width
            ).astype("u4").reshape(num_nodes, width)
    _add_leaf_values(
        residuals,
        -sum(
            draft.values.take(leaves) for draft, leaves in zip(drafts, leaves_by_draft)
        ),
        group_ids,
    )


def _build_histograms(
    draft_group: list[DraftTree],
    rows: _TrainingRows,
    residuals: np.ndarray,
    leaves: np.ndarray,
    settings: BoostSettings,
) -> Iterator[np.ndarray]:
    """Yield each draft's cumulative histograms of residual sums, then row counts, by candidate leaf, feature and bin.

    The drafts are consecutive and share one structure, so their residuals differ only by a constant per leaf. When
    it is cheaper, one histogram is built over all rows in those leaves and each draft subtracts its out-of-bag rows.
    """
    candidate_leaves = draft_group[0].wanted
    leaf_to_index = np.zeros(len(draft_group[0].values), leaves.dtype)
    is_candidate = np.zeros(len(leaves), bool)
    for i, leaf in enumerate(candidate_leaves):
        leaf_to_index[leaf] = i
        is_candidate |= leaves == leaf
    candidate_rows = np.flatnonzero(is_candidate)

    def compute_histogram(row_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
        nodes = leaf_to_index.take(leaves.take(row_indices))
        weights = pack_values_and_counts(residuals.take(row_indices))
        return bin_sums(
            rows.bins,
            rows.bundles,
            features.tolist(),
            row_indices,
            nodes,
            len(candidate_leaves),
            weights,
        )

    used_features = np.unique([draft.features for draft in draft_group])
    use_subtraction = len(used_features) <= (2 * settings.row_share - 1) * sum(
        len(draft.features) for draft in draft_group
    )
    full_histogram = (
        compute_histogram(candidate_rows, used_features) if use_subtraction else None
    )
    positions = rows.places.take(candidate_rows)
    residual_offsets = np.zeros((len(candidate_leaves), 1, 1))
    for draft in draft_group:
        is_sampled = _subsample_rows(positions, settings, draft.round_no)
        if use_subtraction:
            histogram = full_histogram[
                :, np.searchsorted(used_features, draft.features)
            ]
            if not is_sampled.all():
                histogram -= compute_histogram(
                    candidate_rows.compress(~is_sampled), draft.features
                )
        else:
            histogram = compute_histogram(
                candidate_rows.compress(is_sampled), draft.features
            )
        yield (histogram.real - residual_offsets * histogram.imag).cumsum(2)
        yield histogram.imag.cumsum(2).astype("u4")
        residual_offsets += draft.values[candidate_leaves, None, None]
