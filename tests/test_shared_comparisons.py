"""Check that boosted models trained together avoid redundant computation."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.operators import boosting
from tripmart.operators.bin_sums import NUM_BINS, bin_sums, pack_values_and_counts
from tripmart.operators.binned import FitTask, TrainingStats
from tripmart.operators.tree_search import BoostSettings

FIT_ROWS, ALL_ROWS = 101, 400


def make_second_pass_inputs() -> tuple[dict, boosting._PassPlan]:
    """Return the shard state and pass plan for a model whose first tree has just split its root."""
    bins = np.random.default_rng(1).integers(0, NUM_BINS, (2, ALL_ROWS), np.uint8)
    state = {"copy": 0, "places": np.arange(ALL_ROWS) + 1, "target": bins[0] * 1.0}
    state |= {"bins": {FIT_ROWS: bins}, "bundles": {FIT_ROWS: []}}
    task = FitTask(
        BoostSettings(rounds=1, learning_rate=0.2, max_depth=3), FIT_ROWS, ALL_ROWS
    )
    fit_state = boosting._FitState(
        task, TrainingStats(np.zeros((2, NUM_BINS)), 30.0, 2.0**-20)
    )
    plan = fit_state.next_order()
    fit_state.record(
        plan, iter(boosting._update_shard(state, {0: plan}, 1)[1][0]), False
    )
    return state, fit_state.next_order()


def test_models_with_same_training_rows_compare_threshold_once(monkeypatch):
    (state, plan), comparisons, packbits = make_second_pass_inputs(), [], np.packbits
    monkeypatch.setattr(
        np,
        "packbits",
        lambda goes_right: comparisons.append(goes_right) or packbits(goes_right),
    )
    boosting._update_shard(state, dict.fromkeys(range(3), plan), 1)
    assert len(comparisons) == 1


@pytest.mark.parametrize("node_count", [1, 3, 4, 5, 1023, 1024, 1025])
def test_bin_sums_indexes_last_bin_for_any_node_count(node_count):
    bins = np.array([[0, NUM_BINS - 1]], np.uint8)
    nodes = np.array([0, node_count - 1])
    totals = bin_sums(
        bins,
        [],
        [0],
        np.arange(2),
        nodes,
        node_count,
        pack_values_and_counts(np.array([2.0, 5.0])),
    )
    assert (totals[0, 0, 0], totals[-1, 0, -1], np.count_nonzero(totals)) == (
        2 + 1j,
        5 + 1j,
        2,
    )


def test_growing_trees_skip_validation_rows(monkeypatch):
    (state, plan), traversed_row_counts, unpackbits = (
        make_second_pass_inputs(),
        set(),
        np.unpackbits,
    )
    monkeypatch.setattr(
        np,
        "unpackbits",
        lambda bits, count: traversed_row_counts.add(count)
        or unpackbits(bits, count=count),
    )
    boosting._update_shard(state, {0: plan}, 1)
    assert traversed_row_counts == {FIT_ROWS}
