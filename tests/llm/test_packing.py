"""Tests for sequence packing. Placements are checked by brute force, and chunks against the reference tokenizer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpus import (
    count_row_values,
    documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
)
from tripmart.llm.packing import LevelArray, assemble_sequences, pack_documents
from tripmart.llm.segments import resolve_tokenizer_path

CAPACITY = 256


def run_packing(docs, **options):
    return pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), CAPACITY, **options
    )


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(1)
    level_array = LevelArray(12)
    fill_levels = defaultdict(int)

    def compute_placement_cost(level: int, length: int) -> int:
        counts = Counter(fill_levels.values())
        counts.update({level: -1, level + length: 1})
        return sum(count**2 for fill, count in counts.items() if 0 < fill < 12)

    for length in rng.choices([2, 3, 5, 7, 8, 9, 12], k=600):
        candidate_levels = {0} | {
            fill for fill in fill_levels.values() if fill + length <= 12
        }
        best_level = min(
            candidate_levels,
            key=lambda level: (compute_placement_cost(level, length), -level),
        )
        sequence_id, offset = level_array.place(length)
        assert offset == best_level == fill_levels[sequence_id]
        fill_levels[sequence_id] += length


def test_packs_each_token_exactly_once_with_high_utilisation(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    rows = [
        (n, make_prose(n, int(rng.expovariate(1 / 60)))) for n in range(900)
    ] + make_edge_case_documents()
    chunks_df = run_packing(
        with_conflicting_columns(documents(spark, rows)), stream_documents=400
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        chunks_by_start = {
            start: ids[start : start + CAPACITY]
            for start in range(0, len(ids), CAPACITY)
        }
        expected.update(
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks_by_start.items()
        )
    actual = chunks_df.orderBy("sequence_id", "offset").collect()
    assert (
        Counter(
            (row.doc_id, row.start, row.length, row.doc_tokens, bytes(row.ids))
            for row in actual
        )
        == expected
    )

    sequences = defaultdict(bytes)
    for row in actual:
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * CAPACITY
    assert sum(map(len, sequences.values())) > 0.98 * 4 * CAPACITY * len(sequences)
    padded = {
        sequence_id: ids.ljust(4 * CAPACITY, b"\0")
        for sequence_id, ids in sequences.items()
    }
    assert {
        row.sequence_id: row.ids
        for row in assemble_sequences(chunks_df, CAPACITY).collect()
    } == padded


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = [(n, make_prose(n, 30)) for n in range(100)]
    input_dfs = documents(spark, rows, 1), documents(spark, rows[::-1], 5)
    baseline_df, reordered_df = (
        run_packing(docs, stream_documents=40) for docs in input_dfs
    )
    assert count_row_values(
        baseline_df, "doc_id", "sequence_id", "offset"
    ) == count_row_values(reordered_df, "doc_id", "sequence_id", "offset")


def test_heavily_duplicated_row_is_distributed_across_streams(spark, as_if_large):
    chunks = run_packing(
        documents(spark, [(1, "the same row")] * 120, partitions=8), stream_documents=30
    ).collect()
    assert len(chunks) == 120 and len({row.sequence_id >> 32 for row in chunks}) > 1


def test_handles_empty_input(spark):
    assert assemble_sequences(run_packing(documents(spark, []))).isEmpty()
