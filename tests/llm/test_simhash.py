"""Tests for SimHash fingerprints, LSH keys and near-duplicate groups, compared with a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.corpus import (
    Document,
    count_row_values,
    documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
    extract_words,
)
from tests.support import create_df
from tripmart.llm import golay
from tripmart.llm.components import find_connected_components
from tripmart.llm.simhash import (
    drop_near_duplicates,
    with_component_roots,
    find_near_duplicate_groups,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in extract_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_component_roots(fingerprints: set[int]) -> dict[int, int]:
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= 3 and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        fingerprint: min(component) for fingerprint, component in components.items()
    }


def brute_force_dedup(rows: list[Document]) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_component_roots(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    rows_with_ids = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_root = {
        roots[fingerprint]: doc_id for doc_id, fingerprint in rows_with_ids
    }
    return Counter(
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def make_near_duplicates() -> list[Document]:
    return [
        (10 * group + copy, f"{make_prose(group, 400)} extra{copy // 2}")
        for group in range(8)
        for copy in range(6)
    ]


def test_fingerprints_within_hamming_distance_three_share_lsh_key():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    fingerprints = np.random.default_rng(1).integers(
        -(2**63), 2**63 - 1, len(flip_masks)
    )
    row_indices, keys = golay.compute_lsh_keys(fingerprints)
    flipped_row_indices, flipped_keys = golay.compute_lsh_keys(
        fingerprints ^ np.array(flip_masks, np.uint64).view(np.int64)
    )
    shared_keys = np.intersect1d(
        row_indices << 40 | keys,
        flipped_row_indices << 40 | flipped_keys,
        assume_unique=True,
    )
    assert len(np.unique(shared_keys >> 40)) == len(flip_masks)
    assert len(keys) < 55 * len(fingerprints) and np.count_nonzero(
        np.diff(np.sort(keys))
    ) > 0.999 * len(keys)


def test_skewed_lsh_keys_preserve_all_edges(spark, as_if_large):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(
            base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(40, 64), 6))
        )
        for _ in range(400)
    }
    expected = reference_component_roots(fingerprints)
    assert 10 < len(set(expected.values())) < 390
    roots_df = with_component_roots(
        create_df(spark, fingerprint=sorted(fingerprints)), part_size=50
    )
    assert dict(roots_df.collect()) == expected


def test_connected_components_resolve_long_chains(spark):
    nodes = random.Random(3).sample(range(1000), 120)
    chains = nodes[:100], nodes[100:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert dict(roots_df.collect()) == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


def test_groups_match_brute_force_including_edge_cases(spark, as_if_large):
    rows = (
        make_near_duplicates()
        + make_edge_case_documents()
        + [(500 + n, "The SAME text") for n in range(30)]
        + [(499, "the same\ntext")]
    )
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    assert count_row_values(
        groups_df, "doc_id", "fingerprint", "component_id"
    ) == brute_force_dedup(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = make_near_duplicates() + make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    roots = reference_component_roots({reference_fingerprint(text) for _, text in rows})
    expected = {
        (roots[fingerprint], component_id)
        for _, fingerprint, component_id in brute_force_dedup(rows)
    }
    assert Counter(
        (roots[reference_fingerprint(row.text)], row.doc_id)
        for row in deduped_df.collect()
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
