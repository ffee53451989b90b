"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), joined on Golay-code LSH keys.

Fingerprints are deduplicated before the search, then bucketed by LSH key and verified by Hamming distance.
A hot key is split into parts, and each pair of parts is compared in its own bucket. Tasks emit a spanning
forest of the edges they find instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmart.llm import golay
from tripmart.llm.buckets import map_buckets, filter_duplicate_keys
from tripmart.llm.components import find_connected_components, union_components
from tripmart.llm.documents import (
    DOCUMENT_KEY,
    wrap_documents,
    unwrap_documents,
    settle,
)
from tripmart.llm.words import (
    sizes_to_offsets,
    concat_ranges,
    iter_text_slices,
    split_words,
    to_utf8_buffer,
)
from tripmart.operators.skew import lookup_join

_HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    word_buffer, word_offsets = to_utf8_buffer(
        pc.binary_join_element_wise(words.strings(), "", " ")
    )
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    first_word_indices = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_offsets[first_word_indices]
    ends = (
        word_offsets[first_word_indices + np.repeat(shingle_widths, shingle_counts)] - 1
    )
    data = word_buffer.tobytes()
    hashes = np.array(
        [
            xxh64_intdigest(data[start:end], _HASH_SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        "<u8",
    )

    # Count set bits eight at a time, using a per-text histogram of the values at each byte position of the hashes.
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a signed long: the bitwise majority of the XXH64 hashes of a text's shingles.

    ASCII letters are lowercased, and words are joined with a single space. A text shorter than a shingle is
    treated as one shingle; a null text or one with no words has fingerprint zero. A tie gives a 0 bit.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[row_slice], shingle_words)
                    for row_slice in iter_text_slices(texts)
                ]
            )
        )

    return F.arrow_udf(compute_simhash, "long")(text)


def _add_bucket_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = golay.compute_lsh_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _build_spanning_forest(
    candidates: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges by comparing each fingerprint with the later ones in its bucket, one offset at a time."""
    fingerprints = candidates["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bucket_sizes = np.unique(candidates["bucket"].to_numpy(), return_counts=True)[1]
    bucket_ends = np.repeat(sizes_to_offsets(bucket_sizes)[1:], bucket_sizes)
    roots = np.arange(len(nodes))
    active_rows = np.arange(len(bits))
    for offset in count(1):
        if not len(
            active_rows := active_rows[active_rows + offset < bucket_ends[active_rows]]
        ):
            break
        matched_rows = active_rows[
            np.bitwise_count(bits[active_rows] ^ bits[active_rows + offset])
            <= max_distance
        ]
        union_components(
            roots, node_indices[matched_rows], node_indices[matched_rows + offset]
        )
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots][is_non_root]}
    )


def with_component_roots(
    fingerprints_df: DataFrame, max_distance: int = 3, part_size: int = 256
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's connected component.

    The input must be materialised and contain distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the fuzzy keys find distances up to {golay.MAX_DISTANCE}")
    keys_df = fingerprints_df.select("fingerprint").mapInArrow(
        _add_bucket_keys, "key long, fingerprint long"
    )
    candidates_df = (
        filter_duplicate_keys(keys_df, "key", part_size)
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), parts) AS own",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(key, least(own, other), greatest(own, other)) AS bucket",
            "fingerprint",
        )
    )
    edges_df = map_buckets(
        candidates_df,
        partial(_build_spanning_forest, max_distance=max_distance),
        "high long, low long",
    )
    roots_df = find_connected_components(edges_df).toDF("fingerprint", "root")
    return fingerprints_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each row's fingerprint, and each distinct fingerprint's ``root`` and ``first`` row."""
    fingerprints_df = settle(
        wrap_documents(docs).select(
            "doc_id", *DOCUMENT_KEY, simhash("text", shingle_words).alias("fingerprint")
        )
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *DOCUMENT_KEY)
    ).alias("first")
    return fingerprints_df, with_component_roots(
        settle(fingerprints_df.groupBy("fingerprint").agg(first_row)), max_distance
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Duplicate rows share a group,
    as do all null and empty texts. Rows with a null id are matched like any other; a group of only such rows has
    a null ``component_id``. Different texts with the same id are grouped independently by fingerprint. Other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints_df, roots_df = _group_by_fingerprint(docs, shingle_words, max_distance)
    roots_df = settle(roots_df.select("fingerprint", "root", "first.doc_id"))
    component_ids_df = settle(
        roots_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    component_lookup_df = settle(
        roots_df.join(component_ids_df, "root").select("fingerprint", "component_id")
    )
    members_df = lookup_join(
        fingerprints_df.select("doc_id", "fingerprint"),
        component_lookup_df,
        ["fingerprint"],
    )
    return members_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by hashes of the text and
    of the other columns, so the result doesn't depend on row order.
    """
    _, roots_df = _group_by_fingerprint(docs, shingle_words, max_distance)
    retained_keys_df = settle(
        roots_df.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.*")
        .select(DOCUMENT_KEY)
    )
    # Spark also applies the one-row-per-key limit before the shuffle, so heavily duplicated rows don't cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
    )
    return unwrap_documents(
        wrap_documents(docs)
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .join(retained_keys_df, DOCUMENT_KEY),
        docs,
    )
