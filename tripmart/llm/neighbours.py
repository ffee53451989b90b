"""Maximum inner product search using randomly rotated one-bit quantisation (Gao and Long, 2024).

Each vector is centred, normalised and randomly rotated, then quantised to the signs of its coordinates
plus two scalars: its distance from the centroid, and its alignment with the sign vector. These give an
unbiased estimate of any inner product, with an error bound independent of the data distribution.
Only vectors whose upper bound reaches a query's k-th best exact score are reranked at full precision.

Both the index and the queries are partitioned into blocks of bounded size, and each pair of blocks is one
group of a cogroup. Nothing is broadcast or collected, so neither side has to fit on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.documents import settle
from tripmart.llm.words import from_utf8_buffer, to_utf8_buffer

_INDEX_SCHEMA = (
    "vec_id long, embedding array<double>, code binary, radius double, alignment double"
)
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
# Number of array elements a task processes per chunk.
_CELLS_PER_STEP = 1 << 20


def _matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, avoiding overflow and underflow from squaring components."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


@dataclass(frozen=True)
class Quantiser:
    """One-bit quantiser with a centroid per dimensionality. Tasks rebuild the rotation matrix from the seed."""

    centres: dict[int, np.ndarray]
    least_bits: int
    seed: int

    def centre(self, dimensions: int) -> np.ndarray:
        return self.centres.get(dimensions, np.zeros(dimensions))

    def rotation(self, dimensions: int) -> np.ndarray:
        """Return a matrix with orthonormal rows, equivalent to zero-padding a vector to the code length and rotating it."""
        num_bits = 64 * math.ceil(max(dimensions, self.least_bits) / 64)
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((num_bits, dimensions))
        )
        return (q * np.sign(np.diag(r))).T

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for dimensions in np.unique(sizes).tolist():
                rows = batch.filter(sizes == dimensions)
                unit_vectors, radius = _normalise_vectors(
                    _matrix(rows["embedding"]) - self.centre(dimensions)
                )
                rotated = unit_vectors @ self.rotation(dimensions)
                bits = np.packbits(rotated > 0, axis=1)
                code = from_utf8_buffer(
                    bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
                ).view(pa.binary())
                alignment = np.where(
                    radius > 0,
                    np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]),
                    1,
                )
                yield pa.record_batch(
                    [*rows.columns, code, radius, alignment],
                    [*rows.column_names, "code", "radius", "alignment"],
                )


@dataclass(frozen=True)
class VectorIndex:
    rows: DataFrame
    quantiser: Quantiser


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return one valid ``embedding`` per ``vec_id``.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or has a null or non-finite
    component. The remaining rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    return (
        vectors_df.selectExpr(
            "cast(vec_id AS long) AS vec_id",
            "cast(embedding AS array<double>) AS embedding",
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def build_index(
    vectors_df: DataFrame, least_bits: int = 256, sample_size: int = 2048, seed: int = 0
) -> VectorIndex:
    """Index all valid vectors. Centroids only tighten the error bounds, so they are estimated from a bounded sample."""
    valid_df = filter_valid_vectors(vectors_df)
    sample = (
        valid_df.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sizes = sample.value_lengths().to_numpy()
    centroids = {
        size: _matrix(sample.filter(sizes == size)).mean(axis=0)
        for size in np.unique(sizes).tolist()
    }
    quantiser = Quantiser(centroids, least_bits, seed)
    return VectorIndex(
        settle(valid_df.mapInArrow(quantiser.encode, _INDEX_SCHEMA)), quantiser
    )


def _compute_exact_scores(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products pair by pair, since a matrix product could round identical vectors differently."""
    scores = np.empty(len(query_idx))
    chunk_size = max(1, _CELLS_PER_STEP // vectors.shape[1])
    for start in range(0, len(scores), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = (queries[query_idx[chunk]] * vectors[vector_idx[chunk]]).sum(
            axis=1
        )
    return scores


def _search_block(
    asking: pa.Table, block: pa.Table, quantiser: Quantiser, k: int, confidence: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if asking.num_rows and block.num_rows:
        batches = (table.combine_chunks().to_batches()[0] for table in (asking, block))
        results += _top_k_in_block(*batches, quantiser, k, confidence)
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _top_k_in_block(
    asking: pa.RecordBatch,
    block: pa.RecordBatch,
    quantiser: Quantiser,
    k: int,
    confidence: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    vector_ids = block["vec_id"].to_numpy()
    vectors = _matrix(block["embedding"])
    radius = block["radius"].to_numpy()
    alignment = block["alignment"].to_numpy()
    centroid = quantiser.centre(vectors.shape[1])
    rotation = quantiser.rotation(vectors.shape[1])
    num_bits = rotation.shape[1]
    signs = (
        2
        * np.unpackbits(to_utf8_buffer(block["code"])[0])
        .reshape(-1, num_bits)
        .astype(np.float32)
        - 1
    )
    correction = radius / (alignment * math.sqrt(num_bits))
    error_bound = (
        confidence
        * radius
        * np.sqrt(np.maximum(1 - alignment**2, 0) / (num_bits - 1))
        / alignment
    )

    chunk_size = max(1, _CELLS_PER_STEP // len(vector_ids))
    for start in range(0, asking.num_rows, chunk_size):
        chunk = asking[start : start + chunk_size]
        query_ids = chunk["vec_id"].to_numpy()
        queries = _matrix(chunk["embedding"])
        unit_queries, norms = _normalise_vectors(queries)
        estimates = (unit_queries @ rotation).astype(np.float32) @ signs.T * correction
        upper_bounds = (queries @ centroid)[:, None] + norms[:, None] * (
            estimates + error_bound
        )

        # Score the top candidates first to set the pruning threshold. Use the (k + 1)-th best, as one may be a self-match.
        shortlist = np.argpartition(
            -upper_bounds, min(4 * k, len(vector_ids) - 1), axis=1
        )[:, : 4 * k]
        shortlist_query_idx = np.repeat(np.arange(len(queries)), shortlist.shape[1])
        shortlist_scores = _compute_exact_scores(
            queries, vectors, shortlist_query_idx, shortlist.ravel()
        ).reshape(shortlist.shape)
        rerank_mask = (
            upper_bounds >= np.sort(shortlist_scores, axis=1)[:, -k - 1 :][:, :1]
        )
        rerank_mask[shortlist_query_idx, shortlist.ravel()] = True

        query_idx, vector_idx = np.nonzero(
            rerank_mask & (query_ids[:, None] != vector_ids)
        )
        scores = _compute_exact_scores(queries, vectors, query_idx, vector_idx)
        order = np.lexsort((vector_ids[vector_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield query_ids[query_idx[top_k]], vector_ids[vector_idx[top_k]], scores[top_k]


def _count_blocks(vectors_df: DataFrame, block_numbers: int, row_size: Column) -> int:
    return max(
        1, math.ceil((vectors_df.agg(F.sum(row_size)).first()[0] or 0) / block_numbers)
    )


def search(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    block_numbers: int = 4 << 20,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for each valid vector in ``queries_df``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision; ties go
    to the smaller id. A query's candidates are all indexed vectors with the same dimensionality and a different
    id. If there are fewer than ``k`` they are all returned, and a query with none produces no rows. Other
    columns are ignored, and empty input produces no rows.

    The error bound is ``confidence`` standard deviations wide; at 3 a true neighbour is missed less than
    once in 700 times. ``block_numbers`` is the target block size, counted in vector components plus code bits.
    """
    queries_df = settle(filter_valid_vectors(queries_df))
    row_size = F.size("embedding") + index.quantiser.least_bits
    num_query_blocks, num_index_blocks = (
        _count_blocks(df, block_numbers, row_size) for df in (queries_df, index.rows)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        return df.selectExpr(
            "*",
            "size(embedding) AS dimensions",
            f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}",
            f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
        ).groupBy("dimensions", "query_block", "index_block")

    search_block_pair = partial(
        _search_block, quantiser=index.quantiser, k=k, confidence=confidence
    )
    return (
        group_by_block_pair(
            queries_df, "query_block", num_query_blocks, "index_block", num_index_blocks
        )
        .cogroup(
            group_by_block_pair(
                index.rows,
                "index_block",
                num_index_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(
            lambda asking, block: search_block_pair(asking, block), _CANDIDATE_SCHEMA
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            ),
        )
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
