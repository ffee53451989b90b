"""Per-worker tokenization cache for repeated text segments.

A tokenizer never merges characters across certain boundaries, such as the start of a word. Split at those
boundaries, a corpus consists mostly of a few recurring segments, whose token ids can be cached instead of recomputed.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Generic, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tripmart.llm.words import from_utf8_buffer, sizes_to_offsets, to_utf8_buffer

# Together these fix the segment cache at 100 MB per worker. Longer segments are not cached.
_REMEMBERED_SEGMENTS = 1 << 20
_KEY_BYTES = 32
_MOST_IDS = 16
_ID_BYTES = 4
_INVALID_UTF8_BYTE = 0xFF
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Value = TypeVar("Value")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class WorkerSingleton(Generic[Value]):
    """A value that is lazily initialised once per Python worker and reused across tasks.

    ``build`` is broadcast, so it may capture a vocabulary file but nothing that grows with the data.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Value]):
        self._cell = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Value:
        state = self._cell.value
        if "value" not in state:
            state["value"] = pickle.loads(state["build"])()
        return state["value"]


class SegmentTokenizer(Protocol):
    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries between bytes where splitting the text leaves its token ids unchanged.

        The result may depend on the character before the boundary and on the two bytes after it.
        """

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each segment."""


def to_id_list_array(ids: Iterable[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays, taking the next row from ``first`` where ``is_first`` is true and from ``second`` otherwise."""
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def _prefix_mask(width: int, sizes: np.ndarray) -> np.ndarray:
    """Return a mask with ``width`` columns in which the first ``sizes[i]`` entries of row ``i`` are true."""
    return np.tri(width + 1, width, -1, bool).take(sizes, axis=0, mode="clip")


def _to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int, pad_value: int
) -> np.ndarray:
    """Convert a flat array with row offsets to a matrix, truncating or padding each row to ``width``."""
    windows = sliding_window_view(np.pad(values, (0, width)), width)
    return np.where(
        _prefix_mask(width, np.diff(offsets)), windows[offsets[:-1]], pad_value
    )


class SegmentCache:
    """Encodes whole texts, passing only the cache misses to a ``SegmentTokenizer``.

    The cache is direct-mapped: a segment's hash selects a single slot, and comparing its bytes confirms a hit.
    """

    def __init__(self, tokenizer: SegmentTokenizer):
        self._tokenizer = tokenizer
        self._keys = np.zeros((_REMEMBERED_SEGMENTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((_REMEMBERED_SEGMENTS, _MOST_IDS), np.int32)
        self._sizes = np.zeros(_REMEMBERED_SEGMENTS, np.uint8)

    def _segment_ids(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(segments)
        keys = _to_padded_matrix(data, offsets, _KEY_BYTES, _INVALID_UTF8_BYTE).view(
            np.uint64
        )
        fits_key = np.diff(offsets) < _KEY_BYTES
        hashes = reduce(
            lambda acc, word: (acc ^ acc >> 32 ^ word) * _HASH_MULTIPLIER,
            keys.T,
            np.uint64(0),
        )
        slots = (hashes >> 32).view(np.int64) % len(self._keys)
        is_hit = fits_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        sizes = self._sizes[slots[is_hit]]
        padded_ids = self._ids.take(slots[is_hit], axis=0)
        cached_ids = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), padded_ids[_prefix_mask(_MOST_IDS, sizes)]
        )

        computed_ids = self._tokenizer.encode_segments(segments.filter(~is_hit))
        is_cacheable = fits_key[~is_hit] & (
            computed_ids.value_lengths().to_numpy() <= _MOST_IDS
        )
        self._remember(
            slots[~is_hit][is_cacheable],
            keys[~is_hit][is_cacheable],
            computed_ids.filter(is_cacheable),
        )
        return interleave(is_hit, cached_ids, computed_ids)

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: pa.ListArray) -> None:
        slots, first_indices = np.unique(slots, return_index=True)
        offsets = ids.offsets.to_numpy()
        self._keys[slots], self._sizes[slots] = (
            keys[first_indices],
            np.diff(offsets)[first_indices],
        )
        self._ids[slots] = _to_padded_matrix(
            ids.values.to_numpy(), offsets, _MOST_IDS, 0
        )[first_indices]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Return the token ids of each text, followed by ``end_id`` if given. Null texts are treated as empty."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._tokenizer.safe_cuts(data)
        # Never split before a text's last byte: the lookahead for that boundary read into the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_utf8_buffer(data, boundaries).dictionary_encode()
        dictionary_ids = self._segment_ids(segments.dictionary)
        # Arrow's take() is faster on binary arrays than on list arrays.
        packed_ids = from_utf8_buffer(
            dictionary_ids.values.to_numpy().view(np.uint8),
            _ID_BYTES * dictionary_ids.offsets.to_numpy(),
        )
        packed_ids, segment_offsets = to_utf8_buffer(
            packed_ids.view(pa.binary()).take(segments.indices)
        )
        ids = packed_ids.view(np.int32)
        offsets = (
            segment_offsets[np.searchsorted(boundaries, text_offsets)] // _ID_BYTES
        )
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)
