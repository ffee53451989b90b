"""Vectorized word splitting for Arrow text batches, using flat arrays to avoid per-word Python overhead."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = string.whitespace
WHITESPACE_AND_PUNCTUATION = string.whitespace + string.punctuation

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of this size.
_SLICE_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices covering a few megabytes of text each, or more if a single text is larger."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones based on the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        if batch.num_rows
        for row_slice in iter_text_slices(batch["text"])
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of ``to_utf8_buffer``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def bytes_isin(data: np.ndarray, byte_values: Iterable[int]) -> np.ndarray:
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_values)] = True
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flat array whose rows are delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the ranges, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class WordSpans(NamedTuple):
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``[bounds[t], bounds[t + 1])``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return from_utf8_buffer(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def encoded(self, fold_case: bool = False) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's code and the batch's vocabulary."""
        dictionary_array = self.strings().dictionary_encode()
        codes = dictionary_array.indices.to_numpy()
        if fold_case:
            dictionary_array = pc.utf8_lower(
                dictionary_array.dictionary
            ).dictionary_encode()
            codes = dictionary_array.indices.to_numpy()[codes]
        return codes.astype(np.int64), dictionary_array.dictionary

    def tally(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and count of each distinct (text, word) pair, ordered by text."""
        pairs, counts = np.unique(
            offsets_to_row_indices(self.bounds) << 32 | codes, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array, separators: str = WHITESPACE) -> WordSpans:
    """Split texts into words, the maximal runs of characters not in the ASCII ``separators``. Null texts have no words."""
    data, text_offsets = to_utf8_buffer(texts)
    is_word_byte = np.concatenate(
        [[False], ~bytes_isin(data, separators.encode()), [False]]
    )
    is_boundary = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & is_word_byte[1:])
    ends = np.flatnonzero(is_boundary & is_word_byte[:-1])
    return WordSpans(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
