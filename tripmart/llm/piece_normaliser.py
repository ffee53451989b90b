"""SentencePiece normalisation, the first transducer in the cascade: apply the character map, then whitespace rules.

The character map, such as NFKC, is a deterministic automaton over UTF-8 bytes whose accepting states emit
a replacement. Matching is vectorised over a whole batch of texts: a traversal starts at every byte, and
all traversals advance in lockstep until none has a valid transition.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.piece_model import PieceModel
from tripmart.llm.words import (
    from_utf8_buffer,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_utf8_buffer,
)

# SentencePiece's whitespace marker.
SPACE = "▁"

# A serialised map contains the automaton's size in bytes, the automaton as a double-array trie of 32-bit
# units, and the null-terminated replacement strings. The bit masks select a unit's incoming arc label, its
# accepting flag, and its replacement offset.
_UNIT_BYTES = 4
_LABEL = 0x800000FF
_ACCEPTS = 0x100
_REPLACEMENT = 0x7FFFFFFF


class CharacterMap:
    """Applies a map's rules by leftmost-longest matching. Text matching ``verbatim_pattern`` is left unchanged."""

    def __init__(self, serialised_map: bytes, verbatim_pattern: re.Pattern[str] | None):
        trie_end = _UNIT_BYTES + int.from_bytes(serialised_map[:_UNIT_BYTES], "little")
        self._units = np.frombuffer(serialised_map[_UNIT_BYTES:trie_end], "<u4").astype(
            np.int64
        )
        offsets = self._units >> 10 << (self._units >> 6 & 8)
        self._targets = np.arange(len(self._units)) ^ offsets
        self._replacements = np.frombuffer(serialised_map[trie_end:], np.uint8)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)
        self._verbatim = verbatim_pattern and re.compile(
            f"(?={verbatim_pattern.pattern})".encode()
        )

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each byte (0 if none) and its replacement offset."""
        lengths, replacement_offsets = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        states = self._targets[0]
        text_ends = offsets[offsets_to_row_indices(offsets) + 1]
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            arcs = states ^ labels
            has_arc = self._units[arcs] & _LABEL == labels
            starts = starts[has_arc]
            arcs = arcs[has_arc]
            depth = depth + 1
            states = self._targets[arcs]
            is_accepting = self._units[arcs] & _ACCEPTS != 0
            lengths[starts[is_accepting]] = depth
            replacement_offsets[starts[is_accepting]] = (
                self._units[states[is_accepting]] & _REPLACEMENT
            )
            in_bounds = starts + depth < text_ends[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
        return lengths, replacement_offsets

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the map to a batch of texts.

        Each input byte emits a slice of the concatenated text and replacement buffers: the original text,
        a rule's replacement, or nothing.
        """
        data, offsets = to_utf8_buffer(texts)
        lengths, replacement_offsets = self._longest_matches(data, offsets)
        source_offsets = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        match_starts = np.flatnonzero(lengths)
        replacement_starts = replacement_offsets[match_starts]
        source_offsets[match_starts] = len(data) + replacement_starts
        sizes[match_starts] = (
            self._replacement_ends[
                np.searchsorted(self._replacement_ends, replacement_starts)
            ]
            - replacement_starts
        )
        if self._verbatim:
            for text_start, text_end in pairwise(offsets.tolist()):
                for match in self._verbatim.finditer(data.data, text_start, text_end):
                    pos = match.start()
                    source_offsets[pos], sizes[pos], lengths[pos] = (
                        pos,
                        len(match[1]),
                        len(match[1]),
                    )
        last_match_end = 0
        match_starts = np.flatnonzero(lengths > 1)
        for start, length in zip(match_starts.tolist(), lengths[match_starts].tolist()):
            if start >= last_match_end:
                last_match_end = start + length
                sizes[start + 1 : last_match_end] = 0
        output = np.concatenate([data, self._replacements])[
            concat_ranges(source_offsets, sizes)
        ]
        return from_utf8_buffer(output, sizes_to_offsets(sizes)[offsets])


class Normaliser:
    """Normalises text. The transducer is deterministic, so composition reduces to rewriting the whole batch."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._map = (
            CharacterMap(model.character_map, model.verbatim_pattern())
            if model.character_map
            else None
        )

    def rewrite(self, texts: pa.Array) -> pa.Array:
        is_empty = pc.equal(texts, "")
        if self._map:
            texts = self._map.rewrite(texts)
        if self._model.squeeze_spaces:
            texts = pc.replace_substring_regex(
                pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), " " + SPACE), "  +", " "
            )
            is_empty = pc.equal(texts, "")
        if self._model.dummy_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, " ", SPACE)
