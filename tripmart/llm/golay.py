"""Locality-sensitive hashing (LSH) keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the code's 4,096 codewords. Decoding a word
and its one-bit neighbours gives one or six codeword indices, and so a few short keys that nearby words share.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, then by the
pigeonhole principle either one segment is equal and another differs in at most one bit, or each
segment differs in exactly one. The keys cover both cases. There are about 50 per fingerprint, of 33
to 36 bits, so two unrelated fingerprints collide with a probability of about 2 in 100 million.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# The (23, 12, 7) code and its generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_LENGTH = 23
_INDEX_BITS = 12
_GENERATOR = 0b110001110101
_CHECK_BITS = _LENGTH - _INDEX_BITS
_MAX_NEARBY_CODEWORDS = 6
# Bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_FAMILY_SHIFT = 3 * _INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Build a table from syndrome to the XOR masks that reach each nearby codeword, nearest first, padded with -1."""
    bit_masks = [1 << bit for bit in range(_LENGTH)]
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_patterns = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    neighbour_corrections = (
        error_patterns[_compute_syndromes(error_patterns[:, None] ^ bit_masks)]
        ^ bit_masks
    )
    table = np.full((len(error_patterns), _MAX_NEARBY_CODEWORDS), -1, np.int32)
    for row, nearest, others in zip(
        table, error_patterns.tolist(), neighbour_corrections.tolist()
    ):
        corrections = list(dict.fromkeys([nearest, *others]))
        row[: len(corrections)] = corrections
    return table


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return six codeword indices per word and a validity mask. Words at most one bit apart share a valid index.

    Of two words one bit apart, exactly one has odd parity, so only odd-parity words need their neighbours' codewords.
    """
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    valid_mask = corrections >= 0
    valid_mask[np.bitwise_count(words) % 2 == 0, 1:] = False
    return (words[:, None] ^ corrections) >> _CHECK_BITS, valid_mask


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and LSH keys. Signed 64-bit fingerprints within ``MAX_DISTANCE`` bits share a key."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices, valid_masks = zip(*map(nearby_indices, segments))

    def extend_keys(
        rows: np.ndarray, keys: np.ndarray, segment: int
    ) -> tuple[np.ndarray, np.ndarray]:
        key_idx, candidate_idx = np.nonzero(valid_masks[segment][rows])
        return (
            rows[key_idx],
            keys[key_idx] << _INDEX_BITS
            | indices[segment][rows[key_idx], candidate_idx],
        )

    all_rows = np.arange(len(fingerprints))
    all_fuzzy = all_rows, np.zeros_like(fingerprints)
    for segment in range(len(segments)):
        all_fuzzy = extend_keys(*all_fuzzy, segment)
    one_exact = [
        extend_keys(all_rows, segments[exact], fuzzy)
        for exact, fuzzy in permutations(range(len(segments)), 2)
    ]
    rows, keys = zip(all_fuzzy, *one_exact)
    return np.concatenate(rows), np.concatenate(
        [family << _FAMILY_SHIFT | key for family, key in enumerate(keys)]
    )
