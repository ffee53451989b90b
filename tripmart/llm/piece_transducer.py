"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model is compiled into a cascade: a deterministic normaliser; a lexicon, the trie of all pieces,
whose accepting states emit a piece and return to the root; and fallback arcs for out-of-vocabulary
characters, which emit their bytes or the unknown id. Composing the cascade with a text gives a lattice
whose states are text positions, and its shortest path in the tropical semiring (min, +) is the
encoding.

In a unigram model, a piece's weight is its negative log probability. BPE scores are not path weights, so
weights are assigned to pairs of adjacent pieces instead: a sequence is the BPE encoding if and only if BPE
keeps every adjacent pair separate (Berglund and van der Merwe, 2023), so any other pair has infinite
weight. In both cases the ids match those of the ``sentencepiece`` library.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.documents import select_id_and_text
from tripmart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    USER_DEFINED,
    Piece,
    PieceModel,
    read_piece_model,
)
from tripmart.llm.piece_normaliser import SPACE, Normaliser
from tripmart.llm.segments import WorkerSingleton, SegmentCache, to_id_list_array
from tripmart.llm.words import sizes_to_offsets, split_batches, to_utf8_buffer

# SentencePiece constants: the decoded text of an unknown id, the penalty for an out-of-vocabulary character relative
# to the least likely piece, and the bonus per byte after the first for a user-defined piece in a unigram model.
_UNKNOWN_TEXT = " ⁇ "
_FALLBACK_PENALTY = 10.0
_USER_DEFINED_BONUS = 0.1
_NO_PIECE = -1
_PAIR_CACHE_SIZE = 1 << 18


def _decode_piece(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {NORMAL: piece.text, USER_DEFINED: piece.text, CONTROL: ""}
        .get(piece.kind, _UNKNOWN_TEXT)
        .encode()
    )


def _unigram_weight(piece: Piece) -> float:
    return (
        -piece.score
        if piece.kind == NORMAL
        else -_USER_DEFINED_BONUS * (len(piece.text.encode()) - 1)
    )


class _Lexicon:
    """A ``SegmentTokenizer`` for normalised text, backed by a trie of weighted pieces with fallback arcs."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._unmerged = model.verbatim_pattern() if model.merges else None
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._user_ids = {
            piece.text: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == USER_DEFINED
        }
        self._byte_ids = {
            _decode_piece(piece)[0]: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        self._fallback_weight = _FALLBACK_PENALTY - (
            0 if model.merges else min(self._scores.values())
        )
        self._arcs: list[dict[str, int]] = [{}]
        self._accepting: dict[int, tuple[int, float]] = {}
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[:, 0x80:0xC0] = False
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind in (NORMAL, USER_DEFINED):
                self._accepting[self._add_path(piece.text)] = piece_id, (
                    1.0 if model.merges else _unigram_weight(piece)
                )
        self._merge_steps = lru_cache(len(model.pieces))(self._merge_steps)
        self._pair_weight = lru_cache(_PAIR_CACHE_SIZE)(self._pair_weight)

    def _add_path(self, text: str) -> int:
        state = 0
        for character in text:
            state = self._arcs[state].setdefault(character, len(self._arcs))
            if state == len(self._arcs):
                self._arcs.append({})
        for byte_pair in pairwise(text.encode()):
            self._never_joined[byte_pair] = False
        return state

    def _merge_steps(self, piece: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE step building a piece; empty if unreachable."""
        symbols = list(self._model.pieces[piece].text)
        steps = []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -inf:
                return []
            steps.append((best_score, symbols[0], symbols[-1]))
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return [*steps, (-inf, symbols[0], symbols[0])]

    def _pair_weight(self, prev_piece: int, piece: int) -> float:
        """Return 0 if ``piece`` may follow ``prev_piece``, or infinity if BPE would first merge across their boundary."""
        if not self._model.merges:
            return 0.0
        right_steps = self._merge_steps(piece)
        if prev_piece == _NO_PIECE or not right_steps:
            return 0.0 if right_steps else inf
        left_steps = self._merge_steps(prev_piece)
        left_idx = 0
        right_idx = 0
        while True:
            (left_score, _, last), (right_score, first, _) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_score = self._scores.get(last + first, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return inf
            if left_score == right_score == -inf:
                return 0.0
            left_idx, right_idx = (
                (left_idx + 1, right_idx)
                if left_score >= right_score
                else (left_idx, right_idx + 1)
            )

    def _shortest_path(self, text: str) -> list[int]:
        """Return the ids on the shortest path (Viterbi), building the lattice lazily and relaxing arcs by start position."""
        arcs = self._arcs
        accepting = self._accepting
        pair_weight = self._pair_weight
        size = len(text)
        distance = [0.0] + [inf] * size
        backpointers = [(0, _NO_PIECE)] * (size + 1)
        for start in range(size):
            prefix_cost = distance[start]
            prev_piece = backpointers[start][1]
            state = 0
            if (
                arcs[0].get(text[start]) not in accepting
                and prefix_cost + self._fallback_weight < distance[start + 1]
            ):
                distance[start + 1], backpointers[start + 1] = (
                    prefix_cost + self._fallback_weight,
                    (start, _NO_PIECE),
                )
            for end in range(start + 1, size + 1):
                if (state := arcs[state].get(text[end - 1])) is None:
                    break
                if state in accepting:
                    piece, weight = accepting[state]
                    if (
                        cost := prefix_cost + weight + pair_weight(prev_piece, piece)
                    ) < distance[end]:
                        distance[end], backpointers[end] = cost, (start, piece)
        reversed_ids, position = [], size
        while position:
            position, piece = backpointers[position]
            if piece != _NO_PIECE:
                reversed_ids.append(piece)
            elif self._model.byte_fallback:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[position].encode())
                )
            else:
                reversed_ids.append(self._model.unknown_id)
        return reversed_ids[::-1]

    def _path_through_user_pieces(self, text: str) -> list[int]:
        """Split on user-defined pieces, which BPE matches before any merge, and encode the spans between them."""
        parts = self._unmerged.split(text)
        paths = (
            (
                [self._user_ids[part]]
                if part in self._user_ids
                else self._shortest_path(part)
            )
            for part in parts
        )
        return list(chain.from_iterable(paths))

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: character boundaries whose adjacent byte pair occurs in no piece."""
        return self._never_joined.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        encode_segment = (
            self._path_through_user_pieces if self._unmerged else self._shortest_path
        )
        return to_id_list_array(map(encode_segment, segments.to_pylist()))


class PieceTransducer:
    """The compiled transducer cascade, which encodes and decodes one batch at a time."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normaliser = Normaliser(model)
        self._memory = SegmentCache(_Lexicon(model))
        self._spellings = pa.array(
            [*map(_decode_piece, model.pieces), _UNKNOWN_TEXT.encode()],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids of each text. Without byte fallback, consecutive unknown ids are collapsed into one."""
        encoded = self._memory.encode(self._normaliser.rewrite(texts))
        if self._model.byte_fallback:
            return encoded
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        follows_unknown = np.concatenate([[False], ids == self._model.unknown_id])
        follows_unknown[offsets] = False
        keep_mask = (ids != self._model.unknown_id) | ~follows_unknown[:-1]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[offsets], ids[keep_mask]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of ids to text. The inverse cascade is deterministic, so no search is needed."""
        vocab_size = len(self._model.pieces)
        flat_ids = ids.flatten().fill_null(vocab_size).to_numpy()
        data, piece_offsets = to_utf8_buffer(
            self._spellings.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, vocab_size
                )
            )
        )
        text_offsets = piece_offsets[
            np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        ]
        prefix = SPACE if self._model.dummy_prefix else ""
        decoded = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(text_offsets)
        )
        return pa.array(
            [text.removeprefix(prefix).replace(SPACE, " ") for text in decoded],
            pa.string(),
        )


def _load_transducer(
    spark: SparkSession, model_path: str
) -> WorkerSingleton[PieceTransducer]:
    model = read_piece_model(model_path)
    return WorkerSingleton(spark, lambda: PieceTransducer(model))


def encode_documents(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Encode each row, returning ``doc_id``, its piece ``ids`` and ``round_trip``: whether they decode to the input.

    A null or empty text has no ids and counts as a successful round trip. The round trip fails if the text is
    changed by normalisation, produces an unknown id, or contains the whitespace marker U+2581. Ties between
    paths go to the one with the longer last piece. Rows are encoded independently, so null ids and duplicate
    rows are preserved. Other columns are ignored, and empty input produces no rows.
    """
    transducer = _load_transducer(docs_df.sparkSession, model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = transducer.get().encode(batch["text"])
            round_trip = pc.equal(transducer.get().decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    return select_id_and_text(docs_df).mapInArrow(
        encode_batches, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null or empty lists decode to an empty string, and control ids are skipped. A null or unknown id decodes
    to U+2047 surrounded by spaces, and invalid UTF-8 bytes to U+FFFD.
    """
    transducer = _load_transducer(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": transducer.get().decode(batch["ids"]),
                }
            )

    typed_df = encoded_df.selectExpr(
        "cast(doc_id AS long) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return typed_df.mapInArrow(decode_batches, "doc_id long, text string")
