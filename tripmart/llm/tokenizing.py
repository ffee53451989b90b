"""Tokenization from a Hugging Face ``tokenizers`` file, producing the same token ids as the library."""

from __future__ import annotations

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripmart.llm.segments import (
    WorkerSingleton,
    SegmentCache,
    to_id_list_array,
    interleave,
)
from tripmart.llm.words import from_utf8_buffer, bytes_isin, to_utf8_buffer

# The two public (normalizer, pre-tokenizer) configurations for which the split points below are safe:
# byte-level words with a leading space, and lowercased words with whitespace removed.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_NORMALIZER_CONFIGS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": _WORD_SPLIT_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_KNOWN_PRETOKENIZATIONS = [
    (None, _BYTE_LEVEL_CONFIG),
    (
        {"type": "Sequence", "normalizers": _NORMALIZER_CONFIGS},
        {
            "type": "Sequence",
            "pretokenizers": [
                _WORD_SPLIT_CONFIG,
                _BYTE_LEVEL_CONFIG | {"use_regex": False},
            ],
        },
    ),
]
# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"
# In UTF-8, every Unicode whitespace or control character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin-1 and basic Cyrillic letters, which take two bytes in UTF-8 and remain letters when lowercased.
_TWO_BYTE_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x100), *range(0x400, 0x480)]))
)
_IS_TWO_BYTE_LETTER = np.isin(
    np.arange(1 << 16), np.frombuffer(_TWO_BYTE_LETTERS.encode(), ">u2")
)
_PLAIN_WORD_PATTERN = f"^ [A-Za-z{_TWO_BYTE_LETTERS}]+$"
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()
_CASE_CONVERTERS = (bytes.lower, bytes.upper)
_TEXTS_PER_CALL, _WORDS_PER_LINE = 64, 64


def _is_plain_token(added_token: dict) -> bool:
    """Return whether the token contains only visible ASCII and is matched regardless of context."""
    needs_context = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return not needs_context and all(
        "!" <= character <= "~" for character in added_token["content"]
    )


class HuggingFaceTokenizer:
    """A ``SegmentTokenizer`` that falls back to encoding whole texts for unrecognized tokenizer configurations."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        self._may_cut = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _KNOWN_PRETOKENIZATIONS and all(
            map(_is_plain_token, config["added_tokens"])
        )
        # Added tokens are extracted before pre-tokenization, so they are never split and they terminate the preceding text.
        added_tokens = [
            convert_case(token["content"].encode())
            for token in config["added_tokens"]
            for convert_case in _CASE_CONVERTERS
        ]
        self._ends_a_word = set(_PUNCTUATION_AND_DIGITS).difference(*added_tokens)
        self._opens_no_word = {
            *_WHITESPACE_LEAD_BYTES,
            *(token[0] for token in added_tokens),
        }
        self._end_mark = config["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._is_marked[token_id] = (
                token.endswith(self._end_mark)
                if self._end_mark
                else token.startswith(_BYTE_LEVEL_SPACE)
            )

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte boundaries where the text can be split without changing its tokenization.

        Splits fall between a letter and punctuation or a digit, at the end of a line, and at the last space or
        newline before a word. The space stays attached to the word, while the newline becomes its own segment.
        """
        is_letter_end = bytes_isin(data, string.ascii_letters.encode()).copy()
        multibyte_starts = np.flatnonzero(data >= 0xC0)
        is_letter_end[multibyte_starts + 1] = _IS_TWO_BYTE_LETTER[
            data[multibyte_starts].astype(np.uint16) << 8 | data[multibyte_starts + 1]
        ]
        can_start_word = ~bytes_isin(data, self._opens_no_word)
        is_newline = data == ord("\n")
        split_mask = is_letter_end[:-1] & bytes_isin(data[1:], self._ends_a_word)
        split_mask |= (
            is_letter_end[:-1] & is_newline[1:] | is_newline[:-1] & can_start_word[1:]
        )
        split_mask[:-1] |= (is_newline | (data == ord(" ")))[1:-1] & can_start_word[2:]
        return split_mask & self._may_cut

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return to_id_list_array(
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in encode(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as concatenated lines, then split the ids at the tokens' word boundary markers.

        This costs half as much as encoding each word separately.
        """
        data, offsets = to_utf8_buffer(words)
        lines = from_utf8_buffer(data, np.append(offsets[::_WORDS_PER_LINE], len(data)))
        ids = self._encode_each(lines.to_pylist()).values.to_numpy()
        marker_positions = np.flatnonzero(self._is_marked[ids])
        if len(marker_positions) != len(words):
            return self._encode_each(words.to_pylist())
        offsets = (
            np.append(0, marker_positions + 1)
            if self._end_mark
            else np.append(marker_positions, len(ids))
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        is_word = (
            pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._may_cut
        )
        words = segments.filter(is_word)
        other_segments = segments.filter(~is_word)
        return interleave(
            is_word,
            self._encode_words(words),
            self._encode_each(other_segments.to_pylist()),
        )


def load_tokenizer(spark: SparkSession, path: str) -> WorkerSingleton[SegmentCache]:
    """Read a tokenizer file on the driver, so that executors do not need a local copy.

    No special tokens are added. A special token that appears literally in a text is encoded as its own id,
    matching the library's default behavior.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return WorkerSingleton(
        spark, lambda: SegmentCache(HuggingFaceTokenizer(tokenizer_json))
    )
