"""Tests that segment and transducer encoding match the reference tokenizers applied to whole texts."""

from __future__ import annotations

import json
import random
import struct
import unicodedata
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    count_row_values,
    documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
)
from tripmart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    read_piece_model,
)
from tripmart.llm.piece_normaliser import Normaliser
from tripmart.llm.piece_transducer import (
    PieceTransducer,
    decode_documents,
    encode_documents,
)
from tripmart.llm.segments import SegmentCache, resolve_tokenizer_path
from tripmart.llm.tokenizing import HuggingFaceTokenizer

# Random texts are built from these fragments to cover every pair of adjacent character classes.
_FRAGMENTS = [
    *"     \n\t\r.,;:!?'-=<|>aeinrstAZ019éßΣİ東🙂▁\x00\x1c\x85\xa0́  　\U000e0041",
    *[
        "the",
        "ing",
        "'s",
        "'ll",
        "aaaa",
        "====",
        " " * 19,
        "tion",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ],
    *[
        "\n\n",
        "\r\n",
        "###",
        "_",
        "(",
        "×",
        "÷",
        "Ö",
        "ÿ",
        "Ж",
        "я",
        "\u0338",
        "<|EndOfText|>",
        "<|startoftext|>",
    ],
]


def make_random_texts(count: int = 3000) -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)
    ] + [make_prose(5, 2000)]


def field(field_number: int, payload: bytes | int) -> bytes:
    """Encode a single protobuf field."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    if isinstance(payload, int):
        return encode_varint(field_number << 3) + encode_varint(payload)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def write_small_model(
    output_dir: Path,
    use_bpe: bool = False,
    byte_fallback: bool = True,
    rules: str = "identity",
    squeeze_spaces: bool = True,
    extra_pieces: Sequence[tuple[str, float, int]] = (),
) -> str:
    """Write a SentencePiece model with synthetic pieces and scores and a built-in normalisation rule; return its path."""
    rng = random.Random(6)
    vocab = sorted(
        {"".join(rng.choices("▁aeinrst", k=rng.randint(1, 4))) for _ in range(400)}
        | set("▁aeinrst")
    )
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]
    pieces += [
        *[(text, -rng.randint(512, 4096) / 256, NORMAL) for text in vocab],
        *extra_pieces,
    ]
    entries = [
        field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    trainer_spec = field(3, 2 if use_bpe else 1) + field(35, byte_fallback)
    path = output_dir / "small.model"
    path.write_bytes(
        b"".join(field(1, entry) for entry in entries)
        + SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        + field(2, trainer_spec)
        + field(3, field(3, True) + field(4, squeeze_spaces) + field(5, True))
    )
    return str(path)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segment_encoding_matches_whole_text_encoding(name, monkeypatch):
    monkeypatch.setattr("tripmart.llm.segments._REMEMBERED_SEGMENTS", 2000)
    texts = make_random_texts()
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    cache = SegmentCache(HuggingFaceTokenizer(reference.to_str()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert cache.encode(pa.array(texts)).to_pylist() == expected
    assert cache.encode(pa.array(texts)[7:], end_id=9).to_pylist() == [
        [*ids, 9] for ids in expected[7:]
    ]


def test_splits_words_from_punctuation_and_newlines():
    tokenizer_json = Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    data = "Café### süß.\n\nNext\nline  end\n\n<|endoftext|>".encode()
    boundaries = (
        np.flatnonzero(
            HuggingFaceTokenizer(tokenizer_json).safe_cuts(
                np.frombuffer(data, np.uint8)
            )
        )
        + 1
    )
    segments = [
        data[start:end].decode() for start, end in pairwise([0, *boundaries, len(data)])
    ]
    assert segments == [
        "Café",
        "###",
        " süß",
        ".\n",
        "\n",
        "Next",
        "\n",
        "line ",
        " end",
        "\n\n<|endoftext|>",
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_unaffected_by_adjacent_texts_and_cache_collisions(name, monkeypatch):
    monkeypatch.setattr("tripmart.llm.segments._REMEMBERED_SEGMENTS", 1)
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    cache = SegmentCache(HuggingFaceTokenizer(reference.to_str()))
    texts = [
        "\x00" * 32,
        "end\n\n",
        "Next",
        "x" * 31,
        "x" * 32,
        "x" * 33,
        "x",
        "x\x00",
        "\U000e0041" * 7,
        "",
        " a",
    ]
    for batch in [texts, *([text] for text in texts for _ in range(2))]:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert cache.encode(pa.array(batch)).to_pylist() == expected


def test_encodes_words_individually_without_end_of_word_suffix():
    config = json.loads(
        Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    config["model"]["end_of_word_suffix"] = None
    reference = Tokenizer.from_str(json.dumps(config))
    text = make_prose(7, 100)
    actual = SegmentCache(HuggingFaceTokenizer(reference.to_str())).encode(
        pa.array([text])
    )
    assert actual.to_pylist() == [reference.encode(text, add_special_tokens=False).ids]


def test_unsupported_pre_tokenizer_falls_back_to_library():
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference = Tokenizer.from_str(json.dumps(config))
    text = make_prose(7, 100)
    actual = SegmentCache(HuggingFaceTokenizer(reference.to_str())).encode(
        pa.array([text])
    )
    assert actual.to_pylist() == [reference.encode(text).ids]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_shortest_path_encoding_matches_sentencepiece(tmp_path, kind):
    path = (
        resolve_tokenizer_path("piece_bpe_32k.model")
        if kind == "bpe"
        else write_small_model(tmp_path)
    )
    reference = SentencePieceProcessor(model_file=path)
    transducer = PieceTransducer(read_piece_model(path))
    rng = random.Random(8)
    texts = make_random_texts() + reference.decode(
        [rng.choices(range(259, len(reference)), k=4) for _ in range(3000)]
    )
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    no_metaspace = pa.array(["▁" not in text for text in texts])
    assert transducer.decode(ids.filter(no_metaspace)).to_pylist() == list(
        map(reference.decode, ids.filter(no_metaspace).to_pylist())
    )


@pytest.mark.parametrize("squeeze_spaces", [True, False])
@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_normalisation_matches_sentencepiece(tmp_path, rules, squeeze_spaces):
    path = write_small_model(tmp_path, rules=rules, squeeze_spaces=squeeze_spaces)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    texts = [characters[start : start + 7] for start in range(0, len(characters), 7)]
    texts += [
        unicodedata.normalize("NFD", characters),
        *make_random_texts(),
        "e",
        "\u0301",
        "",
        "\x01",
    ]
    actual = Normaliser(read_piece_model(path)).rewrite(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_file=path).normalize(
        texts
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("merges", [True, False])
def test_normalised_characters_user_pieces_and_unknown_ids_match_sentencepiece(
    tmp_path, merges, byte_fallback
):
    user_pieces = [
        (text, 0, USER_DEFINED) for text in ["<|endoftext|>", "<|", "ﬁn", "tion", "\n"]
    ]
    path = write_small_model(
        tmp_path, merges, byte_fallback, "nmt_nfkc", extra_pieces=user_pieces
    )
    reference = SentencePieceProcessor(model_file=path)
    transducer = PieceTransducer(read_piece_model(path))
    texts = [*make_random_texts(), "ﬁne ﬁr ｔｉｏｎ", "東京", "東京", ""]
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    no_metaspace_ids = ids.filter(pa.array(["▁" not in text for text in texts]))
    assert transducer.decode(no_metaspace_ids).to_pylist() == list(
        map(reference.decode, no_metaspace_ids.to_pylist())
    )
    assert transducer.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_encodes_edge_case_documents_with_normalisation(spark, tmp_path):
    path = write_small_model(tmp_path, byte_fallback=False, rules="nmt_nfkc")
    rows = make_edge_case_documents()
    reference = SentencePieceProcessor(model_file=path)
    actual = Counter(
        (row.doc_id, tuple(row.ids))
        for row in encode_documents(documents(spark, rows), path).collect()
    )
    assert actual == Counter(
        (doc_id, tuple(reference.encode(text or ""))) for doc_id, text in rows
    )


def test_rejects_model_with_unused_pieces(tmp_path):
    with pytest.raises(ValueError, match="unused pieces"):
        read_piece_model(write_small_model(tmp_path, extra_pieces=[("xyz", 0, UNUSED)]))


def test_edge_case_documents_round_trip(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rows = make_edge_case_documents()
    reference = SentencePieceProcessor(model_file=path)
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, [*rows, (1, "a▁b")])), path
    )
    expected = Counter(
        (doc_id, tuple(reference.encode(text or "")), True) for doc_id, text in rows
    )
    expected[1, tuple(reference.encode("a b")), False] = 1
    assert (
        Counter(
            (row.doc_id, tuple(row.ids), row.round_trip) for row in encoded_df.collect()
        )
        == expected
    )
    decoded_df = decode_documents(encoded_df.filter("round_trip"), path)
    assert count_row_values(decoded_df, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decodes_edge_case_ids_and_empty_input(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rows = [(1, None), (2, [1, 2]), (3, [None, 99_999]), (4, [258])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert dict(decode_documents(encoded_df, path).collect()) == {
        1: "",
        2: "",
        3: " ⁇  ⁇ ",
        4: "�",
    }
    assert decode_documents(
        encode_documents(documents(spark, []), path), path
    ).isEmpty()
