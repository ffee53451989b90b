"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.words import WORD_PATTERN

Document = tuple[int | None, str | None]

_SYLLABLES = [
    "ba",
    "ken",
    "lo",
    "mi",
    "ra",
    "tu",
    "ser",
    "vin",
    "do",
    "fé",
    "gu",
    "pal",
    "ne",
    "zo",
    "chi",
]
_COMMON_WORDS = ["the", "of", "and", "a", "to", "in", "is", "it"]
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = [
    "key_id",
    "row",
    "score",
    "n_words",
    "fingerprint",
    "spans",
    "ids",
    "start",
    "copy",
    "a.b",
]


def make_prose(seed: int, length: int) -> str:
    """Generate sentences that mix random pseudo-words with common stop words."""
    rng = random.Random(seed)
    words, is_sentence_start = [], True
    for _ in range(length):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else pseudo_word
        word = word.capitalize() if is_sentence_start else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2])[0]
        words.append(word + separator)
        is_sentence_start = "." in separator
    return "".join(words).strip()


def make_low_quality_text(seed: int, length: int) -> str:
    """Generate text with one defect chosen by seed: excess symbols, all caps, menu formatting or repeated words."""
    words = make_prose(seed, length).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:3] for _ in range(length // 3)),
    ][seed % 4]


def insert_insults(text: str, seed: int) -> str:
    """Insert mild placeholder insults at random positions, roughly one per 50 words."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(2 + len(words) // 50):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["numbskull", "blockhead", "dimwit", "oaf"]),
        )
    return " ".join(words)


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank, non-ASCII and very long texts, null IDs, and duplicate IDs and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "Ünï çödé  東京 🙂 x \x00 é It's İ ΟΔΟΣ.\n\n"),
        (9006, make_prose(9006, 30_000)),
        (9007, "x" * 20_000),
        (None, make_prose(9008, 60)),
        (None, None),
        (9009, make_prose(9009, 50)),
        (9009, make_prose(9009, 50)),
        (9010, make_prose(9010, 40)),
        (9010, make_prose(9011, 45)),
        (-(2**63), make_prose(9012, 20)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    rows = list(rows)
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, for order-independent comparison that counts duplicates."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
