"""Tests for the rule-based quality filter, compared with a pure-Python reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    count_row_values,
    documents,
    make_low_quality_text,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
    extract_words,
)
from tripmart.llm import quality_rules
from tripmart.llm.documents import settle
from tripmart.llm.quality_rules import (
    BASE_MEASURES,
    jensen_shannon_distance,
    apply_quality_rules,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_base_metrics_match_reference_implementation(spark, as_if_large):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é🙂 ", "<#> ", "a\n", "\n", " \n", "a\r\n", "\x85"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_documents()
    text_at_threshold = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    rows += [(200, text_at_threshold), (201, text_at_threshold.replace(" 39", ""))]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 0, "xx")
    )
    result_df = apply_quality_rules(docs)
    expected = Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        count_row_values(result_df, "doc_id", *BASE_MEASURES, "base_failed") == expected
    )
    assert result_df.where("kept IS NULL OR base_failed AND kept").isEmpty()


def test_keeps_prose_and_rejects_per_language_outliers(spark):
    def to_pseudo_language(text: str) -> str:
        return text.translate(str.maketrans("aeiot", "uoeak"))

    rows = [(n, make_prose(n, 15 + 3 * n), "xx") for n in range(100)]
    rows += [(n, to_pseudo_language(make_prose(n, 200)), "yy") for n in range(100, 130)]
    rows += [
        (130, to_pseudo_language(make_prose(130, 300)), None),
        (131, make_low_quality_text(0, 200), "rare"),
        (132, "|| ".join("abcdefghijk"), "xx"),
    ]
    rows += [(n, make_low_quality_text(n, 200), "xx") for n in range(200, 208)] + [
        (208, to_pseudo_language(make_prose(208, 300)), "xx")
    ]
    results = apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ).collect()
    assert {row.doc_id for row in results if not row.kept} == set(range(200, 209))
    by_id = {row.doc_id: row for row in results}
    assert all(
        by_id[n].word_distance is None and by_id[n].character_distance is None
        for n in (130, 131, 132)
    )
    assert by_id[208].character_distance < 0.2 < 0.35 < by_id[208].word_distance


def test_jensen_shannon_distance_matches_known_values(spark):
    rows = [([4, 0], [0.0, 1.0]), ([1, 3], [0.25, 0.75]), ([4, 0], [0.5, 0.5])]
    df = spark.createDataFrame(rows, "counts array<int>, shares array<double>")
    actual = df.select(
        jensen_shannon_distance(df.counts, F.lit(4), df.shares)
    ).collect()
    assert [value for (value,) in actual] == pytest.approx(
        [1, 0, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_uses_no_python_udfs_and_handles_empty_input(spark, monkeypatch):
    intermediate_dfs = []
    monkeypatch.setattr(
        quality_rules, "settle", lambda df: intermediate_dfs.append(df) or settle(df)
    )
    result_df = apply_quality_rules(documents(spark, []))
    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in [*intermediate_dfs, result_df]
    )
    assert result_df.isEmpty() and not any(
        name in plans for name in ("Python", "Pandas", "InArrow")
    )
