"""Tests for substring deduplication, compared with a brute-force n-gram count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    Document,
    documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
    extract_words,
)
from tripmart.llm.substring_dedup import remove_duplicate_substrings


def brute_force_dedup(rows: list[Document], window: int) -> Counter:
    """Return a Counter of the expected (doc ID, word count, removed count, remaining words) for each row."""
    doc_words = [extract_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    result = Counter()
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        result[
            doc_id,
            len(words),
            len(removed),
            tuple(word for i, word in enumerate(words) if i not in removed),
        ] += 1
    return result


def found(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(extract_words(row.text)))
        for row in df.collect()
    )


@pytest.mark.parametrize(
    ("window", "anchor_words", "bucket_size"), [(9, 3, 512), (9, 2, 3), (8, 8, 2)]
)
def test_matches_brute_force_on_three_word_vocabulary(
    spark, as_if_large, window, anchor_words, bucket_size
):
    rng = random.Random(window + anchor_words)
    rows = [
        (n, " ".join(rng.choices(["a", "b", "é"], k=rng.randint(0, 70))))
        for n in range(60)
    ]
    expected = brute_force_dedup(rows, window)
    assert 0.2 < sum(key[2] for key in expected) / sum(key[1] for key in expected) < 0.8
    assert (
        found(
            remove_duplicate_substrings(
                documents(spark, rows), window, anchor_words, bucket_size
            )
        )
        == expected
    )


def test_removes_hot_passages_and_longer_pairwise_matches(spark, as_if_large):
    """The shared passage is shorter than the window, so each pair of documents must be matched across buckets."""
    short, long = make_prose(1, 30), make_prose(2, 60)
    rows = [
        (
            n,
            f"{make_prose(100 + n, 20)} {short} {make_prose(500 + n // 2, 5)} {make_prose(900 + n, 20)}",
        )
        for n in range(81)
    ]
    rows += [(n, f"{make_prose(n, 10)}\n{long}") for n in range(2000, 2080)]
    assert found(
        remove_duplicate_substrings(documents(spark, rows), bucket_size=4)
    ) == brute_force_dedup(rows, 35)


def test_removes_maximal_spans_and_preserves_surrounding_whitespace(spark):
    passage = " ".join(f"w{n}" for n in range(100))
    rows = [
        (1, f"first\tline\n{passage}\nlast"),
        (2, passage.replace(" ", " \n")),
        (3, " ".join(passage.split()[:34])),
    ]
    result = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    }
    assert (result[1].text, [tuple(span) for span in result[1].repeats]) == (
        "first\tline\n\nlast",
        [(2, 102)],
    )
    assert result[2].text == ""
    assert (result[3].text, result[3].repeats) == (rows[2][1], [])


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = make_edge_case_documents() + [
        (1, "again " * 5000),
        (2, "again " * 35),
        (3, "once " * 35),
        (4, make_prose(4, 40) * 2),
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows))
    )
    assert found(result) == brute_force_dedup(rows, 35)
    null_text_row = result.filter("doc_id = 9001").first()
    assert (
        null_text_row.text,
        null_text_row.key_id,
        null_text_row.row,
        null_text_row["a.b"],
    ) == (None, "mine", "mine", "mine")


def test_handles_empty_input(spark):
    result = remove_duplicate_substrings(documents(spark, []))
    assert (
        result.columns == ["doc_id", "text", "n_words", "n_removed", "repeats"]
        and result.isEmpty()
    )
