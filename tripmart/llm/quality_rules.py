"""Quality filtering based on distribution divergence, using only built-in Spark functions.

Prose in a given language has a stable distribution of character classes and common words; menus,
markup, all-caps text and keyword lists don't. Per-language reference distributions are computed from the
corpus itself, and a document is rejected if its Jensen-Shannon distances from them are too large for its length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.documents import settle, text_or_empty
from tripmart.llm.words import WORD_PATTERN
from tripmart.operators.skew import lookup_join

BASE_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Character classes. The first two are whitespace and non-uppercase letters; the last is a catch-all.
_PLAIN_TEXT_PATTERN = r"[\p{Ll}\x20\x09-\x0D\p{Lo}\p{Lm}\p{M}]+"
_RARE_CHAR_CLASS_PATTERNS = [
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]""",
    r"[!?¡¿]",
]
_NUM_CHAR_CLASSES = len(_RARE_CHAR_CLASS_PATTERNS) + 3
_NGRAM_SIZE = 5
_UNKNOWN_LANGUAGE = ""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the combined distance, and minimum sample sizes for a comparison."""

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 24
    max_distance: float = 0.24
    min_characters_to_compare: int = 250
    min_words_to_compare: int = 40
    min_reference_documents: int = 10


def _extract_words() -> Column:
    return F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)


def _get_common_words(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each language's most frequent alphabetic words, comma-separated. Ties are broken lexicographically."""
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    return (
        texts_df.select("lang", F.explode(_extract_words()).alias("word"))
        .groupBy("lang", "word")
        .count()
        # As part of the aggregate, the regex is evaluated once per distinct word instead of once per occurrence.
        .withColumn(
            "count", F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.col("count"))
        )
        .withColumn("rank", rank)
        .filter((F.col("rank") <= rules.common_words) & F.col("count").isNotNull())
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("word")), ",").alias("common"))
    )


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Replace ``phrases`` with ``n_repeat_words``. The sort is skipped for texts with no duplicate n-grams."""
    sorted_ngrams_expr = (
        "if(size(array_distinct(phrases)) < size(phrases),"
        " sort_array(transform(phrases, (phrase, place) -> struct(phrase AS phrase, place AS place))), array())"
    )
    duplicate_positions_expr = (
        "sort_array(filter(ordered, (one, at) ->"
        " one.phrase = get(ordered, at - 1).phrase OR one.phrase = get(ordered, at + 1).phrase).place)"
    )
    added_coverage_expr = f"transform(places, (place, at) -> least({_NGRAM_SIZE}, place - get(places, at - 1)))"
    return (
        rows.selectExpr("* EXCEPT (phrases)", f"{sorted_ngrams_expr} AS ordered")
        .selectExpr("* EXCEPT (ordered)", f"{duplicate_positions_expr} AS places")
        .selectExpr(
            "* EXCEPT (places)",
            f"aggregate({added_coverage_expr}, 0L, (sum, more) -> sum + more) AS n_repeat_words",
        )
    )


def _build_document_profiles(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each row's base measures and its character and word histograms, without a shuffle."""
    ngram_tail_expr = ", ".join(
        f"words[at + {offset}]" for offset in range(1, _NGRAM_SIZE)
    )
    ngram_heads_expr = f"slice(words, 1, greatest(size(words) - {_NGRAM_SIZE - 1}, 0))"
    features_df = texts_df.withColumn("words", _extract_words()).select(
        "doc_id",
        "lang",
        F.xxhash64("text").alias("text_hash"),
        F.length("text").alias("n_characters"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_replace("text", _PLAIN_TEXT_PATTERN, "").alias("rarer"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.expr(
            "array_remove(transform(words, word -> find_in_set(word, coalesce(common, ''))), 0)"
        ).alias("ranks"),
        F.expr(
            f"transform({ngram_heads_expr}, (word, at) -> concat_ws(' ', word, {ngram_tail_expr}))"
        ).alias("phrases"),
    )
    rare_char_counts = [
        F.regexp_count("rarer", F.lit(pattern)) for pattern in _RARE_CHAR_CLASS_PATTERNS
    ]
    plain_char_counts = [
        F.col("n_characters") - F.col("word_chars"),
        F.col("word_chars") - F.length("rarer"),
    ]
    common_word_counts = [
        F.size("ranks") - F.size(F.array_remove("ranks", rank + 1))
        for rank in range(rules.common_words)
    ]
    counts_df = features_df.withColumns(
        {
            "n_symbols": F.regexp_count("rarer", F.lit(_SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
                "long"
            ),
            "character_counts": F.array(
                *plain_char_counts,
                *rare_char_counts,
                F.length("rarer") - reduce(add, rare_char_counts),
            ),
            "word_counts": F.array(
                *common_word_counts, F.col("n_words") - F.size("ranks")
            ),
        }
    ).drop("rarer", "lines", "ranks")
    base_failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return _with_repeat_words(counts_df).withColumn(
        "base_failed", F.expr(base_failed_expr)
    )


def _build_reference_profiles(profiles_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's mean normalised histograms over the distinct texts where ``kept`` is true."""

    def mean_proportions(counts_col: str, total: str, num_bins: int) -> Column:
        return F.array(
            *[F.avg(F.try_divide(F.col(counts_col)[i], total)) for i in range(num_bins)]
        )

    word_proportions = mean_proportions(
        "word_counts", "n_words", rules.common_words + 1
    )
    return (
        profiles_df.filter("kept")
        .select(
            "lang",
            "text_hash",
            "n_characters",
            "n_words",
            "character_counts",
            "word_counts",
        )
        .distinct()
        .groupBy("lang")
        .agg(
            F.count("*").alias("documents"),
            mean_proportions(
                "character_counts", "n_characters", _NUM_CHAR_CLASSES
            ).alias("character_shares"),
            F.when(F.col("lang") != _UNKNOWN_LANGUAGE, word_proportions).alias(
                "word_shares"
            ),
        )
        .filter(F.col("documents") >= rules.min_reference_documents)
        .drop("documents")
    )


def jensen_shannon_distance(
    counts: Column, total: Column, reference_probs: Column
) -> Column:
    """Return the base-2 Jensen-Shannon distance (0 to 1) between a histogram and a distribution over the same bins."""

    def bin_divergence(count: Column, reference_prob: Column) -> Column:
        mixture = (count / total + reference_prob) / 2
        return (
            reduce(
                add,
                [
                    F.when(p > 0, p * F.log2(p / mixture)).otherwise(0.0)
                    for p in (count / total, reference_prob)
                ],
            )
            / 2
        )

    divergence = F.aggregate(
        F.zip_with(counts, reference_probs, bin_divergence),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.sqrt(F.abs(divergence))


def _apply_distance_rule(
    profiles_df: DataFrame, references_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Set ``kept`` from the base rules and the summed character and word divergences, each corrected for sampling bias."""

    def compute_distance(kind: str, min_sample_size: int) -> Column:
        counts = F.col(f"{kind}_counts")
        total = F.col(f"n_{kind}s")
        reference_probs = F.col(f"{kind}_shares")
        return F.when(
            total >= max(min_sample_size, 1),
            jensen_shannon_distance(counts, total, reference_probs),
        ).alias(f"{kind}_distance")

    def debiased_divergence(kind: str) -> Column:
        sampling_bias = F.try_divide(
            (F.size(f"{kind}_counts") - 1) / (8 * math.log(2)), f"n_{kind}s"
        )
        return F.coalesce(F.col(f"{kind}_distance") ** 2 - sampling_bias, F.lit(0.0))

    distances = compute_distance(
        "character", rules.min_characters_to_compare
    ), compute_distance("word", rules.min_words_to_compare)
    is_within_threshold = (
        debiased_divergence("character") + debiased_divergence("word")
        <= rules.max_distance**2
    )
    distances_df = lookup_join(profiles_df, references_df, ["lang"]).select(
        "*", *distances
    )
    return distances_df.withColumn("kept", ~F.col("base_failed") & is_within_threshold)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``BASE_MEASURES``, ``base_failed``, ``kept`` and both distances for every row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by 5-grams
    that occur more than once. A text fails the base rules if it is too short or too repetitive; null and
    empty texts fail with all measures 0. A value exactly at a threshold passes.

    A distance is null, and does not cause rejection, if the text is too short to compare or its language has
    too few texts for a reference. Rows with a null or missing ``lang`` form one group and are compared on
    characters only. Duplicate texts count once in a reference and get the same result regardless of id. Other
    columns are ignored, and empty input returns no rows.
    """
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(language.cast("string"), F.lit(_UNKNOWN_LANGUAGE)).alias("lang"),
        text_or_empty().alias("text"),
    )
    profiles_df = settle(
        _build_document_profiles(
            lookup_join(texts_df, settle(_get_common_words(texts_df, rules)), ["lang"]),
            rules,
        )
    )
    evaluated_df = profiles_df.withColumn("kept", ~F.col("base_failed"))
    # First-pass references still include low-quality texts that passed the base rules; the second pass excludes them.
    for _ in range(2):
        evaluated_df = _apply_distance_rule(
            profiles_df, settle(_build_reference_profiles(evaluated_df, rules)), rules
        )
    return evaluated_df.select(
        "doc_id",
        *BASE_MEASURES,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )
