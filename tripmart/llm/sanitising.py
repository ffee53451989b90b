"""Information-theoretic sanitisation of personal data (based on Sánchez and Batet, 2016).

Masking an address is of little use if the text contains a word that only ever co-occurs with that address. The
protected entities are the direct identifiers. Using document frequencies over the corpus's distinct texts,

    information(entity) = log2(all / with entity)
    PMI(entity, term)   = log2(all * with entity and term / (with entity * with term))

and PMI / information is the disclosure ratio: the fraction of the entity's information that the term reveals.
It is 1 for a term that uniquely identifies the entity. Terms are lowercased tokens delimited by ASCII whitespace
and punctuation. An entity co-occurs with every term in the same text, regardless of the distance between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import wrap_documents, unwrap_documents, settle
from tripmart.llm.identifiers import (
    DETECTORS,
    NUMBER_PREFILTER_PATTERN,
    Detector,
    Span,
    find_identifiers,
    build_name_detector,
)
from tripmart.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    sizes_to_offsets,
    range_coverage_mask,
    offsets_to_row_indices,
    iter_text_slices,
    split_batches,
    split_words,
)

GENERALISED, REMOVED = "generalised", "removed"
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_CONTENTS_SCHEMA = "key_text long, entities array<long>, terms array<string>"
# The duplicate-text bitmap takes 8 MB. Hash collisions send extra texts through the shuffle but don't affect counts.
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entities to protect, and the disclosure ratios at which a term is generalised or removed.

    Searching for a word that occurs only once in the corpus reveals the entity next to it, so by default
    a single text is sufficient evidence. An entity-term pair must occur in at least ``min_texts`` distinct
    texts, and its PMI summed over those texts must reach ``min_evidence_bits``. This avoids masking terms
    that co-occur by chance with a very frequent entity.
    """

    protected_names: Sequence[str] = ()
    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_texts: int = 1
    min_evidence_bits: float = 6.0

    def detectors(self) -> tuple[Detector, ...]:
        return (
            (*DETECTORS, build_name_detector(self.protected_names))
            if self.protected_names
            else DETECTORS
        )

    def may_concern(self, text: Column) -> Column:
        """Return a prefilter that matches every text with an entity. Non-matching texts skip the UDF and the shuffle."""
        return text.isNotNull() & (
            F.lit(bool(self.protected_names))
            | text.contains("@")
            | text.rlike(NUMBER_PREFILTER_PATTERN)
        )


class _ParsedTexts:
    """Entities and terms parsed from a batch of texts. Mention ``i`` covers terms ``first_term[i]:end_term[i]``."""

    def __init__(self, texts: pa.Array, policy: SanitisationPolicy):
        detectors = policy.detectors()
        self.found = [find_identifiers(text, detectors) for text in texts.to_pylist()]
        self.words = words = split_words(texts, WHITESPACE_AND_PUNCTUATION)
        self.codes, self.vocabulary = words.encoded(fold_case=True)
        byte_to_char_offset = sizes_to_offsets(words.data & 0xC0 != 0x80)
        self.text_start, self.term_start, self.term_end = (
            byte_to_char_offset[byte_offsets]
            for byte_offsets in (words.text_bounds, words.starts, words.ends)
        )
        self.mention_text = offsets_to_row_indices(
            sizes_to_offsets([len(mentions) for mentions in self.found])
        )
        mention_offsets = np.array(
            [span[1:] for mentions in self.found for span, _ in mentions], np.int64
        ).reshape(-1, 2)
        mention_starts, mention_ends = (
            mention_offsets.T + self.text_start[self.mention_text]
        )
        self.first_term = np.searchsorted(self.term_end, mention_starts, side="right")
        self.end_term = np.searchsorted(self.term_start, mention_ends)
        self.outside_mentions = ~range_coverage_mask(
            len(self.codes), self.first_term, self.end_term
        )

    def contents(self, text_keys: pa.Array) -> pa.RecordBatch:
        """Return the distinct entities and terms of each text that contains an entity."""
        entity_hashes = [
            list(
                {
                    xxhash.xxh3_64_intdigest(f"{span.kind}:{identity}".encode())
                    for span, identity in mentions
                }
            )
            for mentions in self.found
        ]
        text_indices, codes, _ = self.words.tally(self.codes)
        offsets = np.searchsorted(text_indices, np.arange(len(self.found) + 1)).astype(
            np.int32
        )
        columns = {
            "key_text": text_keys,
            "entities": pa.array(entity_hashes, pa.list_(pa.uint64())).view(
                pa.list_(pa.int64())
            ),
            "terms": pa.ListArray.from_arrays(offsets, self.vocabulary.take(codes)),
        }
        return pa.record_batch(columns).filter(
            [bool(mentions) for mentions in self.found]
        )

    def spans(self, disclosing_terms: pa.Array) -> list[list[Span]]:
        """Return each text's spans to mask: its identifiers, and any ``disclosing_terms`` occurring outside them."""
        entries = disclosing_terms.flatten()
        entry_text_indices = offsets_to_row_indices(
            sizes_to_offsets(disclosing_terms.value_lengths().fill_null(0).to_numpy())
        )
        entry_keys = (
            entry_text_indices << 32
            | pc.index_in(entries.field("term"), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        term_text_indices = offsets_to_row_indices(self.words.bounds)
        kinds = entries.field("kind").take(
            pc.index_in(term_text_indices << 32 | self.codes, pa.array(entry_keys))
        )
        spans_by_text = [[span for span, _ in mentions] for mentions in self.found]
        for term_idx in np.flatnonzero(
            kinds.is_valid().to_numpy(zero_copy_only=False) & self.outside_mentions
        ):
            text_offset = self.text_start[term_text_indices[term_idx]]
            span_offsets = int(self.term_start[term_idx] - text_offset), int(
                self.term_end[term_idx] - text_offset
            )
            spans_by_text[term_text_indices[term_idx]].append(
                Span(kinds[term_idx].as_py(), *span_offsets)
            )
        return [
            sorted(text_spans, key=lambda span: span.start)
            for text_spans in spans_by_text
        ]


def _get_placeholder(kind: str, value: str) -> str:
    """Return a placeholder naming an identifier's kind or a generalised term's class. Removed terms get ``[REMOVED]``."""
    if kind == GENERALISED:
        kind = (
            "number"
            if any(map(str.isdigit, value))
            else "name" if value[0].isupper() else "term"
        )
    return f"[{kind.upper()}]"


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans share the first span's placeholder.

    Masking can make another number detectable, so it repeats until no identifiers remain.
    """
    while spans:
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], _get_placeholder(kind, text[start:end])]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        spans = [span for span, _ in find_identifiers(text)]
    return text


class _DistinctTexts:
    """The ``total`` deduplicated texts. A bitmap of duplicate keys lets nearly all unique texts skip the shuffle."""

    def __init__(self, rows: DataFrame):
        key_counts_df = settle(
            rows.groupBy("key_text").agg(F.count("*").alias("copies"))
        )
        bitmap_words = (
            key_counts_df.filter("copies > 1")
            .groupBy(
                F.pmod(F.shiftright("key_text", 6), F.lit(_BITMAP_WORDS)).alias("word")
            )
            .agg(F.expr("bit_or(shiftleft(1L, int(key_text & 63)))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(_BITMAP_WORDS, np.int64)
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        bitmap_broadcast = rows.sparkSession.sparkContext.broadcast(bitmap)

        def filter_by_bit(
            bit: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                keys = batch["key_text"].to_numpy()
                yield batch.filter(
                    (bitmap_broadcast.value[(keys >> 6) % _BITMAP_WORDS] >> (keys & 63))
                    & 1
                    == bit
                )

        self.total = key_counts_df.count()
        self._texts = rows.select("key_text", "text")
        self._unique = partial(filter_by_bit, 0)
        self._copied = settle(
            self._texts.mapInArrow(
                partial(filter_by_bit, 1), self._texts.schema
            ).distinct()
        )

    def map(
        self, func: Callable, schema: str, condition: Column | str = "true"
    ) -> DataFrame:
        """Apply ``func`` to the distinct texts with ``mapInArrow``.

        Duplicates are filtered in the same call, because chaining a second one would double the Python workers.
        """
        filter_unique = self._unique
        unique_results_df = self._texts.filter(condition).mapInArrow(
            lambda batches: func(filter_unique(batches)), schema
        )
        return unique_results_df.unionByName(
            self._copied.filter(condition).mapInArrow(func, schema)
        )


def _count_term_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"], WHITESPACE_AND_PUNCTUATION)
        codes, vocabulary = words.encoded(fold_case=True)
        yield pa.record_batch(
            {"term": vocabulary, "with_term": np.bincount(words.tally(codes)[1])}
        )


def _candidates(
    distinct_texts: _DistinctTexts, contents_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each text's ``entity``-``term`` pairs that could reach a threshold, with both document frequencies.

    A pair occurs at most as often as its entity, so a term more frequent than the entity's ``ceiling`` can never
    reach ``generalise_at`` and is pruned. Entities that occur in exactly the same texts have the same disclosure
    ratios, so only one representative is kept: a list of addresses unique to one text yields no more pairs than
    a single address.
    """
    mentions_df = contents_df.select("key_text", F.explode("entities").alias("entity"))
    frequency_ceiling = F.ceil(
        F.col("with_entity")
        * F.pow(distinct_texts.total / F.col("with_entity"), 1.0 - policy.generalise_at)
    )
    entities_df = settle(
        mentions_df.groupBy("entity")
        .agg(
            F.count("*").alias("with_entity"), F.bit_xor("key_text").alias("key_texts")
        )
        .groupBy("key_texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "with_entity", frequency_ceiling.alias("ceiling"))
    )
    max_ceiling = entities_df.agg(F.max("ceiling")).first()[0] or 0
    partial_counts_df = distinct_texts.map(
        _count_term_frequencies, "term string, with_term long"
    )
    term_counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("with_term").alias("with_term")
    )
    text_terms_df = contents_df.select("key_text", F.explode("terms").alias("term"))
    rare_text_terms_df = settle(
        text_terms_df.join(
            settle(term_counts_df.filter(F.col("with_term") <= max_ceiling)), "term"
        )
    )
    pairs_df = rare_text_terms_df.join(
        settle(mentions_df.join(entities_df, "entity")), "key_text"
    )
    return pairs_df.filter("with_term <= ceiling").drop("ceiling")


def _find_disclosures(
    candidates: DataFrame, num_texts: int, policy: SanitisationPolicy
) -> DataFrame:
    """Return the ``entity``-``term`` pairs that reach a threshold, with the ``kind`` of masking to apply."""
    information = F.log2(num_texts / F.col("with_entity"))
    pmi = information + F.log2(F.col("together") / F.col("with_term"))
    disclosure_ratio = F.try_divide(pmi, information)
    return (
        candidates.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= policy.min_texts)
        .filter(
            (disclosure_ratio >= policy.generalise_at)
            & (F.col("together") * pmi >= policy.min_evidence_bits)
        )
        .select(
            "entity",
            "term",
            F.when(disclosure_ratio >= policy.remove_at, REMOVED)
            .otherwise(GENERALISED)
            .alias("kind"),
        )
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Mask direct identifiers and the terms that would disclose them.

    Returns every row with its masked ``text`` and the ``spans`` in the original text, ordered by start and then
    by detector. A span's kind is the detector's kind, ``generalised`` or ``removed``. A term that discloses an
    entity is masked throughout every text that contains the entity; texts without an entity are unchanged.

    A null text stays null and has no spans. Thresholds are inclusive. Duplicate texts and duplicate rows are
    counted once, so they are masked as if the text occurred once. Ids don't affect the result. Other
    columns pass through, except one named ``spans``, and empty input returns no rows.
    """

    def extract_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _ParsedTexts(batch["text"], policy).contents(batch["key_text"])

    def mask_texts(texts: pa.Array, disclosing_terms: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        results = (
            (_mask_spans(text, spans), spans)
            for row_slice in iter_text_slices(texts)
            for text, spans in zip(
                texts[row_slice].to_pylist(),
                _ParsedTexts(texts[row_slice], policy).spans(
                    disclosing_terms[row_slice]
                ),
            )
        )
        return pa.array(
            results,
            pa.struct({"text": pa.string(), "spans": pa.list_(span_type)}),
            size=len(texts),
        )

    wrapped_df = wrap_documents(docs)
    may_contain_entity = policy.may_concern(F.col("text"))
    prefiltered_df = wrapped_df.filter(may_contain_entity)
    distinct_texts = _DistinctTexts(wrapped_df)
    contents_df = settle(
        distinct_texts.map(extract_contents, _CONTENTS_SCHEMA, may_contain_entity)
    )
    candidates_df = settle(_candidates(distinct_texts, contents_df, policy))
    disclosing_terms_df = settle(
        candidates_df.join(
            settle(_find_disclosures(candidates_df, distinct_texts.total, policy)),
            ["entity", "term"],
        )
        .groupBy("key_text", "term")
        .agg(F.max("kind").alias("kind"))
        .groupBy("key_text")
        .agg(F.collect_list(F.struct("term", "kind")).alias("disclosing"))
    )
    mask_result = F.arrow_udf(mask_texts, f"text string, spans {_SPANS_SCHEMA}")(
        "text", "disclosing"
    )
    masked_df = (
        prefiltered_df.join(disclosing_terms_df, "key_text", "left")
        .select("row", mask_result.alias("result"))
        .select("row", "result.*")
    )
    unchanged_df = wrapped_df.filter(~may_contain_entity).select(
        "row", "text", F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return unwrap_documents(
        masked_df.unionByName(unchanged_df), docs, spans=F.col("spans")
    )
