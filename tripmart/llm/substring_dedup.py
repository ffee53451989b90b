"""Exact substring deduplication using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each
   window as its anchor. Identical windows select the same anchor, and adjacent windows usually share one.
2. Documents are joined on their anchors. Only anchors that occur at least twice become seeds, and only
   the context around each seed is shuffled to its bucket.
3. The seeds in a bucket are extended left and right one word at a time. They are grouped into
   equivalence classes instead of compared pairwise, so the cost is linear in the number of seeds.
4. Matches of at least the window length are merged into maximal repeats and removed from the text.

Hashes only generate candidates; matches are verified on the actual words. Skewed anchors are salted
across buckets. Each salted bucket emits one witness (the window's text) per distinct window, and the
witnesses are compared across buckets so that no duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.buckets import map_buckets, filter_duplicate_keys
from tripmart.llm.documents import (
    DOCUMENT_KEY,
    wrap_documents,
    unwrap_documents,
    settle,
)
from tripmart.llm.words import (
    WordSpans,
    from_utf8_buffer,
    sizes_to_offsets,
    range_coverage_mask,
    concat_ranges,
    iter_text_slices,
    split_batches,
    split_words,
)

_KEY_FIELDS = "key_id long, key_text long"
_ANCHORS_SCHEMA = f"{_KEY_FIELDS}, anchor long, copies long"
_SEEDS_SCHEMA = f"{_KEY_FIELDS}, anchor long, parts long, lead long, context string, places array<long>, copies long"
_MATCHES_SCHEMA = (
    f"{_KEY_FIELDS}, places array<long>, start long, end long, witness string"
)
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class _Anchors(NamedTuple):
    """A batch's anchors. The windows that selected the anchor at word index ``place`` span words ``[first, end)``."""

    text: np.ndarray
    value: np.ndarray
    place: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct ``(first, second)`` pair. Values must fit in 32 bits."""
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


@dataclass(frozen=True)
class _SubstringMatcher:
    """The seed-and-extend stages that run on executors."""

    window: int
    anchor_words: int

    def winnow(self, words: WordSpans) -> _Anchors:
        codes, vocabulary = words.encoded()
        vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[codes]
        ngram_hashes = word_hashes
        for step in range(1, self.anchor_words):
            ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[step:]
        # Pack the position into the low bits so that the minimum also gives its index, with the leftmost winning ties.
        packed_hashes = ngram_hashes & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        min_hashes = _sliding_minimum(
            packed_hashes, self.window - self.anchor_words + 1
        )[window_starts]
        min_positions = (min_hashes & _POSITION_MASK).astype(np.int64)
        is_run_start = np.diff(min_positions, prepend=-1) != 0
        is_run_end = np.diff(min_positions, append=-1) != 0
        positions = min_positions[is_run_start]
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        return _Anchors(
            text_indices,
            ngram_hashes[positions].view(np.int64),
            positions,
            window_starts[is_run_start],
            window_starts[is_run_end] + self.window,
        )

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            anchors = self.winnow(split_words(batch["text"]))
            anchor_table = pa.table(
                batch.select(DOCUMENT_KEY).take(anchors.text)
            ).append_column("anchor", pa.array(anchors.value))
            anchor_counts = anchor_table.group_by(
                anchor_table.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            yield from anchor_counts.rename_columns(
                {"count_all": "copies"}
            ).to_batches()

    def seeds(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the shared anchors with their context. Identical seeds in a document are aggregated into one row."""
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            anchors = self.winnow(words)
            shared_anchors = batch["shared"].flatten()
            shared_indices = pc.index_in(anchors.value, shared_anchors.field("anchor"))
            is_shared = shared_indices.is_valid().to_numpy(zero_copy_only=False)
            text_indices, anchor_hashes, positions, starts, ends = (
                field[is_shared] for field in anchors
            )
            data = words.data.tobytes()
            contexts = [
                data[start:end]
                for start, end in zip(
                    words.starts[starts].tolist(), words.ends[ends - 1].tolist()
                )
            ]
            seed_columns = {
                name: batch[name].take(text_indices) for name in DOCUMENT_KEY
            } | {
                "anchor": anchor_hashes,
                "parts": shared_anchors.field("parts").take(shared_indices.drop_null()),
                "lead": positions - starts,
                "context": pa.array(contexts, pa.binary()).view(pa.string()),
            }
            seed_table = pa.table(
                seed_columns | {"place": starts - words.bounds[text_indices]}
            )
            aggregated = seed_table.group_by(
                list(seed_columns), use_threads=False
            ).aggregate([("place", "distinct"), ("place", "count")])
            yield from aggregated.rename_columns(
                {"place_distinct": "places", "place_count": "copies"}
            ).to_batches()

    def extend(self, seeds: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the span of each seed's context that matches another seed, plus witnesses for salted buckets."""
        words = split_words(seeds["context"])
        codes, vocabulary = words.encoded()
        anchor_offsets = seeds["lead"].to_numpy()
        seed_counts = seeds["copies"].to_numpy()
        is_salted = seeds["parts"].to_numpy() > 1
        bucket_ids = np.unique(seeds["bucket"].to_numpy(), return_inverse=True)[1]
        context_starts = words.bounds[:-1]
        context_lengths = words.counts

        def refine_classes(steps: range) -> list[np.ndarray]:
            """Return the seeds' equivalence classes after 0, 1, 2, ... steps from the anchor's first word."""
            classes = [bucket_ids]
            for step in steps:
                positions = anchor_offsets + step
                word_codes = np.where(
                    (positions >= 0) & (positions < context_lengths),
                    codes.take(context_starts + positions, mode="clip"),
                    len(vocabulary),
                )
                classes.append(_factorize_pairs(classes[-1], word_codes))
            return classes

        def build_match_batch(
            indices: np.ndarray, start: np.ndarray, end: np.ndarray, witness: pa.Array
        ) -> pa.RecordBatch:
            seed_columns = {
                name: seeds[name].take(indices) for name in [*DOCUMENT_KEY, "places"]
            }
            return pa.record_batch(
                seed_columns
                | {"start": start[indices], "end": end[indices], "witness": witness}
            )

        left_classes = refine_classes(
            range(-1, self.anchor_words - self.window - 1, -1)
        )
        right_classes = refine_classes(range(self.window))
        match_start = context_lengths.copy()
        match_end = np.zeros_like(context_lengths)
        for left_steps in range(len(left_classes)):
            start, end = (
                anchor_offsets - left_steps,
                anchor_offsets - left_steps + self.window,
            )
            in_bounds = (start >= 0) & (end <= context_lengths)
            window_ids = _factorize_pairs(
                left_classes[left_steps], right_classes[self.window - left_steps]
            )
            is_duplicate = in_bounds & (
                np.bincount(window_ids, seed_counts)[window_ids] > 1
            )
            np.minimum(match_start, start, out=match_start, where=is_duplicate)
            np.maximum(match_end, end, out=match_end, where=is_duplicate)
            if len(indices := np.flatnonzero(in_bounds & is_salted)):
                indices = indices[np.unique(window_ids[indices], return_index=True)[1]]
                lengths = np.full(len(indices), self.window)
                window_words = vocabulary.take(
                    codes[concat_ranges((context_starts + start)[indices], lengths)]
                )
                witnesses = pc.binary_join(
                    pa.ListArray.from_arrays(sizes_to_offsets(lengths), window_words),
                    " ",
                )
                yield build_match_batch(indices, start, end, witnesses)
        indices = np.flatnonzero(match_end)
        yield build_match_batch(
            indices, match_start, match_end, pa.nulls(len(indices), pa.string())
        )


def _remove_matches(texts: pa.Array, matches: pa.Array) -> pa.StructArray:
    """Merge each text's matches into maximal repeats and remove them from the text."""
    words = split_words(texts)
    flat_matches = matches.flatten()
    base_offsets = np.repeat(
        words.bounds[:-1], matches.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = range_coverage_mask(
        len(words.starts),
        *(
            base_offsets + flat_matches.field(name).to_numpy()
            for name in ("start", "end")
        ),
    )
    is_removed = np.concatenate([[False], is_removed, [False]])
    is_boundary = is_removed[1:] != is_removed[:-1]
    is_boundary[words.bounds] = True
    starts = np.flatnonzero(is_boundary & is_removed[1:])
    ends = np.flatnonzero(is_boundary & is_removed[:-1])
    repeat_offsets = np.searchsorted(starts, words.bounds)

    byte_starts = words.starts[starts]
    byte_ends = words.ends[ends - 1]
    retained_bytes = words.data[
        ~range_coverage_mask(len(words.data), byte_starts, byte_ends)
    ]
    deduplicated_texts = from_utf8_buffer(
        retained_bytes,
        words.text_bounds - sizes_to_offsets(byte_ends - byte_starts)[repeat_offsets],
    )
    base_offsets = np.repeat(words.bounds[:-1], np.diff(repeat_offsets))
    repeats = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    result = {
        "text": pc.if_else(texts.is_valid(), deduplicated_texts, None),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(ends - starts)[repeat_offsets]),
        "repeats": pa.ListArray.from_arrays(repeat_offsets, repeats),
    }
    return pa.record_batch(result).to_struct_array()


def _remove_matches_batch(texts: pa.Array, matches: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_matches(texts[row_slice], matches[row_slice])
            for row_slice in iter_text_slices(texts)
        ]
    )


def _find_matches(
    texts: DataFrame, matcher: _SubstringMatcher, bucket_size: int
) -> DataFrame:
    """Return one row per document that has a duplicate substring, with its ``matches`` as word ranges."""
    anchors_df = settle(texts.mapInArrow(matcher.anchors, _ANCHORS_SCHEMA))
    shared_anchors_df = filter_duplicate_keys(
        anchors_df, "anchor", bucket_size, weight=F.col("copies")
    )
    doc_anchors_df = settle(
        shared_anchors_df.groupBy(DOCUMENT_KEY).agg(
            F.collect_set(F.struct("anchor", "parts")).alias("shared")
        )
    )
    seeds_df = texts.join(doc_anchors_df, DOCUMENT_KEY).mapInArrow(
        matcher.seeds, _SEEDS_SCHEMA
    )
    salt = F.pmod(F.xxhash64(*DOCUMENT_KEY, "context"), F.col("parts"))
    extended_df = map_buckets(
        seeds_df.withColumn("bucket", F.xxhash64("anchor", salt)),
        matcher.extend,
        _MATCHES_SCHEMA,
    )

    # Each window has at most one witness per bucket. Confirmed matches (null witness) pass through, salted to avoid skew.
    null_witness_salt = F.when(
        F.col("witness").isNull(), F.xxhash64(*DOCUMENT_KEY, "places")
    )
    witness_count = F.count("*").over(Window.partitionBy("witness", null_witness_salt))
    return settle(
        extended_df.withColumn("witnesses", witness_count)
        .filter("witness IS NULL OR witnesses > 1")
        .select(*DOCUMENT_KEY, "start", "end", F.explode("places").alias("place"))
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.collect_set(
                F.expr("struct(place + start AS start, place + end AS end)")
            ).alias("matches")
        )
    )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, anchor_words: int = 8, bucket_size: int = 512
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in ``docs``.

    Returns every row with its deduplicated ``text``, the original word count ``n_words``, ``n_removed``,
    and the maximal ``repeats`` as zero-based, end-exclusive word ranges. Words are split on ASCII
    whitespace and compared without normalization. Whitespace outside a repeat is preserved.

    All occurrences are removed, so no tie-breaking is needed. Repeats within a document and across
    duplicate rows both count. Null texts stay null, texts shorter than the window are unchanged, and ids
    may be null or duplicated. Other columns pass through unless they share a name with an output column.
    Empty input returns no rows. ``anchor_words`` and ``bucket_size`` affect performance only, not the result.
    """
    if not 1 <= anchor_words <= window:
        raise ValueError("anchor_words must lie between 1 and the window's length")
    wrapped_df = wrap_documents(docs)
    matches_df = _find_matches(
        wrapped_df.select(*DOCUMENT_KEY, "text"),
        _SubstringMatcher(window, anchor_words),
        bucket_size,
    )
    deduplicated_df = wrapped_df.join(matches_df, DOCUMENT_KEY, "left").select(
        "row",
        F.arrow_udf(_remove_matches_batch, _DEDUP_RESULT_SCHEMA)(
            "text", "matches"
        ).alias("cut"),
    )
    return unwrap_documents(
        deduplicated_df,
        docs,
        **{
            name: F.col("cut")[name]
            for name in ("text", "n_words", "n_removed", "repeats")
        },
    )
