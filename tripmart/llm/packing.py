"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Documents are hash-partitioned into independent streams, which also randomises their order. Each stream
is packed online as it is tokenized: a task only tracks the open sequences at each fill level. The text
is shuffled once, and the token ids are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import select_id_and_text
from tripmart.llm.tokenizing import load_tokenizer
from tripmart.llm.words import (
    from_utf8_buffer,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_batches,
)
from tripmart.operators.skew import find_hot_keys

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ID_BYTES = 4
_STREAM_SHIFT = 32


class LevelArray:
    """The open sequences of one stream, indexed by fill level (token count)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._waiting: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece to minimise the sum of squared counts over partly filled levels; ties go to the fullest level.

        Returns the sequence index and the piece's offset within that sequence.
        """
        max_level = self.capacity - length
        source_counts = self.counts[: max_level + 1]
        target_counts = self.counts[length:]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:max_level] += 2 * target_counts[:max_level] + 1
        level = max_level - int(np.argmin(cost_delta[::-1]))
        if level:
            self.counts[level] -= 1
            sequence_idx = self._waiting[level].pop()
        else:
            sequence_idx = self._opened
            self._opened += 1
        if level < max_level:
            self.counts[level + length] += 1
            self._waiting[level + length].append(sequence_idx)
        return sequence_idx, level


def _pack_batch(
    batch: pa.RecordBatch, token_ids: pa.ListArray, levels: LevelArray
) -> pa.RecordBatch:
    doc_tokens = token_ids.value_lengths().to_numpy().astype(np.int64)
    piece_counts = -(-doc_tokens // levels.capacity)
    doc_idx = offsets_to_row_indices(sizes_to_offsets(piece_counts))
    start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * levels.capacity
    length = np.minimum(doc_tokens[doc_idx] - start, levels.capacity)
    sequence_idx, offset = np.array([levels.place(size) for size in length.tolist()]).T
    id_bytes = token_ids.values.to_numpy().astype("<u4").view(np.uint8)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": batch["stream"][0].as_py() << _STREAM_SHIFT | sequence_idx,
            "offset": offset,
            "ids": from_utf8_buffer(
                id_bytes, _ID_BYTES * sizes_to_offsets(length)
            ).view(pa.binary()),
        }
    )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    stream_documents: int = 8192,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the ``doc_tokens`` of
    its document, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian unsigned
    32-bit integers. Only documents longer than ``capacity`` are split, into full sequences plus a remainder.
    Sequence ids are unique but not consecutive.

    Each stream has about ``stream_documents`` documents and is packed longest text first, so that short ones
    fill the gaps; ids and hashes break ties, and the result doesn't depend on row order. A null or empty text
    produces a piece containing only ``end_id``. Duplicate rows and rows with null or duplicate ids are all
    packed. Other columns are ignored, and empty input produces no rows.
    """
    texts_df = select_id_and_text(docs_df)
    tokenizer = load_tokenizer(docs_df.sparkSession, tokenizer_path)
    num_docs = texts_df.count()
    num_streams = max(1, math.ceil(num_docs / stream_documents))
    # Duplicate rows hash to the same stream, so salt hot keys with the input partition id to avoid skew.
    salt = F.when(
        find_hot_keys(texts_df, ["doc_id"], num_docs).is_hot, F.spark_partition_id()
    )

    def pack_stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = LevelArray(capacity)
        for batch in split_batches(batches):
            yield _pack_batch(
                batch, tokenizer.get().encode(batch["text"], end_id), levels
            )

    return (
        texts_df.withColumn(
            "stream",
            F.pmod(F.xxhash64("doc_id", "text", salt), F.lit(num_streams)).cast("int"),
        )
        .repartitionById(num_streams, "stream")
        .sortWithinPartitions(
            F.octet_length("text").desc(), "doc_id", F.xxhash64("text")
        )
        .mapInArrow(pack_stream, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one training row per sequence, with its padded ``ids`` and per-document ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        _ID_BYTES * capacity,
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), padded_ids.alias("ids")
    )
