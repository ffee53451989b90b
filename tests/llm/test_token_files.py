"""Tests for token file round trips and their Parquet layout."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF
from tripmart.llm.segments import resolve_tokenizer_path
from tripmart.llm.token_files import (
    TokenFileLayout,
    TokenFileReader,
    with_checksums,
    write_token_files,
)
from tripmart.session import overridden_settings

ROWS = [
    (7 * n % 600, make_prose(n, 150)) for n in range(600)
] + make_edge_case_documents()


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def files(request, spark, tmp_path_factory) -> TokenFileReader:
    layout = TokenFileLayout(
        request.param, row_group_bytes=40_000, page_bytes=4_000, page_documents=8
    )
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    path = tmp_path_factory.mktemp("corpus") / request.param
    with overridden_settings(spark, LARGE_DATA_CONF):
        return write_token_files(
            docs_df,
            str(path),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            layout=layout,
        )


def test_documents_round_trip_in_order_with_contiguous_offsets(files):
    reference = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    actual = files.documents().orderBy("start").collect()
    expected = Counter(
        (doc_id, (*reference.encode(text or "").ids, 0)) for doc_id, text in ROWS
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    checksums = [
        row.ids_crc32
        for row in with_checksums(files.documents()).orderBy("start").collect()
    ]
    assert checksums == [zlib.crc32(np.array(row.ids, "<u4")) for row in actual]


def test_reads_arbitrary_token_ranges(files):
    all_tokens = list(
        chain.from_iterable(
            row.ids for row in files.documents().orderBy("start").collect()
        )
    )
    shard_boundary = files.shards().filter("shard = 1").first().first_token
    for start, end in [
        (0, 1),
        (shard_boundary - 700, shard_boundary + 5),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (50, 50),
    ]:
        chunks = sorted(
            files.token_range(start, end).collect(), key=lambda chunk: chunk.start
        )
        assert (
            list(chain.from_iterable(chunk.ids for chunk in chunks))
            == all_tokens[start:end]
        )


def test_applies_parquet_layout_and_pushes_down_filters(files):
    metadata = pq.read_metadata(min(Path(files.path, "tokens").glob("*.parquet")))
    doc_id_meta, *_, ids_meta = (
        metadata.row_group(0).column(i) for i in range(metadata.num_columns)
    )
    assert (
        metadata.num_row_groups > 1
        and doc_id_meta.has_column_index
        and ids_meta.has_offset_index
    )
    assert "DELTA_BINARY_PACKED" in doc_id_meta.encodings
    assert (
        "DELTA_BINARY_PACKED" if files.path.endswith("delta") else "RLE_DICTIONARY"
    ) in ids_meta.encodings
    filtered_df = files.documents().filter("doc_id = 77").select("start", "n_tokens")
    with overridden_settings(
        files.spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,77)" in plan and "ids:array" not in plan


def test_writes_empty_input_and_rejects_existing_corpus(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
    assert with_checksums(write_token_files(*args).documents()).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)
