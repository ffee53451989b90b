"""Integration tests for the corpus jobs on sample tables and for the pipeline on synthetic cases."""

from __future__ import annotations

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
    insert_insults,
)
from tests.support import assert_same_rows
from tripmart.llm import queries
from tripmart.llm.documents import settle


def test_repeated_passages_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "label", "verdict"),
    [
        (queries.quality_scores, "quality", "predicted"),
        (queries.quality_verdicts, "quality", "int(kept)"),
        (queries.toxicity_scores, "toxic", "predicted"),
    ],
)
def test_predictions_match_labels(spark, data_dir, job, label, verdict):
    joined_df = job(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    row_count, accuracy = joined_df.selectExpr(
        "count(*)", f"avg(int({verdict} = {label}))"
    ).first()
    assert (
        row_count == queries.read_table(spark, data_dir, "documents").count()
        and accuracy > 0.9
    )


def test_pii_report_hash_and_counts_match_spans(spark, data_dir):
    report = queries.personal_data(spark, data_dir).collect()
    for row in report:
        identifier_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(("email", "ip", "card", "phone"))
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(identifier_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(
            identifier_spans
        )
    assert any(row.spans for row in report)


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    clean_texts = {n: make_prose(n, 150) for n in range(120)}
    toxic_texts = {n: insert_insults(make_prose(n, 150), n) for n in range(200, 240)}
    shared_passage = make_prose(1000, 60)
    # The name and email address are fictitious.
    injected_texts = {
        300: clean_texts[0],
        301: clean_texts[1].swapcase().replace("É", "é"),
        302: "It is Zorblat of kim@example.org",
    }
    injected_texts |= {n: f"{make_prose(n, 150)}\n{shared_passage}" for n in (303, 304)}
    rows = [
        *(clean_texts | toxic_texts | injected_texts).items(),
        *make_edge_case_documents(),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(n, int(n in toxic_texts)) for n in clean_texts | toxic_texts],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    input_dtypes, texts_by_stage = docs.dtypes, {}
    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage_fn(spark, docs, str(tmp_path)))
        output_rows = docs.collect()
        assert docs.dtypes == input_dtypes and all(
            (row.n_chars or 0) == len(row.text or "") for row in output_rows
        )
        texts_by_stage[stage_name] = {row.doc_id: row.text for row in output_rows}
        assert clean_texts.items() <= texts_by_stage[stage_name].items()
    assert texts_by_stage["toxicity"].keys() == dict(rows).keys() - toxic_texts.keys()
    assert texts_by_stage["toxicity"].keys() - texts_by_stage[
        "simhash_near_dedup"
    ].keys() == {300, 301, 9002, 9003}
    assert texts_by_stage["substring_dedup"][303] == f"{make_prose(303, 150)}\n"
    assert texts_by_stage["pii"][302] == "It is [REMOVED] of [EMAIL]"
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert chunks_df.filter("start = 0").count() == docs.count()


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, data_dir, name).filter("false").write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
