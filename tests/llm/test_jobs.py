"""Tests for the jobs and the corpus pipeline, using sample tables and synthetic documents with a fake credential."""

import random
import re

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from termloom import sql_specs
from termloom.llm import jobs
from termloom.llm.pieces import decode_pieces
from tests.llm.support import make_documents_df, make_edge_case_rows, prose
from tests.support import to_multiset

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.mark.parametrize("job", [jobs.line_quality, jobs.near_copy_groups])
def test_result_matches_sql_spec(spark, sample, job):
    conn = duckdb.connect(config={"threads": 2})
    conn.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    expected = conn.execute(sql_specs.load_statement(job.__name__))
    actual_df = job(spark, sample)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("job", [jobs.license_scan, jobs.source_mix, jobs.secret_scan])
def test_native_operators_avoid_python_udfs_and_cartesian_products(
    spark, sample, job, monkeypatch
):
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: captured_dfs.append(self._df)
        or original_parquet(self, path),
    )
    captured_dfs.append(job(spark, sample))
    for df in captured_dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|InArrow|InPandas|ExistingRDD|Cartesian|NestedLoop", plan
        )


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rng = random.Random(9)
    article = prose(rng, 200)
    text_before_secret = prose(rng, 30)
    bodies = {doc_id: prose(rng, 40) for doc_id in range(10)}
    rows = [
        (doc_id, f"{body}\nSubscribe to our newsletter", "odd")
        for doc_id, body in bodies.items()
    ]
    rows += [
        (20, article, "odd"),
        (21, article.upper().replace("SS", "ß").replace("É", "é"), "odd"),
    ]
    rows += [
        (22, f"{article} indeed", "odd"),
        (23, "spam " * 50, "odd"),
        (24, f"{text_before_secret} password=madeup1234", "a"),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, docs_df.selectExpr("*", "1 AS stretches"), str(tmp_path)
        ).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs_df.collect()
    cleaned, deduplicated, redacted, mixed, _ = stage_outputs.values()
    for result in (cleaned, deduplicated, redacted, mixed):
        assert result[0].__fields__ == DOCUMENT_COLUMNS and all(
            row.n_chars == len(row.text) for row in result
        )

    def count_by_doc_id(result):
        return to_multiset((row.doc_id,) for row in result)

    assert {row.doc_id: row.text for row in cleaned if row.doc_id in bodies} == bodies
    valid_edge_case_ids = [9005, 9007, 9020, 9020, 9020, 9021, 9021, 9022, None]
    assert count_by_doc_id(cleaned) == to_multiset(
        (doc_id,) for doc_id in [*bodies, 20, 21, 22, 24, *valid_edge_case_ids]
    )
    assert count_by_doc_id(cleaned) - count_by_doc_id(deduplicated) == to_multiset(
        [(21,), (22,), (9020,), (9020,)]
    )
    assert [row.text for row in redacted if row not in deduplicated] == [
        f"{text_before_secret} [REDACTED]"
    ]
    assert (
        count_by_doc_id(redacted) == count_by_doc_id(deduplicated)
        and count_by_doc_id(mixed)[24,] == 3
    )
    assert to_multiset(decode_pieces(docs_df, jobs.PIECE_MODEL)) == to_multiset(
        row[:2] for row in mixed
    )


def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    input_rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in make_edge_case_rows()
    ]
    word_counts = {row: len((row[1] or "").split()) for row in input_rows}
    cleaned_df, deduplicated_df, redacted_df, mixed_df, encoded_df = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert to_multiset(cleaned_df) == to_multiset(
        row for row in input_rows if word_counts[row] >= 20
    )
    assert to_multiset(deduplicated_df) == to_multiset(set(input_rows))
    assert to_multiset(redacted_df) == to_multiset(input_rows)
    sampled_rows = to_multiset(mixed_df)
    assert sampled_rows and sampled_rows <= to_multiset(
        row for row in 3 * input_rows if word_counts[row]
    )
    assert to_multiset(encoded_df.selectExpr("doc_id", "n_tokens > 0")) == to_multiset(
        (row[0], bool(row[1])) for row in input_rows
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
