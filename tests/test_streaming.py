"""The streaming jobs over many micro-batches, with stops at the worst moments."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termloom.operators import concepts as concept_operators
from termloom.operators import joins
from termloom.plans.sync import run
from termloom.sources.schemas import TABLES
from termloom.sources.warehouse import Warehouse
from termloom.streaming import batches, snapshots
from termloom.streaming.batches import AppendOnlyTable, UpsertTable
from termloom.streaming.drugs import stream_ndc_match
from termloom.streaming.records import (
    stream_record_upsert,
    stream_unmapped_code_alerts,
    stream_unmapped_daily_rate,
)
from termloom.streaming.snapshots import stream_snapshot_sync
from termloom.streaming.submissions import stream_submission_intake
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    LOCAL,
    make_arrow_table,
    to_multiset,
    concept,
    load_duckdb,
    edge,
    run_sql_spec,
    sync_in_sql,
    write_tables,
)

EDGE_CASE_TABLES = make_edge_case_tables(seed=4)


class FileStreamSource:
    """A table to which files are delivered, in front of a folder with all the other tables."""

    def __init__(self, root, table, **tables):
        self.table = table
        self.output = str(root / "output")
        self.static = write_tables(root / "static", **tables)
        self.source = [str(root / "inbox"), self.static]
        self.folder = Path(self.source[0]) / f"{table}.parquet"
        self.folder.mkdir(parents=True)

    def deliver(self, rows, files=1):
        size = -(-len(rows) // files)
        for start in range(0, len(rows), size):
            number = len(list(self.folder.iterdir()))
            hidden = self.folder / ".incoming"
            pq.write_table(
                make_arrow_table(TABLES[self.table], rows[start : start + size]), hidden
            )
            # The file source reads in order of modification time.
            os.utime(hidden, (1e9 + number, 1e9 + number))
            hidden.rename(self.folder / f"{number}.parquet")


def run_with_commit_failure(monkeypatch, job, *, committed):
    """Run a job that dies at its first commit, just after or just before it."""
    commit = Warehouse.commit

    def die(warehouse, *arguments):
        if committed:
            commit(warehouse, *arguments)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Warehouse, "commit", die)
        job()


@pytest.mark.parametrize(
    ("job", "table", "kept_table"),
    [
        (stream_ndc_match, "drug_records", None),
        (stream_submission_intake, "submissions", "site_mappings"),
        (stream_record_upsert, "source_records", "mapped_records"),
        (stream_unmapped_daily_rate, "source_records", "daily_unmapped_rates"),
        (stream_unmapped_code_alerts, "source_records", "unmapped_code_alerts"),
    ],
)
def test_batches_and_stops_do_not_change_the_result(
    spark, tmp_path, monkeypatch, job, table, kept_table
):
    inbox = FileStreamSource(tmp_path, table, **EDGE_CASE_TABLES)
    rows = EDGE_CASE_TABLES[table]

    def catch_up():
        result = job(spark, inbox.source, inbox.output, files_per_batch=1)
        if kept_table:
            assert to_multiset(
                Warehouse(spark, inbox.output).read(kept_table).select(result.columns)
            ) == to_multiset(result)
        return result

    assert catch_up().isEmpty()
    inbox.deliver(rows[:100], files=2)
    run_with_commit_failure(monkeypatch, catch_up, committed=True)
    run_with_commit_failure(monkeypatch, catch_up, committed=False)
    inbox.deliver(rows[100:], files=3)
    assert (
        to_multiset(catch_up())
        == to_multiset(catch_up())
        == run_sql_spec(job.__name__, inbox.static)
    )


def test_alert_comes_with_the_third_record_and_only_once(spark, tmp_path):
    inbox = FileStreamSource(tmp_path, "source_records")

    def alerts_after(day, *record_ids):
        inbox.deliver(
            [
                (id, 1, None, "CH_LAB", "NEW", None, None, None, datetime(2024, 5, day))
                for id in record_ids
            ]
        )
        return to_multiset(
            stream_unmapped_code_alerts(spark, inbox.source, inbox.output)
        )

    alert = to_multiset([("CH_LAB", "NEW", date(2024, 5, 1), date(2024, 5, 3))])
    assert not alerts_after(1, 10, 10, 11)
    assert not alerts_after(2, 11)
    assert alerts_after(3, 12) == alert
    assert alerts_after(4, 13, 14, 15) == alert
    assert alerts_after(2, 16) == to_multiset(
        [("CH_LAB", "NEW", date(2024, 5, 1), date(2024, 5, 2))]
    )


def test_lost_checkpoint_is_noticed(spark, tmp_path):
    inbox = FileStreamSource(tmp_path, "drug_records")
    Warehouse(spark, inbox.output).commit({}, {"ndc_match_batch": 5})
    with pytest.raises(FileNotFoundError, match="counted again"):
        stream_ndc_match(spark, inbox.source, inbox.output)


def test_growing_table_merges_small_parts_and_leaves_large_ones(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    table = AppendOnlyTable("numbers")
    for size in [50_000] + [1] * 9:
        warehouse.commit(
            {table.name: table.add(warehouse, spark.range(size, numPartitions=1))}
        )
    parts = warehouse.tables[table.name].parts
    assert (
        len(parts) <= 4
        and parts[0]
        == Warehouse(spark, tmp_path, version=1).tables[table.name].parts[0]
    )
    assert table.read(warehouse).count() == 50_009


def test_upsert_rewrites_only_the_files_with_its_keys_until_small_ones_pile_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SMALL_FILES_PER_MERGE", 5)
    warehouse = Warehouse(spark, tmp_path)
    table = UpsertTable("numbers", ["id"], lambda rows: rows.distinct())

    def files_after(rows):
        warehouse.commit({table.name: table.upsert(warehouse, rows)})
        return set(warehouse.read(table.name).inputFiles())

    first = files_after(spark.range(40, numPartitions=4))
    corrected = files_after(spark.range(3, 5))
    assert len(first & corrected) == 3 and corrected < files_after(spark.range(40, 42))
    assert len(files_after(spark.range(42, 43))) == 1
    assert to_multiset(warehouse.read(table.name)) == to_multiset(spark.range(43))


def test_snapshot_file_without_a_column_is_refused(spark, tmp_path):
    inbox = FileStreamSource(tmp_path, "mapping_snapshots")
    rows = make_arrow_table(
        TABLES["mapping_snapshots"], [(date(2024, 10, 4), "A", "CH_LAB", "a", 1)]
    )
    pq.write_table(rows.drop_columns("source_code"), inbox.folder / "0.parquet")
    with pytest.raises(ValueError, match="lacks source_code"):
        stream_snapshot_sync(spark, inbox.source, inbox.output)


def test_each_snapshot_is_synced_once_and_whole(spark, tmp_path, monkeypatch):
    inbox = FileStreamSource(tmp_path, "mapping_snapshots", **EDGE_CASE_TABLES)
    # Files, and so micro-batches, end in the middle of snapshots.
    inbox.deliver(
        sorted(EDGE_CASE_TABLES["mapping_snapshots"], key=lambda row: row[0]), files=4
    )
    rebuild, calls = run.rebuild_edges, []

    def stop_in_second_run(*arguments):
        calls.append(arguments)
        if len(calls) == 2:
            raise ConnectionError("stopped")
        return rebuild(*arguments)

    monkeypatch.setattr(run, "rebuild_edges", stop_in_second_run)
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream_snapshot_sync(spark, inbox.source, inbox.output, files_per_batch=1)
    results = [
        to_multiset(
            stream_snapshot_sync(spark, inbox.source, inbox.output, files_per_batch=1)
        )
        for _ in range(2)
    ]
    assert len(calls) == 4

    connection, added_on = load_duckdb(inbox.static), {}
    for day in sorted({row[0] for row in EDGE_CASE_TABLES["mapping_snapshots"]}):
        connection.execute(
            f"""CREATE OR REPLACE TABLE source_to_concept_map AS
                               SELECT * EXCLUDE (snapshot_date) FROM mapping_snapshots WHERE snapshot_date = '{day}'"""
        )
        before = set(connection.execute("SELECT concept_id FROM concept").fetchall())
        sync_in_sql(connection)
        added_on |= {
            id: day
            for (id,) in set(
                connection.execute("SELECT concept_id FROM concept").fetchall()
            )
            - before
        }
    final = connection.execute(f"""
        SELECT concept_id, vocabulary_id, concept_code, concept_name, domain_id,
               (SELECT count(*) FROM concept_relationship
                WHERE concept_id_1 = concept_id AND relationship_id = 'Maps to')
        FROM concept
        WHERE concept_id >= {LOCAL}""").fetchall()
    assert (
        results[0]
        == results[1]
        == to_multiset((*row[:5], added_on.get(row[0]), row[5]) for row in final)
    )


def test_a_snapshot_run_looks_up_nothing_twice(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    edges = [edge(1, 1, "Is a")] * 3 + [edge(1, 99, "Is a"), edge(99, 1, "Is a")]
    inbox = FileStreamSource(
        tmp_path,
        "mapping_snapshots",
        concept=[concept(1, "target")],
        concept_relationship=edges,
    )
    day = date(2024, 10, 4)
    mappings = [("A", "CH_LAB", "a", 1)] * 2 + [
        (None, "CH_LAB", None, 1),
        ("B", "CH_LAB", "b", None),
    ]
    inbox.deliver([(day, *mapping) for mapping in mappings])

    def watched(module, name):
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
        return getattr(module, name)

    next_id = watched(concept_operators, "next_concept_id")
    narrowing = watched(concept_operators, "narrowed")
    single_samples = watched(joins, "_salts_of_hot_keys")
    assert to_multiset(
        stream_snapshot_sync(session, inbox.source, inbox.output)
    ) == to_multiset(
        [
            (LOCAL, "CH_LAB", None, None, "Measurement", day, 0),
            (LOCAL + 1, "CH_LAB", "A", "a", "Measurement", day, 2),
            (LOCAL + 2, "CH_LAB", "A", "a", "Measurement", day, 2),
        ]
    )
    published = Warehouse(session, inbox.output).read("concept_relationship")
    assert to_multiset(published.filter("relationship_id = 'Is a'")) == to_multiset(
        edges[:3]
    )
    assert next_id.call_count == narrowing.call_count == 1
    sampled_files = [
        file
        for call in single_samples.call_args_list
        for file in call.args[0].inputFiles()
    ]
    assert sampled_files and not any(
        "concept_relationship" in file for file in sampled_files
    )


def test_snapshot_can_wait_for_the_next_and_stragglers_are_refused(spark, tmp_path):
    inbox = FileStreamSource(
        tmp_path, "mapping_snapshots", concept=[concept(1, "target")]
    )

    def codes_after(day, code):
        inbox.deliver([(date(2024, 10, day), code, "CH_LAB", code, 1)])
        concepts = stream_snapshot_sync(
            spark, inbox.source, inbox.output, wait_for_next=True
        )
        return {row.concept_code for row in concepts.collect()}

    assert codes_after(4, "A") == codes_after(4, "B") == set()
    assert codes_after(11, "A") == {"A", "B"}
    assert (
        Warehouse(spark, inbox.output).read("vocabulary").first().vocabulary_version
        == "2024-10-04"
    )
    with pytest.raises(StreamingQueryException, match="arrived after"):
        codes_after(4, "C")


def test_stream_that_is_stopped_midway_syncs_no_partial_snapshot(
    spark, tmp_path, monkeypatch
):
    inbox = FileStreamSource(
        tmp_path, "mapping_snapshots", concept=[concept(1, "target")]
    )
    inbox.deliver(
        [(date(2024, 10, 4), code, "CH_LAB", code, 1) for code in "AB"], files=2
    )

    def end_after_one_file(stream, warehouse, name, stage, poll_seconds, afterwards):
        warehouse.commit(stage(spark.read.parquet(str(inbox.folder / "0.parquet"))))
        afterwards()

    monkeypatch.setattr(snapshots, "process_batches", end_after_one_file)
    assert stream_snapshot_sync(spark, inbox.source, inbox.output).isEmpty()
    assert "concept" not in Warehouse(spark, inbox.output).tables


def test_polling_stream_picks_up_files_until_it_is_stopped(spark, tmp_path):
    inbox = FileStreamSource(tmp_path, "drug_records", **EDGE_CASE_TABLES)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            stream_ndc_match, spark, inbox.source, inbox.output, poll_seconds=1
        )
        try:
            for batch, rows in enumerate(
                [
                    EDGE_CASE_TABLES["drug_records"][:100],
                    EDGE_CASE_TABLES["drug_records"][100:],
                ]
            ):
                inbox.deliver(rows)
                deadline = time.monotonic() + 180
                while (
                    Warehouse(spark, inbox.output).notes.get("ndc_match_batch") != batch
                ):
                    assert time.monotonic() < deadline and not job.done()
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_multiset(job.result()) == run_sql_spec("stream_ndc_match", inbox.static)
