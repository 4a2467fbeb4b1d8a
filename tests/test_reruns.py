"""Tests for the output and idempotency of the publishing jobs."""

import pytest

from termloom.operators import records, repairs
from termloom.plans.catalog.jobs import (
    concept_release_merge,
    duplicate_concept_collapse,
)
from termloom.plans.hierarchy.jobs import retired_target_repair
from termloom.plans.mappings.jobs import (
    mapping_history_periods,
    mapping_table_clean,
    mapping_upload_upsert,
)
from termloom.plans.records.jobs import (
    record_remap_incremental,
    record_standardize,
    shareable_concept_counts,
)
from termloom.plans.submissions.jobs import (
    mapping_submission_check,
    submission_adopt_mappings,
)
from termloom.sources import schemas
from termloom.sources.inputs import Inputs
from termloom.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    to_multiset,
    concept,
    edge,
    run_query,
    run_sql_spec,
    write_tables,
)

TABLES = make_edge_case_tables(seed=1)


@pytest.fixture
def folder(tmp_path):
    """Return a folder used as both source and output, so a rerun reads the previous run's output."""
    return write_tables(tmp_path, **TABLES)


def test_upload_upsert_is_idempotent(spark, folder):
    first_result = to_multiset(mapping_upload_upsert(spark, folder, folder))
    assert to_multiset(Inputs(spark, folder).mappings) != to_multiset(
        TABLES["source_to_concept_map"]
    )
    assert to_multiset(mapping_upload_upsert(spark, folder, folder)) == first_result


def read_published_rows(spark, folder, table_name):
    """Return a published table's rows, asserting that its columns match the declared schema."""
    df = Warehouse(spark, folder).read(table_name)
    assert (
        spark.read.parquet(*df.inputFiles()).columns
        == df.columns
        == list(schemas.TABLES[table_name])
    )
    return to_multiset(df)


def test_release_merge_is_idempotent(spark, folder):
    first_result = concept_release_merge(spark, folder, folder).collect()
    merged_rows = read_published_rows(spark, folder, "concept")
    assert to_multiset(concept_release_merge(spark, folder, folder)) == to_multiset(
        (*row[:-1], "unchanged") for row in first_result
    )
    assert (
        read_published_rows(spark, folder, "concept")
        == merged_rows
        == to_multiset(row[:-1] for row in first_result)
    )


def test_concept_deduplication_is_idempotent(spark, folder):
    edges = duplicate_concept_collapse(spark, folder, folder).collect()
    duplicate_ids = {
        row.concept_id
        for row in Warehouse(spark, folder).read("folded_concepts").collect()
    }
    published_edges = read_published_rows(spark, folder, "concept_relationship")
    assert duplicate_ids
    assert to_multiset(
        duplicate_concept_collapse(spark, folder, folder)
    ) == to_multiset((*row[:-1], 1) for row in edges)
    assert read_published_rows(spark, folder, "concept_relationship") == published_edges
    assert read_published_rows(spark, folder, "concept") == to_multiset(
        row for row in TABLES["concept"] if row[0] not in duplicate_ids
    )


@pytest.mark.parametrize("job", [mapping_upload_upsert, mapping_table_clean])
def test_mapping_table_excludes_report_columns(spark, folder, job):
    report_df = job(spark, folder, folder).select(*schemas.MAPPING)
    assert read_published_rows(spark, folder, "source_to_concept_map") == to_multiset(
        report_df
    )


def test_added_reverse_edges_leave_none_missing(spark, folder):
    edges_df = Inputs(spark, folder).edges
    assert repairs.find_missing_reverse_edges(
        edges_df.union(repairs.find_missing_reverse_edges(edges_df))
    ).isEmpty()


def test_retired_target_repair_is_idempotent(spark, tmp_path):
    replacements = [
        (1, 2),
        (2, 10),
        (1, 10),
        (3, 10),
        (3, 11),
        (4, 5),
        (5, 4),
        (5, 999),
        (999, 10),
        (10, 11),
    ]
    expected = {
        1: ("replaced", 10),
        3: ("ambiguous", 3),
        4: ("no_replacement", 4),
        10: ("current", 10),
        999: ("unknown_target", 999),
        None: ("unknown_target", None),
    }
    folder = write_tables(
        tmp_path,
        concept=[
            concept(concept_id, "term", invalid="U" if concept_id < 10 else None)
            for concept_id in (1, 2, 3, 4, 5, 10, 11)
        ],
        concept_relationship=[
            edge(*endpoints, "Replaced by") for endpoints in replacements
        ]
        + [edge(4, 11, "Replaced by", "D")],
        source_to_concept_map=[("A", "CH_LAB", "a", target) for target in expected],
    )
    assert {
        row[3]: row[4:]
        for row in retired_target_repair(spark, folder, folder).collect()
    } == expected
    assert to_multiset(Inputs(spark, folder).mappings) == to_multiset(
        ("A", "CH_LAB", "a", new_target) for _, new_target in expected.values()
    )
    assert {
        row[3] for row in Warehouse(spark, folder).read("mappings_to_review").collect()
    } == {3, 4}
    assert (
        retired_target_repair(spark, folder, folder)
        .filter("status = 'replaced'")
        .isEmpty()
    )


def test_mapping_adoption_is_idempotent(spark, folder):
    adopted = [
        row[:4] for row in submission_adopt_mappings(spark, folder, folder).collect()
    ]
    assert adopted and submission_adopt_mappings(spark, folder, folder).isEmpty()
    assert to_multiset(Inputs(spark, folder).mappings) == to_multiset(
        TABLES["source_to_concept_map"] + adopted
    )


def test_record_links_match_the_latest_snapshot(spark, folder):
    changes_df = record_remap_incremental(spark, folder, folder)
    links_df = Warehouse(spark, folder).read("record_links")
    expected = run_query(
        folder,
        """SELECT DISTINCT record_id, target_concept_id
           FROM source_records JOIN mapping_snapshots USING (source_vocabulary_id, source_code)
           WHERE target_concept_id <> 0 AND snapshot_date = (SELECT max(snapshot_date) FROM mapping_snapshots)""",
    )
    assert (
        to_multiset(links_df)
        == to_multiset(records.apply_link_changes(links_df, changes_df))
        == to_multiset(expected)
    )
    assert record_remap_incremental(spark, folder, folder).isEmpty()


def test_incremental_remap_handles_inserted_and_deleted_records(
    spark, folder, tmp_path
):
    output = str(tmp_path / "links")
    rows = TABLES["source_records"]
    for name, current_rows in [("early", rows[:40]), ("late", rows[20:90])]:
        source = write_tables(
            tmp_path / name, **{**TABLES, "source_records": current_rows}
        )
        record_remap_incremental(spark, source, output)
    record_remap_incremental(spark, source, source)
    assert to_multiset(Warehouse(spark, output).read("record_links")) == to_multiset(
        Warehouse(spark, source).read("record_links")
    )


def test_incremental_history_matches_full_rebuild(spark, folder, tmp_path):
    snapshots = TABLES["mapping_snapshots"]
    output = str(tmp_path / "history")
    for snapshot_date in sorted({row[0] for row in snapshots}):
        source = write_tables(
            tmp_path / str(snapshot_date),
            mapping_snapshots=[row for row in snapshots if row[0] == snapshot_date],
        )
        mapping_history_periods(spark, source, output)
    assert to_multiset(mapping_history_periods(spark, folder, output)) == run_sql_spec(
        "mapping_history_periods", folder
    )
    assert Warehouse(spark, output).version == 3


def test_records_are_partitioned_by_domain(spark, folder, tmp_path):
    record_standardize(spark, folder, folder)
    published_df = Warehouse(spark, folder).read("standard_records")
    assert {"source_code", "value_as_number", "unit_source_value"} <= set(
        published_df.columns
    )
    (unmapped_path,), (measurement_path,) = (
        tmp_path.glob(f"standard_records/*/route={route}")
        for route in ("_unmapped", "Measurement")
    )
    assert set(
        to_multiset(
            spark.read.parquet(str(unmapped_path)).select(
                "target_concept_id", "domain_id"
            )
        )
    ) == {(0, None)}
    assert to_multiset(
        spark.read.parquet(str(measurement_path)).select(
            "record_id", "target_concept_id"
        )
    ) == to_multiset(
        row[:2]
        for row in run_sql_spec("record_standardize", folder)
        if row[3] == "Measurement"
    )


def test_submission_check_preserves_optional_fields(spark, folder):
    status_by_id = {
        row.submission_id: row.status
        for row in mapping_submission_check(spark, folder, folder).collect()
    }
    expected = [(*row, status_by_id[row[0]]) for row in TABLES["submissions"]]
    warehouse = Warehouse(spark, folder)
    assert to_multiset(warehouse.read("accepted_submissions")) == to_multiset(
        row for row in expected if row[-1] == "ok"
    )
    assert to_multiset(warehouse.read("rejected_submissions")) == to_multiset(
        row for row in expected if row[-1] != "ok"
    )


def test_small_cell_suppression_threshold_is_configurable(spark, sample):
    counts = shareable_concept_counts(spark, sample, smallest_group=11).collect()
    assert min(row.person_count for row in counts if not row.is_suppressed) == 11
    assert {
        (row.record_count, row.person_count) for row in counts if row.is_suppressed
    } == {(None, None)}
