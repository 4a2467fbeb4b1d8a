"""End-to-end sync tests: a worked example, edge cases, failure recovery and consecutive runs."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termloom import DEFAULT_SETTINGS, SAFE_SETTINGS, SyncSettings, sql_specs
from termloom.operators.catalog import InvalidKeysError
from termloom.operators.relationships import purge_owned
from termloom.plans.catalog.jobs import relationship_purge_owned
from termloom.plans.mappings.jobs import mapping_table_clean
from termloom.plans.sync import jobs, previews, run, steps
from termloom.settings import RUN_DATE_ENV_VAR
from termloom.sources.inputs import Inputs
from termloom.sources.schemas import MAPPING
from termloom.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    LOCAL,
    make_arrow_table,
    to_multiset,
    concept,
    load_duckdb,
    edge,
    local_concept,
    run_sql_spec,
    sync_in_sql,
    write_tables,
)

GLUCOSE, SMOKER, ASPIRIN = 101, 102, 103

STOCK_VOCABULARY = ("STD", "Standard", "stock", "v1", 0)
STOCK_CONCEPTS = [
    concept(GLUCOSE, "Glucose", code="G1"),
    concept(SMOKER, "Smoker", code="S1", domain="Observation", kind="Finding"),
    concept(ASPIRIN, "Aspirin", code="A1", domain="Drug", kind="Ingredient"),
]

EXAMPLE_TABLES = {
    "vocabulary": [
        STOCK_VOCABULARY,
        ("CH_LAB", "CH_LAB", "CH generated", "2024-01-01", 0),
        ("CH_OLD", "CH_OLD", "CH generated", "2024-01-01", 0),
    ],
    "concept": [
        *STOCK_CONCEPTS,
        local_concept(LOCAL, "glucose local", "CH_LAB", "GLU"),
        local_concept(LOCAL + 1, "tobacco use", "CH_LAB", "TOB"),
        local_concept(LOCAL + 2, "sugar", "CH_LAB", "SUG"),
        local_concept(LOCAL + 3, "retired", "CH_OLD", "RET", "Drug", "Ingredient"),
    ],
    "concept_relationship": [
        edge(LOCAL, GLUCOSE),
        edge(GLUCOSE, LOCAL, "Maps from"),
        edge(LOCAL + 1, GLUCOSE),
        edge(LOCAL + 2, GLUCOSE),
        edge(LOCAL + 3, ASPIRIN),
        edge(LOCAL, SMOKER, "Is a"),
        edge(GLUCOSE, SMOKER, "Is a"),
        edge(GLUCOSE, 999, "Is a"),
    ],
    "source_to_concept_map": [
        ("GLU", "CH_LAB", "glucose local", GLUCOSE),
        ("TOB", "CH_LAB", "tobacco use", SMOKER),
        ("SUG", "CH_LAB", "blood sugar", GLUCOSE),
        ("ASA", "CH_RX", "aspirin local", ASPIRIN),
        ("UNK", "CH_RX", "unknown", 999),
    ],
}


def read_catalog_tables(spark, folder):
    warehouse = Warehouse(spark, folder)
    return {name: to_multiset(warehouse.read(name)) for name in run.CATALOG_TABLES}


def list_files(folder):
    return sorted(Path(folder).rglob("*"))


@pytest.fixture(scope="module")
def example_run(spark, tmp_path_factory):
    source = write_tables(tmp_path_factory.mktemp("source"), **EXAMPLE_TABLES)
    output = str(tmp_path_factory.mktemp("out"))
    jobs.sync_all(spark, source, output)
    return source, output


def test_sync_produces_expected_catalog_tables(spark, example_run):
    tables = read_catalog_tables(spark, example_run[1])
    assert tables["vocabulary"] == to_multiset(
        [
            *EXAMPLE_TABLES["vocabulary"][:2],
            ("CH_RX", "CH_RX", "CH generated", "2024-09-27", 0),
        ]
    )
    assert tables["concept"] == to_multiset(
        [
            *STOCK_CONCEPTS,
            local_concept(LOCAL, "glucose local", "CH_LAB", "GLU"),
            local_concept(
                LOCAL + 1, "tobacco use", "CH_LAB", "TOB", "Observation", "Finding"
            ),
            local_concept(LOCAL + 4, "blood sugar", "CH_LAB", "SUG"),
            local_concept(
                LOCAL + 5, "aspirin local", "CH_RX", "ASA", "Drug", "Ingredient"
            ),
        ]
    )
    id_pairs = [
        (LOCAL, GLUCOSE),
        (LOCAL + 1, SMOKER),
        (LOCAL + 4, GLUCOSE),
        (LOCAL + 5, ASPIRIN),
    ]
    assert tables["concept_relationship"] == to_multiset(
        [
            edge(GLUCOSE, SMOKER, "Is a"),
            *(edge(local_id, target_id) for local_id, target_id in id_pairs),
            *(
                edge(target_id, local_id, "Maps from")
                for local_id, target_id in id_pairs
            ),
        ]
    )


def test_sync_is_idempotent_on_published_tables(spark, example_run, tmp_path):
    source, first_output = example_run
    jobs.sync_all(
        spark,
        [first_output, source],
        str(tmp_path),
        replace(DEFAULT_SETTINGS, run_date=date(2024, 10, 4)),
    )
    assert read_catalog_tables(spark, tmp_path) == read_catalog_tables(
        spark, first_output
    )


def test_completed_run_is_skipped(spark, example_run):
    source, output = example_run
    files_before = list_files(output)
    jobs.sync_all(spark, source, output)
    assert list_files(output) == files_before


@pytest.mark.parametrize("in_place", [True, False])
def test_sync_reruns_after_another_job_modifies_edges(spark, tmp_path, in_place):
    source = write_tables(tmp_path / "source", **EXAMPLE_TABLES)
    output = source if in_place else str(tmp_path / "output")
    first_result = to_multiset(jobs.sync_all(spark, source, output))
    relationship_purge_owned(spark, output, output)
    assert (
        first_result
        and to_multiset(jobs.sync_all(spark, source, output)) == first_result
    )
    files_before = list_files(output)
    jobs.sync_all(spark, source, output)
    assert list_files(output) == files_before


@pytest.mark.parametrize(
    "job",
    [
        jobs.vocabulary_sync,
        jobs.concept_sync,
        jobs.relationship_rebuild,
        mapping_table_clean,
    ],
)
def test_job_fails_when_one_mapping_file_has_misnamed_column(spark, tmp_path, job):
    source = write_tables(tmp_path, **EXAMPLE_TABLES)
    mapping_dir = tmp_path / "new" / "source_to_concept_map.parquet"
    mapping_dir.mkdir(parents=True)
    mappings = make_arrow_table(MAPPING, EXAMPLE_TABLES["source_to_concept_map"])
    for index, table in enumerate(
        [
            mappings,
            mappings.rename_columns({"source_code_description": "text"}),
            mappings,
        ]
    ):
        pq.write_table(table, mapping_dir / f"{index}.parquet")
    with pytest.raises(ValueError, match="lacks source_code_description"):
        job(spark, [str(mapping_dir.parent), source], source)
    assert not Warehouse(spark, source).tables


def test_new_vocabulary_version_defaults_to_current_date(
    spark, example_run, monkeypatch
):
    monkeypatch.delenv(RUN_DATE_ENV_VAR)
    versions = {
        row.vocabulary_version
        for row in steps.vocabulary_register(spark, example_run[0]).collect()
    }
    assert date.today().isoformat() in versions


def test_run_id_changes_with_mappings_or_settings(spark, tmp_path):
    def get_run_id(settings=DEFAULT_SETTINGS):
        return run.SyncRun.of_stored_tables(
            Inputs(spark, tmp_path), Warehouse(spark, tmp_path), settings
        ).run_id

    write_tables(tmp_path, **EXAMPLE_TABLES)
    first_run_id = get_run_id()
    assert get_run_id() == first_run_id != get_run_id(SAFE_SETTINGS)
    write_tables(tmp_path, **{**EXAMPLE_TABLES, "source_to_concept_map": []})
    assert get_run_id() != first_run_id


def test_empty_mappings_delete_all_owned_records(spark, tmp_path):
    source = write_tables(tmp_path, **{**EXAMPLE_TABLES, "source_to_concept_map": []})
    jobs.sync_all(spark, source, source)
    assert read_catalog_tables(spark, source) == {
        "vocabulary": to_multiset([STOCK_VOCABULARY]),
        "concept": to_multiset(STOCK_CONCEPTS),
        "concept_relationship": to_multiset([edge(GLUCOSE, SMOKER, "Is a")]),
    }


def test_later_run_can_reuse_deleted_concept_id(spark, tmp_path):
    mappings = EXAMPLE_TABLES["source_to_concept_map"]
    folder = write_tables(tmp_path, **EXAMPLE_TABLES)
    for rows in (mappings[:2], mappings[:2] + mappings[3:4]):
        pq.write_table(
            make_arrow_table(MAPPING, rows), tmp_path / "source_to_concept_map.parquet"
        )
        synced_df = jobs.concept_sync(spark, folder, folder)
    assert synced_df.filter("concept_code = 'ASA'").first().concept_id == LOCAL + 2


def test_manual_edges_are_remapped_to_new_concept_id(spark, example_run, tmp_path):
    manual_edges = [
        edge(SMOKER, LOCAL + 2, "Subsumes"),
        edge(LOCAL + 3, SMOKER, "Is a"),
    ]
    folder = write_tables(
        tmp_path,
        **{
            **EXAMPLE_TABLES,
            "concept_relationship": EXAMPLE_TABLES["concept_relationship"]
            + manual_edges,
        },
    )
    preserved_edges = to_multiset(jobs.sync_keep_hand_made_edges(spark, folder, folder))
    assert preserved_edges == to_multiset(
        [edge(LOCAL, SMOKER, "Is a"), edge(SMOKER, LOCAL + 4, "Subsumes")]
    )
    baseline = read_catalog_tables(spark, example_run[1])
    assert read_catalog_tables(spark, folder) == {
        **baseline,
        "concept_relationship": baseline["concept_relationship"] + preserved_edges,
    }


def test_cleaned_mappings_retain_more_codes_and_avoid_id_churn(spark, sample, tmp_path):
    def get_retained_codes(source):
        named_concepts = [
            row
            for row in steps.concept_prune(spark, source).collect()
            if (row.concept_name or "").strip()
        ]
        return {(row.vocabulary_id, row.concept_code) for row in named_concepts}

    cleaned_sources = [str(tmp_path), sample]
    mapping_table_clean(spark, sample, cleaned_sources[0])
    assert get_retained_codes(cleaned_sources) > get_retained_codes(sample)
    assert not any(
        row.deleted_count
        for row in previews.sync_rerun_churn(spark, cleaned_sources).collect()
    )


def test_ownership_filter_and_projection_are_pushed_down(spark, sample, capsys):
    inputs = Inputs(spark, sample)
    purge_owned(inputs.edges, inputs.concept, DEFAULT_SETTINGS).explain("formatted")
    plan = capsys.readouterr().out
    assert "StringStartsWith(vocabulary_id,CH)" in plan
    assert "ReadSchema: struct<concept_id:bigint,vocabulary_id:string>" in plan


def test_interrupted_run_leaves_tables_unchanged_and_resumes(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables(seed=2)
    folder = write_tables(tmp_path, **tables)

    def fail(*_):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(run, "rebuild_edges", fail)
        jobs.sync_all(spark, folder, folder)
    assert list(tmp_path.glob("concept/*/_SUCCESS"))
    assert read_catalog_tables(spark, folder) == {
        name: to_multiset(tables[name]) for name in run.CATALOG_TABLES
    }

    monkeypatch.setattr(run, "concept_changeset", fail)
    monkeypatch.setattr(run, "merge_concepts", fail)
    for _ in range(2):
        jobs.sync_all(spark, folder, folder)
    assert Warehouse(spark, folder).version == 1
    assert read_catalog_tables(spark, folder) == {
        "vocabulary": run_sql_spec("vocabulary_sync", folder),
        "concept": run_sql_spec("concept_sync", folder),
        "concept_relationship": run_sql_spec("relationship_rebuild", folder),
    }


def test_invalid_keys_are_all_reported_and_nothing_is_published(spark, tmp_path):
    source = write_tables(
        tmp_path,
        vocabulary=[(None, "nameless", None, None, 0)],
        concept=[
            concept(None, "no id"),
            concept(1, "one"),
            concept(1, "one again"),
            concept(2, "two", None),
        ],
        concept_relationship=[edge(None, 1), edge(1, None)],
        source_to_concept_map=[("A", None, "a", 1)],
    )
    with pytest.raises(InvalidKeysError) as exc_info:
        jobs.sync_all(spark, source, source)
    assert str(exc_info.value).split("; ") == [
        "concepts with a null vocabulary: 1",
        "edges with a null end: 2",
        "mappings with a null vocabulary: 1",
        "null concept ids: 1",
        "repeated concept ids: 1",
        "vocabularies with a null id: 1",
    ]
    assert Warehouse(spark, source).version == 0


def test_mapping_file_with_missing_column_is_rejected(spark, tmp_path):
    source = write_tables(tmp_path, **EXAMPLE_TABLES)
    mapping_path = tmp_path / "source_to_concept_map.parquet"
    pq.write_table(
        pq.read_table(mapping_path).drop_columns("source_code_description"),
        mapping_path,
    )
    with pytest.raises(ValueError, match="lacks source_code_description"):
        jobs.sync_all(spark, source, source)


@pytest.mark.parametrize("prefix", ["", "_", "%_"])
def test_prefix_matching_every_vocabulary_is_rejected(prefix):
    with pytest.raises(ValueError, match="every vocabulary"):
        SyncSettings(prefix=prefix)


# Each source code covers one sync rule that is easy to get wrong.
EDGE_CASE_TABLES = {
    "vocabulary": [
        STOCK_VOCABULARY,
        ("CH_LAB", "Labs", "CH generated", "2024-01-01", 0),
    ],
    "concept": [
        *STOCK_CONCEPTS,
        concept(104, "Benzene", "CHEM", "BENZENE"),
        concept(105, "Old term", standard=None, invalid="D"),
        local_concept(LOCAL, "x", "CH_LAB", "LOST_TARGET"),
        local_concept(LOCAL + 1, "x", "CH_LAB", "NULL_DOMAIN", domain=None),
        local_concept(LOCAL + 2, "x", "CH_LAB", "WITHDRAWN", invalid="D"),
        local_concept(LOCAL + 3, "x", "CH_LAB", "UPDATED", invalid="D"),
        local_concept(LOCAL + 4, "x", "CH_LAB", "CONFLICT"),
        local_concept(LOCAL + 5, None, "CH_LAB", "NAMELESS"),
        local_concept(LOCAL + 6, "x", "LOCAL", "FOREIGN"),
        local_concept(LOCAL + 9, "x", "CH_LAB", "STALE"),
    ],
    "concept_relationship": [edge(LOCAL + 6, GLUCOSE)],
    "source_to_concept_map": [
        ("LOST_TARGET", "CH_LAB", "x", 999),
        ("NULL_DOMAIN", "CH_LAB", "x", GLUCOSE),
        ("WITHDRAWN", "CH_LAB", "x", GLUCOSE),
        ("UPDATED", "CH_LAB", "x", SMOKER),
        ("CONFLICT", "CH_LAB", "x", SMOKER),
        ("CONFLICT", "CH_LAB", "x", ASPIRIN),
        ("NAMELESS", "CH_LAB", None, GLUCOSE),
        ("FOREIGN", "LOCAL", "x", GLUCOSE),
        ("TWO_TARGETS", "CH_LAB", "x", ASPIRIN),
        ("TWO_TARGETS", "CH_LAB", "x", GLUCOSE),
        ("TO_NON_STANDARD", "CH_LAB", "x", 105),
        ("TO_STALE", "CH_LAB", "x", LOCAL + 9),
        ("TO_UPDATED", "CH_LAB", "x", LOCAL + 3),
    ],
}


class SyncResult:
    def __init__(self, spark, folder, settings):
        jobs.sync_all(
            spark, write_tables(folder, **EDGE_CASE_TABLES), str(folder), settings
        )
        warehouse = Warehouse(spark, folder)
        self.vocabulary, self.concept, self.edges, self.changes = (
            warehouse.read(name).collect()
            for name in (*run.CATALOG_TABLES, "concept_changes")
        )

    def values(self, code, column):
        return [row[column] for row in sorted(self.concept) if row.concept_code == code]

    def targets(self, code):
        concept_ids = self.values(code, "concept_id")
        return sorted(
            row[1]
            for row in self.edges
            if row[0] in concept_ids and row.relationship_id == "Maps to"
        )


@pytest.fixture(scope="module")
def default(spark, tmp_path_factory):
    return SyncResult(spark, tmp_path_factory.mktemp("default"), DEFAULT_SETTINGS)


@pytest.fixture(scope="module")
def safe(spark, tmp_path_factory):
    return SyncResult(spark, tmp_path_factory.mktemp("safe"), SAFE_SETTINGS)


def test_reverse_relationship_id_depends_on_settings(default, safe):
    assert {row.relationship_id for row in default.edges} == {"Maps to", "Maps from"}
    assert {row.relationship_id for row in safe.edges} == {"Maps to", "Mapped from"}


def test_underscore_in_prefix_is_wildcard_unless_literal(default, safe):
    assert default.values("BENZENE", "concept_id") == []
    assert safe.values("BENZENE", "concept_id") == [104]


def test_multiple_targets_fan_out_concepts_and_edges_unless_deduplicated(default, safe):
    assert default.values("TWO_TARGETS", "domain_id") == ["Measurement", "Drug"]
    assert default.targets("TWO_TARGETS") == [GLUCOSE, GLUCOSE, ASPIRIN, ASPIRIN]
    assert safe.values("TWO_TARGETS", "domain_id") == ["Measurement"]
    assert safe.targets("TWO_TARGETS") == [GLUCOSE, ASPIRIN]


def test_conflicting_updates_are_reported_and_skipped(default, safe):
    assert default.values("CONFLICT", "domain_id") == ["Measurement"]
    assert {
        row.domain_id for row in default.changes if row.change_kind == "conflict"
    } == {"Observation", "Drug"}
    assert safe.values("CONFLICT", "domain_id") == ["Observation"]


def test_concept_with_null_name_gets_new_id_above_deleted_ids(default, safe):
    assert default.values("NAMELESS", "concept_id") == [LOCAL + 10]
    assert safe.values("NAMELESS", "concept_id") == [SAFE_SETTINGS.id_floor]


def test_existing_concept_retains_edge_to_missing_target(default):
    assert default.values("LOST_TARGET", "concept_id") == [LOCAL]
    assert default.targets("LOST_TARGET") == [999]


def test_null_domain_does_not_trigger_update(default):
    assert default.values("NULL_DOMAIN", "domain_id") == [None]


def test_only_updates_reset_validity(default):
    assert default.values("WITHDRAWN", "invalid_reason") == ["D"]
    assert default.values("UPDATED", "invalid_reason") == [None]


def test_renamed_vocabulary_gets_a_second_row(default):
    assert {
        row.vocabulary_name
        for row in default.vocabulary
        if row.vocabulary_id == "CH_LAB"
    } == {"Labs", "CH_LAB"}


def test_edges_outside_prefix_are_duplicated(default):
    assert default.targets("FOREIGN") == [GLUCOSE, GLUCOSE]


def test_non_standard_targets_are_allowed(default):
    assert default.targets("TO_NON_STANDARD") == [105]


def test_targets_resolve_after_deletes_and_before_updates(default):
    assert default.values("TO_STALE", "concept_id") == []
    assert default.values("TO_UPDATED", "domain_id") == ["Measurement"]


def test_rerun_churn_matches_diff_of_two_sql_syncs(spark, tmp_path):
    source = write_tables(tmp_path, **make_edge_case_tables(seed=3))
    connection = load_duckdb(source)
    for name in ("one", "two"):
        sync_in_sql(connection)
        connection.execute(f"""
            CREATE TABLE {name} AS
            SELECT concept_id, vocabulary_id, concept_code, concept::VARCHAR AS content,
                   (SELECT count(*) FROM concept_relationship
                    WHERE concept_id_1 = concept_id AND relationship_id = 'Maps to') AS edges
            FROM concept""")
    expected = connection.execute(
        """
        SELECT vocabulary_id, concept_code,
               count(*) - count(two.content) AS deleted, count(*) - count(one.content) AS inserted,
               count(*) FILTER (one.content <> two.content) AS updated,
               coalesce(sum(two.edges), 0) - coalesce(sum(one.edges), 0) AS growth
        FROM one FULL JOIN two USING (concept_id, vocabulary_id, concept_code)
        WHERE concept_code IS NOT NULL OR concept_id NOT IN (SELECT concept_id FROM one JOIN two USING (concept_id))
        GROUP BY 1, 2
        HAVING deleted <> 0 OR inserted <> 0 OR updated <> 0 OR growth <> 0"""
    ).fetchall()
    assert all(
        any(row[column_index] for row in expected) for column_index in range(2, 6)
    )
    assert to_multiset(previews.sync_rerun_churn(spark, source)) == to_multiset(
        expected
    )


def test_release_upgrade_matches_sql_merge_and_sync(spark, sample):
    connection = load_duckdb(sample)
    merge_sql = sql_specs.load_statement("concept_release_merge")
    connection.execute(
        f"CREATE OR REPLACE TABLE concept AS SELECT * EXCLUDE (merge_action) FROM ({merge_sql})"
    )
    sync_in_sql(connection)
    expected = connection.execute("""
        SELECT c.concept_id, c.vocabulary_id, c.concept_code, c.concept_name, c.domain_id, c.concept_class_id,
               count(DISTINCT concept_id_2), count(DISTINCT t.concept_id)
        FROM concept c
        LEFT JOIN concept_relationship ON concept_id_1 = c.concept_id AND relationship_id = 'Maps to'
        LEFT JOIN concept t ON t.concept_id = concept_id_2 AND t.standard_concept = 'S'
        WHERE c.vocabulary_id LIKE 'CH_%'
        GROUP BY ALL""").fetchall()
    assert to_multiset(jobs.release_upgrade_sync(spark, sample)) == to_multiset(
        expected
    )
