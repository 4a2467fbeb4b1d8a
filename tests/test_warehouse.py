"""Tests for table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from termloom.plans.sync.jobs import concept_sync
from termloom.session import run_concurrently
from termloom.sources import scratch
from termloom.sources.files import Folder
from termloom.sources.inputs import Inputs
from termloom.sources.warehouse import ShadowedTableError, Warehouse
from tests.support import to_multiset, concept, write_tables


def test_commit_is_atomic_and_retains_previous_versions(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    writer.publish(a=spark.range(1), b=spark.range(2))
    staged = {
        "a": writer.stage("a", spark.range(3)),
        "c": writer.stage("c", spark.range(4)),
    }

    def get_row_counts(**kwargs):
        reader = Warehouse(spark, tmp_path, **kwargs)
        return {name: reader.read(name).count() for name in reader.tables}

    assert get_row_counts() == {"a": 1, "b": 2}
    writer.commit(staged)
    assert get_row_counts() == {"a": 3, "b": 2, "c": 4}
    assert get_row_counts(version=1) == {"a": 1, "b": 2}


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.commit({}, {"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit({}, {"by": "second"})
    assert Warehouse(spark, tmp_path).notes == {"by": "first"}


def test_incomplete_staged_table_is_not_reused(spark, tmp_path):
    (tmp_path / "concept" / "run-0123").mkdir(parents=True)
    assert Warehouse(spark, tmp_path).find_staged("concept", {}, "run") is None


def test_table_is_read_from_first_folder_containing_it(spark, tmp_path):
    source = write_tables(
        tmp_path / "plain",
        concept=[concept(1, "old")],
        local_codes=[("A", "CH_LAB", "a")],
    )
    renamed_df = (
        Inputs(spark, source)
        .concept.replace("old", "new")
        .selectExpr("*", "'extra' AS audit")
    )
    Warehouse(spark, tmp_path / "newer").publish(concept=renamed_df)
    inputs = Inputs(spark, [tmp_path / "newer", source])
    assert to_multiset(inputs.concept) == to_multiset([concept(1, "new")])
    assert to_multiset(inputs.local_codes) == to_multiset([("A", "CH_LAB", "a")])
    with pytest.raises(FileNotFoundError, match="no table local_codes"):
        Inputs(spark, tmp_path / "newer").read("local_codes")


@pytest.mark.parametrize(
    ("take_delivery", "name"), [(True, "delivered later"), (False, "published")]
)
def test_published_table_does_not_silently_shadow_newer_input(
    spark, tmp_path, take_delivery, name
):
    folder = write_tables(tmp_path, concept=[concept(1, "old")])
    Warehouse(spark, folder).publish(
        concept=Inputs(spark, folder).concept.replace("old", "published")
    )
    write_tables(tmp_path, concept=[concept(1, "delivered later")])
    with pytest.raises(ShadowedTableError):
        Inputs(spark, folder).read("concept")
    Warehouse(spark, folder).settle("concept", take_delivery)
    assert to_multiset(Inputs(spark, folder).concept) == to_multiset([concept(1, name)])


def test_publishing_job_cleans_up_scratch_tables(spark, sample, tmp_path):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_root.iterdir())
    synced_df = concept_sync(spark, sample, str(tmp_path))
    assert set(checkpoint_root.iterdir()) == paths_before and synced_df.count()
    result_df = scratch.build_with_scratch_cleanup(
        lambda: scratch.materialize(scratch.materialize(spark.range(3)))
    )
    assert (
        len(set(checkpoint_root.iterdir()) - paths_before) == 1
        and result_df.count() == 3
    )


def test_scope_removes_only_its_own_scratch_tables(spark):
    def input_file_exists(df):
        return Folder(spark, df.inputFiles()[0]).exists("")

    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        scoped_dfs = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(1))] * 2
        )
        assert all(map(input_file_exists, scoped_dfs))
    assert input_file_exists(unscoped_df) and not any(
        map(input_file_exists, scoped_dfs)
    )
    assert spark.conf.get("spark.checkpoint.dir") in unscoped_df.inputFiles()[0]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[8]"])
def test_checkpoint_dir_is_required_outside_local_mode(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    if master == "local[8]":
        assert scratch.get_checkpoint_root(session).startswith("file:")
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_root(session)
