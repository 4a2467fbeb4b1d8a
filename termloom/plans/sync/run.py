"""Resumable execution of a catalog sync."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from termloom.operators.catalog import CATALOG_TABLES, Catalog, require_sound_keys
from termloom.operators.concepts import (
    concept_changeset,
    merge_concepts,
    get_retained_concepts,
)
from termloom.operators.relationships import rebuild_edges
from termloom.operators.releases import upgrade_concepts
from termloom.operators.repairs import hand_made_edges
from termloom.operators.vocabularies import sync_vocabularies
from termloom.session import run_concurrently
from termloom.settings import SyncSettings
from termloom.sources.inputs import Inputs
from termloom.sources.schemas import CONCEPT, EDGE, VOCABULARY
from termloom.sources.scratch import materialize, scratch_scope
from termloom.sources.warehouse import Table, Warehouse

# Schemas of the tables staged by a run, in write order.
STAGES = {
    "vocabulary": VOCABULARY,
    "concept_changes": {**CONCEPT, "change_kind": "string"},
    "concept": CONCEPT,
    "hand_made_edges": EDGE,
    "concept_relationship": EDGE,
}


@dataclass
class SyncRun:
    """Writes the new catalog in stages and publishes it in a single commit.

    Staged files are tagged with ``run_id``. A run restarted with the same id reuses completed
    stages and runs the remaining ones. Inputs are not modified until the run publishes, so retries
    never duplicate ids or edges. ``first_id`` is the catalog's next available concept id, if known.
    """

    catalog: Catalog
    mappings: DataFrame
    output: Warehouse
    settings: SyncSettings
    run_id: str
    keep_hand_made_edges: bool = False
    first_id: int | None = None
    _staged: dict[str, Table] = field(default_factory=dict, init=False)

    @classmethod
    def of_stored_tables(
        cls,
        inputs: Inputs,
        output: Warehouse,
        settings: SyncSettings,
        with_releases: bool = False,
        keep_hand_made_edges: bool = False,
    ) -> SyncRun:
        """Create a run whose id is derived from its settings and input file versions.

        If ``with_releases`` is set, ``concept_release`` is merged into the concepts first.
        """
        input_tables = (
            ["source_to_concept_map", "concept_release"]
            if with_releases
            else ["source_to_concept_map"]
        )
        request_hash = digest(
            settings, keep_hand_made_edges, inputs.stamp(*input_tables)
        )
        # An in-place run reads its own output as input until another job modifies one of the tables.
        published_run_id = _get_catalog_run_id(output)
        catalog_versions = [*map(inputs.stamp, CATALOG_TABLES)]
        reads_own_output = published_run_id.startswith(
            request_hash
        ) and catalog_versions == [*map(output.stamp, CATALOG_TABLES)]
        run_id = (
            published_run_id
            if reads_own_output
            else request_hash + digest(catalog_versions)
        )
        run = cls(
            Catalog.load(inputs.read),
            inputs.mappings,
            output,
            settings,
            run_id,
            keep_hand_made_edges,
        )
        if with_releases and not run.is_published:
            upgraded_df = materialize(
                upgrade_concepts(run.catalog.concept, inputs.releases)
            )
            run.catalog = replace(run.catalog, concept=upgraded_df)
        return run

    @property
    def is_published(self) -> bool:
        return _get_catalog_run_id(self.output) == self.run_id

    def write_concepts(self) -> DataFrame:
        """Validate the keys, and stage the vocabularies, the changeset and the concepts."""
        build_vocabulary = partial(
            sync_vocabularies, self.catalog.vocabulary, self.mappings, self.settings
        )
        with scratch_scope():
            retained_df = get_retained_concepts(
                self.catalog.concept, self.mappings, self.settings
            )
            _, _, changes_df = run_concurrently(
                self.output.spark,
                [
                    partial(require_sound_keys, self.catalog, self.mappings),
                    partial(self._stage, "vocabulary", build_vocabulary),
                    partial(self._changes, retained_df),
                ],
            )
            _, synced_concepts_df = run_concurrently(
                self.output.spark,
                [
                    partial(self._stage, "concept_changes", lambda: changes_df),
                    partial(
                        self._stage,
                        "concept",
                        lambda: merge_concepts(retained_df, changes_df),
                    ),
                ],
            )
        return synced_concepts_df

    def finish(self, notes: Mapping[str, Any] | None = None) -> Catalog:
        """Run any remaining stages, commit them and return the published catalog."""
        if not self.is_published:
            synced_concepts_df = self.write_concepts()
            with scratch_scope():
                self._stage(
                    "concept_relationship", lambda: self._new_edges(synced_concepts_df)
                )
            self.output.commit(self._staged, notes)
        return Catalog.load(self.output.read)

    def _changes(self, retained_df: DataFrame) -> DataFrame:
        if staged_changes := self._earlier("concept_changes"):
            return self.output.load(staged_changes)
        return concept_changeset(
            self.catalog.concept,
            self.mappings,
            self.settings,
            retained_df,
            self.first_id,
        )

    def _new_edges(self, synced_concepts_df: DataFrame) -> DataFrame:
        edges_df = rebuild_edges(
            self.catalog.edges, synced_concepts_df, self.mappings, self.settings
        )
        if not self.keep_hand_made_edges:
            return edges_df
        build_manual_edges = partial(
            hand_made_edges,
            self.catalog.edges,
            self.catalog.concept,
            synced_concepts_df,
            self.settings,
        )
        return edges_df.unionByName(self._stage("hand_made_edges", build_manual_edges))

    def _earlier(self, name: str) -> Table | None:
        return self.output.find_staged(name, STAGES[name], self.run_id)

    def _stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        self._staged[name] = self._earlier(name) or self.output.stage(
            name, build(), run_id=self.run_id
        )
        return self.output.load(self._staged[name])


def _get_catalog_run_id(warehouse: Warehouse) -> str:
    """Return the id of the run that wrote all three current catalog tables, or an empty string if no single run did."""
    run_ids = {
        warehouse.tables[name].made_by if name in warehouse.tables else ""
        for name in CATALOG_TABLES
    }
    return run_ids.pop() if len(run_ids) == 1 else ""


def digest(*values: object) -> str:
    """Return a short hash of the given settings and input versions."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:12]
