"""Sync the catalog from a stream of full snapshots of the mapping table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.catalog import Catalog
from termloom.operators.concepts import get_next_concept_id
from termloom.operators.snapshots import get_snapshot_dates
from termloom.operators.summaries import with_edge_count
from termloom.plans.sync.run import SyncRun, digest
from termloom.settings import DEFAULT_SETTINGS, SyncSettings
from termloom.sources.inputs import Inputs, Source
from termloom.sources.schemas import MAPPING
from termloom.sources.warehouse import Table, Warehouse, open_output, publishing
from termloom.streaming.batches import AppendOnlyTable, process_batches

# Each snapshot accumulates in its own table, named with this prefix plus the snapshot date.
SNAPSHOT_TABLE_PREFIX = "mappings_of_"


@publishing
def stream_snapshot_sync(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: SyncSettings = DEFAULT_SETTINGS,
    wait_for_next: bool = False,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sync and publish the catalog once per incoming snapshot, starting from the previous run's output.

    Syncing a partial snapshot would delete the codes not yet received, so each snapshot accumulates
    across micro-batches until all of its delivered rows are ingested. If a snapshot's files don't
    arrive atomically, set ``wait_for_next`` to also defer its sync until a later snapshot arrives.

    Returns the local concepts, each with the date of the run that added it and its ``Maps to`` edge count.
    """
    inputs = Inputs(spark, source)
    warehouse = open_output(spark, output)
    feed = SnapshotFeed(inputs, warehouse, settings, wait_for_next)
    stream = inputs.stream("mapping_snapshots", files_per_batch)
    process_batches(
        stream,
        warehouse,
        "snapshot_sync",
        feed.receive,
        poll_seconds,
        afterwards=feed.sync_received,
    )
    feed.sync_received()
    return feed.local_concepts()


@dataclass(frozen=True)
class SnapshotFeed:
    """Tracks ingested snapshots and their sync runs, both persisted in the output directory."""

    inputs: Inputs
    warehouse: Warehouse
    settings: SyncSettings
    wait_for_next: bool

    @property
    def runs(self) -> dict[str, int]:
        """The starting concept ID of each completed run, keyed by date and committed with the run's tables."""
        return self.warehouse.notes.get("snapshot_runs", {})

    def catalog(self) -> Catalog:
        return Catalog.load(self.warehouse.read if self.runs else self.inputs.read)

    def receive(self, batch_df: DataFrame) -> dict[str, Table]:
        """Append a micro-batch's rows to their snapshot tables."""
        self.inputs.require_columns("mapping_snapshots")
        days = [day.isoformat() for day in get_snapshot_dates(batch_df)]
        if days and self.runs and days[0] <= max(self.runs):
            raise ValueError(
                f"rows of snapshot {days[0]} arrived after snapshot {max(self.runs)} was synced"
            )
        target_table = F.expr(
            f"concat('{SNAPSHOT_TABLE_PREFIX}', snapshot_date::string)"
        )
        staged = self.warehouse.stage_split(
            "snapshots",
            batch_df,
            target_table,
            {SNAPSHOT_TABLE_PREFIX + day: MAPPING for day in days},
        )
        return {
            name: AppendOnlyTable(name).attach(self.warehouse, table)
            for name, table in staged.items()
        }

    def sync_received(self) -> None:
        """Sync pending snapshots in date order, stopping at the first incomplete one."""
        days = sorted(
            name.removeprefix(SNAPSHOT_TABLE_PREFIX)
            for name in self.warehouse.tables
            if name.startswith(SNAPSHOT_TABLE_PREFIX)
        )
        pending_days = [
            day
            for day in (days[:-1] if self.wait_for_next else days)
            if day not in self.runs
        ]
        for day in takewhile(self._is_whole, pending_days):
            self._sync(day)

    def local_concepts(self) -> DataFrame:
        # Each run allocates IDs above all existing ones, so a concept was added by the latest run
        # with first_id <= concept_id.
        added_on_exprs = (
            f"if(concept_id >= {first_id}, DATE '{day}', NULL)"
            for day, first_id in sorted(self.runs.items())[::-1]
        )
        catalog = self.catalog()
        local_concepts_df = catalog.concept.filter(
            f"concept_id >= {self.settings.id_floor:d}"
        ).selectExpr(
            "concept_id",
            "vocabulary_id",
            "concept_code",
            "concept_name",
            "domain_id",
            f"coalesce({', '.join([*added_on_exprs, 'NULL::date'])}) AS added_on",
        )
        return with_edge_count(local_concepts_df, catalog.edges)

    def _is_whole(self, day: str) -> bool:
        """Return whether all delivered rows of this snapshot, and of any earlier unsynced one, are ingested."""
        delivered_df = self.inputs.read("mapping_snapshots").filter(
            f"snapshot_date <= DATE '{day}'"
        )
        if self.runs:
            delivered_df = delivered_df.filter(
                f"snapshot_date > DATE '{max(self.runs)}'"
            )
        count_deltas_df = delivered_df.selectExpr("1 AS rows").union(
            self.warehouse.read(SNAPSHOT_TABLE_PREFIX + day).selectExpr("-1")
        )
        return count_deltas_df.selectExpr("sum(rows) <= 0").first()[0]

    def _sync(self, day: str) -> None:
        catalog = self.catalog()
        settings = replace(self.settings, run_date=date.fromisoformat(day))
        run_id = digest(settings, self.warehouse.version)
        first_id = get_next_concept_id(catalog.concept, settings)
        run = SyncRun(
            catalog,
            self.warehouse.read(SNAPSHOT_TABLE_PREFIX + day),
            self.warehouse,
            settings,
            run_id,
            first_id=first_id,
        )
        run.finish({"snapshot_runs": {**self.runs, day: first_id}})
