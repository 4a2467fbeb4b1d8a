"""Exactly-once commits of micro-batch results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.sources.scratch import materialize, scratch_scope
from termloom.sources.warehouse import Table, Warehouse

# Compact a table's parts once this many of similar size have accumulated.
PARTS_PER_MERGE = 4
# An upsert also compacts files smaller than SMALL_FILE_BYTES once there are SMALL_FILES_PER_MERGE of them.
SMALL_FILE_BYTES = 2**20
SMALL_FILES_PER_MERGE = 64


def process_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    stage_batch: Callable[[DataFrame], Mapping[str, Table]],
    poll_seconds: int | None = None,
    afterwards: Callable[[], None] = lambda: None,
) -> None:
    """Run a stream until all available input is processed or, with ``poll_seconds``, until it is stopped.

    All tables that ``stage_batch`` writes for a micro-batch are committed atomically with the batch ID.
    On restart, Spark replays the last batch: it is skipped if already committed and staged again
    otherwise. ``afterwards`` runs after every batch, including skipped ones.
    """
    checkpoint = f"_checkpoints/{name}"
    batch_id_key = f"{name}_batch"
    if batch_id_key in warehouse.notes and not warehouse.folder.exists(checkpoint):
        raise FileNotFoundError(
            f"{warehouse.folder.path(checkpoint)} is gone; all input would be counted again"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.notes.get(batch_id_key, -1):
            with scratch_scope():
                warehouse.commit(stage_batch(batch_df), {batch_id_key: batch_id})
        afterwards()

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=warehouse.folder.path(checkpoint))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if batch_id_key not in warehouse.notes:
        # No input has arrived yet. Commit empty tables so that readers can still query them.
        warehouse.commit(
            stage_batch(warehouse.spark.read.schema(stream_df.schema).parquet()),
            {batch_id_key: -1},
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table to which each micro-batch appends a part, at a cost that depends only on the batch.

    Parts of similar size are compacted as they accumulate, so n batches leave about log n parts and
    rewrite each row about log n times.
    """

    name: str

    def add(self, warehouse: Warehouse, df: DataFrame) -> Table:
        """Stage the table with ``df`` appended as a new part."""
        return self.attach(warehouse, warehouse.stage(self.name, df))

    def attach(self, warehouse: Warehouse, staged: Table) -> Table:
        """Append already staged data, compacting parts if needed."""
        if self.name not in warehouse.tables:
            return staged
        parts = [*warehouse.tables[self.name].parts, *staged.parts]
        sizes = [warehouse.folder.size(part) for part in parts]
        for start in range(len(parts) - PARTS_PER_MERGE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                merged_df = warehouse.load(Table(parts[start:], staged.schema))
                parts[start:] = warehouse.stage(self.name, merged_df).parts
                break
        return Table(parts, staged.schema)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.name)


@dataclass(frozen=True)
class UpsertTable:
    """A copy-on-write table that stores only the current rows per key, so readers need not deduplicate.

    Each micro-batch scans the key columns to find the files that contain its keys and rewrites only
    those. ``merge`` reduces the existing and incoming rows to the current rows. Key matching is null-safe.
    """

    name: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, warehouse: Warehouse, df: DataFrame) -> Table:
        """Stage the table with ``df`` upserted. Applying ``merge`` to ``df`` alone must be a no-op."""
        if self.name not in warehouse.tables:
            return warehouse.stage(self.name, df)
        target = warehouse.tables[self.name]
        df = materialize(df)
        key = F.xxhash64(*self.key).alias("key")
        matched_df = (
            warehouse.load(target)
            .select(key, "_metadata.file_name")
            .join(df.select(key), "key", "left_semi")
        )
        matched_file_names = {
            name for (name,) in matched_df.select("file_name").distinct().collect()
        }
        files = {
            file: size
            for part in target.parts
            for file, size in warehouse.folder.data_files(part)
        }
        files_to_rewrite = {
            file for file in files if file.rpartition("/")[2] in matched_file_names
        }
        if (
            len(
                small_files := {
                    file for file, size in files.items() if size < SMALL_FILE_BYTES
                }
            )
            >= SMALL_FILES_PER_MERGE
        ):
            files_to_rewrite |= small_files
        existing_df = warehouse.load(Table(sorted(files_to_rewrite), target.schema))
        merged = warehouse.stage(self.name, self.merge(existing_df.unionByName(df)))
        return Table(
            [*(file for file in files if file not in files_to_rewrite), *merged.parts],
            target.schema,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.name)
