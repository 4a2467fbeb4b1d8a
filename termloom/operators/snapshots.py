"""Change detection and history tracking across full snapshots of the mapping table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import distinct_join
from termloom.sources.schemas import CODE, LINK


def get_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted, distinct snapshot dates. Safe to collect at any table size: there is at most one per day."""
    return sorted(
        row[0] for row in snapshots.select("snapshot_date").distinct().collect()
    )


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the mapping table for the latest snapshot date."""
    latest_date = snapshots.selectExpr("max(snapshot_date)").first()[0]
    return get_snapshot(snapshots, latest_date)


def get_snapshot(snapshots: DataFrame, snapshot_date: date | None) -> DataFrame:
    return snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date)).drop(
        "snapshot_date"
    )


def detect_code_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per date and code whose set of targets or descriptions differs from the previous snapshot.

    Values are compared row by row rather than collected into sets, so a code can have any number of them.
    """
    dates = get_snapshot_dates(snapshots)
    # Emit each row twice: as the "after" state of its own snapshot and the "before" state of the next.
    before_after_sql = (
        "stack(2, position, false, position + 1, true) AS (position, is_before)"
    )
    unpivot_sql = """stack(2, true, target_concept_id, NULL::string, false, NULL::bigint, source_code_description)
                 AS (is_target, target, description)"""
    change_kind_sql = """
        CASE WHEN NOT was_present THEN 'added'
             WHEN NOT is_present THEN 'removed'
             WHEN retargeted AND renamed THEN 'both'
             WHEN retargeted THEN 'retargeted'
             ELSE 'renamed' END AS change_kind"""
    return (
        _with_snapshot_position(snapshots.filter("source_code IS NOT NULL"), dates)
        .selectExpr(*CODE, "position", unpivot_sql)
        .selectExpr("* EXCEPT (position)", before_after_sql)
        .filter(f"position BETWEEN 2 AND {len(dates)}")
        .groupBy("position", *CODE, "is_target", "target", "description")
        .agg(
            F.expr("bool_or(is_before) AS before"),
            F.expr("bool_or(NOT is_before) AS after"),
        )
        .groupBy("position", *CODE)
        .agg(
            F.expr("bool_or(before) AS was_present"),
            F.expr("bool_or(after) AS is_present"),
            F.expr("bool_or(is_target AND before != after) AS retargeted"),
            F.expr("bool_or(NOT is_target AND before != after) AS renamed"),
            F.expr("count(target) FILTER (WHERE before) AS targets_before"),
            F.expr("count(target) FILTER (WHERE after) AS targets_after"),
        )
        .filter("retargeted OR renamed")
        .selectExpr(
            f"{_date_at_sql(dates, 'position')} AS snapshot_date",
            *CODE,
            change_kind_sql,
            "targets_before",
            "targets_after",
        )
    )


def extend_history(
    history: DataFrame | None, snapshots: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Update the SCD Type 2 validity periods from snapshots that are newer than all those in ``history``.

    ``dates`` are the sorted dates of ``snapshots``. Closed periods pass through unchanged. An open
    period is treated as an observation immediately before the first new snapshot.
    """
    links = snapshots.filter(
        "source_code IS NOT NULL AND target_concept_id IS NOT NULL"
    )
    observations = (
        _with_snapshot_position(links, dates)
        .selectExpr(*LINK, "position", "snapshot_date AS since")
        .distinct()
    )
    if history is not None:
        observations = observations.union(
            history.filter("valid_to IS NULL").selectExpr(*LINK, "0", "valid_from")
        )
    # Gaps and islands: position - row_number is constant within a run. A link has at most one row per date.
    run_id_sql = f"position - row_number() OVER (PARTITION BY {', '.join(LINK)} ORDER BY position) AS run"
    periods = (
        observations.selectExpr("*", run_id_sql)
        .groupBy(*LINK, "run")
        .agg(
            F.expr("min(since) AS valid_from"),
            F.expr(f"{_date_at_sql(dates, 'max(position) + 1')} AS valid_to"),
        )
        .drop("run")
    )
    return (
        periods
        if history is None
        else history.filter("valid_to IS NOT NULL").unionByName(periods)
    )


def join_targets_as_of(
    records: DataFrame, history: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Join each load of a record to every nonzero target that its code had as of the load date.

    Unmatched rows get target 0 and the status ``unmapped``, or ``no_history`` if loaded before the first of
    the snapshot ``dates``. The join key includes the effective snapshot, so a row is joined only to the
    periods that apply to it, however long its code's history is.
    """
    record_loads = records.selectExpr(
        "record_id", "loaded_at::date AS loaded_on", *CODE
    ).selectExpr("*", f"{_bisect_dates_sql(dates, 'loaded_on')} AS position")
    last_position_sql = f"if(valid_to IS NULL, {len(dates)}, {_bisect_dates_sql(dates, 'valid_to')} - 1)"
    periods = history.filter("target_concept_id != 0").selectExpr(
        "*",
        f"explode(sequence({_bisect_dates_sql(dates, 'valid_from')}, {last_position_sql})) AS position",
    )
    status_sql = "CASE WHEN valid_from IS NOT NULL THEN 'mapped' WHEN position = 0 THEN 'no_history' ELSE 'unmapped' END"
    return distinct_join(record_loads, periods, [*CODE, "position"], "left").selectExpr(
        "record_id",
        "loaded_on",
        *CODE,
        "coalesce(target_concept_id, 0) AS target_concept_id",
        "valid_from",
        "valid_to",
        f"{status_sql} AS status",
    )


def _bisect_dates_sql(dates: Sequence[date], date_col: str, offset: int = 0) -> str:
    """Build a SQL binary search that counts the sorted ``dates`` on or before ``date_col``."""
    if not dates:
        return str(offset)
    middle = len(dates) // 2
    left_sql = _bisect_dates_sql(dates[:middle], date_col, offset)
    right_sql = _bisect_dates_sql(dates[middle + 1 :], date_col, offset + middle + 1)
    return f"if({date_col} < DATE '{dates[middle]}', {left_sql}, {right_sql})"


def _with_snapshot_position(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    return snapshots.selectExpr(
        "*", f"array_position({_date_array_sql(dates)}, snapshot_date)::int AS position"
    )


def _date_at_sql(dates: Sequence[date], position: str) -> str:
    return f"try_element_at({_date_array_sql(dates)}, {position})"


def _date_array_sql(dates: Sequence[date]) -> str:
    return "CAST(array({}) AS array<date>)".format(
        ", ".join(f"DATE '{day}'" for day in dates)
    )
