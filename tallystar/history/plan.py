"""Change tracking across snapshots of the allocation plan.

A *plan line* is identified by client, project, person and role within one snapshot. Its tracked values are
the earliest start date, the latest end date and the total estimated hours.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import date_literal
from tallystar.functions.measures import share, total
from tallystar.jobs import job
from tallystar.operators.cleaning import deduplicate_valid_entries, valid_allocations
from tallystar.operators.combine import join_lookup
from tallystar.operators.ranges import join_covering_ranges
from tallystar.rules import ASSIGNMENT_KEYS, CLIENT_PROJECT_KEYS
from tallystar.sources.tables import ALLOCATION_SNAPSHOTS, TIME_ENTRIES
from tallystar.warehouse.keyed import KeyedTable
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

PLAN_LINE_KEYS = [*ASSIGNMENT_KEYS, "job_role"]
TRACKED_COLUMNS = ["start_date", "end_date", "estimated_hours"]

PLAN_HISTORY = TableSpec(
    "plan_history",
    """client STRING NOT NULL, project STRING NOT NULL, person STRING NOT NULL, job_role STRING NOT NULL,
       valid_from DATE NOT NULL, valid_to DATE, start_date DATE NOT NULL, end_date DATE NOT NULL,
       estimated_hours DOUBLE""",
    key=(*PLAN_LINE_KEYS, "valid_from"),
    cluster_by=(*PLAN_LINE_KEYS, "valid_from"),
)


def build_plan_lines(
    snapshots: DataFrame, keys: list[str] = PLAN_LINE_KEYS
) -> DataFrame:
    """Deduplicate the raw rows and aggregate valid allocations to one row per snapshot and plan line."""
    # Decimal sums are order-independent, so floating-point rounding cannot cause false changes.
    decimal_hours = F.col("estimated_hours").try_cast("decimal(28,15)")
    fits_decimal = F.count(decimal_hours) == F.count("estimated_hours")
    total_estimate = F.when(
        fits_decimal, F.sum(decimal_hours).cast("double")
    ).otherwise(F.sum("estimated_hours"))
    return (
        valid_allocations(snapshots.distinct())
        .groupBy("snapshot_date", *keys)
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            total_estimate.alias("estimated_hours"),
        )
    )


def build_snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    """Return each ``snapshot_date`` with its ``previous_date`` and ``next_date``.

    The result has at most one row per day, so it is small enough to broadcast.
    """
    dates = snapshots.agg(F.sort_array(F.collect_set("snapshot_date")).alias("dates"))
    indexed_dates = dates.select(
        "dates", F.posexplode("dates").alias("place", "snapshot_date")
    )
    return F.broadcast(
        indexed_dates.selectExpr(
            "snapshot_date",
            "get(dates, place - 1) AS previous_date",
            "get(dates, place + 1) AS next_date",
        )
    )


def _get_lines_with_adjacent_values(snapshots: DataFrame) -> DataFrame:
    """Return each line's values in its own (``held``), previous (``before``) and next (``after``) snapshot.

    ``before`` and ``after`` are null if the line is missing from that snapshot.
    """
    lines = build_plan_lines(snapshots).select(
        "snapshot_date", *PLAN_LINE_KEYS, F.struct(*TRACKED_COLUMNS).alias("held")
    )
    line_window = Window.partitionBy(*PLAN_LINE_KEYS).orderBy("snapshot_date")
    adjacent_values = {
        name: F.when(
            offset_fn("snapshot_date").over(line_window) == F.col(date_column),
            offset_fn("held").over(line_window),
        )
        for name, offset_fn, date_column in (
            ("before", F.lag, "previous_date"),
            ("after", F.lead, "next_date"),
        )
    }
    return lines.join(build_snapshot_sequence(snapshots), "snapshot_date").withColumns(
        adjacent_values
    )


def diff_plan_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the plan lines added, removed or changed between consecutive snapshots."""
    transitions = _get_lines_with_adjacent_values(snapshots).selectExpr(
        *PLAN_LINE_KEYS,
        """stack(2,
                 snapshot_date, before, held, previous_date IS NOT NULL AND NOT (before <=> held),
                 next_date, held, after, next_date IS NOT NULL AND after IS NULL
           ) AS (seen_on, old, new, differs)""",
    )
    return transitions.filter("differs").selectExpr(
        "seen_on AS snapshot_date",
        *PLAN_LINE_KEYS,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        *[
            f"{side}.{column} AS {side}_{column}"
            for column in TRACKED_COLUMNS
            for side in ("old", "new")
        ],
    )


def build_plan_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of plan lines, collapsing consecutive unchanged snapshots into one version."""
    is_version_end = ~F.col("held").eqNullSafe(F.col("after"))
    descending_window = Window.partitionBy(*PLAN_LINE_KEYS).orderBy(
        F.desc("snapshot_date")
    )
    valid_to = F.min(F.when(is_version_end, F.col("next_date"))).over(descending_window)
    version_starts = (
        _get_lines_with_adjacent_values(snapshots)
        .withColumn("valid_to", valid_to)
        .filter("NOT (before <=> held)")
    )
    return version_starts.select(
        *PLAN_LINE_KEYS,
        F.col("snapshot_date").alias("valid_from"),
        "valid_to",
        "held.*",
    )


def merge_snapshot(
    history: KeyedTable, snapshot: DataFrame, snapshot_date: datetime.date
) -> None:
    """Merge the latest snapshot into the history table, upserting only the versions it closes or opens.

    Snapshots must be merged in chronological order. The merge is idempotent.
    """
    open_versions = history.read().filter("valid_to IS NULL")
    existing_lines = open_versions.select(
        *PLAN_LINE_KEYS, "valid_from", F.struct(*TRACKED_COLUMNS).alias("old")
    )
    incoming_lines = build_plan_lines(snapshot).select(
        *PLAN_LINE_KEYS, F.struct(*TRACKED_COLUMNS).alias("new")
    )
    changed_lines = existing_lines.join(incoming_lines, PLAN_LINE_KEYS, "full").filter(
        "NOT (old <=> new)"
    )
    versions = changed_lines.withColumn(
        "taken_on", date_literal(snapshot_date)
    ).selectExpr(
        *PLAN_LINE_KEYS,
        "stack(2, valid_from, taken_on, old, taken_on, NULL, new) AS (since, valid_to, held)",
    )
    history.upsert(
        versions.filter("held IS NOT NULL").selectExpr(
            "*", "since AS valid_from", "held.*"
        )
    )


def update_history(history: KeyedTable, snapshots: DataFrame) -> None:
    """Backfill an empty history table, or incrementally merge the snapshots taken after its last change."""
    (last_change_date,) = (
        history.read().agg(F.max(F.greatest("valid_from", "valid_to"))).first()
    )
    if last_change_date is None:
        history.upsert(build_plan_history(snapshots))
        return
    snapshot_date = F.col("snapshot_date")
    (pending_dates,) = (
        snapshots.filter(snapshot_date > date_literal(last_change_date))
        .agg(F.collect_set(snapshot_date))
        .first()
    )
    for day in sorted(pending_dates):
        merge_snapshot(
            history, snapshots.filter(snapshot_date == date_literal(day)), day
        )


def compute_plan_drift(snapshots: DataFrame) -> DataFrame:
    """Compare each plan line's first and last snapshots and aggregate the drift by client project.

    Hour totals include only lines with an estimate in both. ``max_delay_days`` is the maximum end date delay.
    """
    dated_values = F.struct("snapshot_date", F.struct(*TRACKED_COLUMNS).alias("held"))
    lines = (
        build_plan_lines(snapshots)
        .groupBy(*PLAN_LINE_KEYS)
        .agg(
            F.min(dated_values)["held"].alias("old"),
            F.max(dated_values)["held"].alias("new"),
        )
    )
    has_both_estimates = F.isnotnull("old.estimated_hours") & F.isnotnull(
        "new.estimated_hours"
    )
    first_hours, last_hours = (
        total(F.when(has_both_estimates, F.col(side)["estimated_hours"]))
        for side in ("old", "new")
    )
    return lines.groupBy(*CLIENT_PROJECT_KEYS).agg(
        F.count("*").alias("line_count"),
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("revised_lines"),
        first_hours.alias("first_estimated_hours"),
        last_hours.alias("last_estimated_hours"),
        share(last_hours - first_hours, first_hours).alias("growth"),
        F.max(F.datediff("new.end_date", "old.end_date"))
        .cast("long")
        .alias("max_delay_days"),
    )


def join_plan_as_of_work_date(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each valid entry to its assignment in the latest snapshot on or before its work date."""
    snapshot_ranges = build_snapshot_sequence(snapshots).select(
        "snapshot_date",
        F.col("snapshot_date").alias("start_date"),
        F.coalesce(F.date_sub("next_date", 1), date_literal(datetime.date.max)).alias(
            "end_date"
        ),
    )
    valid_entries = deduplicate_valid_entries(entries, *ASSIGNMENT_KEYS, "work_date")
    entries_with_snapshot = join_covering_ranges(
        valid_entries, "work_date", snapshot_ranges
    ).drop("start_date", "end_date")
    return join_lookup(
        entries_with_snapshot,
        build_plan_lines(snapshots, ASSIGNMENT_KEYS),
        ["snapshot_date", *ASSIGNMENT_KEYS],
    ).selectExpr(
        "entry_id",
        "work_date",
        "snapshot_date",
        "end_date IS NOT NULL AS was_planned",
        "estimated_hours",
        "end_date AS planned_end",
    )


@job
def allocation_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plan lines added, removed or changed between consecutive snapshots."""
    return diff_plan_snapshots(ALLOCATION_SNAPSHOTS.read(spark, data_dir))


@job
def allocation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the plan history from earlier snapshots, merge the latest snapshot, and return the result."""
    snapshots = ALLOCATION_SNAPSHOTS.read(spark, data_dir)
    history = KeyedTable(Warehouse.scratch(spark, "history"), PLAN_HISTORY)
    (latest_date,) = snapshots.agg(F.max("snapshot_date")).first()
    if latest_date:
        is_latest = F.col("snapshot_date") == date_literal(latest_date)
        history.upsert(build_plan_history(snapshots.filter(~is_latest)))
        merge_snapshot(history, snapshots.filter(is_latest), latest_date)
    return history.read()


@job
def estimate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scope creep as the change in estimates and end dates since each line was first planned."""
    return compute_plan_drift(ALLOCATION_SNAPSHOTS.read(spark, data_dir))


@job
def entries_as_of_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each time entry to the plan as of its work date."""
    return join_plan_as_of_work_date(
        TIME_ENTRIES.read(spark, data_dir), ALLOCATION_SNAPSHOTS.read(spark, data_dir)
    )
