"""Detect periods in which a person has no allocation, or is allocated but logs no time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    in_calendar,
    workday,
    workdays_before,
    workdays_through,
    working_days,
)
from tallystar.functions.measures import total
from tallystar.jobs import job
from tallystar.operators.cleaning import valid_allocations, get_valid_entries
from tallystar.operators.combine import union_all
from tallystar.operators.ranges import clip_to_calendar, merge_ranges
from tallystar.sources.tables import ALLOCATIONS, read_exports


def find_idle_periods(allocations: DataFrame) -> DataFrame:
    """Return the gaps between a person's allocations that contain at least one working day."""
    booked = merge_ranges(
        valid_allocations(allocations).filter("start_date <= end_date"), ["person"]
    )
    next_start = F.lead("start_date").over(
        Window.partitionBy("person").orderBy("start_date")
    )
    gaps = booked.select(
        "person",
        F.date_add("end_date", 1).alias("first_idle_date"),
        F.date_sub(next_start, 1).alias("last_idle_date"),
    )
    gaps_with_duration = gaps.withColumn(
        "working_days", working_days("first_idle_date", "last_idle_date")
    )
    return gaps_with_duration.filter("working_days > 0")


def find_unlogged_periods(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return periods of consecutive working days on which a person is allocated but has no valid entry.

    Allocations and logged days become start and end events on a working-day index that skips weekends.
    A sweep-line pass over each person's events finds the periods without exploding them into days.
    """
    booked = clip_to_calendar(valid_allocations(allocations))
    logged = get_valid_entries(entries).filter(in_calendar("work_date"))
    events = union_all(
        [
            _to_boundary_events(booked, "start_date", "end_date", "due"),
            _to_boundary_events(logged, "work_date", "work_date", "logged"),
        ]
    )
    deltas = events.groupBy("person", "position").agg(
        total("due").alias("due"), total("logged").alias("logged")
    )

    window = Window.partitionBy("person").orderBy("position")
    unlogged_periods = (
        deltas.withColumn(
            "is_silent",
            (F.sum("due").over(window) > 0) & (F.sum("logged").over(window) == 0),
        )
        .withColumn("was_silent", F.lag("is_silent", 1, False).over(window))
        .filter("is_silent <> was_silent")
        .withColumn("silent_days", F.lead("position").over(window) - F.col("position"))
        .filter("is_silent")
    )
    return unlogged_periods.select(
        "person",
        workday(F.col("position")).alias("first_date"),
        workday(F.col("position") + F.col("silent_days") - 1).alias("last_date"),
        "silent_days",
    )


def _to_boundary_events(
    df: DataFrame, start_col: str, end_col: str, delta_col: str
) -> DataFrame:
    bounds = df.select(
        "person",
        workdays_before(start_col).alias("opens"),
        workdays_through(end_col).alias("closes"),
    )
    return bounds.selectExpr(
        "person", f"stack(2, opens, 1, closes, -1) AS (position, {delta_col})"
    )


@job
def bench_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the idle periods between each person's allocations."""
    return find_idle_periods(ALLOCATIONS.read(spark, data_dir))


@job
def missing_timesheet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which an allocated person logged no time."""
    return find_unlogged_periods(*read_exports(spark, data_dir))
