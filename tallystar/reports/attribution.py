"""Attribute each time entry to a single allocation by date to avoid double counting hours."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import date_literal
from tallystar.functions.measures import sum_hours_where, sum_logged_hours, share
from tallystar.jobs import job
from tallystar.operators.cleaning import deduplicate_valid_entries, valid_allocations
from tallystar.operators.combine import union_all
from tallystar.operators.ranges import join_covering_ranges
from tallystar.rules import ASSIGNMENT_KEYS
from tallystar.sources.tables import read_exports

# Each assignment's first and last ranges are open-ended, so narrow bins would replicate them too many times.
_ATTRIBUTION_BIN_DAYS = 512


def build_attribution_ranges(allocations: DataFrame) -> DataFrame:
    """Split each assignment's timeline into disjoint date ranges, each mapped to its nearest ``booking``.

    Ties are broken by latest start, then earliest end, then role in ascending order. The nearest booking changes only
    when a booking starts, after one ends, or at the midpoint of a gap, so the ranges depend only on the allocations.
    """
    valid_periods = valid_allocations(allocations).filter("start_date <= end_date")
    booking_ranges = valid_periods.select(
        *ASSIGNMENT_KEYS, "start_date", "end_date", "job_role"
    ).distinct()
    # The struct fields are in tie-breaking order, so min() selects the preferred booking.
    booking = F.struct(
        (-F.unix_date("start_date")).alias("recency"),
        "end_date",
        "job_role",
        "start_date",
    )

    starts = booking_ranges.select(*ASSIGNMENT_KEYS, F.col("start_date").alias("day"))
    ends = booking_ranges.select(
        *ASSIGNMENT_KEYS, F.date_add("end_date", 1).alias("day"), booking.alias("ended")
    )
    boundaries = (
        union_all([starts, ends])
        .groupBy(*ASSIGNMENT_KEYS, "day")
        .agg(F.min("ended").alias("ended"))
    )
    boundary_bookings = (
        join_covering_ranges(boundaries, "day", booking_ranges, ASSIGNMENT_KEYS)
        .groupBy(*boundaries.columns)
        .agg(F.min(F.when(F.isnotnull("job_role"), booking)).alias("covering"))
    )

    assignment_window = Window.partitionBy(*ASSIGNMENT_KEYS).orderBy("day")
    previous_boundary = F.lag("day").over(assignment_window)
    half_gap_days = F.ceil(F.datediff("day", previous_boundary) / 2).cast("int")
    range_start = (
        F.when(previous_boundary.isNull(), date_literal(datetime.date.min))
        .when(
            F.lag("covering").over(assignment_window).isNull(),
            F.date_sub("day", half_gap_days),
        )
        .otherwise(F.col("day"))
    )
    range_end = F.coalesce(
        F.date_sub(F.lead("start_date").over(assignment_window), 1),
        date_literal(datetime.date.max),
    )
    attribution_ranges = boundary_bookings.withColumn("start_date", range_start).select(
        *ASSIGNMENT_KEYS,
        "start_date",
        range_end.alias("end_date"),
        F.coalesce("covering", "ended").alias("booking"),
    )
    return attribution_ranges.filter("start_date <= end_date")


def attribute_entries(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per valid entry with its nearest allocation and the number of days outside that period."""
    valid_entries = deduplicate_valid_entries(
        entries, *ASSIGNMENT_KEYS, "work_date", "hours_logged"
    )
    # A shuffle hash join holds only the ranges in memory and avoids sorting a skewed assignment's entries in one task.
    attribution_ranges = build_attribution_ranges(allocations).hint("shuffle_hash")
    attributed_entries = join_covering_ranges(
        valid_entries,
        "work_date",
        attribution_ranges,
        ASSIGNMENT_KEYS,
        _ATTRIBUTION_BIN_DAYS,
    )
    days_early = F.datediff("booking.start_date", "work_date")
    days_late = F.datediff("work_date", "booking.end_date")
    placement = (
        F.when(F.isnull("booking"), "unallocated")
        .when(days_early > 0, "before_start")
        .when(days_late > 0, "after_end")
        .otherwise("inside")
    )
    return attributed_entries.select(
        "entry_id",
        *ASSIGNMENT_KEYS,
        "hours_logged",
        "booking.job_role",
        "booking.start_date",
        "booking.end_date",
        F.when(F.isnotnull("booking"), F.greatest(days_early, days_late, F.lit(0)))
        .cast("long")
        .alias("days_outside"),
        placement.alias("placement"),
    )


def compute_booking_consumption(
    allocations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Aggregate estimates and attributed entries and hours by assignment, role and booked period.

    Unlike in the fact table, these totals are fully additive because each estimate and entry is counted once.
    ``hours_outside`` is the hours worked before or after the booked period.
    """
    booking_keys = [*ASSIGNMENT_KEYS, "job_role", "start_date", "end_date"]
    estimates = valid_allocations(allocations).select(*booking_keys, "estimated_hours")
    attributed_entries = attribute_entries(allocations, entries).filter(
        "job_role IS NOT NULL"
    )
    bookings = (
        union_all([estimates, attributed_entries])
        .groupBy(*booking_keys)
        .agg(
            F.sum("estimated_hours").alias("estimated_hours"),
            F.count("entry_id").alias("entry_count"),
            sum_logged_hours(),
            sum_hours_where(F.col("days_outside") > 0).alias("hours_outside"),
        )
    )
    return bookings.withColumn(
        "consumed_share", share(F.col("hours_logged"), F.col("estimated_hours"))
    )


@job
def attribute_entries_to_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each time entry to one allocation by date and report whether it falls outside the booked period."""
    return attribute_entries(*read_exports(spark, data_dir)).drop(*ASSIGNMENT_KEYS)


@job
def allocation_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumed share of each booking's estimate, giving hours by role without double counting."""
    return compute_booking_consumption(*read_exports(spark, data_dir))
