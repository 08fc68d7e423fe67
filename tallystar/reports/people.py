"""Per-person workload reports. Each entry is counted once, whether or not it has an allocation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import month_start, week_start, working_days
from tallystar.functions.measures import (
    billable_hours,
    sum_hours_where,
    sum_logged_hours,
)
from tallystar.jobs import job
from tallystar.operators.cleaning import deduplicate_valid_entries
from tallystar.operators.combine import join_lookup
from tallystar.operators.ordered import add_cumulative_counts
from tallystar.rules import HOURS_PER_DAY, HOURS_PER_WEEK
from tallystar.runtime import materialize
from tallystar.sources.tables import TIME_ENTRIES

_WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def build_timesheets(entries: DataFrame) -> DataFrame:
    """Pivot hours by day of week for each person and week, adding total and overtime hours."""
    weekday = F.weekday("work_date")
    valid_entries = deduplicate_valid_entries(
        entries, "person", "work_date", "hours_logged"
    )
    return valid_entries.groupBy("person", week_start("work_date")).agg(
        *[
            sum_hours_where(weekday == index).alias(f"{day}_hours")
            for index, day in enumerate(_WEEKDAYS)
        ],
        F.sum("hours_logged").alias("total_hours"),
        F.greatest(F.sum("hours_logged") - HOURS_PER_WEEK, F.lit(0)).alias(
            "overtime_hours"
        ),
    )


def utilization(entries: DataFrame) -> DataFrame:
    """Compute each person's monthly utilization (billable hours / capacity) and rank within the month.

    Ranks are derived from a histogram of billable hours to avoid sorting all of a month's rows in a single task.
    """
    valid_entries = deduplicate_valid_entries(
        entries, "person", month_start("work_date"), "hours_logged", "billable"
    )
    monthly_hours = materialize(
        valid_entries.groupBy("person", "month_start").agg(
            sum_logged_hours(), billable_hours()
        ),
        "months",
    )
    rank_keys = ["month_start", "billable_hours"]
    histogram = add_cumulative_counts(
        monthly_hours.groupBy(*rank_keys).count(), ["month_start"], "billable_hours"
    )
    ranks = histogram.selectExpr(*rank_keys, "group_total - running + 1 AS month_rank")
    capacity = working_days("month_start", F.last_day("month_start")) * HOURS_PER_DAY
    return join_lookup(monthly_hours, ranks, rank_keys).select(
        *monthly_hours.columns,
        capacity.alias("capacity_hours"),
        (F.col("billable_hours") / capacity).alias("utilization"),
        "month_rank",
    )


def compute_trailing_workload(entries: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day hours and consecutive days worked for each person and work date.

    The windows run over daily totals to limit skew: even an account with most of the entries has only one row per day.
    """
    valid_entries = deduplicate_valid_entries(
        entries, "person", "work_date", "hours_logged"
    )
    daily_hours = valid_entries.groupBy("person", "work_date").agg(
        F.sum("hours_logged").alias("day_hours")
    )
    day_number = F.col("day_number")
    person_window = Window.partitionBy("person").orderBy(day_number)
    rolling_totals = daily_hours.withColumn(
        "day_number", F.unix_date("work_date")
    ).withColumns(
        {
            "hours_7d": F.sum("day_hours").over(person_window.rangeBetween(-6, 0)),
            "hours_28d": F.sum("day_hours").over(person_window.rangeBetween(-27, 0)),
            "after_break": ~F.lag(day_number)
            .over(person_window)
            .eqNullSafe(day_number - 1),
        }
    )
    streak_start = F.max(F.when(F.col("after_break"), day_number)).over(person_window)
    return rolling_totals.select(
        *daily_hours.columns,
        "hours_7d",
        "hours_28d",
        (day_number - streak_start + 1).cast("long").alias("streak_days"),
    )


@job
def weekly_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's weekly timesheet with daily, total and overtime hours."""
    return build_timesheets(TIME_ENTRIES.read(spark, data_dir))


@job
def person_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's monthly billable utilization and rank among colleagues."""
    return utilization(TIME_ENTRIES.read(spark, data_dir))


@job
def rolling_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's rolling hours and consecutive days worked to help detect overwork."""
    return compute_trailing_workload(TIME_ENTRIES.read(spark, data_dir))
