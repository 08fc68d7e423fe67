"""Detect planned hours that exceed a person's capacity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.operators.ordered import fill_missing_periods
from tallystar.operators.phasing import phase_allocations_by_week
from tallystar.rules import (
    ASSIGNMENT_KEYS,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    HOURS_TOLERANCE,
)
from tallystar.sources.tables import ALLOCATIONS

_WORKDAYS = range(5)


def find_overbookings(
    allocations: DataFrame, capacity: float = HOURS_PER_DAY
) -> DataFrame:
    """Return the working days on which a person's total phased hours exceed ``capacity``.

    Aggregates at weekly grain with columns for each weekday, and only outputs daily rows for overbooked days.
    """
    dates = [F.date_add("week_start", day) for day in _WORKDAYS]
    is_booked = [date.between(F.col("start_date"), F.col("end_date")) for date in dates]
    assignment_weeks = (
        phase_allocations_by_week(allocations)
        .groupBy(*ASSIGNMENT_KEYS, "week_start")
        .agg(
            *[
                F.sum(F.when(is_booked[day], F.col("daily_hours"))).alias(
                    f"hours_{day}"
                )
                for day in _WORKDAYS
            ],
            *[F.count_if(is_booked[day]).alias(f"rows_{day}") for day in _WORKDAYS],
        )
    )
    daily_totals = [
        F.struct(
            dates[day].alias("plan_date"),
            F.sum(f"hours_{day}").alias("planned_hours"),
            F.sum(f"rows_{day}").alias("allocation_rows"),
            F.count(f"hours_{day}").alias("project_count"),
        )
        for day in _WORKDAYS
    ]
    person_weeks = assignment_weeks.groupBy("person", "week_start").agg(
        F.array(*daily_totals).alias("loads")
    )
    return person_weeks.select("person", F.inline("loads")).filter(
        F.col("planned_hours") > capacity + HOURS_TOLERANCE
    )


def compute_backlog(
    allocations: DataFrame, capacity: float = HOURS_PER_WEEK
) -> DataFrame:
    """Compute planned hours and end-of-week backlog per person and week.

    Each week depends on the previous one, so this folds over a sorted array of each person's weeks.
    The calendar range limits that array to 575 elements.
    """
    planned = (
        phase_allocations_by_week(allocations)
        .groupBy("person", "week_start")
        .agg(F.sum("planned_hours").alias("planned_hours"))
    )
    weeks = (
        fill_missing_periods(
            planned, ["person"], "week_start", "planned_hours", "7 DAY"
        )
        .groupBy("person")
        .agg(
            F.sort_array(F.collect_list(F.struct("week_start", "planned_hours"))).alias(
                "weeks"
            )
        )
    )

    def accumulate_backlog(acc: Column, week: Column) -> Column:
        backlog = F.element_at(acc, -1) + week["planned_hours"] - capacity
        return F.concat(
            acc, F.array(F.when(backlog < HOURS_TOLERANCE, 0.0).otherwise(backlog))
        )

    with_backlogs = weeks.withColumn(
        "backlogs", F.aggregate("weeks", F.array(F.lit(0.0)), accumulate_backlog)
    )
    return with_backlogs.select(
        "person", "backlogs", F.posexplode("weeks").alias("place", "week")
    ).selectExpr("person", "week.*", "backlogs[place + 1] AS backlog_hours")


@job
def overbooked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a person's allocations total more than eight hours."""
    return find_overbookings(ALLOCATIONS.read(spark, data_dir))


@job
def weekly_backlog_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's running backlog of planned hours in excess of weekly capacity."""
    return compute_backlog(ALLOCATIONS.read(spark, data_dir))
