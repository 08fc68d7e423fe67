"""Time-phasing of allocations: estimated hours are distributed evenly across working days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import week_start, working_days
from tallystar.operators.cleaning import valid_allocations
from tallystar.operators.ranges import clip_to_calendar


def phase_allocations_by_week(allocations: DataFrame) -> DataFrame:
    """Explode each valid allocation with a positive estimate into one row per week of planned work.

    ``start_date`` and ``end_date`` are clipped to the week. ``daily_hours`` is the estimate prorated per working day
    and ``planned_hours`` is the weekly total. Days outside the calendar count towards proration but produce no rows,
    so an open-ended allocation yields at most one row per calendar week.
    """
    n_working_days = working_days("start_date", "end_date")
    estimated_df = valid_allocations(allocations).filter(
        (F.col("estimated_hours") > 0) & (n_working_days > 0)
    )
    clipped_df = clip_to_calendar(
        estimated_df.withColumn(
            "daily_hours", F.col("estimated_hours") / n_working_days
        )
    )
    week_starts = F.sequence(
        week_start("start_date"), "end_date", F.expr("INTERVAL 7 DAY")
    )
    weekly_df = clipped_df.withColumn("week_start", F.explode(week_starts)).withColumns(
        {
            "start_date": F.greatest("start_date", "week_start"),
            "end_date": F.least("end_date", F.date_add("week_start", 4)),
        }
    )
    planned_hours = F.col("daily_hours") * (F.datediff("end_date", "start_date") + 1)
    return weekly_df.filter("start_date <= end_date").withColumn(
        "planned_hours", planned_hours
    )
