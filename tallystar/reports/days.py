"""Daily activity reports. Each entry is counted once, whether or not it has an allocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.measures import billable_hours, sum_logged_hours
from tallystar.jobs import job
from tallystar.operators.cleaning import deduplicate_valid_entries
from tallystar.operators.dimensions import build_calendar
from tallystar.sources.tables import TIME_ENTRIES


def summarize_work_by_day(entries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the entry count, person count and hours for each calendar date, with zeros for dates without entries."""
    valid_entries = deduplicate_valid_entries(
        entries, "person", F.col("work_date").alias("date"), "hours_logged", "billable"
    )
    daily_totals = valid_entries.groupBy("date").agg(
        F.count("*").alias("entry_count"),
        F.count_distinct("person").alias("person_count"),
        sum_logged_hours(),
        billable_hours(),
    )
    return calendar.join(daily_totals, "date", "left").fillna(0)


@job
def daily_calendar_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily totals to the calendar dimension so that idle days and missing exports appear as zeros."""
    return summarize_work_by_day(
        TIME_ENTRIES.read(spark, data_dir), build_calendar(spark)
    )
