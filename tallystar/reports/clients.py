"""Client activity and trend reports. Each entry is counted once, whether or not it has an allocation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import in_calendar, month_start
from tallystar.functions.measures import sum_logged_hours, share
from tallystar.jobs import job
from tallystar.operators.cleaning import deduplicate_valid_entries, get_valid_entries
from tallystar.operators.ordered import fill_missing_periods
from tallystar.rules import CLIENT_PROJECT_KEYS
from tallystar.sources.tables import TIME_ENTRIES


def get_top_projects(entries: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each client's top projects by logged hours, with their share of the client's total."""
    valid_entries = deduplicate_valid_entries(
        entries, *CLIENT_PROJECT_KEYS, "hours_logged"
    )
    project_totals = valid_entries.groupBy(*CLIENT_PROJECT_KEYS).agg(sum_logged_hours())
    # When a window computes only a rank, Spark keeps just the top rows in each task before the shuffle.
    rank_window = Window.partitionBy("client").orderBy(
        F.desc("hours_logged"), "project"
    )
    top_projects = project_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    client_totals = project_totals.groupBy("client").agg(
        F.sum("hours_logged").alias("client_hours")
    )
    return top_projects.join(client_totals, "client").select(
        "client",
        F.col("place").cast("long").alias("project_rank"),
        "project",
        "hours_logged",
        share(F.col("hours_logged"), F.col("client_hours")).alias("client_share"),
    )


def compute_monthly_trend(entries: DataFrame) -> DataFrame:
    """Compute gap-filled monthly hours per client, with month-over-month and year-over-year changes and YTD totals."""
    valid_entries = deduplicate_valid_entries(
        entries, "client", "work_date", "hours_logged"
    ).filter(in_calendar("work_date"))
    active_months = valid_entries.groupBy("client", month_start("work_date")).agg(
        sum_logged_hours()
    )
    all_months = fill_missing_periods(
        active_months, ["client"], "month_start", "hours_logged", "1 MONTH"
    )

    hours = F.col("hours_logged")
    client_window = Window.partitionBy("client").orderBy("month_start")
    ytd_window = Window.partitionBy("client", F.year("month_start")).orderBy(
        "month_start"
    )
    return all_months.withColumns(
        {
            "month_change": hours - F.lag(hours, 1).over(client_window),
            "year_change": hours - F.lag(hours, 12).over(client_window),
            "year_to_date_hours": F.sum(hours).over(ytd_window),
        }
    )


def compute_retention_cohorts(entries: DataFrame) -> DataFrame:
    """Group clients into cohorts by first billable month and compute each cohort's monthly retention."""
    billable_entries = get_valid_entries(entries).filter(
        F.col("billable") & in_calendar("work_date")
    )
    active_months = billable_entries.select(
        "client", month_start("work_date")
    ).distinct()
    cohort_activity = active_months.withColumn(
        "cohort_start", F.min("month_start").over(Window.partitionBy("client"))
    )
    months_since = (
        F.months_between("month_start", "cohort_start")
        .cast("long")
        .alias("months_since")
    )
    active_counts = cohort_activity.groupBy("cohort_start", months_since).agg(
        F.count("*").alias("active_clients")
    )
    with_cohort_size = active_counts.withColumn(
        "cohort_clients",
        F.max("active_clients").over(Window.partitionBy("cohort_start")),
    )
    return with_cohort_size.selectExpr(
        "cohort_start",
        "months_since",
        "cohort_clients",
        "active_clients",
        "active_clients / cohort_clients AS retention",
    )


@job
def top_projects_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's top three projects by logged hours."""
    return get_top_projects(TIME_ENTRIES.read(spark, data_dir))


@job
def client_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's monthly hours with month-over-month and year-over-year changes."""
    return compute_monthly_trend(TIME_ENTRIES.read(spark, data_dir))


@job
def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many clients have billable work in each month since their first billable month."""
    return compute_retention_cohorts(TIME_ENTRIES.read(spark, data_dir))
