"""Plan-versus-actual reports. Each entry and each allocation's estimate is counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import in_calendar, week_start
from tallystar.functions.measures import sum_hours_where, sum_logged_hours, total
from tallystar.jobs import job
from tallystar.operators.cleaning import (
    get_planned_assignments,
    deduplicate_valid_entries,
    valid_allocations,
)
from tallystar.operators.combine import union_all
from tallystar.operators.phasing import phase_allocations_by_week
from tallystar.rules import ASSIGNMENT_KEYS, CLIENT_PROJECT_KEYS
from tallystar.sources.tables import read_exports


def sum_hours_by_assignment(entries: DataFrame) -> DataFrame:
    """Sum ``hours_logged`` for each assignment."""
    return (
        deduplicate_valid_entries(entries, *ASSIGNMENT_KEYS, "hours_logged")
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(sum_logged_hours())
    )


def _get_project_entries(entries: DataFrame) -> DataFrame:
    return deduplicate_valid_entries(
        entries, *CLIENT_PROJECT_KEYS, "work_date", "hours_logged"
    )


def _sum_daily_project_hours(entries: DataFrame) -> DataFrame:
    return (
        _get_project_entries(entries)
        .groupBy(*CLIENT_PROJECT_KEYS, "work_date")
        .agg(sum_logged_hours())
    )


def compute_assignment_variance(
    allocations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the estimate, logged hours, variance and status for each planned or worked assignment."""
    hours = F.coalesce("hours_logged", F.lit(0))
    variance = hours - F.col("estimated_hours")
    status = (
        F.when(F.isnull("allocation_rows"), "unplanned")
        .when(F.isnull("hours_logged"), "not_started")
        .when(F.isnull("estimated_hours"), "no_estimate")
        .when(variance > 0, "over")
        .otherwise("within")
    )
    return (
        get_planned_assignments(allocations)
        .join(sum_hours_by_assignment(entries), ASSIGNMENT_KEYS, "full")
        .select(
            *ASSIGNMENT_KEYS,
            "estimated_hours",
            hours.alias("hours_logged"),
            variance.alias("variance_hours"),
            status.alias("status"),
        )
    )


def compute_burn_up(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute cumulative hours and remaining budget per client project and work date, and flag the first overrun."""
    budgets = (
        valid_allocations(allocations)
        .groupBy(*CLIENT_PROJECT_KEYS)
        .agg(F.sum("estimated_hours").alias("budget_hours"))
    )
    cumulative_window = Window.partitionBy(*CLIENT_PROJECT_KEYS).orderBy("work_date")
    is_over_budget = F.coalesce(F.col("remaining_hours") < 0, F.lit(False))
    return (
        _sum_daily_project_hours(entries)
        .withColumnRenamed("hours_logged", "day_hours")
        .withColumn("cumulative_hours", F.sum("day_hours").over(cumulative_window))
        .join(budgets, CLIENT_PROJECT_KEYS, "left")
        .withColumn(
            "remaining_hours", F.col("budget_hours") - F.col("cumulative_hours")
        )
        .withColumn(
            "first_overrun",
            is_over_budget & (F.count_if(is_over_budget).over(cumulative_window) == 1),
        )
    )


def compute_weekly_plan_vs_actual(
    allocations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Sum time-phased estimates and logged hours by client project and week within the calendar range."""
    planned = phase_allocations_by_week(allocations).select(
        *CLIENT_PROJECT_KEYS, "week_start", "planned_hours"
    )
    project_entries = _get_project_entries(entries).filter(in_calendar("work_date"))
    actual = project_entries.select(
        *CLIENT_PROJECT_KEYS, week_start("work_date"), "hours_logged"
    )
    weekly_groups = union_all([planned, actual]).groupBy(
        *CLIENT_PROJECT_KEYS, "week_start"
    )
    return weekly_groups.agg(
        total("planned_hours").alias("planned_hours"), sum_logged_hours()
    )


def compute_schedule_slip(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare planned and actual periods per planned client project, with the days and hours past the planned end."""
    planned_periods = (
        valid_allocations(allocations)
        .groupBy(*CLIENT_PROJECT_KEYS)
        .agg(
            F.min("start_date").alias("planned_first"),
            F.max("end_date").alias("planned_last"),
        )
    )
    daily_hours = _sum_daily_project_hours(entries).filter(in_calendar("work_date"))
    return (
        planned_periods.join(daily_hours, CLIENT_PROJECT_KEYS, "left")
        .groupBy(*planned_periods.columns)
        .agg(
            F.min("work_date").alias("worked_first"),
            F.max("work_date").alias("worked_last"),
            F.datediff(F.max("work_date"), "planned_last")
            .cast("long")
            .alias("slip_days"),
            sum_hours_where(F.col("work_date") > F.col("planned_last")).alias(
                "hours_after_plan"
            ),
        )
    )


@job
def estimate_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and logged hours per assignment, without the fact table's duplicated estimates."""
    return compute_assignment_variance(*read_exports(spark, data_dir))


@job
def project_burn_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client project's cumulative hours with its budget and flag the first day over budget."""
    return compute_burn_up(*read_exports(spark, data_dir))


@job
def planned_vs_logged_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client project's weekly logged hours with its estimates phased over the booked weeks."""
    return compute_weekly_plan_vs_actual(*read_exports(spark, data_dir))


@job
def project_schedule_slip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client project's planned dates with its actual work dates."""
    return compute_schedule_slip(*read_exports(spark, data_dir))
