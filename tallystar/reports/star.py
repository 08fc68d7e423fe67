"""Reports at the fact table's grain, where an entry is counted once per matching allocation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import in_calendar, is_weekend, quarter_start
from tallystar.functions.measures import share, total
from tallystar.jobs import job
from tallystar.operators.combine import join_lookup, create_literal_df, union_all
from tallystar.operators.dimensions import resolve_names
from tallystar.operators.facts import StarSchema, build_star_schema, compute_fact_totals
from tallystar.runtime import materialize, new_scratch_path
from tallystar.sources.csv_files import read_report, write_report
from tallystar.sources.tables import read_exports, read_exports_parallelized
from tallystar.warehouse.specs import FACT, NAME_DIMENSIONS, TableSpec

WORK_REPORT = TableSpec(
    "work_report",
    """client_name STRING, project_name STRING, person_name STRING, role_name STRING, task_name STRING,
       date DATE, day_of_week STRING, is_weekend BOOLEAN, hours_logged DOUBLE, billable BOOLEAN,
       task_note STRING""",
)


def _sum_columns(*columns: str) -> list[Column]:
    return [total(column).alias(column) for column in columns]


def export_work_report(star: StarSchema, path: str) -> None:
    """Write one CSV record per fact row to a new directory, resolving dimension ids to names."""
    # Materialize the dimensions so Spark knows their sizes and only shuffles the fact for those too large to broadcast.
    dims = {
        dimension.name: materialize(star[dimension.name], dimension.name)
        for dimension in NAME_DIMENSIONS
    }
    write_report(
        resolve_names(star[FACT.name], {**star, **dims}).select(
            *WORK_REPORT.schema.names
        ),
        path,
    )


def build_client_project_task_rollup(
    allocations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Roll up totals at ``depth`` 3 (client, project, task), 2, 1 and 0 (grand total)."""
    facts = compute_fact_totals(allocations, entries, entry_axes=["task"])
    # Spark's rollup returns no grand total for empty input, so add a placeholder row and drop its subtotals.
    padded = union_all(
        [facts, create_literal_df(facts.sparkSession, [(0,)], "fact_rows BIGINT")]
    )
    rollup = padded.rollup("client", "project", "task").agg(
        (3 - F.bit_count(F.grouping_id())).cast("long").alias("depth"),
        F.count_distinct("person").alias("person_count"),
        *_sum_columns("fact_rows", "hours_logged", "billable_hours"),
    )
    return rollup.filter("depth = 0 OR fact_rows > 0").select(
        "depth",
        "client",
        "project",
        "task",
        "fact_rows",
        "person_count",
        "hours_logged",
        "billable_hours",
    )


def build_role_calendar_cube(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Cube facts within the calendar range by role, quarter and weekend flag. Null means all values."""
    quarter = F.when(in_calendar("work_date"), quarter_start("work_date")).alias(
        "quarter_start"
    )
    weekend = is_weekend("work_date").alias("is_weekend")
    facts = compute_fact_totals(allocations, entries, ["job_role"], [quarter, weekend])
    cube = facts.filter("quarter_start IS NOT NULL").cube(
        "job_role", "quarter_start", "is_weekend"
    )
    return cube.agg(*_sum_columns("fact_rows", "hours_logged", "billable_hours"))


def compute_task_mix(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the tasks logged against each planned task, with their share of its logged hours."""
    facts = compute_fact_totals(
        allocations,
        entries,
        [F.col("task").alias("assigned_task")],
        [F.col("task").alias("task_action")],
    )
    by_pair = facts.groupBy("assigned_task", "task_action")
    pair_totals = materialize(
        by_pair.agg(*_sum_columns("fact_rows", "hours_logged")), "task_pairs"
    )
    task_totals = pair_totals.groupBy("assigned_task").agg(
        F.sum("hours_logged").alias("all_hours")
    )
    return join_lookup(pair_totals, task_totals, ["assigned_task"]).select(
        *pair_totals.columns,
        share(F.col("hours_logged"), F.col("all_hours")).alias("hours_share"),
    )


@job
def work_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalized CSV report of names, dates and hours, and read it back."""
    path = new_scratch_path(spark, WORK_REPORT.name)
    export_work_report(
        build_star_schema(*read_exports_parallelized(spark, data_dir)), path
    )
    return read_report(spark, path, WORK_REPORT.columns)


@job
def hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by client, project and task, with subtotals and a grand total."""
    return build_client_project_task_rollup(*read_exports(spark, data_dir))


@job
def role_quarter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by every combination of role, quarter and weekend flag."""
    return build_role_calendar_cube(*read_exports(spark, data_dir))


@job
def planned_vs_logged_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned tasks with the tasks actually logged, which the fact table does not store."""
    return compute_task_mix(*read_exports(spark, data_dir))
