"""Standalone jobs for each step from the raw exports to the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.dates import calendar_attributes, iso_date
from tallystar.functions.values import read_date, read_text
from tallystar.jobs import job
from tallystar.operators.cleaning import (
    ALLOCATION_NAME_COLUMNS,
    ALLOCATION_PARSERS,
    ENTRY_PARSERS,
    parse_columns,
)
from tallystar.operators.dimensions import (
    build_dimension,
    build_dimension_tables,
    resolve_ids,
    union_dimensions,
)
from tallystar.operators.facts import (
    allocations_without_entries,
    build_fact,
    build_star_schema,
    match_entries,
)
from tallystar.operators.validation import check_schemas, find_export_violations
from tallystar.sources.tables import (
    ALLOCATIONS,
    TIME_ENTRIES,
    read_exports,
    read_exports_parallelized,
)
from tallystar.warehouse.specs import (
    CLIENTS,
    PERSONS,
    PROJECTS,
    ROLES,
    STAR_TABLES,
    TASKS,
)


@job
def fact_work_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of logged hours by person, task, date and allocation."""
    return build_fact(*read_exports_parallelized(spark, data_dir), pack=False)


@job
def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the client, project, role, person and task dimensions with their IDs."""
    return union_dimensions(build_dimension_tables(*read_exports(spark, data_dir)))


@job
def dim_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension from the allocations."""
    return build_dimension(ALLOCATIONS.read(spark, data_dir), CLIENTS)


@job
def dim_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the project dimension from the allocations, deduplicating project names across clients."""
    return build_dimension(ALLOCATIONS.read(spark, data_dir), PROJECTS)


@job
def dim_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the role dimension from the allocations."""
    return build_dimension(ALLOCATIONS.read(spark, data_dir), ROLES)


@job
def dim_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person dimension from the allocations."""
    return build_dimension(ALLOCATIONS.read(spark, data_dir), PERSONS)


@job
def dim_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the task dimension from the time entries, including those that produce no fact row."""
    return build_dimension(TIME_ENTRIES.read(spark, data_dir), TASKS)


@job
def convert_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's date, hours and billable flag, and count the values that fail to parse."""
    return parse_columns(TIME_ENTRIES.read(spark, data_dir), ENTRY_PARSERS).select(
        "entry_id",
        "work_date",
        iso_date("work_date").alias("iso_date"),
        "hours_logged",
        "billable",
        "unreadable_values",
    )


@job
def convert_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each allocation's dates and estimate, and count the values that fail to parse."""
    parsed = parse_columns(ALLOCATIONS.read(spark, data_dir), ALLOCATION_PARSERS)
    return parsed.withColumns(
        {name: read_text(name) for name in (*ALLOCATION_NAME_COLUMNS, "task")}
    )


@job
def entry_calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's date parts and weekend flag directly, to cover dates outside the calendar dimension."""
    entry_dates = TIME_ENTRIES.read(spark, data_dir).select(
        "entry_id", read_date("work_date").alias("date")
    )
    return entry_dates.withColumns(calendar_attributes("date"))


@job
def join_allocations_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join allocations to their time entries, keeping the task name from both sides."""
    return match_entries(*read_exports(spark, data_dir))


@job
def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entry's dimension IDs by name, returning null for unmatched names."""
    allocations, entries = read_exports(spark, data_dir)
    dimensions = (CLIENTS, PROJECTS, PERSONS, TASKS)
    resolved = resolve_ids(
        entries, build_dimension_tables(allocations, entries), dimensions
    )
    return resolved.select(
        "entry_id", *[dimension.id_column for dimension in dimensions]
    )


@job
def validate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the type and required-column violations in a star schema built from the unfiltered exports."""
    allocations, entries = read_exports(spark, data_dir)
    check_schemas(build_star_schema(allocations, entries), STAR_TABLES)
    return find_export_violations(allocations, entries)


@job
def unmatched_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocations with no matching time entry, which cause a strict load to fail."""
    return allocations_without_entries(*read_exports(spark, data_dir))
