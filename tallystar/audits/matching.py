"""Audit the join between entries and allocations for dropped or duplicated hours.

Each audit pre-aggregates both exports by assignment, so the joins are one-to-one regardless of key skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.keys import surrogate_key
from tallystar.functions.measures import (
    billable_hours,
    sum_hours_where,
    sum_logged_hours,
    most_frequent,
    total,
)
from tallystar.functions.text import normal_name
from tallystar.functions.values import read_text
from tallystar.jobs import job
from tallystar.operators.cleaning import (
    flag_valid_entries,
    get_planned_assignments,
    valid_allocations,
    get_valid_entries,
)
from tallystar.operators.combine import join_lookup
from tallystar.operators.facts import compute_fact_totals
from tallystar.rules import ASSIGNMENT_KEYS, CLIENT_PROJECT_KEYS
from tallystar.sources.tables import read_exports

# Reasons an assignment has no allocation. The first whose key value is missing from the plan is reported.
_UNMATCHED_REASON_KEYS = {
    "unknown_client": ["client"],
    "unknown_project": CLIENT_PROJECT_KEYS,
    "unknown_person": ["person"],
}


def find_unplanned_assignments(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return assignments that have valid entries but no valid allocation, with their hours and the likely cause."""
    planned = valid_allocations(allocations).select(*ASSIGNMENT_KEYS)
    entry_totals = (
        get_valid_entries(entries)
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(
            F.count("*").alias("entry_rows"),
            sum_logged_hours(),
            billable_hours(),
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
        )
    )
    unplanned = join_lookup(
        entry_totals, planned.distinct(), ASSIGNMENT_KEYS, "left_anti"
    )
    causes = []
    for cause, join_keys in _UNMATCHED_REASON_KEYS.items():
        planned_keys = (
            planned.select(*join_keys)
            .distinct()
            .withColumn(f"not_{cause}", F.lit(True))
        )
        unplanned = join_lookup(unplanned, planned_keys, join_keys)
        causes.append(F.when(F.isnull(f"not_{cause}"), cause))
    return unplanned.select(
        *entry_totals.columns, F.coalesce(*causes, F.lit("not_staffed")).alias("cause")
    )


def find_misspelled_assignments(
    allocations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return unplanned assignments that match a planned one after normalising case, spacing and Unicode form.

    Among multiple ``candidates``, suggest the one with the most allocation rows, breaking ties by ascending key.
    """
    normalised_key = F.struct(
        *[normal_name(name).alias(name) for name in ASSIGNMENT_KEYS]
    )
    planned = get_planned_assignments(allocations)
    spellings = planned.withColumns(
        {"normal_form": normalised_key, "names": F.struct(*ASSIGNMENT_KEYS)}
    )
    suggestions = spellings.groupBy("normal_form").agg(
        most_frequent("names", "allocation_rows").alias("planned"),
        F.count("*").alias("candidates"),
    )
    entry_totals = (
        get_valid_entries(entries)
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(F.count("*").alias("entry_rows"), sum_logged_hours())
    )
    unplanned = entry_totals.join(planned, ASSIGNMENT_KEYS, "left_anti").withColumn(
        "normal_form", normalised_key
    )
    return join_lookup(unplanned, suggestions, ["normal_form"], "inner").selectExpr(
        *entry_totals.columns,
        *[f"planned.{name} AS planned_{name}" for name in ASSIGNMENT_KEYS],
        "candidates",
    )


def find_fanout_assignments(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return assignments whose entries match multiple allocations, with the hours overcounted in the fact table."""
    planned = (
        valid_allocations(allocations)
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(
            F.count("*").alias("allocation_rows"),
            F.count_distinct("job_role").alias("role_count"),
        )
    )
    entry_totals = (
        get_valid_entries(entries)
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(F.count("*").alias("entry_rows"), sum_logged_hours())
    )
    return (
        planned.filter("allocation_rows > 1")
        .join(entry_totals, ASSIGNMENT_KEYS)
        .selectExpr(
            *planned.columns,
            "entry_rows",
            "allocation_rows * entry_rows AS fact_rows",
            "hours_logged",
            "hours_logged * (allocation_rows - 1) AS excess_hours",
        )
    )


def reconcile_hours(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Reconcile hours per client: source - invalid - unallocated + fan-out = fact table hours."""
    key_cols = [read_text(name).alias(name) for name in ASSIGNMENT_KEYS]
    entry_totals = (
        flag_valid_entries(entries)
        .groupBy(*key_cols, "is_valid")
        .agg(F.count("*").alias("rows"), sum_logged_hours())
    )
    is_valid = F.col("is_valid")
    hours = F.col("hours_logged")
    match_count = F.when(is_valid, F.col("allocation_rows"))
    return (
        entry_totals.join(get_planned_assignments(allocations), ASSIGNMENT_KEYS, "left")
        .groupBy("client")
        .agg(
            F.sum("rows").alias("source_rows"),
            total(hours).alias("source_hours"),
            sum_hours_where(~is_valid).alias("invalid_hours"),
            sum_hours_where(is_valid & match_count.isNull()).alias("unallocated_hours"),
            total(hours * (match_count - 1)).alias("fanout_hours"),
            total(F.col("rows") * match_count).alias("fact_rows"),
            total(hours * match_count).alias("fact_hours"),
        )
    )


def find_project_name_collisions(
    allocations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return projects that share a name, and therefore an id, with another client's project."""
    projects = (
        compute_fact_totals(allocations, entries)
        .groupBy(*CLIENT_PROJECT_KEYS)
        .agg(sum_logged_hours())
    )
    name_stats = projects.groupBy("project").agg(
        F.count("*").alias("client_count"), F.sum("hours_logged").alias("merged_hours")
    )
    return join_lookup(
        projects, name_stats.filter("client_count > 1"), ["project"], "inner"
    ).select(
        "project",
        "client",
        surrogate_key("project").alias("project_id"),
        "client_count",
        "hours_logged",
        "merged_hours",
    )


@job
def unallocated_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged work that is dropped from the fact table because it has no allocation."""
    return find_unplanned_assignments(*read_exports(spark, data_dir))


@job
def recoverable_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work dropped from the fact table because of spelling mismatches, and suggest the plan's spelling."""
    return find_misspelled_assignments(*read_exports(spark, data_dir))


@job
def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignments with multiple allocations, whose logged hours are duplicated in the fact table."""
    return find_fanout_assignments(*read_exports(spark, data_dir))


@job
def hours_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each client's exported hours with the fact table, breaking down the difference by cause."""
    return reconcile_hours(*read_exports(spark, data_dir))


@job
def shared_project_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project names used by multiple clients, which the project dimension merges into one member."""
    return find_project_name_collisions(*read_exports(spark, data_dir))
