"""Fact table: each allocation joined to every time entry for the same assignment.

Role, task and dates are not part of the join key, so m allocation rows and n entry rows produce m x n fact rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.keys import composite_key, surrogate_key
from tallystar.functions.measures import billable_hours, sum_logged_hours
from tallystar.functions.values import read_text
from tallystar.operators.cleaning import (
    any_missing,
    valid_allocations,
    get_valid_entries,
)
from tallystar.operators.combine import (
    join_lookup,
    cluster_within_partitions,
    union_all,
)
from tallystar.operators.dimensions import build_dimension_tables
from tallystar.rules import ASSIGNMENT_KEYS, DEFAULT_RULES, Rules
from tallystar.warehouse.specs import (
    CLIENTS,
    FACT,
    PERSONS,
    PROJECTS,
    ROLES,
    STAR_TABLES,
    TableSpec,
)

StarSchema = dict[str, DataFrame]


def build_fact(
    allocations: DataFrame,
    entries: DataFrame,
    rules: Rules = DEFAULT_RULES,
    within: Sequence[str] = (),
    keep: Sequence[str] = (),
    pack: bool = True,
) -> DataFrame:
    """Build the fact table from the valid rows of the two raw exports.

    Surrogate keys are hashes of the names, so no dimension lookups are needed. That leaves a single join, with skew
    handled by AQE and four of the five hashes computed on the small side. Only that build side is held in memory;
    entries are streamed, regardless of how many an assignment has.

    Args:
        within: Additional join keys, such as the delivery id.
        keep: Additional source columns to include in the output.
        pack: Sort entries within partitions first, reducing shuffle size for the join and any downstream write.
    """
    join_keys = [*within, *ASSIGNMENT_KEYS]
    allocation_df = (
        valid_allocations(allocations, rules)
        .withColumns(allocation_ids(rules))
        .drop("task")
    )
    entry_df = get_valid_entries(entries, rules).withColumnsRenamed(
        {"work_date": "date", "note": "task_note"}
    )
    entry_df = cluster_within_partitions(entry_df, join_keys) if pack else entry_df
    fact_df = entry_df.join(allocation_df.hint("shuffle_hash"), join_keys).withColumn(
        "task_id", surrogate_key("task", rules)
    )
    return fact_df.withColumn("work_tracking_id", composite_key(rules)).select(
        *FACT.schema.names, *keep
    )


def allocation_ids(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return expressions for the four surrogate keys that a fact row derives from its allocation."""
    dimensions = (CLIENTS, PROJECTS, PERSONS, ROLES)
    return {
        dim.id_column: surrogate_key(dim.source_column, rules) for dim in dimensions
    }


def build_star_schema(
    allocations: DataFrame,
    entries: DataFrame,
    rules: Rules = DEFAULT_RULES,
    within: Sequence[str] = (),
) -> StarSchema:
    """Build the fact and six dimension tables from raw exports, keyed by name, with required columns ``NOT NULL``."""
    fact_df = build_fact(allocations, entries, rules, within, keep=within)
    tables = {**build_dimension_tables(allocations, entries, rules), FACT.name: fact_df}
    return {
        spec.name: _enforce_not_null(tables[spec.name], spec) for spec in STAR_TABLES
    }


def _enforce_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Mark required columns as non-nullable, as upstream filters guarantee, so validation needs no extra scan.

    A null raises an error. The fallback literal is unreachable, but it makes Spark infer ``NOT NULL`` for the column.
    """
    not_null_cols = {}
    for name in spec.required:
        data_type = df.schema[name].dataType.simpleString()
        error_sql = f"raise_error('{spec.name}.{name} must not be null')"
        fallback_sql = (
            "DATE '1970-01-01'" if data_type == "date" else f"CAST(0 AS {data_type})"
        )
        not_null_cols[name] = F.expr(f"coalesce({name}, {error_sql}, {fallback_sql})")
    return df.withColumns(not_null_cols)


def compute_fact_totals(
    allocations: DataFrame,
    entries: DataFrame,
    allocation_axes: Sequence[Column | str] = (),
    entry_axes: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute ``fact_rows``, ``hours_logged`` and ``billable_hours`` by assignment and any extra grouping columns.

    Both sides are pre-aggregated and then multiplied. This avoids the m x n join fan-out and reduces
    a skewed assignment to a few rows before the shuffle.
    """
    allocation_counts = (
        valid_allocations(allocations)
        .groupBy(*ASSIGNMENT_KEYS, *allocation_axes)
        .count()
    )
    entry_totals = (
        get_valid_entries(entries)
        .groupBy(*ASSIGNMENT_KEYS, *entry_axes)
        .agg(F.count("*").alias("fact_rows"), sum_logged_hours(), billable_hours())
    )
    scaled_cols = {
        name: F.col(name) * F.col("count")
        for name in ("fact_rows", "hours_logged", "billable_hours")
    }
    return (
        join_lookup(entry_totals, allocation_counts, ASSIGNMENT_KEYS, "inner")
        .withColumns(scaled_cols)
        .drop("count")
    )


def allocations_without_entries(
    allocations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the raw allocations that have no matching entry or are missing an assignment key."""
    entry_assignments = (
        entries.select(*ASSIGNMENT_KEYS)
        .filter(~any_missing(ASSIGNMENT_KEYS))
        .distinct()
    )
    return join_lookup(allocations, entry_assignments, ASSIGNMENT_KEYS, "left_anti")


def match_entries(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Left-join raw allocations to raw entries, keeping the planned and logged tasks in separate columns.

    Missing join keys never match, not even each other. Spark cannot broadcast the left side of a left join or split
    skewed partitions on its right side, so this is an inner join unioned with the unmatched allocations.
    """
    allocation_df = allocations.select(
        *[read_text(name).alias(name) for name in (*ASSIGNMENT_KEYS, "job_role")],
        read_text("task").alias("assigned_task"),
    )
    entry_df = entries.filter(~any_missing(ASSIGNMENT_KEYS)).select(
        *ASSIGNMENT_KEYS, "entry_id", read_text("task").alias("task_action")
    )
    return union_all(
        [
            allocation_df.join(entry_df, ASSIGNMENT_KEYS),
            allocations_without_entries(allocation_df, entries),
        ]
    )
