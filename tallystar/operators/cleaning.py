"""Parsing and validation of raw export rows.

A *valid allocation* has a client, project, person and role, parseable start and end dates, and an estimate that
is parseable or missing. A *valid entry* has a client, project, person and task, and a parseable date, hours and
billable flag.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.values import (
    is_missing,
    read_date,
    read_flag,
    read_number,
    read_text,
)
from tallystar.rules import ASSIGNMENT_KEYS, DEFAULT_RULES, Rules

ColumnParser = Callable[[str, Rules], Column]

ALLOCATION_NAME_COLUMNS = [*ASSIGNMENT_KEYS, "job_role"]
ENTRY_NAME_COLUMNS = [*ASSIGNMENT_KEYS, "task"]
ALLOCATION_PARSERS = {
    "start_date": read_date,
    "end_date": read_date,
    "estimated_hours": read_number,
}
ENTRY_PARSERS = {
    "work_date": read_date,
    "hours_logged": read_number,
    "billable": read_flag,
}
COLUMN_PARSERS = {**ALLOCATION_PARSERS, **ENTRY_PARSERS}


def any_missing(columns: Sequence[str], rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether any of the given raw columns has a missing value."""
    return reduce(or_, (is_missing(column, rules) for column in columns))


def is_unparseable(column: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a raw date, hours or flag value is present but cannot be parsed."""
    return ~is_missing(column, rules) & COLUMN_PARSERS[column](column, rules).isNull()


def allocation_error(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the first validation error for a raw allocation, or null if it is valid."""
    return (
        F.when(any_missing(ALLOCATION_NAME_COLUMNS, rules), "missing_name")
        .when(
            read_date("start_date", rules).isNull()
            | read_date("end_date", rules).isNull(),
            "bad_date",
        )
        .when(is_unparseable("estimated_hours", rules), "bad_hours")
    )


def entry_error(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the first validation error for a raw entry, or null if it is valid."""
    return (
        F.when(any_missing(ENTRY_NAME_COLUMNS, rules), "missing_name")
        .when(read_date("work_date", rules).isNull(), "bad_date")
        .when(read_number("hours_logged", rules).isNull(), "bad_hours")
        .when(read_flag("billable", rules).isNull(), "bad_billable")
    )


def parse_columns(
    df: DataFrame, parsers: Mapping[str, ColumnParser], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replace string columns with their parsed values and count parse failures per row in ``unreadable_values``."""
    aliases = {name: f"_typed_{name}" for name in parsers}
    parsed_struct = F.struct(
        *[parser(name, rules).alias(aliases[name]) for name, parser in parsers.items()]
    )
    # Catalyst inlines projections into every downstream filter, but not generators. Using a generator parses
    # each value once, no matter how many filters reference it.
    parsed_df = df.select("*", F.inline(F.array(parsed_struct)))
    failure_count = sum(
        (F.isnull(aliases[name]) & ~is_missing(name, rules)).cast("long")
        for name in parsers
    )
    output_cols = [
        F.col(aliases[name]).alias(name) if name in aliases else name
        for name in df.columns
    ]
    return parsed_df.select(*output_cols, failure_count.alias("unreadable_values"))


def valid_allocations(
    allocations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse allocations and return the valid rows, including duplicates. Extra columns pass through."""
    typed_df = parse_columns(
        allocations.filter(~any_missing(ALLOCATION_NAME_COLUMNS, rules)),
        ALLOCATION_PARSERS,
        rules,
    )
    valid_df = typed_df.filter(
        "start_date IS NOT NULL AND end_date IS NOT NULL AND unreadable_values = 0"
    )
    return valid_df.drop("unreadable_values").withColumn(
        "task", read_text("task", rules)
    )


def get_valid_entries(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse entries and return the valid rows, including duplicates. Extra columns pass through."""
    typed_df = parse_columns(
        entries.filter(~any_missing(ENTRY_NAME_COLUMNS, rules)), ENTRY_PARSERS, rules
    )
    valid_df = typed_df.filter(
        "work_date IS NOT NULL AND hours_logged IS NOT NULL AND billable IS NOT NULL"
    )
    return valid_df.drop("unreadable_values").withColumn(
        "note", read_text("note", rules)
    )


def flag_valid_entries(entries: DataFrame) -> DataFrame:
    """Parse all entries and add an ``is_valid`` flag, leaving the name columns unchanged."""
    is_parsed = (
        F.isnotnull("work_date") & F.isnotnull("hours_logged") & F.isnotnull("billable")
    )
    return parse_columns(entries, ENTRY_PARSERS).withColumn(
        "is_valid", is_parsed & ~any_missing(ENTRY_NAME_COLUMNS)
    )


def deduplicate_valid_entries(entries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``entry_id`` and the given columns for the deduplicated valid entries.

    Rows with the same id are exact duplicates, so a ``distinct`` over the selected columns is enough. This keeps other
    columns, especially the long notes, out of the shuffle. Deduplication runs after the shuffle: nearly all rows are
    unique, so map-side aggregation would only make each task hold its whole partition in a hash table.
    """
    return (
        get_valid_entries(entries)
        .select("entry_id", *columns)
        .repartition("entry_id")
        .distinct()
    )


def get_planned_assignments(allocations: DataFrame) -> DataFrame:
    """Aggregate valid allocations into a row count and total estimated hours per assignment."""
    return (
        valid_allocations(allocations)
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(
            F.count("*").alias("allocation_rows"),
            F.sum("estimated_hours").alias("estimated_hours"),
        )
    )
