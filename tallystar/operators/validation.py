"""Pre-load validation checks. Each has a variant that reports violations and a variant that raises.

A report has at most one row per ``table_name``, ``column_name`` and ``check_name``, with a ``violations`` count,
so its size is bounded by the table specs regardless of data volume.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType

from tallystar.errors import ValidationError
from tallystar.functions.measures import total
from tallystar.functions.values import is_missing, read_text
from tallystar.operators.cleaning import (
    ALLOCATION_NAME_COLUMNS,
    ALLOCATION_PARSERS,
    ENTRY_PARSERS,
    COLUMN_PARSERS,
    is_unparseable,
)
from tallystar.operators.combine import union_all
from tallystar.operators.facts import allocations_without_entries
from tallystar.rules import ASSIGNMENT_KEYS, DEFAULT_RULES, Rules
from tallystar.warehouse.specs import FACT, NAME_DIMENSIONS, TableSpec

Check = tuple[str, str, str]

# Map each fact column that invalid input can affect to its raw source column.
_ALLOCATION_COLUMN_MAP = {
    "role_id": "job_role",
    "start_date": "start_date",
    "end_date": "end_date",
    "estimated_hours": "estimated_hours",
}
_ENTRY_COLUMN_MAP = {
    "task_id": "task",
    "date": "work_date",
    "hours_logged": "hours_logged",
    "billable": "billable",
}


def missing_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the spec's columns that are missing from the DataFrame, ignoring order and extra columns."""
    return [name for name in spec.schema.names if name not in df.columns]


def find_type_mismatches(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return a message for each column whose type differs from the spec. INT and BIGINT are treated as equal."""
    actual_types = {column.name: column.dataType for column in df.schema}
    return [
        f"{column.name} is {actual_types[column.name].simpleString()}, not {column.dataType.simpleString()}"
        for column in spec.schema
        if column.name in actual_types
        and _widen_int_type(actual_types[column.name])
        != _widen_int_type(column.dataType)
    ]


def check_schemas(tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]) -> None:
    """Raise a single error listing all missing tables, missing columns and type mismatches. Reads no data."""
    errors = []
    for spec in specs:
        if spec.name not in tables:
            errors.append(f"{spec.name} is absent")
            continue
        if missing := missing_columns(tables[spec.name], spec):
            errors.append(f"{spec.name} lacks the columns {', '.join(missing)}")
        errors.extend(
            f"{spec.name}.{mismatch}"
            for mismatch in find_type_mismatches(tables[spec.name], spec)
        )
    if errors:
        raise ValidationError("; ".join(errors))


def find_null_violations(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]
) -> DataFrame:
    """Report the required columns that contain nulls.

    Filtering for nulls before aggregating lets Spark skip columns that the plan proves non-nullable, tables whose
    required columns are all non-nullable, and Parquet row groups whose statistics show no nulls.
    """
    null_flag_dfs = []
    for spec in specs:
        invalid_rows = tables[spec.name].filter(
            reduce(or_, map(F.isnull, spec.required))
        )
        null_flags = invalid_rows.select(
            *[F.isnull(name).alias(name) for name in spec.required]
        )
        null_flag_dfs.append(
            null_flags.unpivot([], None, "column_name", "is_null").withColumn(
                "table_name", F.lit(spec.name)
            )
        )
    return (
        union_all(null_flag_dfs)
        .filter("is_null")
        .groupBy("table_name", "column_name")
        .agg(F.lit("not_null").alias("check_name"), F.count("*").alias("violations"))
    )


def find_export_violations(
    allocations: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the violations the star schema would contain if no raw rows were filtered out.

    ``not_null`` counts missing values, ``type`` counts unparseable values and ``unmatched`` counts allocations
    without an entry. Violations are counted per assignment and multiplied by the row count on the other side
    of the join, which counts the invalid fact rows without a row-level join.
    """
    required_columns = [*ALLOCATION_NAME_COLUMNS, "start_date", "end_date"]
    allocation_counts = _count_violations_by_assignment(
        allocations, required_columns, ALLOCATION_PARSERS, "allocation_rows", rules
    )
    entry_counts = _count_violations_by_assignment(
        entries, ["task", *ENTRY_PARSERS], ENTRY_PARSERS, "entry_rows", rules
    )

    checks = {
        (dimension.name, dimension.name_column, "not_null"): total(
            f"missing_{dimension.source_column}"
        )
        for dimension in NAME_DIMENSIONS
    }
    for column_map, other_count_column in (
        (_ALLOCATION_COLUMN_MAP, "entry_rows"),
        (_ENTRY_COLUMN_MAP, "allocation_rows"),
    ):
        for name, source in column_map.items():
            if name in FACT.required:
                checks[FACT.name, name, "not_null"] = total(
                    F.col(f"missing_{source}") * F.col(other_count_column)
                )
            if source in COLUMN_PARSERS:
                checks[FACT.name, name, "type"] = total(
                    F.col(f"unreadable_{source}") * F.col(other_count_column)
                )
    unmatched_count = F.when(F.isnull("entry_rows"), F.col("allocation_rows"))
    checks[FACT.name, "work_tracking_id", "unmatched"] = total(unmatched_count)
    return _build_violation_report(
        allocation_counts.join(entry_counts, ASSIGNMENT_KEYS, "full"), checks
    )


def require_no_violations(report: DataFrame) -> None:
    """Raise a single error listing every failed check in the report."""
    failed_checks = sorted(report.filter("violations > 0").collect())
    if failed_checks:
        errors = [
            f"{table}.{column} fails {check} in {row_count} rows"
            for table, column, check, row_count in failed_checks
        ]
        raise ValidationError("; ".join(errors))


def require_matched(allocations: DataFrame, entries: DataFrame) -> None:
    """Raise if any allocation has no matching time entry."""
    unmatched = allocations_without_entries(allocations, entries)
    count, example = unmatched.agg(
        F.count("*"), F.max(F.struct(*ASSIGNMENT_KEYS))
    ).first()
    if count:
        raise ValidationError(
            f"{count} allocations have no time entry, such as {tuple(example)}"
        )


def _widen_int_type(data_type: DataType) -> DataType:
    return LongType() if data_type == IntegerType() else data_type


def _count_violations_by_assignment(
    df: DataFrame,
    required_columns: Iterable[str],
    typed_columns: Iterable[str],
    count_column: str,
    rules: Rules,
) -> DataFrame:
    return df.groupBy(
        *[read_text(name, rules).alias(name) for name in ASSIGNMENT_KEYS]
    ).agg(
        F.count("*").alias(count_column),
        *[
            F.count_if(is_missing(name, rules)).alias(f"missing_{name}")
            for name in required_columns
        ],
        *[
            F.count_if(is_unparseable(name, rules)).alias(f"unreadable_{name}")
            for name in typed_columns
        ],
    )


def _build_violation_report(df: DataFrame, checks: Mapping[Check, Column]) -> DataFrame:
    check_structs = [
        F.struct(*map(F.lit, check), violations) for check, violations in checks.items()
    ]
    report = df.agg(F.array(*check_structs).alias("lines")).select(
        F.inline_outer("lines")
    )
    return report.toDF("table_name", "column_name", "check_name", "violations")
