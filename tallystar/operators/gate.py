"""Data quality gate for deliveries: each delivery is either loaded in full or rejected."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.cleaning import (
    ALLOCATION_NAME_COLUMNS,
    allocation_error,
    any_missing,
    entry_error,
)
from tallystar.operators.combine import union_all
from tallystar.operators.facts import StarSchema, build_star_schema
from tallystar.rules import ASSIGNMENT_KEYS, DEFAULT_RULES, Rules
from tallystar.runtime import materialize
from tallystar.sources.deliveries import ParsedDeliveries, parse_deliveries, parse_files
from tallystar.sources.layouts import ALLOCATION_EXPORT, ENTRY_EXPORT


@dataclass(frozen=True)
class ValidationResult:
    """The validation status of every delivery and the records from accepted deliveries."""

    verdicts: DataFrame
    allocations: DataFrame
    entries: DataFrame
    rules: Rules

    def star(self) -> StarSchema:
        """Build the star schema from accepted deliveries, joining records only within the same delivery."""
        return build_star_schema(
            self.allocations, self.entries, self.rules, within=["delivery_id"]
        )


def compute_delivery_statuses(
    deliveries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each delivery's ``status`` (the first failed check, or ``ok``) and the ``fact_rows`` it would load.

    The checks, in order of precedence, are ``unreadable_file``, ``missing_column``, ``missing_name``,
    ``unmatched_allocation`` and ``bad_value``. For entries with no matching allocation, only the task is validated.
    """
    return _compute_statuses(*_parse_exports(deliveries, rules), rules)


def _materialize_statuses(verdicts: DataFrame) -> DataFrame:
    return materialize(verdicts, "verdicts")


def screened(
    deliveries: DataFrame,
    rules: Rules = DEFAULT_RULES,
    store: Callable[[DataFrame], DataFrame] = _materialize_statuses,
) -> ValidationResult:
    """Parse the raw file contents of each delivery and validate them with ``validate_parsed_deliveries``."""
    return validate_parsed_deliveries(parse_deliveries(deliveries, rules), rules, store)


def validate_parsed_deliveries(
    parsed: ParsedDeliveries,
    rules: Rules = DEFAULT_RULES,
    store: Callable[[DataFrame], DataFrame] = _materialize_statuses,
) -> ValidationResult:
    """Validate parsed deliveries and return their statuses along with the accepted records.

    Args:
        store: Writes the statuses and reads them back, so every table in a load uses the same validation result.
    """
    statuses = store(_compute_statuses(*parsed, rules))
    accepted_ids = statuses.filter("status = 'ok'").select("delivery_id")
    allocations, entries = (
        records.filter("record_no IS NOT NULL").join(
            accepted_ids, "delivery_id", "left_semi"
        )
        for records in parsed
    )
    return ValidationResult(statuses, allocations, entries, rules)


def _parse_exports(deliveries: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    return parse_files(deliveries, ALLOCATION_EXPORT, rules), parse_files(
        deliveries, ENTRY_EXPORT, rules
    )


def _compute_statuses(
    allocations: DataFrame, entries: DataFrame, rules: Rules
) -> DataFrame:
    """Compute delivery statuses, counting both files' records per assignment in one aggregation to avoid a join."""
    is_record = F.isnotnull("record_no")
    group_keys = ["delivery_id", *ASSIGNMENT_KEYS, "file_fault"]
    allocation_flags = allocations.select(
        *group_keys,
        is_record.alias("is_allocation"),
        (is_record & any_missing(ALLOCATION_NAME_COLUMNS, rules)).alias("nameless"),
        (is_record & allocation_error(rules).isNotNull()).alias("faulty"),
    )
    entry_flags = entries.select(
        *group_keys,
        is_record.alias("is_entry"),
        (is_record & F.isnull("task")).alias("nameless"),
        (is_record & entry_error(rules).isNotNull()).alias("faulty"),
    )
    assignment_stats = (
        union_all([allocation_flags, entry_flags])
        .groupBy(*group_keys)
        .agg(
            F.count_if("is_allocation").alias("allocation_rows"),
            F.count_if("is_entry").alias("entry_rows"),
            F.bool_or("nameless").alias("nameless"),
            F.bool_or("faulty").alias("faulty"),
        )
    )
    has_allocation = F.col("allocation_rows") > 0
    status = (
        F.when(F.bool_or(F.col("file_fault") == "unreadable_file"), "unreadable_file")
        .when(F.bool_or(F.col("file_fault") == "missing_column"), "missing_column")
        .when(F.bool_or("nameless"), "missing_name")
        .when(
            F.bool_or(has_allocation & (F.col("entry_rows") == 0)),
            "unmatched_allocation",
        )
        .when(F.bool_or(has_allocation & F.col("faulty")), "bad_value")
        .otherwise("ok")
    )
    statuses = assignment_stats.groupBy("delivery_id").agg(
        status.alias("status"),
        F.sum(F.col("allocation_rows") * F.col("entry_rows")).alias("pairs"),
    )
    return statuses.selectExpr(
        "delivery_id", "status", "IF(status = 'ok', pairs, 0) AS fact_rows"
    )
