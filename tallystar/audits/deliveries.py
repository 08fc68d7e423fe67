"""Report every validation error that blocks a delivery, so the submitting office can fix them all at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.operators.cleaning import (
    ALLOCATION_NAME_COLUMNS,
    COLUMN_PARSERS,
    is_unparseable,
)
from tallystar.operators.combine import join_lookup, union_all
from tallystar.rules import ASSIGNMENT_KEYS, DEFAULT_RULES, Rules
from tallystar.runtime import materialize, spread
from tallystar.sources.deliveries import parse_files
from tallystar.sources.layouts import ALLOCATION_EXPORT, ENTRY_EXPORT, ExportLayout
from tallystar.sources.tables import DELIVERIES

_RECORD_KEYS = ["delivery_id", "file_kind", "record_no"]
_JOIN_KEYS = ["delivery_id", *ASSIGNMENT_KEYS]


def find_record_errors(
    deliveries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per ``fault``, with its file and, where applicable, its record number, header and value.

    Applies the same checks as delivery validation, which reports only the first error. A delivery appears here if and
    only if validation rejects it. If one of its files is unreadable, record errors in the other are not reported.
    """
    allocations = _validate_records(
        deliveries, ALLOCATION_EXPORT, ALLOCATION_NAME_COLUMNS, rules
    )
    validated = materialize(
        allocations.union(_validate_records(deliveries, ENTRY_EXPORT, ["task"], rules)),
        "records",
    )
    file_errors = validated.filter("file_fault IS NOT NULL").selectExpr(
        *_RECORD_KEYS, "file_fault AS fault"
    )
    records = validated.filter("record_no IS NOT NULL").join(
        file_errors, "delivery_id", "left_anti"
    )

    by_key = records.dropna(subset=_JOIN_KEYS).groupBy(*_JOIN_KEYS)
    flagged = join_lookup(
        records,
        by_key.agg((F.min("file_kind") != F.max("file_kind")).alias("is_matched")),
        _JOIN_KEYS,
    )
    is_allocation = F.col("file_kind") == ALLOCATION_EXPORT.kind
    unmatched_error = F.when(
        is_allocation & ~F.col("is_matched"), _error_struct("unmatched_allocation")
    )
    errors = flagged.select(
        "*", F.inline(F.array_compact(F.array_append("findings", unmatched_error)))
    )
    blocking_errors = errors.filter(
        is_allocation | F.col("is_matched") | (F.col("fault") == "missing_name")
    )
    return union_all(
        [
            file_errors,
            blocking_errors.select(*_RECORD_KEYS, "fault", "column_name", "value"),
        ]
    )


def _validate_records(
    deliveries: DataFrame, layout: ExportLayout, name_cols: Sequence[str], rules: Rules
) -> DataFrame:
    """Parse one kind of export file and collect each record's field-level errors in ``findings``."""
    checks = []
    for header, column in layout.columns.items():
        if column in name_cols:
            checks.append(
                F.when(F.isnull(column), _error_struct("missing_name", header))
            )
        elif column == "estimated_hours":
            checks.append(
                F.when(
                    is_unparseable(column, rules),
                    _error_struct("bad_value", header, column),
                )
            )
        elif column in COLUMN_PARSERS:
            checks.append(
                F.when(
                    COLUMN_PARSERS[column](column, rules).isNull(),
                    _error_struct("bad_value", header, column),
                )
            )
    return parse_files(deliveries, layout, rules).select(
        *_JOIN_KEYS,
        F.lit(layout.kind).alias("file_kind"),
        F.col("record_no").cast("long"),
        "file_fault",
        F.array_compact(F.array(*checks)).alias("findings"),
    )


def _error_struct(
    error_code: str, header: str | None = None, column: str | None = None
) -> Column:
    value = F.col(column) if column else F.lit(None)
    return F.struct(F.lit(error_code), F.lit(header), value).cast(
        "struct<fault string, column_name string, value string>"
    )


@job
def delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all errors in rejected deliveries by file, record and column, for the submitting office to fix."""
    return find_record_errors(spread(DELIVERIES.read(spark, data_dir)))
