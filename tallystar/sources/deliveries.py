"""Parse deliveries: pairs of CSV files submitted by offices, each file with its own header.

Files are parsed independently, so no shuffle is needed and a malformed file does not affect the others.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions import csv_text
from tallystar.functions.values import read_text
from tallystar.operators.combine import union_all
from tallystar.rules import DEFAULT_RULES, Rules
from tallystar.runtime import materialize, run_writes_concurrently
from tallystar.sources.layouts import EXPORTS, ExportLayout


class ParsedDeliveries(NamedTuple):
    """Parsed delivery files in the ``parse_files`` schema. Rows with a null ``record_no`` hold file-level status."""

    allocations: DataFrame
    entries: DataFrame

    def only(self, deliveries: DataFrame) -> "ParsedDeliveries":
        """Filter to rows whose ``delivery_id`` appears in ``deliveries``."""
        return ParsedDeliveries(
            *(records.join(deliveries, "delivery_id", "left_semi") for records in self)
        )

    def contents(self) -> DataFrame:
        """Return each ``delivery_id`` with its ``received_at`` and a ``content_hash`` of its records.

        Record hashes are summed, so the result is independent of row order and CSV formatting, and no task needs
        an entire file. A delivery with an invalid file always gets a unique hash.
        """
        digests = union_all(
            _compute_digests(records, layout) for records, layout in zip(self, EXPORTS)
        )
        digest_parts = [
            F.conv(F.substring("digest", start, 16), 16, 10).cast("decimal(28)")
            for start in (1, 17)
        ]
        content_hash = F.unhex(F.sha2(F.concat_ws(",", *map(F.sum, digest_parts)), 256))
        return digests.groupBy("delivery_id").agg(
            F.max("received_at").alias("received_at"),
            content_hash.alias("content_hash"),
        )


def parse_deliveries(
    deliveries: DataFrame, rules: Rules = DEFAULT_RULES
) -> ParsedDeliveries:
    """Parse both CSV payloads of each delivery once and materialize the results as Parquet in scratch storage."""
    writes = {
        layout.kind: partial(
            materialize,
            parse_files(deliveries, layout, rules),
            f"delivered_{layout.kind}",
        )
        for layout in EXPORTS
    }
    return ParsedDeliveries(**run_writes_concurrently(deliveries.sparkSession, writes))


def parse_files(
    deliveries: DataFrame, layout: ExportLayout, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse each delivery's file for ``layout`` into one row per record, mapping columns by that file's header.

    ``record_no`` starts at 1 after the header. A file with no usable records yields one row with a null ``record_no``.
    Its ``file_fault`` is ``unreadable_file`` (null, empty or malformed), ``missing_column``, or null for a
    header-only file.
    """
    records = F.col("records")
    header = F.col("header")
    files = deliveries.select(
        "delivery_id",
        "received_at",
        csv_text.records(F.col(layout.text_column)).alias("records"),
    ).withColumn("header", csv_text.fields(F.get(records, 0)))

    is_malformed = F.exists(
        records, lambda record: (record == "") | _has_extra_fields(record, header)
    )
    file_fault = F.when(header.isNull() | is_malformed, "unreadable_file").when(
        F.size(_missing_columns(header, layout)) > 0, "missing_column"
    )
    positions = F.transform(
        F.lit(list(layout.columns)), lambda name: F.array_position(header, name) - 1
    )
    validated = files.withColumns(
        {"file_fault": file_fault, "positions": positions.cast("array<int>")}
    )

    body = F.when(F.col("file_fault").isNull(), F.slice(records, 2, F.size(records)))
    file_cols = ["delivery_id", "received_at", "file_fault"]
    exploded = validated.select(
        *file_cols, "positions", F.posexplode_outer(body).alias("place", "record")
    ).withColumn("fields", csv_text.fields(F.col("record")))
    data_cols = list(layout.columns.values())
    parsed = exploded.selectExpr(
        *file_cols,
        "place + 1 AS record_no",
        *[
            f"get(fields, positions[{index}]) AS {name}"
            for index, name in enumerate(data_cols)
        ],
    )
    return parsed.withColumns({name: read_text(name, rules) for name in data_cols})


def scan_files(
    deliveries: DataFrame, layout: ExportLayout, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the records of all valid files for ``layout`` as strings, with null tokens converted to null."""
    parsed = parse_files(deliveries, layout, rules)
    return parsed.filter("record_no IS NOT NULL").select(
        "delivery_id", *layout.columns.values()
    )


def detect_header_drift(deliveries: DataFrame) -> DataFrame:
    """Report the missing required columns and the number of extra columns in both files of each delivery."""
    headers = deliveries.select(
        "delivery_id", *[_parse_header(layout).alias(layout.kind) for layout in EXPORTS]
    )
    check_results = F.array(
        *[_check_header(F.col(layout.kind), layout) for layout in EXPORTS]
    )
    report = headers.select("delivery_id", F.inline(check_results))
    return report.withColumn("passed", F.col("missing_columns") == "")


def _compute_digests(records: DataFrame, layout: ExportLayout) -> DataFrame:
    record_json = F.to_json(F.array(F.lit(layout.kind), *layout.columns.values()))
    content = F.when(F.isnotnull("record_no"), record_json).otherwise(
        F.concat("file_fault", "delivery_id")
    )
    return records.select(
        "delivery_id", "received_at", F.sha2(content, 256).alias("digest")
    )


def _parse_header(layout: ExportLayout) -> Column:
    return F.coalesce(
        csv_text.fields(csv_text.first_record(F.col(layout.text_column))), F.array()
    )


def _check_header(header: Column, layout: ExportLayout) -> Column:
    extra_cols = F.filter(header, lambda name: ~name.isin(*layout.columns))
    return F.struct(
        F.lit(layout.kind).alias("file_kind"),
        F.array_join(_missing_columns(header, layout), ",").alias("missing_columns"),
        F.size(extra_cols).cast("long").alias("extra_columns"),
    )


def _missing_columns(header: Column, layout: ExportLayout) -> Column:
    return F.array_except(F.lit(list(layout.columns)), header)


def _has_extra_fields(record: Column, header: Column) -> Column:
    """Check whether a record has more fields than the header. Counting commas first avoids parsing most records."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return (comma_count >= F.size(header)) & (
        F.size(csv_text.raw_fields(record)) > F.size(header)
    )
