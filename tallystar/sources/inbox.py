"""Read deliveries stored in a directory as ``<delivery_id>/allocations.csv`` and ``entries.csv``.

Files are read in blocks like any other export, so they can be any size and no task has to load an entire file.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.combine import union_all
from tallystar.rules import DEFAULT_RULES, Rules
from tallystar.runtime import materialize, run_writes_concurrently
from tallystar.sources.csv_files import bound_records
from tallystar.sources.deliveries import ParsedDeliveries
from tallystar.sources.layouts import EXPORTS, ExportLayout


def read_inbox(
    spark: SparkSession,
    inbox: str,
    rules: Rules = DEFAULT_RULES,
    multiline: bool = True,
) -> ParsedDeliveries:
    """Read the records of all deliveries under ``inbox``, numbered in line order.

    ``received_at`` is the latest modification time of a delivery's files. Missing or empty files are marked
    unreadable. A file whose parent directory name is not a delivery id raises an error.
    """
    file_names = ",".join(layout.file_name for layout in EXPORTS)
    # The ``content`` column is never selected, so this only lists the files.
    listing = spark.read.load(
        inbox,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"{{{file_names}}}",
    )
    deliveries = listing.groupBy(_extract_delivery_id("path")).agg(
        F.max("modificationTime").alias("received_at")
    )
    parse = partial(
        _parse_inbox_files, materialize(deliveries, "inbox"), inbox, rules, multiline
    )
    return ParsedDeliveries(
        **run_writes_concurrently(
            spark, {layout.kind: partial(parse, layout) for layout in EXPORTS}
        )
    )


def _parse_inbox_files(
    deliveries: DataFrame,
    inbox: str,
    rules: Rules,
    multiline: bool,
    layout: ExportLayout,
) -> DataFrame:
    """Return the records for ``layout``, plus one file-level row per delivery with its ``file_fault``."""
    records = bound_records(
        deliveries.sparkSession, inbox, layout, rules, multiline, named=layout.file_name
    )
    records = records.withColumn("delivery_id", _extract_delivery_id("file"))
    faults = (
        records.filter("is_header OR fault IS NOT NULL")
        .groupBy("delivery_id")
        .agg(
            F.count("fault").alias("faults"),
            F.bool_or(F.col("fault") != "missing_column").alias("is_broken"),
        )
    )
    is_unreadable = F.isnull("faults") | F.col("is_broken")
    file_fault = F.when(is_unreadable, "unreadable_file").when(
        F.col("faults") > 0, "missing_column"
    )
    files = deliveries.join(faults, "delivery_id", "left").select(
        *deliveries.columns, file_fault.alias("file_fault")
    )
    data_rows = records.filter("NOT is_header").selectExpr(
        "delivery_id", "line AS record_no", *layout.columns.values()
    )
    return union_all([files, data_rows])


def _extract_delivery_id(path_col: str) -> Column:
    error = F.raise_error(
        F.concat(F.lit("Not in a folder named by a delivery id: "), path_col)
    )
    return F.coalesce(
        F.regexp_extract(path_col, r"/(\d+)/[^/]+\z", 1).try_cast("long"), error
    ).alias("delivery_id")
