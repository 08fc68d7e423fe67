"""Delivery ingestion: parse and validate deliveries, detect resends and upsert dimension members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.keys import surrogate_key
from tallystar.jobs import job
from tallystar.operators.combine import union_all
from tallystar.operators.gate import (
    ValidationResult,
    compute_delivery_statuses,
    screened,
)
from tallystar.runtime import spread
from tallystar.sources.arrivals import split_by_arrival
from tallystar.sources.deliveries import detect_header_drift, scan_files
from tallystar.sources.layouts import ALLOCATION_EXPORT, ENTRY_EXPORT
from tallystar.sources.tables import DELIVERIES
from tallystar.warehouse.keyed import KeyedTable
from tallystar.warehouse.ledger import DeliveryLedger
from tallystar.warehouse.specs import NAME_DIMENSIONS, TableSpec
from tallystar.warehouse.tables import Warehouse

DIMENSION_MEMBERS = TableSpec(
    "dimension_members",
    """dimension STRING NOT NULL, member_id STRING NOT NULL, member_name STRING NOT NULL,
       first_received_at TIMESTAMP NOT NULL, last_received_at TIMESTAMP NOT NULL""",
    key=("dimension", "member_name"),
    cluster_by=("dimension", "member_id"),
)


def extract_member_names(
    validation_result: ValidationResult, id_column: str
) -> DataFrame:
    """Unpivot the name columns of accepted records into ``dimension`` and ``member_name``, keeping ``id_column``."""
    sources = {
        "allocations": validation_result.allocations,
        "entries": validation_result.entries,
    }
    return union_all(
        records.unpivot(
            id_column,
            [
                F.col(dimension.source_column).alias(dimension.name)
                for dimension in NAME_DIMENSIONS
                if dimension.source == source
            ],
            "dimension",
            "member_name",
        )
        for source, records in sources.items()
    )


def get_delivered_members(validation_result: ValidationResult) -> DataFrame:
    """Return the dimension members in accepted deliveries, with their first and last ``received_at`` timestamps."""
    return (
        extract_member_names(validation_result, "received_at")
        .groupBy("dimension", "member_name")
        .agg(
            surrogate_key("member_name", validation_result.rules).alias("member_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def upsert_members(members: KeyedTable, deliveries: DataFrame) -> None:
    """Insert new members from valid deliveries and update the first and last received times of existing ones.

    The merge uses only min and max, so it is idempotent and independent of delivery order.
    """
    merge_functions = {"first_received_at": F.least, "last_received_at": F.greatest}
    members.accumulate(get_delivered_members(screened(deliveries)), merge_functions)


@job
def scan_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all well-formed allocation files, using each file's own header."""
    return scan_files(spread(DELIVERIES.read(spark, data_dir)), ALLOCATION_EXPORT)


@job
def scan_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all well-formed time-entry files, using each file's own header and preserving notes."""
    return scan_files(spread(DELIVERIES.read(spark, data_dir)), ENTRY_EXPORT)


@job
def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by reporting the required columns missing from each delivered file."""
    return detect_header_drift(DELIVERIES.read(spark, data_dir))


@job
def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's validation status: ``ok`` or its first failed check."""
    return compute_delivery_statuses(spread(DELIVERIES.read(spark, data_dir)))


@job
def skip_resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all deliveries in a ledger and flag resends, which would create duplicates in append mode."""
    ledger = DeliveryLedger(Warehouse.scratch(spark, "ledger"))
    ledger.record(DELIVERIES.read(spark, data_dir))
    return ledger.resends()


@job
def merge_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert dimension members from the earlier and then the later deliveries, without creating duplicates."""
    members = KeyedTable(Warehouse.scratch(spark, "members"), DIMENSION_MEMBERS)
    (batches,) = split_by_arrival(spark, data_dir, [DELIVERIES])
    for deliveries in batches:
        upsert_members(members, spread(deliveries))
    return members.read()
