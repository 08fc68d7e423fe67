"""Parquet source tables for the raw exports. Explicit schemas avoid running a Spark job for schema inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallystar.runtime import spread

ALLOCATION_COLUMNS = [
    "client",
    "project",
    "job_role",
    "person",
    "task",
    "start_date",
    "end_date",
    "estimated_hours",
]
ENTRY_COLUMNS = [
    "client",
    "project",
    "person",
    "task",
    "work_date",
    "hours_logged",
    "note",
    "billable",
]

ALLOCATION_RAW_SCHEMA = ", ".join(f"{name} STRING" for name in ALLOCATION_COLUMNS)
ENTRY_RAW_SCHEMA = ", ".join(f"{name} STRING" for name in ENTRY_COLUMNS)


@dataclass(frozen=True)
class SourceTable:
    """A raw table stored in a data directory as ``<name>.parquet``, either a single file or a directory.

    ``arrived_at`` is the name of the arrival timestamp column, for tables that can be streamed.
    """

    name: str
    schema: str
    arrived_at: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def stream(self, spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        # The file source requires a plain path to be a directory, but a glob can also match a single file.
        return (
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(f"{data_dir}/{self.name}.{{parquet}}")
        )


ALLOCATIONS = SourceTable("allocations", ALLOCATION_RAW_SCHEMA)
ALLOCATION_SNAPSHOTS = SourceTable(
    "allocation_snapshots", f"snapshot_date DATE, {ALLOCATION_RAW_SCHEMA}"
)
TIME_ENTRIES = SourceTable(
    "time_entries",
    f"entry_id BIGINT, {ENTRY_RAW_SCHEMA}, logged_at TIMESTAMP",
    "logged_at",
)
ENTRY_CHANGES = SourceTable(
    "entry_changes",
    f"change_id BIGINT, entry_id BIGINT, change_type STRING, changed_at TIMESTAMP, {ENTRY_RAW_SCHEMA}",
    "changed_at",
)
DELIVERIES = SourceTable(
    "deliveries",
    "delivery_id BIGINT, received_at TIMESTAMP, allocations_csv STRING, entries_csv STRING",
    "received_at",
)


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw allocations and time entries, the inputs to most jobs."""
    return ALLOCATIONS.read(spark, data_dir), TIME_ENTRIES.read(spark, data_dir)


def read_exports_parallelized(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Like ``read_exports``, but repartition a small entries table across all cores for jobs that hash every entry."""
    allocations, entries = read_exports(spark, data_dir)
    return allocations, spread(entries)
