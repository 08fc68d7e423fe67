"""Sample data and factories for small test tables. All names, notes and corrupted values are synthetic."""

import csv
import datetime
import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tallystar.sources.tables import (
    ALLOCATION_SNAPSHOTS,
    ALLOCATIONS,
    DELIVERIES,
    ENTRY_CHANGES,
    ENTRY_COLUMNS,
    TIME_ENTRIES,
    SourceTable,
)

SOURCES = (ALLOCATIONS, TIME_ENTRIES, ENTRY_CHANGES, ALLOCATION_SNAPSHOTS, DELIVERIES)

ALLOCATIONS_CSV = """\
Client,Project,Role,Name,Task,Start Date,End Date,Estimated Hours
Acme,Portal,Engineer,Zoë,Build,2024-02-26,2024-03-29,80
Acme,Portal,Analyst,Sam,Research,2024-02-26,2024-03-08,20
Borealis,Portal,Engineer,Zoë,Build,2024-12-16,2025-01-10,0
"""
ENTRIES_CSV = """\
Client,Project,Name,Task,Date,Hours,Note,Billable
Acme,Portal,Zoë,Build,2024-02-29,6.5,"login, logout",Yes
Acme,Portal,Zoë,Build,2024-02-29,1.0,hotfix,No
Acme,Portal,Zoë,Meeting,2024-03-02,0.5,planning,No
Acme,Portal,Sam,Interviews,2024-03-11,4.0,after the end date,Yes
Borealis,Portal,Zoë,Build,2024-12-30,7.25,setup,Yes
Borealis,Portal,Kai,Audit,2024-12-31,2.0,no allocation,Yes
"""

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_allocation(**overrides) -> dict:
    """Build an allocation row from valid defaults and the given overrides."""
    name_fields = {
        "client": "Acme",
        "project": "Portal",
        "job_role": "Engineer",
        "person": "Zoë",
        "task": "Build",
    }
    return {
        **name_fields,
        "start_date": "2024-03-04",
        "end_date": "2024-03-08",
        "estimated_hours": "40",
        **overrides,
    }


def entry(entry_id: int, at: str = "2024-03-04 17:00", **overrides) -> dict:
    """Build a time entry for the default allocation from valid defaults and the given overrides."""
    name_fields = {
        "client": "Acme",
        "project": "Portal",
        "person": "Zoë",
        "task": "Build",
    }
    work_fields = {
        "work_date": "2024-03-04",
        "hours_logged": "1",
        "note": None,
        "billable": "Yes",
    }
    return {
        "entry_id": entry_id,
        **name_fields,
        **work_fields,
        "logged_at": utc_timestamp(at),
        **overrides,
    }


def make_change(
    change_id: int,
    entry_id: int,
    change_type: str,
    at: str = "2024-04-01 09:00",
    **overrides
) -> dict:
    row = (
        dict.fromkeys(ENTRY_COLUMNS)
        if change_type == "delete"
        else entry(entry_id, **overrides)
    )
    return {
        **row,
        "change_id": change_id,
        "entry_id": entry_id,
        "change_type": change_type,
        "changed_at": utc_timestamp(at),
    }


def make_delivery(delivery_id: int, at: str = "2025-01-15 08:00", **overrides) -> dict:
    csv_fields = {"allocations_csv": ALLOCATIONS_CSV, "entries_csv": ENTRIES_CSV}
    return {
        "delivery_id": delivery_id,
        "received_at": utc_timestamp(at),
        **csv_fields,
        **overrides,
    }


def make_arrow_table(source: SourceTable, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in source.schema.split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark: SparkSession, source: SourceTable, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for source in SOURCES:
        pq.write_table(
            make_arrow_table(source, tables.get(source.name, [])),
            source.path(str(data_dir)),
        )
    return str(data_dir)
