"""Streaming loads into the star schema."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.keys import surrogate_key
from tallystar.functions.measures import sum_logged_hours
from tallystar.functions.values import is_missing
from tallystar.jobs import job
from tallystar.operators.facts import build_fact
from tallystar.operators.gate import screened
from tallystar.operators.quarantine import rejected_entries
from tallystar.runtime import run_writes_concurrently
from tallystar.sources.tables import (
    ALLOCATIONS,
    DELIVERIES,
    ENTRY_RAW_SCHEMA,
    TIME_ENTRIES,
)
from tallystar.streaming.arrivals import create_entry_log
from tallystar.streaming.base import StreamJob
from tallystar.warehouse.batches import BatchTable
from tallystar.warehouse.keyed import KeyedTable
from tallystar.warehouse.specs import (
    DIMENSION_TABLES,
    FACT,
    MONTHLY_FACT,
    TASKS,
    TableSpec,
)
from tallystar.warehouse.tables import Warehouse

DELIVERY_STATUSES = TableSpec(
    "delivery_verdicts", "delivery_id BIGINT NOT NULL, status STRING NOT NULL"
)
ENTRY_QUARANTINE = TableSpec(
    "entry_quarantine", f"{TIME_ENTRIES.schema}, reason STRING NOT NULL"
)
LIVE_TASKS = replace(
    TASKS.spec.with_columns(
        "first_logged_at TIMESTAMP NOT NULL, last_logged_at TIMESTAMP NOT NULL"
    ),
    key=("task_name",),
)


class DeliveryLoad(StreamJob):
    """Validates incoming deliveries and loads the accepted ones: new dimension members first, then facts.

    Facts are partitioned by month within each batch, since a batch rarely has enough rows to fill daily files.
    """

    sources = (DELIVERIES,)

    def __init__(self, warehouse: Warehouse, fact_spec: TableSpec = MONTHLY_FACT):
        super().__init__(warehouse)
        self.verdicts = BatchTable(warehouse, DELIVERY_STATUSES)
        self.dimensions = [KeyedTable(warehouse, spec) for spec in DIMENSION_TABLES]
        self.fact = BatchTable(
            warehouse, fact_spec.with_columns("delivery_id BIGINT NOT NULL")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        star = screened(
            batch_df, store=partial(self.verdicts.write, batch_id=batch_id)
        ).star()
        inserts = {
            table.name: partial(table.insert_new, star[table.name], batch_id)
            for table in self.dimensions
        }
        run_writes_concurrently(batch_df.sparkSession, inserts)
        self.fact.write(star[FACT.name], batch_id)

    def result(self) -> DataFrame:
        """Return each delivery's status with the row count, distinct key count and total hours of its stored facts."""
        load_stats_df = (
            self.fact.read()
            .groupBy("delivery_id")
            .agg(
                F.count("*").alias("fact_rows"),
                F.count_distinct("work_tracking_id").alias("distinct_keys"),
                sum_logged_hours(),
            )
        )
        return self.verdicts.read().join(load_stats_df, "delivery_id", "left").fillna(0)


class FactLoad(StreamJob):
    """Appends fact rows for incoming entries and quarantines invalid or unmatched entries."""

    sources = (TIME_ENTRIES,)
    fixed_tables = (ALLOCATIONS,)

    def __init__(
        self,
        warehouse: Warehouse,
        allocations: DataFrame,
        fact_spec: TableSpec = MONTHLY_FACT,
    ):
        super().__init__(warehouse)
        self.allocations = allocations
        self.fact = BatchTable(warehouse, fact_spec)
        self.quarantine = BatchTable(warehouse, ENTRY_QUARANTINE)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        writes = {
            FACT.name: partial(
                self.fact.write, build_fact(self.allocations, batch_df), batch_id
            ),
            ENTRY_QUARANTINE.name: partial(
                self.quarantine.write,
                rejected_entries(self.allocations, batch_df),
                batch_id,
            ),
        }
        run_writes_concurrently(batch_df.sparkSession, writes)

    def result(self) -> DataFrame:
        return self.fact.read().select(*FACT.schema.names)


class EntryDeduplication(StreamJob):
    """Deduplicates raw entries, storing only the first occurrence of each."""

    sources = (TIME_ENTRIES,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.entries = create_entry_log(warehouse, ENTRY_RAW_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.entries.admit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.entries.read()


class TaskDimension(StreamJob):
    """Upserts each incoming task with the first and last time it was logged."""

    sources = (TIME_ENTRIES,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.tasks = KeyedTable(warehouse, LIVE_TASKS)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (entries_df,) = streams
        return entries_df.filter(~is_missing("task")).selectExpr(
            "task AS task_name", "logged_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's tasks. Duplicates do not affect min and max, so the dimension is the only state needed."""
        tasks_df = batch_df.groupBy("task_name").agg(
            surrogate_key("task_name").alias("task_id"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
        self.tasks.accumulate(
            tasks_df,
            {"first_logged_at": F.least, "last_logged_at": F.greatest},
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.tasks.read()


@job
def stream_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming CSV deliveries and load each into the star schema exactly once."""
    return DeliveryLoad.replay(spark, data_dir)


@job
def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table continuously from incoming time entries and the current allocations."""
    return FactLoad.replay(spark, data_dir)


@job
def stream_dedupe_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate rows from overlapping exports before they reach an append-only load."""
    return EntryDeduplication.replay(spark, data_dir)


@job
def stream_task_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the task dimension as new task names appear in time entries."""
    return TaskDimension.replay(spark, data_dir)
