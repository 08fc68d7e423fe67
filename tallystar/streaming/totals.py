"""Streaming aggregates that handle late, updated and deleted entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import utc_date, utc_midnight
from tallystar.functions.exact import MANTISSA_SUM, band, sum_bands, mantissa
from tallystar.functions.measures import billable_hours, sum_logged_hours, total
from tallystar.jobs import job
from tallystar.operators.changes import live, newer_versions
from tallystar.operators.cleaning import (
    flag_valid_entries,
    get_planned_assignments,
    get_valid_entries,
)
from tallystar.operators.combine import join_lookup
from tallystar.rules import ASSIGNMENT_KEYS, CLIENT_PROJECT_KEYS
from tallystar.runtime import cached
from tallystar.sources.tables import ALLOCATIONS, ENTRY_CHANGES, TIME_ENTRIES
from tallystar.streaming.arrivals import create_entry_log
from tallystar.streaming.base import StreamJob
from tallystar.warehouse.entries import EntryStore
from tallystar.warehouse.keyed import KeyedTable, add
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

_HOURS_SCHEMA = "entry_count BIGINT NOT NULL, hours_logged DOUBLE NOT NULL, billable_hours DOUBLE NOT NULL"
_HOURS_COMBINERS = {"entry_count": add, "hours_logged": add, "billable_hours": add}

CLIENT_DAYS = TableSpec(
    "client_days",
    f"client STRING NOT NULL, work_date DATE NOT NULL, {_HOURS_SCHEMA}, last_logged_at TIMESTAMP NOT NULL",
    key=("client", "work_date"),
    cluster_by=("work_date", "client"),
)
PROJECT_TOTALS = TableSpec(
    "project_totals",
    f"""client STRING NOT NULL, project STRING NOT NULL, band INT NOT NULL, entry_count BIGINT NOT NULL,
        hours_logged {MANTISSA_SUM} NOT NULL, billable_hours {MANTISSA_SUM} NOT NULL""",
    key=("client", "project", "band"),
)
QUALITY_WINDOWS = TableSpec(
    "quality_windows",
    """window_start TIMESTAMP NOT NULL, window_end TIMESTAMP NOT NULL,
       entry_rows BIGINT NOT NULL, invalid_rows BIGINT NOT NULL, unallocated_rows BIGINT NOT NULL""",
    key=("window_start",),
)


class DailyClientHours(StreamJob):
    """Aggregates valid, deduplicated entries by client and work date, however late they arrive."""

    sources = (TIME_ENTRIES,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.entries = create_entry_log(
            warehouse,
            "client STRING, work_date DATE, hours_logged DOUBLE, billable BOOLEAN",
        )
        self.totals = KeyedTable(
            warehouse, CLIENT_DAYS, locality="year(work_date) * 12 + month(work_date)"
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return get_valid_entries(*streams).select(*self.entries.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            self.entries.admit(batch_df, batch_id)
            .rows.groupBy("client", "work_date")
            .agg(
                F.count("*").alias("entry_count"),
                sum_logged_hours(),
                billable_hours(),
                F.max("logged_at").alias("last_logged_at"),
            )
        )
        self.totals.accumulate(
            increments_df, {**_HOURS_COMBINERS, "last_logged_at": F.greatest}, batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class NetProjectHours(StreamJob):
    """Maintains the current entries and their totals per client project from the change feed.

    A newer change retracts the entry's old version from the totals and adds the new one, so a batch
    writes only the affected entries and projects. Revision 0 of both tables is the initial state.
    Totals are exact decimals per magnitude band, so retracting even very large values leaves no rounding error.
    """

    sources = (ENTRY_CHANGES,)
    fixed_tables = (TIME_ENTRIES,)

    def __init__(self, warehouse: Warehouse, initial_entries_df: DataFrame):
        super().__init__(warehouse)
        self.entries = EntryStore(warehouse)
        self.totals = KeyedTable(warehouse, PROJECT_TOTALS)
        self.entries.seed(initial_entries_df)
        if self.totals.next_revision() == 0:
            self.totals.upsert(
                _sum_net_hours(
                    self.entries.versions.read(before=1).withColumn("sign", F.lit(1))
                ),
                0,
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        revision = batch_id + 1
        stored_df = self.entries.versions.read(before=revision, near=batch_df)
        updates_df = newer_versions(stored_df, batch_df)
        with cached(updates_df):
            replaced_df = stored_df.join(updates_df, "entry_id", "left_semi")
            deltas_df = updates_df.withColumn("sign", F.lit(1)).unionByName(
                replaced_df.withColumn("sign", F.lit(-1))
            )
            totals_df = self.totals.combined(
                _sum_net_hours(deltas_df), _HOURS_COMBINERS, revision
            )
            self.totals.upsert(
                totals_df.filter("entry_count > 0"),
                revision,
                removed=totals_df.filter("entry_count = 0"),
            )
            self.entries.versions.upsert(updates_df, revision)

    def result(self) -> DataFrame:
        hours = [
            sum_bands("band", name).alias(name)
            for name in ("hours_logged", "billable_hours")
        ]
        return (
            self.totals.read()
            .groupBy(*CLIENT_PROJECT_KEYS)
            .agg(F.sum("entry_count").alias("entry_count"), *hours)
        )


def _sum_net_hours(versions_df: DataFrame) -> DataFrame:
    """Aggregate entry versions by client project and magnitude band, weighting each by its ``sign`` (1 or -1)."""
    hours = F.col("hours_logged") * F.col("sign")
    signed_df = get_valid_entries(live(versions_df)).withColumns(
        {"band": band(hours), "hours_logged": mantissa(hours)}
    )
    grouped = signed_df.groupBy(*CLIENT_PROJECT_KEYS, "band")
    return grouped.agg(
        F.sum("sign").alias("entry_count"), sum_logged_hours(), billable_hours()
    )


class QualityMonitor(StreamJob):
    """Counts incoming rows that the fact load would reject, over seven-day windows that slide by one day."""

    sources = (TIME_ENTRIES,)
    fixed_tables = (ALLOCATIONS,)

    def __init__(self, warehouse: Warehouse, allocations: DataFrame):
        super().__init__(warehouse)
        self.planned = get_planned_assignments(allocations)
        self.windows = KeyedTable(warehouse, QUALITY_WINDOWS)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        day = utc_midnight(utc_date("logged_at")).alias("day")
        return flag_valid_entries(*streams).select(*ASSIGNMENT_KEYS, "is_valid", day)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the counts, pre-aggregating by day before the allocation join and the seven-window fan-out."""
        row_count = F.col("count")
        is_valid = F.col("is_valid")
        daily_df = (
            join_lookup(
                batch_df.groupBy(*batch_df.columns).count(),
                self.planned,
                ASSIGNMENT_KEYS,
            )
            .groupBy("day")
            .agg(
                total(row_count).alias("entry_rows"),
                total(F.when(~is_valid, row_count)).alias("invalid_rows"),
                total(F.when(is_valid & F.isnull("allocation_rows"), row_count)).alias(
                    "unallocated_rows"
                ),
            )
        )
        counters = ("entry_rows", "invalid_rows", "unallocated_rows")
        windows_df = daily_df.groupBy(F.window("day", "7 days", "1 day")).agg(
            *[F.sum(name).alias(name) for name in counters]
        )
        increments_df = windows_df.selectExpr(
            "window.start AS window_start", "window.end AS window_end", *counters
        )
        self.windows.accumulate(increments_df, dict.fromkeys(counters, add), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            "*", "(invalid_rows + unallocated_rows) / entry_rows AS reject_share"
        )


@job
def stream_daily_client_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per client, updating past days when late entries arrive."""
    return DailyClientHours.replay(spark, data_dir)


@job
def stream_net_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain project totals from a change feed of inserts, updates and deletes."""
    return NetProjectHours.replay(spark, data_dir)


@job
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the share of incoming entries that the fact load would reject, over sliding windows."""
    return QualityMonitor.catch_up(spark, data_dir)
