"""Timesheet logging behavior: logging sessions and corrections made shortly after logging."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import date_literal, seconds_between, utc_date
from tallystar.functions.measures import sum_logged_hours
from tallystar.functions.values import read_number
from tallystar.jobs import job
from tallystar.operators.cleaning import get_valid_entries
from tallystar.operators.combine import join_lookup, union_all
from tallystar.runtime import run_writes_concurrently
from tallystar.sources.tables import ENTRY_CHANGES, TIME_ENTRIES
from tallystar.streaming.arrivals import ArrivalLog, create_entry_log
from tallystar.streaming.base import StreamJob
from tallystar.warehouse.batches import BatchTable
from tallystar.warehouse.keyed import KeyedTable
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

_MICROSECOND = datetime.timedelta(microseconds=1)

# last_day is the UTC date of last_logged_at. It lets a batch skip stored sessions that ended long before it.
LOGGING_SESSIONS = TableSpec(
    "logging_sessions",
    """person STRING NOT NULL, first_logged_at TIMESTAMP NOT NULL, last_logged_at TIMESTAMP NOT NULL,
       entry_count BIGINT NOT NULL, hours_logged DOUBLE NOT NULL, work_dates ARRAY<DATE> NOT NULL,
       last_day DATE NOT NULL""",
    key=("person", "first_logged_at"),
    cluster_by=("last_day",),
)
QUICK_CORRECTIONS = TableSpec(
    "quick_corrections",
    """change_id BIGINT NOT NULL, entry_id BIGINT NOT NULL, change_type STRING NOT NULL,
       seconds_after BIGINT NOT NULL, old_hours DOUBLE, new_hours DOUBLE""",
)


class LoggingSessions(StreamJob):
    """Sessionizes each person's valid entries, starting a new session after inactivity longer than ``gap``.

    Entries in the same tumbling window of length ``gap`` always share a session, so they are pre-aggregated per
    time slot. This keeps the window function's input small, even for a shared login. The slots are then merged
    with adjacent stored sessions, so a late entry can merge two existing sessions into one.
    """

    sources = (TIME_ENTRIES,)

    def __init__(
        self,
        warehouse: Warehouse,
        gap: datetime.timedelta = datetime.timedelta(minutes=30),
    ):
        super().__init__(warehouse)
        self._gap = gap // _MICROSECOND
        self._gap_days = gap.days + 1
        self.entries = create_entry_log(
            warehouse, "person STRING, work_date DATE, hours_logged DOUBLE"
        )
        self.sessions = KeyedTable(
            warehouse, LOGGING_SESSIONS, locality="xxhash64(person)"
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return get_valid_entries(*streams).select(*self.entries.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_entries = self.entries.admit(batch_df, batch_id)
        new_entries_df = new_entries.rows.withColumn(
            "micros", F.unix_micros("logged_at")
        )
        slots_df = new_entries_df.groupBy(
            "person", (F.col("micros") - F.pmod("micros", self._gap)).alias("slot")
        ).agg(
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
            F.count("*").alias("entry_count"),
            sum_logged_hours(),
            F.collect_set("work_date").alias("work_dates"),
        )
        time_bounds_df = new_entries_df.groupBy("person").agg(
            (F.min("micros") - self._gap).alias("earliest"),
            (F.max("micros") + self._gap).alias("latest"),
        )
        cutoff_date = F.date_sub(date_literal(new_entries.first_day), self._gap_days)
        recent_df = self.sessions.read(before=batch_id, near=new_entries_df).filter(
            F.col("last_day") >= cutoff_date
        )
        reopened_df = join_lookup(
            recent_df, time_bounds_df, ["person"], "inner"
        ).filter(
            "unix_micros(last_logged_at) >= earliest AND unix_micros(first_logged_at) <= latest"
        )
        self.sessions.upsert(
            self._merge(union_all([slots_df, reopened_df])),
            batch_id,
            removed=reopened_df,
        )

    def _merge(self, partial_sessions_df: DataFrame) -> DataFrame:
        person_window = Window.partitionBy("person").orderBy("first_logged_at")
        previous_end = F.max("last_logged_at").over(
            person_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("first_logged_at") - F.unix_micros(previous_end)
        flagged_df = partial_sessions_df.withColumn(
            "after_pause", idle_micros > self._gap
        )
        sessionized_df = flagged_df.withColumn(
            "sitting", F.count_if("after_pause").over(person_window)
        )
        # Exploding repeats a partial session's totals for each work date, so sum only its first row.
        exploded_df = sessionized_df.select(
            "*", F.posexplode("work_dates").alias("place", "work_date")
        )
        return exploded_df.groupBy("person", "sitting").agg(
            F.min("first_logged_at").alias("first_logged_at"),
            F.max("last_logged_at").alias("last_logged_at"),
            F.expr("sum(entry_count) FILTER (WHERE place = 0) AS entry_count"),
            F.expr("sum(hours_logged) FILTER (WHERE place = 0) AS hours_logged"),
            F.collect_set("work_date").alias("work_dates"),
            utc_date(F.max("last_logged_at")).alias("last_day"),
        )

    def result(self) -> DataFrame:
        sessions_df = self.sessions.read().withColumn(
            "work_days", F.size("work_dates").cast("long")
        )
        return sessions_df.drop("work_dates", "last_day")


class QuickCorrections(StreamJob):
    """Joins the entry stream with the change stream to find changes made within a day of logging.

    Either side may arrive first, with any delay. Each batch joins its new changes to all entries so far,
    and its new entries to changes from earlier batches, so every match is emitted in exactly one batch.
    Only stored rows within a day of the new rows are read.
    """

    sources = (TIME_ENTRIES, ENTRY_CHANGES)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.entries = create_entry_log(warehouse, "old_hours DOUBLE")
        schema = "change_id BIGINT, entry_id BIGINT, change_type STRING, changed_at TIMESTAMP, new_hours DOUBLE"
        self.changes = ArrivalLog(
            warehouse, "change_arrivals", schema, "change_id", "changed_at"
        )
        self.corrections = BatchTable(warehouse, QUICK_CORRECTIONS)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        entries_df, changes_df = streams
        return union_all(
            [
                entries_df.withColumn("old_hours", read_number("hours_logged")).select(
                    *self.entries.columns
                ),
                changes_df.withColumn("new_hours", read_number("hours_logged")).select(
                    *self.changes.columns
                ),
            ]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        writes = {
            "entry_arrivals": partial(
                self.entries.admit, batch_df.filter("change_id IS NULL"), batch_id
            ),
            "change_arrivals": partial(
                self.changes.admit, batch_df.filter("change_id IS NOT NULL"), batch_id
            ),
        }
        new_entries, new_changes = run_writes_concurrently(
            batch_df.sparkSession, writes
        ).values()
        all_entries_df = self.entries.between(
            new_changes.first_day, new_changes.last_day, batch_id, margin=1
        )
        earlier_changes_df = self.changes.between(
            new_entries.first_day, new_entries.last_day, batch_id - 1, margin=1
        )
        matched_df = union_all(
            [
                new_changes.rows.join(all_entries_df, "entry_id"),
                earlier_changes_df.join(new_entries.rows, "entry_id"),
            ]
        )
        elapsed_micros = F.unix_micros("changed_at") - F.unix_micros("logged_at")
        within_day_df = matched_df.filter(
            elapsed_micros.between(0, datetime.timedelta(days=1) // _MICROSECOND)
        )
        corrections_df = within_day_df.withColumn(
            "seconds_after", seconds_between("logged_at", "changed_at")
        )
        self.corrections.write(corrections_df, batch_id)

    def result(self) -> DataFrame:
        return self.corrections.read()


@job
def stream_logging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each person's entries into sessions to detect timesheets backfilled in bulk."""
    return LoggingSessions.catch_up(spark, data_dir)


@job
def stream_quick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the entry stream with the change stream to find entries updated or deleted within a day."""
    return QuickCorrections.catch_up(spark, data_dir)
