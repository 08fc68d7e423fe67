"""Version history and month-close restatements for time entries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import month_start, utc_date, utc_midnight
from tallystar.functions.measures import sum_hours_where
from tallystar.jobs import job
from tallystar.operators.changes import changed_versions, first_versions
from tallystar.operators.cleaning import get_valid_entries
from tallystar.operators.combine import join_lookup
from tallystar.sources.tables import (
    ENTRY_CHANGES,
    ENTRY_COLUMNS,
    ENTRY_RAW_SCHEMA,
    TIME_ENTRIES,
)
from tallystar.warehouse.entries import EntryStore
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

ENTRY_HISTORY = TableSpec(
    "entry_history",
    f"""entry_id BIGINT NOT NULL, version_no BIGINT NOT NULL, {ENTRY_RAW_SCHEMA},
        valid_from TIMESTAMP NOT NULL, valid_to TIMESTAMP, is_current BOOLEAN NOT NULL""",
    key=("entry_id", "version_no"),
    cluster_by=("entry_id", "version_no"),
)


def build_entry_history(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of time entries. A delete closes the current version without adding a row.

    The base entries skip the window functions and are only joined to their first change timestamp. Changes
    are partitioned by entry and day, so a hot key in the change feed is spread across many tasks.
    """
    change_versions = (
        changed_versions(changes).distinct().withColumn("day", utc_date("version_at"))
    )
    daily_stats = change_versions.groupBy("entry_id", "day").agg(
        F.count("*").alias("edits"), F.min("version_at").alias("opens")
    )
    first_changes = changes.groupBy("entry_id").agg(
        F.min("changed_at").alias("valid_to")
    )
    changed_ids = join_lookup(
        entries.select("entry_id"), first_changes, ["entry_id"], "left_semi"
    )
    base_version_flags = changed_ids.distinct().withColumn("logged", F.lit(1))

    daily_window = Window.partitionBy("entry_id").orderBy("day")
    daily_offsets = daily_stats.join(base_version_flags, "entry_id", "left").select(
        "entry_id",
        "day",
        (
            F.coalesce("logged", F.lit(0))
            + F.sum("edits").over(daily_window)
            - F.col("edits")
        ).alias("earlier"),
        F.lead("opens").over(daily_window).alias("next_day_opens"),
    )
    intraday_window = Window.partitionBy("entry_id", "day").orderBy(
        "version_at", "change_id"
    )
    later_versions = change_versions.join(
        daily_offsets, ["entry_id", "day"]
    ).withColumns(
        {
            "version_no": F.col("earlier") + F.row_number().over(intraday_window),
            "valid_to": F.coalesce(
                F.lead("version_at").over(intraday_window), "next_day_opens"
            ),
        }
    )

    base_versions = (
        first_versions(entries)
        .join(first_changes, "entry_id", "left")
        .withColumn("version_no", F.lit(1))
    )
    return (
        base_versions.unionByName(later_versions.select(*base_versions.columns))
        .filter("NOT is_deleted")
        .selectExpr(
            "entry_id",
            "version_no",
            *ENTRY_COLUMNS,
            "version_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def compute_restatements(history: DataFrame) -> DataFrame:
    """Return the hours at month close, the current hours and their difference for each client and month."""
    month_close = utc_midnight(F.add_months(month_start("work_date"), 1))
    is_active_at_close = (F.col("valid_from") < month_close) & (
        F.col("is_current") | (F.col("valid_to") >= month_close)
    )
    versions = (
        get_valid_entries(history)
        .withColumn("held_at_close", is_active_at_close)
        .filter("held_at_close OR is_current")
    )
    monthly_hours = versions.groupBy("client", month_start("work_date")).agg(
        sum_hours_where(F.col("held_at_close")).alias("hours_at_close"),
        sum_hours_where(F.col("is_current")).alias("hours_now"),
    )
    return monthly_hours.withColumn(
        "restated_hours", F.col("hours_now") - F.col("hours_at_close")
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_entry_history(
        TIME_ENTRIES.read(spark, data_dir), ENTRY_CHANGES.read(spark, data_dir)
    )


@job
def merge_entry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time entries, merge the change feed's inserts, updates and deletes, and return the result."""
    store = EntryStore(Warehouse.scratch(spark, "entries"))
    store.seed(TIME_ENTRIES.read(spark, data_dir))
    store.merge(ENTRY_CHANGES.read(spark, data_dir))
    return store.read()


@job
def entry_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each time entry to the history table and return its contents."""
    history = Warehouse.scratch(spark, "history").table(ENTRY_HISTORY)
    history.overwrite(_read_history(spark, data_dir))
    return history.read()


@job
def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late entries, updates and deletes changed each client's monthly hours after month close."""
    return compute_restatements(_read_history(spark, data_dir))
