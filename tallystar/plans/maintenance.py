"""Maintenance of a date-partitioned fact table: applying change feeds and compacting partitions."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.measures import sum_logged_hours
from tallystar.functions.values import read_date
from tallystar.jobs import job
from tallystar.operators.changes import first_versions, live, newer_versions
from tallystar.operators.combine import cluster_within_partitions, union_all
from tallystar.operators.facts import build_fact
from tallystar.rules import ASSIGNMENT_KEYS
from tallystar.runtime import (
    LISTING_TASKS,
    get_listing_parallelism,
    materialize,
    list_folder,
    path_exists,
    default_conf,
    set_marker,
)
from tallystar.sources.tables import (
    ENTRY_CHANGES,
    ENTRY_RAW_SCHEMA,
    read_exports,
    read_exports_parallelized,
)
from tallystar.warehouse.entries import CURRENT_ENTRIES, EntryStore
from tallystar.warehouse.specs import FACT, MONTHLY_FACT, TableSpec
from tallystar.warehouse.tables import Table, Warehouse, staged

COMPACTED_FACT = replace(MONTHLY_FACT, name=f"{FACT.name}_monthly")
DAILY_ENTRIES = TableSpec(
    "daily_entries", f"entry_id BIGINT NOT NULL, {ENTRY_RAW_SCHEMA}"
).sliced_by("date", "DATE")
STALE_DAYS = TableSpec("stale_days", "date DATE")

# Per-task sizing targets: rows held for the join, rows sorted for the write, and date partitions written.
ALLOCATIONS_PER_BUCKET = 500_000
ENTRIES_PER_TASK = 750_000
DAYS_PER_TASK = 100


class MutableFact:
    """A fact table updated from a change feed, stored alongside the current entries by id and by work date.

    Fact rows have no entry id or unique key, so they cannot be updated individually. Each affected date partition
    is rebuilt from its entries instead, which also makes a refresh idempotent. Dates are marked stale before any
    other write, so those left by a failed run are rebuilt by the next run regardless of its input.

    Entries are shuffled once, on the initial load. Each date partition is bucketed by assignment, so later joins
    shuffle only the allocations and changes, and the task that reads the entries also writes their fact rows.
    """

    def __init__(
        self, warehouse: Warehouse, allocations: DataFrame, fact_spec: TableSpec = FACT
    ):
        if fact_spec.partition_by != ("date",):
            raise ValueError(f"{fact_spec.name} is not partitioned by day")
        self.allocations = allocations
        self.store = EntryStore(warehouse)
        specs = (fact_spec, _resolve_daily_spec(warehouse, allocations), STALE_DAYS)
        self.fact, self.daily, self.stale = map(warehouse.table, specs)
        self._bucketed = bool(self.daily.spec.bucket_by)

    def seed(self, entries: DataFrame) -> None:
        """Write the initial entry versions and their fact rows, unless already seeded."""
        if self.store.is_seeded():
            return
        versions = _deduplicate_entries_by_day(entries)
        for table in (self.fact, self.daily):
            table.clear()
        self.daily.append(_get_live_dated_entries(versions), gathered=True)
        with _bucketed_join_settings(self.fact.spark):
            self.fact.append(self._facts_of(self.daily.slices()), self._bucketed)
        self.store.seed_versions(versions)

    def apply(self, changes: DataFrame) -> list[str]:
        """Apply a change feed and return the rebuilt dates. Duplicate or outdated changes are ignored."""
        return self.refresh(
            newer_versions(self.store.versions.read(near=changes), changes)
        )

    def refresh(self, updates: DataFrame) -> list[str]:
        """Upsert newer entry versions, reading and rewriting only the partitions for their old and new dates."""
        updates = materialize(updates, "versions")
        previous_versions = self.store.versions.read(near=updates).join(
            updates, "entry_id", "left_semi"
        )
        self.stale.append(
            _get_live_dated_entries(previous_versions.unionByName(updates))
            .select("date")
            .distinct()
        )
        stale_days = self.fact.slices_of(self.stale.read())

        if stale_days:
            with _bucketed_join_settings(self.fact.spark):
                self.daily.overwrite_slices(
                    self._edited_entries(stale_days, updates),
                    stale_days,
                    self._bucketed,
                    stage=False,
                )
                self.fact.overwrite_slices(
                    self._facts_of(stale_days), stale_days, self._bucketed, stage=False
                )
        self.store.versions.upsert(updates)
        self.stale.clear()
        return sorted(stale_days)

    def _edited_entries(self, days: Collection[str], updates: DataFrame) -> DataFrame:
        """Return the entries for ``days`` with the updates applied. For stored entries, only ids are shuffled."""
        entries = self._entries_of(days)
        outdated_keys = materialize(
            entries.select("shard", "entry_id").join(updates, "entry_id", "left_semi"),
            "outdated",
        )
        unchanged_batches = [
            batch.join(
                outdated_keys.hint("shuffle_hash"), outdated_keys.columns, "left_anti"
            )
            for batch in self._runs(entries)
        ]
        return union_all(
            [
                *unchanged_batches,
                _get_live_dated_entries(updates).hint("rebalance", "date"),
            ]
        )

    def _facts_of(self, days: Collection[str]) -> DataFrame:
        sharded_allocations = self._with_shard(self.allocations)
        batches = self._runs(self._entries_of(days))
        return union_all(
            build_fact(
                sharded_allocations, batch.drop("date"), within=["shard"], pack=False
            )
            for batch in batches
        )

    def _entries_of(self, days: Collection[str]) -> DataFrame:
        entries = self.daily.read_slices(days)
        return entries if self._bucketed else self._with_shard(entries)

    def _with_shard(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", F.expr(_shard_expr(self.daily.spec.buckets)))

    def _runs(self, entries: DataFrame) -> list[DataFrame]:
        """Split entries into date-range batches to join separately, since a join reads a whole bucket in one task."""
        batches, remaining_capacity = [], 0
        for day, row_count in sorted(
            entries.groupBy("date")
            .count()
            .selectExpr("string(date)", "count")
            .collect()
        ):
            if row_count > remaining_capacity or len(batches[-1]) == DAYS_PER_TASK:
                batches.append([])
                remaining_capacity = ENTRIES_PER_TASK * self.daily.spec.buckets
            batches[-1].append(day)
            remaining_capacity -= row_count
        return [
            entries.filter(f"date BETWEEN DATE '{batch[0]}' AND DATE '{batch[-1]}'")
            for batch in batches
        ] or [entries]


def _shard_expr(num_buckets: int) -> str:
    """Return SQL for an assignment's shard id. Spark hashes it again, so filling every bucket takes many shards."""
    return (
        f"CAST(pmod(xxhash64({', '.join(ASSIGNMENT_KEYS)}), {64 * num_buckets}) AS INT)"
    )


def _resolve_daily_spec(warehouse: Warehouse, allocations: DataFrame) -> TableSpec:
    """Return the spec for the daily entries table.

    A new table is bucketed according to the allocation count. An existing table keeps its bucket count,
    or stays unbucketed.
    """
    spark = warehouse.spark
    marker_dir = f"{warehouse.folder()}/_buckets/{DAILY_ENTRIES.name}"
    if not list_folder(spark, marker_dir):
        if path_exists(spark, f"{warehouse.folder()}/{DAILY_ENTRIES.name}"):
            return DAILY_ENTRIES
        set_marker(
            spark,
            f"{marker_dir}/{max(1, ceil(allocations.count() / ALLOCATIONS_PER_BUCKET))}",
        )
    num_buckets = int(list_folder(spark, marker_dir)[0])
    return replace(
        DAILY_ENTRIES.with_columns("shard INT"),
        cluster_by=tuple(ASSIGNMENT_KEYS),
        derived={"shard": _shard_expr(num_buckets)},
        bucket_by=("shard",),
        buckets=num_buckets,
    )


@contextmanager
def _bucketed_join_settings(spark: SparkSession) -> Iterator[None]:
    """Allow bucketed joins on a subset of the join keys, and stop unions from merging matching buckets' tasks."""
    with (
        default_conf(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"),
        default_conf(spark, "spark.sql.unionOutputPartitioning", "false"),
        default_conf(spark, LISTING_TASKS, get_listing_parallelism(spark)),
    ):
        yield


def _deduplicate_entries_by_day(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and stage them range-partitioned by work date.

    Duplicates normally share a date, so a single shuffle handles both partitioning and deduplication.
    """
    num_partitions = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        ceil(entries.count() / ENTRIES_PER_TASK),
    )

    def stage_by_day(df: DataFrame) -> DataFrame:
        dated_entries = cluster_within_partitions(df, ASSIGNMENT_KEYS).withColumn(
            "date", read_date("work_date")
        )
        versions = first_versions(
            dated_entries.repartitionByRange(num_partitions, "date", "entry_id"),
            within=["date"],
        )
        return staged(versions, CURRENT_ENTRIES, gathered=True)

    versions = stage_by_day(entries)
    days_per_id = (
        versions.select("entry_id")
        .repartitionByRange(num_partitions, "entry_id")
        .groupBy("entry_id")
        .count()
    )
    return (
        stage_by_day(entries.dropDuplicates(["entry_id"]))
        if days_per_id.filter("count > 1").count()
        else versions
    )


def _get_live_dated_entries(versions: DataFrame) -> DataFrame:
    """Return the non-deleted entries that have a parseable work date, added as ``date``."""
    dated_entries = live(versions).withColumn("date", read_date("work_date"))
    return dated_entries.filter("date IS NOT NULL").select(*DAILY_ENTRIES.schema.names)


def compact_by_month(warehouse: Warehouse, daily_fact: Table) -> Table:
    """Copy a fact table into clustered monthly partitions. The caller is responsible for dropping the daily table."""
    monthly_fact = warehouse.table(COMPACTED_FACT)
    monthly_fact.overwrite(daily_fact.read())
    return monthly_fact


@job
def refresh_changed_fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the fact table, apply the change feed by overwriting only affected partitions, and return the result."""
    allocations, entries = read_exports(spark, data_dir)
    mutable_fact = MutableFact(Warehouse.scratch(spark, "refresh"), allocations)
    mutable_fact.seed(entries)
    mutable_fact.apply(ENTRY_CHANGES.read(spark, data_dir))
    return mutable_fact.fact.read()


@job
def fact_partition_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily fact partitions, compact them into clustered monthly partitions, and summarise each month."""
    warehouse = Warehouse.scratch(spark, "compaction")
    daily_fact = warehouse.table(FACT)
    daily_fact.append(build_fact(*read_exports_parallelized(spark, data_dir)))
    # Keys are nearly unique, so partial aggregation before the shuffle would only make each task sort its whole split.
    return (
        compact_by_month(warehouse, daily_fact)
        .read()
        .repartition("work_tracking_id")
        .groupBy("month_start")
        .agg(
            F.count("*").alias("fact_rows"),
            F.size(F.collect_set("date")).cast("long").alias("work_days"),
            F.count_distinct("work_tracking_id").alias("distinct_keys"),
            sum_logged_hours(),
            F.min("project_id").alias("min_project_id"),
            F.max("project_id").alias("max_project_id"),
        )
    )
