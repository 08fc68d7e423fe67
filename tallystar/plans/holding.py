"""Handle late-arriving allocations by holding unmatched time entries for retry instead of dropping them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import utc_date, utc_midnight
from tallystar.jobs import job
from tallystar.operators.cleaning import (
    entry_error,
    deduplicate_valid_entries,
    valid_allocations,
)
from tallystar.operators.combine import (
    join_lookup,
    create_literal_df,
    cluster_within_partitions,
)
from tallystar.operators.facts import build_fact
from tallystar.rules import ASSIGNMENT_KEYS
from tallystar.runtime import materialize, run_writes_concurrently
from tallystar.sources.tables import ALLOCATION_SNAPSHOTS, TIME_ENTRIES
from tallystar.warehouse.specs import FACT, MONTHLY_FACT, TableSpec
from tallystar.warehouse.tables import Warehouse

HELD_ENTRIES = TableSpec(
    "held_entries", f"{TIME_ENTRIES.schema}, attempts BIGINT NOT NULL"
)
LOADED_ENTRIES = TableSpec(
    "loaded_entries",
    "entry_id BIGINT NOT NULL, attempts BIGINT NOT NULL, loaded_on DATE NOT NULL",
)
HOLDING_RUNS = TableSpec(
    "holding_runs", "run_no BIGINT NOT NULL, loaded_through DATE NOT NULL"
)


class HoldingLoad:
    """Runs one load per snapshot date, attempting all entries logged before that date and not yet loaded.

    A run catches up on any number of loads in one pass, reading only held and newly logged entries. Output is
    partitioned by run number and committed when the run is recorded, so the next run overwrites a failed one.
    Entries must not arrive with a ``logged_at`` earlier than a completed load.
    """

    def __init__(self, warehouse: Warehouse, fact_spec: TableSpec = FACT):
        self.spark = warehouse.spark
        specs = (
            fact_spec.with_columns("entry_id BIGINT NOT NULL"),
            HELD_ENTRIES,
            LOADED_ENTRIES,
        )
        self.facts, self.held, self.loaded = (
            warehouse.table(spec.sliced_by("run_no")) for spec in specs
        )
        self.runs = warehouse.table(HOLDING_RUNS)

    def run(
        self, snapshots: DataFrame, entries: DataFrame, max_loads: int | None = None
    ) -> int:
        """Run a load for each new snapshot, or only the oldest ``max_loads``, and return the number of loads."""
        run_no, watermark = (
            self.runs.read()
            .agg(F.count("*"), F.max(F.unix_date("loaded_through")))
            .first()
        )
        (load_days,) = snapshots.agg(
            F.collect_set(F.unix_date("snapshot_date"))
        ).first()
        load_days = sorted(
            day for day in load_days if watermark is None or day > watermark
        )[:max_loads]
        if not load_days:
            return 0
        new_snapshots = snapshots.filter(
            F.col("snapshot_date").between(
                _date_literal(load_days[0]), _date_literal(load_days[-1])
            )
        )
        batch = entries.filter(
            F.col("logged_at") < utc_midnight(_date_literal(load_days[-1]))
        )
        batch = (
            batch
            if watermark is None
            else batch.filter(
                F.col("logged_at") >= utc_midnight(_date_literal(watermark))
            )
        )
        valid_entries = cluster_within_partitions(
            batch.filter(entry_error().isNull()), ASSIGNMENT_KEYS
        )
        # Range partitioning co-locates an assignment's entries for later shuffles while still splitting skewed keys.
        new_entries = (
            valid_entries.repartitionByRange(*ASSIGNMENT_KEYS, "entry_id")
            .distinct()
            .withColumn("attempts", F.lit(0))
        )
        candidates = (
            self.held.read_slices([str(run_no - 1)])
            .drop("run_no")
            .unionByName(new_entries)
        )

        attempted = materialize(
            _add_load_attempts(candidates, new_snapshots, load_days), "attempts"
        )
        loaded = attempted.filter("loaded_on IS NOT NULL")
        allocations_by_load = new_snapshots.withColumnRenamed(
            "snapshot_date", "loaded_on"
        )
        outputs = {
            self.facts: build_fact(
                allocations_by_load, loaded, within=["loaded_on"], keep=["entry_id"]
            ),
            self.loaded: loaded,
            self.held: attempted.filter("loaded_on IS NULL"),
        }
        writes = {
            table.spec.name: partial(table.overwrite_slice, df, run_no)
            for table, df in outputs.items()
        }
        run_writes_concurrently(self.spark, writes)
        run_record = create_literal_df(self.spark, [(run_no,)], "run_no BIGINT")
        self.runs.append(
            run_record.withColumn("loaded_through", _date_literal(load_days[-1]))
        )
        self.held.drop_slice(run_no - 1)
        return len(load_days)

    def status(self, entries: DataFrame) -> DataFrame:
        """Return the load status of each valid entry.

        The status is ``loaded`` (first attempt), ``released`` (loaded on a retry), ``held`` (still unmatched)
        or ``pending`` (not yet attempted).
        """
        run_count = self.runs.read().count()
        is_committed = F.col("run_no") < run_count
        held = self.held.read_slices([str(run_count - 1)]).select(
            "entry_id", "attempts"
        )
        attempted = (
            self.loaded.read()
            .filter(is_committed)
            .unionByName(held, allowMissingColumns=True)
        )
        fact_counts = (
            self.facts.read()
            .filter(is_committed)
            .groupBy("entry_id")
            .agg(F.count("*").alias("fact_rows"))
        )
        status = (
            F.when(F.isnull("attempts"), "pending")
            .when(F.isnull("loaded_on"), "held")
            .when(F.col("attempts") > 1, "released")
            .otherwise("loaded")
        )
        joined = (
            deduplicate_valid_entries(entries, "hours_logged")
            .join(attempted, "entry_id", "left")
            .join(fact_counts, "entry_id", "left")
        )
        columns = ["attempts", "loaded_on", "fact_rows", "hours_logged"]
        return joined.select("entry_id", status.alias("status"), *columns).fillna(0)


def _date_literal(epoch_day: int | Column) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day))


def _add_load_attempts(
    entries: DataFrame, snapshots: DataFrame, load_days: list[int]
) -> DataFrame:
    """Add ``loaded_on``, the first later snapshot containing the entry's assignment, and count attempts up to it."""
    assignment_dates = (
        valid_allocations(snapshots)
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(F.collect_set("snapshot_date").alias("planned_on"))
    )
    logged_on = utc_date("logged_at")
    joined = join_lookup(
        cluster_within_partitions(entries, ASSIGNMENT_KEYS),
        assignment_dates.hint("shuffle_hash"),
        ASSIGNMENT_KEYS,
    ).withColumn(
        "loaded_on", F.array_min(F.filter("planned_on", lambda day: day > logged_on))
    )
    last_attempt_date = F.coalesce("loaded_on", _date_literal(load_days[-1]))
    attempt_days = F.filter(
        F.lit(load_days),
        lambda day: (_date_literal(day) > logged_on)
        & (_date_literal(day) <= last_attempt_date),
    )
    return joined.withColumn("attempts", F.col("attempts") + F.size(attempt_days)).drop(
        "planned_on"
    )


@job
def release_held_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load entries against each allocation snapshot in two runs, holding them until their allocation arrives."""
    warehouse = Warehouse.scratch(spark, "holding")
    snapshots = ALLOCATION_SNAPSHOTS.read(spark, data_dir)
    entries = TIME_ENTRIES.read(spark, data_dir)
    loader = HoldingLoad(warehouse, MONTHLY_FACT)
    loader.run(
        snapshots,
        entries,
        max_loads=snapshots.select("snapshot_date").distinct().count() // 2,
    )
    loader.run(snapshots, entries)
    return loader.status(entries)
