"""Incremental fact loads that append only the entries logged since the last load."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import month_start, quarter_start, utc_date
from tallystar.functions.measures import sum_logged_hours
from tallystar.jobs import job
from tallystar.operators.combine import join_lookup, create_literal_df
from tallystar.operators.facts import build_fact
from tallystar.sources.tables import read_exports_parallelized
from tallystar.warehouse.specs import FACT, MONTHLY_FACT, TableSpec
from tallystar.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

FACT_LOADS = TableSpec(
    "fact_loads",
    "load_no BIGINT NOT NULL, load_quarter_start DATE NOT NULL, loaded_through TIMESTAMP NOT NULL",
)


class IncrementalFact:
    """A fact table loaded incrementally by ``logged_at``, with a control table tracking each load's watermark.

    Each load writes date partitions under its own directory, so late entries are added to past dates without
    rewriting any files. A load is committed once it is recorded; one that fails before then is invisible to
    readers and is replaced by the next attempt. Entries must not arrive with a ``logged_at`` at or before the
    watermark. If they can, use the streaming fact load, which tracks files instead of timestamps.
    """

    def __init__(self, warehouse: Warehouse, fact_spec: TableSpec = FACT):
        self.spark = warehouse.spark
        self.facts = warehouse.table(fact_spec.sliced_by("load_no"))
        self.loads = warehouse.table(FACT_LOADS)

    def append_new(
        self, allocations: DataFrame, entries: DataFrame, max_loads: int | None = None
    ) -> int:
        """Load the entries after the watermark, as one load per UTC quarter, and return the number of loads.

        All loads in a run share a single join and write, so catching up takes one pass over the backlog.

        Args:
            max_loads: Maximum number of quarters to load, oldest first. The rest are left for the next run.
        """
        next_load_no, watermark = (
            self.loads.read()
            .agg(F.count("*"), F.max(F.unix_micros("loaded_through")))
            .first()
        )
        logged_at = F.col("logged_at")
        quarter = quarter_start(utc_date("logged_at"))
        backlog = (
            entries
            if watermark is None
            else entries.filter(logged_at > F.timestamp_micros(F.lit(watermark)))
        )
        # One row per quarter regardless of backlog size, so this is small enough to collect and broadcast.
        pending_loads = sorted(
            backlog.groupBy(quarter).agg(F.max(F.unix_micros(logged_at))).collect()
        )[:max_loads]
        if not pending_loads:
            return 0
        for uncommitted_load_no in [
            load_no for load_no in self.facts.slices() if int(load_no) >= next_load_no
        ]:
            self.facts.drop_slice(uncommitted_load_no)

        load_rows = [
            (load_no, *load)
            for load_no, load in enumerate(pending_loads, start=next_load_no)
        ]
        loads = create_literal_df(
            self.spark,
            load_rows,
            "load_no BIGINT, load_quarter_start DATE, micros BIGINT",
        )
        _, new_watermark = pending_loads[-1]
        batch = backlog.filter(logged_at <= F.timestamp_micros(F.lit(new_watermark)))
        batch_with_load_no = batch.join(
            F.broadcast(loads), quarter == F.col("load_quarter_start")
        )
        self.facts.overwrite_partitions(
            build_fact(allocations, batch_with_load_no, keep=["load_no"])
        )
        self.loads.append(
            loads.withColumn("loaded_through", F.timestamp_micros("micros"))
        )
        return len(pending_loads)

    def read(self) -> DataFrame:
        """Return the fact rows of all committed loads, joined with their load metadata."""
        return self.facts.read().join(self.loads.read(), "load_no")

    def monthly_totals(self) -> DataFrame:
        """Aggregate committed facts by load quarter and work month, pre-aggregating before the load metadata join."""
        row_count = F.count("*").alias("fact_rows")
        totals_by_load = (
            self.facts.read()
            .groupBy("load_no", month_start("date"))
            .agg(row_count, sum_logged_hours())
        )
        grouped = join_lookup(
            totals_by_load, self.loads.read(), ["load_no"], "inner"
        ).groupBy("load_quarter_start", "month_start")
        return grouped.agg(F.sum("fact_rows").alias("fact_rows"), sum_logged_hours())


@job
def incremental_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts as one load per ``logged_at`` quarter, up to four per run, and return each load's monthly totals."""
    incremental_fact = IncrementalFact(
        Warehouse.scratch(spark, "incremental"), MONTHLY_FACT
    )
    allocations, entries = read_exports_parallelized(spark, data_dir)
    while load_count := incremental_fact.append_new(allocations, entries, max_loads=4):
        logger.info("Appended %d loads", load_count)
    return incremental_fact.monthly_totals()
