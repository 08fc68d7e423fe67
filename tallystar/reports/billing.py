"""Billing reports: billable hours, logging delays and audit samples. Each entry is counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import month_start, utc_date
from tallystar.functions.keys import surrogate_key
from tallystar.functions.measures import billable_hours, sum_hours_where, share, total
from tallystar.jobs import job
from tallystar.operators.cleaning import (
    get_planned_assignments,
    deduplicate_valid_entries,
)
from tallystar.operators.ordered import (
    add_cumulative_counts,
    with_running_total,
    value_at_rank,
)
from tallystar.rules import ASSIGNMENT_KEYS, CLIENT_PROJECT_KEYS
from tallystar.sources.tables import TIME_ENTRIES, read_exports


def compute_billing_hours(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Sum the billable and non-billable hours of allocated work by client project and month."""
    valid_entries = deduplicate_valid_entries(
        entries, *ASSIGNMENT_KEYS, month_start("work_date"), "hours_logged", "billable"
    )
    assignment_totals = valid_entries.groupBy(*ASSIGNMENT_KEYS, "month_start").agg(
        billable_hours(),
        sum_hours_where(~F.col("billable")).alias("other_hours"),
        F.count("*").alias("entries"),
    )
    allocated_totals = assignment_totals.join(
        get_planned_assignments(allocations), ASSIGNMENT_KEYS
    )
    billable = F.sum("billable_hours")
    non_billable = F.sum("other_hours")
    return allocated_totals.groupBy(*CLIENT_PROJECT_KEYS, "month_start").agg(
        billable.alias("billable_hours"),
        non_billable.alias("non_billable_hours"),
        share(billable, billable + non_billable).alias("billable_share"),
        F.sum("entries").alias("entry_count"),
        F.count("*").alias("person_count"),
    )


def compute_logging_delays(entries: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Compute exact per-client quantiles of the days between work date and logging date, using a histogram."""
    delay = F.datediff(utc_date("logged_at"), "work_date").cast("long").alias("delay")
    histogram = (
        deduplicate_valid_entries(entries, "client", delay)
        .groupBy("client", "delay")
        .count()
    )
    return (
        add_cumulative_counts(histogram, ["client"], "delay")
        .groupBy("client")
        .agg(
            F.sum("count").alias("entry_count"),
            value_at_rank("delay", F.ceil(F.col("group_total") * 50 / 100)).alias(
                "median_days"
            ),
            value_at_rank("delay", F.ceil(F.col("group_total") * 95 / 100)).alias(
                "p95_days"
            ),
            F.max("delay").alias("max_days"),
            total(F.when(F.col("delay") > late_after_days, F.col("count"))).alias(
                "late_entries"
            ),
        )
    )


def draw_audit_sample(entries: DataFrame, one_in_n: int = 20) -> DataFrame:
    """Sample ``1 / one_in_n`` of each client's billable entries, rounded up, taking those with the lowest ID hashes.

    The sample depends only on the entry IDs, so it is reproducible. Weights sum to the client's billable entry count.
    """
    population = deduplicate_valid_entries(
        entries, "client", "hours_logged", "billable"
    ).filter("billable")
    hashed = population.withColumn(
        "draw", surrogate_key(F.col("entry_id").cast("string"))
    )
    ranked = with_running_total(
        hashed, ["client"], ["draw", "entry_id"], F.lit(1), F.substring("draw", 1, 3)
    )
    sample_size = F.ceil(F.col("group_total") / one_in_n)
    return ranked.filter(F.col("running") <= sample_size).select(
        "entry_id",
        "client",
        "hours_logged",
        F.col("group_total").alias("client_entries"),
        (F.col("group_total") / sample_size).alias("sample_weight"),
    )


@job
def monthly_billable_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly billable hours per client project, without the fact table's double counting."""
    return compute_billing_hours(*read_exports(spark, data_dir))


@job
def logging_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logging delays per client to help determine when a period is safe to bill."""
    return compute_logging_delays(TIME_ENTRIES.read(spark, data_dir))


@job
def billing_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 5% audit sample of each client's billable entries."""
    return draw_audit_sample(TIME_ENTRIES.read(spark, data_dir))
