"""Outlier detection for entries that are unusually long or short for their task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.operators.cleaning import deduplicate_valid_entries, get_valid_entries
from tallystar.operators.combine import join_lookup
from tallystar.operators.ordered import compute_exact_medians
from tallystar.runtime import materialize
from tallystar.sources.tables import TIME_ENTRIES


def compute_task_baselines(
    entries: DataFrame, min_entries: int = 30, min_mad: float = 0.25
) -> DataFrame:
    """Compute the exact ``median_hours`` and ``spread`` for each task with at least ``min_entries`` entries.

    ``spread`` is the median absolute deviation (MAD), floored at ``min_mad``. Both statistics are derived
    from a histogram of hours, so the entries are scanned only once.
    """
    valid_entries = deduplicate_valid_entries(entries, "task", "hours_logged")
    histogram = materialize(
        valid_entries.groupBy("task", "hours_logged").count(), "histogram"
    )
    medians = compute_exact_medians(histogram, ["task"], "hours_logged").filter(
        F.col("size") >= min_entries
    )
    with_medians = join_lookup(
        histogram,
        medians.selectExpr("task", "median AS median_hours"),
        ["task"],
        "inner",
    )
    abs_deviations = with_medians.withColumn(
        "distance", F.abs(F.col("hours_logged") - F.col("median_hours"))
    )
    mad_by_task = compute_exact_medians(
        materialize(abs_deviations, "distances"), ["task", "median_hours"], "distance"
    )
    return mad_by_task.select(
        "task", "median_hours", F.greatest("median", F.lit(min_mad)).alias("spread")
    )


def find_outlier_entries(
    entries: DataFrame, baselines: DataFrame, max_deviation: float = 8.0
) -> DataFrame:
    """Return the distinct valid entries that are more than ``max_deviation`` MADs from their task's median."""
    scored = join_lookup(
        get_valid_entries(entries), baselines, ["task"], "inner"
    ).selectExpr(
        "entry_id",
        "task",
        "hours_logged",
        "median_hours",
        "(hours_logged - median_hours) / spread AS deviation",
    )
    return scored.filter(F.abs("deviation") > max_deviation).distinct()


@job
def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's typical entry duration and flag outliers such as timers left running."""
    entries = TIME_ENTRIES.read(spark, data_dir)
    return find_outlier_entries(
        entries, materialize(compute_task_baselines(entries), "norms")
    )
