"""Approximate aggregations using fixed-size sketches, which are merged map-side regardless of input size."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import month_start
from tallystar.functions.values import read_text
from tallystar.jobs import job
from tallystar.operators.cleaning import ENTRY_NAME_COLUMNS, get_valid_entries
from tallystar.rules import ASSIGNMENT_KEYS, CLIENT_PROJECT_KEYS
from tallystar.sources.tables import TIME_ENTRIES
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000

HEADCOUNT_SKETCHES = TableSpec(
    "headcount_sketches",
    """client STRING NOT NULL, month_start DATE NOT NULL, entry_rows BIGINT NOT NULL,
       persons BINARY NOT NULL, assignments BINARY NOT NULL""",
    cluster_by=("month_start", "client"),
)


def _build_hll_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS)


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
        f"approx_{sketch_col}"
    )


def headcount_sketches(entries: DataFrame) -> DataFrame:
    """Build person and assignment HLL sketches per client and month.

    Sketches are mergeable, so later batches can be appended.
    """
    return (
        get_valid_entries(entries)
        .groupBy("client", month_start("work_date"))
        .agg(
            F.count("*").alias("entry_rows"),
            _build_hll_sketch("person").alias("persons"),
            _build_hll_sketch(*ASSIGNMENT_KEYS).alias("assignments"),
        )
    )


def estimate_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct people and assignments per client and month, per client, per month and overall."""
    return sketches.cube("client", "month_start").agg(
        F.sum("entry_rows").alias("entry_rows"),
        _estimate_distinct_count("persons"),
        _estimate_distinct_count("assignments"),
    )


def estimate_rolling_activity(entries: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct active people and client projects in the trailing window ending on each work date."""
    daily_sketches = (
        get_valid_entries(entries)
        .groupBy("work_date")
        .agg(
            _build_hll_sketch("person").alias("persons"),
            _build_hll_sketch(*CLIENT_PROJECT_KEYS).alias("projects"),
        )
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    windows = exploded.groupBy(F.date_add("work_date", "age").alias("work_date")).agg(
        _estimate_distinct_count("persons"),
        _estimate_distinct_count("projects"),
        F.min("age").alias("youngest"),
    )
    return windows.filter("youngest = 0").drop("youngest")


def estimate_hours_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of hours per entry for each task."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "hours_logged", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        get_valid_entries(entries)
        .groupBy("task")
        .agg(
            F.count("*").alias("entry_rows"),
            *[
                quantiles[index].alias(f"p{percentile}_hours")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(entries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every name that occurs in at least ``min_share`` of all rows, and none below half that share.

    Builds one frequent-items sketch per column in a single pass. With 100 / ``min_share`` counters, the error is
    well below a quarter of ``min_share``, so a threshold of 0.75 * ``min_share`` satisfies both bounds.
    """
    top_k = math.ceil(2 / min_share)
    names = entries.select(
        *[read_text(column).alias(column) for column in ENTRY_NAME_COLUMNS]
    )
    top_items = names.selectExpr(
        "count(*) AS all_rows",
        *[
            f"approx_top_k({column}, {top_k}, {50 * top_k}) AS {column}"
            for column in ENTRY_NAME_COLUMNS
        ],
    )
    counts = top_items.unpivot(
        "all_rows", ENTRY_NAME_COLUMNS, "name_kind", "leaders"
    ).select("*", F.inline("leaders"))
    heavy_hitters = counts.filter(
        F.isnotnull("item") & (F.col("count") >= F.col("all_rows") * (0.75 * min_share))
    )
    return heavy_hitters.selectExpr(
        "name_kind", "item AS member_name", "count AS approx_rows"
    )


@job
def approx_active_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per client and month, and estimate distinct people and assignments from them."""
    sketch_table = Warehouse.scratch(spark, "sketches").table(HEADCOUNT_SKETCHES)
    sketch_table.append(headcount_sketches(TIME_ENTRIES.read(spark, data_dir)))
    return estimate_headcounts(sketch_table.read())


@job
def approx_rolling_active_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active people and projects over a rolling four-week window for each work date."""
    return estimate_rolling_activity(TIME_ENTRIES.read(spark, data_dir))


@job
def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate percentiles of entry hours per task, as a basis for future estimates."""
    return estimate_hours_quantiles(TIME_ENTRIES.read(spark, data_dir))


@job
def approx_heavy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent clients, projects, people and tasks in the entries without counting every name."""
    return find_heavy_hitters(TIME_ENTRIES.read(spark, data_dir))
