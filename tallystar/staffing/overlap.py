"""Overlapping allocations between people on the same client project."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.operators.cleaning import valid_allocations
from tallystar.operators.combine import join_lookup
from tallystar.operators.ranges import (
    clip_to_calendar,
    merge_ranges,
    explode_range_bins,
    time_bin,
)
from tallystar.rules import ASSIGNMENT_KEYS, CLIENT_PROJECT_KEYS
from tallystar.runtime import get_shuffle_partitions
from tallystar.sources.tables import ALLOCATIONS

_PAIR = ["person_a", "person_b"]


def find_overlap_periods(
    allocations: DataFrame, stays_per_salt: int = 256
) -> DataFrame:
    """Return every contiguous period in which two people are allocated to the same client project.

    Two date ranges overlap if and only if one starts within the other. Range starts are therefore joined to ranges
    by project and time bin, so the cost scales with the number of overlaps rather than the square of the team size.
    Skewed bins are salted in proportion to their size to distribute their overlaps across tasks.
    """
    ranges = explode_range_bins(
        merge_ranges(clip_to_calendar(valid_allocations(allocations)), ASSIGNMENT_KEYS)
    )
    bin_keys = [*CLIENT_PROJECT_KEYS, "time_bin"]
    salt_counts = ranges.groupBy(*bin_keys).agg(
        F.ceil(F.count("*") / stays_per_salt).alias("salts")
    )
    salted = join_lookup(ranges, salt_counts, bin_keys)

    period = F.struct("start_date", "person", "end_date")
    exploded = salted.select(
        *bin_keys,
        F.explode(F.sequence(F.lit(1), "salts")).alias("salt"),
        period.alias("host"),
    )
    starts = salted.filter(F.col("time_bin") == time_bin("start_date")).select(
        *bin_keys,
        (F.pmod(F.xxhash64("person"), "salts") + 1).alias("salt"),
        period.alias("guest"),
    )
    # The join's inputs are far smaller than its output, so fix the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(allocations.sparkSession)
    join_keys = [*bin_keys, "salt"]
    candidate_pairs = starts.repartition(num_partitions, *join_keys).join(
        exploded, join_keys
    )
    return candidate_pairs.filter(
        "host < guest AND guest.start_date <= host.end_date"
    ).selectExpr(
        "least(host.person, guest.person) AS person_a",
        "greatest(host.person, guest.person) AS person_b",
        *CLIENT_PROJECT_KEYS,
        "guest.start_date",
        "least(host.end_date, guest.end_date) AS end_date",
    )


def summarize_pair_overlaps(periods: DataFrame) -> DataFrame:
    """Count the distinct client projects and distinct days shared by each pair from ``find_overlap_periods``."""
    project_window = Window.partitionBy(*_PAIR, *CLIENT_PROJECT_KEYS).orderBy(
        "start_date"
    )
    flagged = periods.withColumn("is_first", F.row_number().over(project_window) == 1)
    starts = flagged.groupBy(*_PAIR, "start_date").agg(
        F.max("end_date").alias("end_date"),
        F.count_if("is_first").alias("new_projects"),
    )
    preceding_window = (
        Window.partitionBy(*_PAIR)
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counted_until = F.greatest(
        F.max("end_date").over(preceding_window), F.date_sub("start_date", 1)
    )
    new_days = F.greatest(F.datediff("end_date", counted_until), F.lit(0))
    return (
        starts.withColumn("new_days", new_days)
        .groupBy(*_PAIR)
        .agg(
            F.sum("new_projects").alias("shared_projects"),
            F.sum("new_days").alias("shared_days"),
        )
    )


@job
def coworker_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared projects and days for each pair of people with overlapping allocations."""
    return summarize_pair_overlaps(
        find_overlap_periods(ALLOCATIONS.read(spark, data_dir))
    )
