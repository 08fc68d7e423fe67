"""Operations on inclusive ``start_date`` to ``end_date`` ranges that avoid exploding to one row per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import CALENDAR_END, CALENDAR_START

_BIN_DAYS = 32


def clip_to_calendar(ranges: DataFrame) -> DataFrame:
    """Clip ranges to the calendar bounds and drop any that end up empty."""
    clipped_df = ranges.withColumns(
        {
            "start_date": F.greatest("start_date", F.lit(CALENDAR_START)),
            "end_date": F.least("end_date", F.lit(CALENDAR_END)),
        }
    )
    return clipped_df.filter("start_date <= end_date")


def merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping, nested or adjacent ranges within each group (gaps and islands).

    Ranges with the same start date are pre-aggregated, so each window partition has at most one row per day.
    """
    longest_ranges = ranges.groupBy(*keys, "start_date").agg(
        F.max("end_date").alias("end_date")
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = longest_ranges.withColumn(
        "_after_gap", F.datediff("start_date", prev_max_end) > 1
    )
    islands = flagged_df.withColumn("_stretch", F.count_if("_after_gap").over(window))
    merged_df = islands.groupBy(*keys, "_stretch").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    )
    return merged_df.drop("_stretch")


def time_bin(date_col: str, bin_days: int = _BIN_DAYS) -> Column:
    """Return the bin index of a date. Dates outside the calendar are clamped to the first or last bin."""
    clamped_date = F.least(
        F.greatest(date_col, F.lit(CALENDAR_START)), F.lit(CALENDAR_END)
    )
    return F.floor(F.unix_date(clamped_date) / bin_days)


def explode_range_bins(ranges: DataFrame, bin_days: int = _BIN_DAYS) -> DataFrame:
    """Explode ranges to one row per overlapping ``time_bin``. The calendar bounds the fan-out, even if open-ended."""
    bins = F.sequence(time_bin("start_date", bin_days), time_bin("end_date", bin_days))
    return ranges.withColumn("time_bin", F.explode(bins))


def join_covering_ranges(
    df: DataFrame,
    date_col: str,
    ranges: DataFrame,
    join_keys: Sequence[str] = (),
    bin_days: int = _BIN_DAYS,
) -> DataFrame:
    """Left-join each row to the ranges that match its keys and contain its date.

    The date's bin is part of the equi-join key, so each row is compared only with ranges that overlap that bin.
    """
    join_keys = [*join_keys, "time_bin"]
    key_aliases = {key: f"_range_{key}" for key in join_keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    in_range = F.col(date_col).between(F.col("start_date"), F.col("end_date"))
    binned_df = explode_range_bins(ranges, bin_days).withColumnsRenamed(key_aliases)
    joined_df = df.withColumn("time_bin", time_bin(date_col, bin_days)).join(
        binned_df, [*key_conditions, in_range], "left"
    )
    return joined_df.drop("time_bin", *key_aliases.values())
