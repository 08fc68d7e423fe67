"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_hours_where(condition: Column) -> Column:
    """Sum ``hours_logged`` over rows matching a condition, returning 0 if none match."""
    return total(F.when(condition, F.col("hours_logged")))


def sum_logged_hours() -> Column:
    """Sum ``hours_logged``, keeping the column name."""
    return total("hours_logged").alias("hours_logged")


def billable_hours() -> Column:
    """Sum ``hours_logged`` over billable rows, aliased as ``billable_hours``."""
    return sum_hours_where(F.col("billable")).alias("billable_hours")


def most_frequent(value: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(F.when(F.isnotnull(value), F.struct(-F.col(count_col), value)))[value]


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or null if the denominator is not positive, since corrections can cancel out a total."""
    return F.when(denominator > 0, numerator / denominator)
