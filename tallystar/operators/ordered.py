"""Running totals, exact quantiles and gap filling for groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    chunk_key: Column,
) -> DataFrame:
    """Add ``running``, the cumulative sum within each group including the current row, and ``group_total``.

    A plain window would sort each group in one task. Instead, groups are split into chunks that are summed
    independently. Only the chunk subtotals go to a single task, which computes each chunk's starting offset.

    Args:
        chunk_key: A coarser sort key that is non-decreasing along ``order_by``, such as the date of a timestamp.
    """
    totals = with_running_totals(df, keys, order_by, {"value": value}, chunk_key)
    return totals.withColumnsRenamed(
        {"running_value": "running", "total_value": "group_total"}
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    chunk_key: Column,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each named value. See ``with_running_total``."""
    # A struct is never null, so the join infers no null filter on one side and both sides can reuse the input's shuffles.
    chunked_df = df.withColumns(
        {
            "_chunk": F.struct(chunk_key),
            **{f"_{name}": value for name, value in values.items()},
        }
    )
    partition_keys = [*keys, "_chunk"]
    group_window = Window.partitionBy(*keys)
    prior_chunks_window = group_window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    subtotals = chunked_df.groupBy(*partition_keys).agg(
        *[F.sum(f"_{name}").alias(f"_{name}") for name in values]
    )

    chunk_cols, output_cols = [], []
    for name in values:
        # Each sum widens decimal precision, and adding to a maximum-precision decimal would round the result.
        sum_expr = F.sum(f"_{name}")
        sum_type = subtotals.schema[f"_{name}"].dataType
        offset = F.coalesce(sum_expr.over(prior_chunks_window), F.lit(0)).cast(sum_type)
        chunk_cols += offset.alias(f"_opening_{name}"), sum_expr.over(
            group_window
        ).cast(sum_type).alias(f"total_{name}")
        output_cols += (
            F.col(f"_opening_{name}") + sum_expr.over(running_window)
        ).alias(f"running_{name}"), f"total_{name}"
    return chunked_df.join(
        subtotals.select(*partition_keys, *chunk_cols), partition_keys
    ).select(*df.columns, *output_cols)


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add cumulative counts to a histogram (keys, value, ``count``), in ascending value order within each group.

    ``running`` is the rank of the value's last occurrence and ``group_total`` is the group size.
    """
    value_expr = F.col(value)
    # Log-scale buckets about 3% wide keep the number of chunks bounded across the whole range of doubles.
    log_bucket = F.floor(
        F.signum(value_expr) * F.log1p(F.least(F.abs(value_expr), F.lit(1e308))) * 32
    )
    return with_running_total(histogram, keys, [value], F.col("count"), log_bucket)


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate a cumulative histogram to the value at a 1-based rank, giving an exact quantile."""
    return F.min(F.when(F.col("running") >= rank, F.col(value)))


def compute_exact_medians(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute each group's exact ``median`` and ``size``, averaging the two middle values for an even count."""
    group_size = F.col("group_total")
    lower = value_at_rank(value, F.ceil(group_size / 2))
    upper = value_at_rank(value, F.floor(group_size / 2) + 1)
    return (
        add_cumulative_counts(histogram, keys, value)
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias("median"), F.max(group_size).alias("size"))
    )


def fill_missing_periods(
    totals: DataFrame, keys: Sequence[str], period_col: str, value: str, step: str
) -> DataFrame:
    """Add a zero-valued row for every missing period between each group's first and last period.

    Args:
        totals: One row per group and period, which keeps the window partitions small.
        step: The length of a period as a SQL interval, such as ``1 MONTH``.
    """
    interval = F.expr(f"INTERVAL {step}")
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    ranges = totals.withColumn(
        "_until", F.coalesce((next_period - interval).cast("date"), period_col)
    )
    filled_df = ranges.withColumn(
        "_period", F.explode(F.sequence(period_col, "_until", interval))
    )
    filled_value = F.when(
        F.col("_period") == F.col(period_col), F.col(value)
    ).otherwise(0)
    return filled_df.select(
        *keys, F.col("_period").alias(period_col), filled_value.alias(value)
    )
