"""Dimension tables: five name dimensions with hashed surrogate keys, plus the calendar."""

import datetime
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    calendar_attributes,
    date_literal,
)
from tallystar.functions.keys import surrogate_key
from tallystar.functions.values import is_missing
from tallystar.operators.combine import join_lookup, union_all
from tallystar.rules import DEFAULT_RULES, Rules
from tallystar.warehouse.specs import CALENDAR, NAME_DIMENSIONS, NameDimension


def distinct_values(
    df: DataFrame, column: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct non-missing values of a string column, using exact comparison."""
    return df.select(column).filter(~is_missing(column, rules)).distinct()


def build_dimension(
    df: DataFrame, dimension: NameDimension, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a dimension table of ids and names. Names are deduplicated first, so each is hashed only once."""
    member_name = F.col(dimension.source_column)
    return distinct_values(df, dimension.source_column, rules).select(
        surrogate_key(member_name, rules).alias(dimension.id_column),
        member_name.alias(dimension.name_column),
    )


def build_date_spine(
    spark: SparkSession, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Generate one row per day in the inclusive range, or no rows if ``end_date`` is before ``start_date``."""
    day_offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")).alias("date")
    )


def build_calendar(
    spark: SparkSession,
    start_date: datetime.date = CALENDAR_START,
    end_date: datetime.date = CALENDAR_END,
) -> DataFrame:
    """Build the calendar dimension, keyed by date."""
    return build_date_spine(spark, start_date, end_date).withColumns(
        calendar_attributes("date")
    )


def build_dimension_tables(
    allocations: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build all six dimensions, keyed by table name, from all raw rows, including those that produce no fact row."""
    sources = {"allocations": allocations, "entries": entries}
    tables = {
        dim.name: build_dimension(sources[dim.source], dim, rules)
        for dim in NAME_DIMENSIONS
    }
    return {**tables, CALENDAR.name: build_calendar(allocations.sparkSession)}


def union_dimensions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five name dimensions into one table of ``dimension``, ``member_id`` and ``member_name``."""
    return union_all(
        tables[dimension.name].select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.id_column).alias("member_id"),
            F.col(dimension.name_column).alias("member_name"),
        )
        for dimension in NAME_DIMENSIONS
    )


def resolve_ids(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    dimensions: Iterable[NameDimension] = NAME_DIMENSIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add surrogate keys by looking up each row's names in the given dimension tables. Unknown names get null.

    Append loads write duplicate members, so each table is first deduplicated by name. A missing name resolves to
    null even if a table contains it. Conflicting ids for the same name fail the job.
    """
    for dimension in dimensions:
        name = F.col(dimension.name_column).alias(dimension.source_column)
        min_id = F.min(dimension.id_column)
        max_id = F.max(dimension.id_column)
        conflict_error = F.raise_error(
            F.concat_ws(
                " ", F.lit(f"{dimension.name} has conflicting ids"), min_id, max_id
            )
        )
        unique_id = (
            F.when(min_id != max_id, conflict_error)
            .otherwise(min_id)
            .alias(dimension.id_column)
        )
        lookup_df = (
            tables[dimension.name]
            .filter(~is_missing(dimension.name_column, rules))
            .groupBy(name)
            .agg(unique_id)
        )
        df = join_lookup(df, lookup_df, [dimension.source_column])
    return df


def resolve_names(fact_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich fact rows with the five dimension names and the calendar attributes. Unmatched keys get null."""
    for dimension in NAME_DIMENSIONS:
        fact_df = join_lookup(
            fact_df, tables[dimension.name].distinct(), [dimension.id_column]
        )
    return join_lookup(fact_df, tables[CALENDAR.name].distinct(), ["date"])
