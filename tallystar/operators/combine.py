"""Helpers for unions and lookup joins."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan as a literal, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def cluster_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by key within each partition, so repeated keys compress well in a shuffle."""
    sorted_df = df.sortWithinPartitions(F.xxhash64(*keys))
    # Catalyst eliminates a sort below a join or an aggregate, but not below a generator.
    return sorted_df.withColumn(keys[0], F.explode(F.array(keys[0])))


def held(lookup_df: DataFrame) -> DataFrame:
    """Mark the in-memory build side of a shuffle hash join, so the other side is streamed without sorting.

    The hint is skipped if the lookup is small enough to broadcast, because it would prevent a broadcast join.
    """
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup_df
        if size_bytes <= broadcast_threshold
        else lookup_df.hint("shuffle_hash")
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to an aggregate on those keys. Nulls compare equal, as in ``groupBy``.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits skewed
    partitions across tasks. Skew handling requires the join to shuffle both inputs itself, but a plain join would
    reuse the aggregate's partitioning. Null-safe keys are hashed differently, which prevents that reuse.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
