"""Split source tables into batches by arrival time, for replay through the incremental jobs."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.combine import union_all
from tallystar.sources.tables import SourceTable


def split_by_arrival(
    spark: SparkSession, data_dir: str, sources: Sequence[SourceTable], periods: int = 2
) -> list[list[DataFrame]]:
    """Split each table into equal-length arrival periods, oldest first. All tables use the same boundaries."""
    tables = [
        (source.read(spark, data_dir), F.col(source.arrived_at)) for source in sources
    ]
    arrival_times = union_all(
        df.select(F.unix_micros(arrival_col).alias("micros"))
        for df, arrival_col in tables
    )
    min_ts, max_ts = (
        bound or 0
        for bound in arrival_times.agg(F.min("micros"), F.max("micros")).first()
    )
    boundaries = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // periods))
        for i in range(periods + 1)
    ]
    return [
        [
            df.filter((arrival_col >= start) & (arrival_col < end))
            for start, end in pairwise(boundaries)
        ]
        for df, arrival_col in tables
    ]
