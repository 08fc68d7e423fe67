"""Check a stored table's file layout against its spec and detect small files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.operators.facts import build_fact
from tallystar.sources.tables import read_exports_parallelized
from tallystar.warehouse.specs import FACT
from tallystar.warehouse.tables import Table, Warehouse


def profile_partitions(table: Table, target_file_bytes: int = 64 * 2**20) -> DataFrame:
    """Count each partition's rows, files, bytes, files not sorted by cluster key, and files compaction would save.

    Sort order is checked per file, so no task sorts more than one file regardless of partition size.
    """
    spec = table.spec
    df = table.read().select(
        *spec.partition_by,
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.row_index",
        *spec.cluster_by
    )
    cluster_key = F.struct(*spec.cluster_by)
    is_out_of_order = cluster_key < F.lag(cluster_key).over(
        Window.partitionBy("file_path").orderBy("row_index")
    )
    file_stats = (
        df.withColumn("steps_back", is_out_of_order)
        .groupBy(*spec.partition_by, "file_path", "file_size")
        .agg(F.count("*").alias("rows"), F.bool_or("steps_back").alias("is_unordered"))
    )
    target_file_count = F.ceil(F.sum("file_size") / target_file_bytes)
    return file_stats.groupBy(*spec.partition_by).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("stored_bytes"),
        F.count_if("is_unordered").alias("unordered_files"),
        F.greatest(F.count("*") - target_file_count, F.lit(0)).alias("surplus_files"),
    )


@job
def fact_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clustered fact table partitioned by day, and profile its files to find compaction candidates."""
    fact_table = Warehouse.scratch(spark, "layout").table(FACT)
    fact_table.append(build_fact(*read_exports_parallelized(spark, data_dir)))
    return profile_partitions(fact_table)
