"""K-means clustering of people by the distribution of tasks they log."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.operators.cleaning import deduplicate_valid_entries
from tallystar.runtime import materialize
from tallystar.sources.tables import TIME_ENTRIES

# Tasks with less than 1 / _MAX_TASK_RANK of all entries share one bucket, which bounds the profile vector's size.
_MAX_TASK_RANK = 1_000


def build_work_profiles(entries: DataFrame, min_entries: int = 20) -> DataFrame:
    """Return ``entry_count`` and task shares (``profile``) per person with at least ``min_entries`` valid entries."""
    person_task_counts = materialize(
        deduplicate_valid_entries(entries, "person", "task")
        .groupBy("person", "task")
        .count(),
        "tasks",
    )
    total_entries = person_task_counts.agg(F.sum("count")).scalar()
    task_counts = person_task_counts.groupBy("task").agg(
        F.sum("count").alias("entries")
    )
    frequent_tasks = sorted(
        task
        for task, _ in task_counts.filter(
            F.col("entries") * _MAX_TASK_RANK >= total_entries
        ).collect()
    )

    task_index = (
        F.array_position(F.lit(frequent_tasks).cast("array<string>"), F.col("task"))
        .cast("int")
        .alias("slot")
    )
    person_counts = (
        person_task_counts.groupBy("person", task_index)
        .agg(F.sum("count").alias("count"))
        .groupBy("person")
        .agg(
            F.sum("count").alias("entry_count"),
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "by_slot"
            ),
        )
    )
    profile = F.expr(
        f"transform(sequence(0, {len(frequent_tasks)}), slot -> coalesce(by_slot[slot], 0) / entry_count)"
    )
    eligible_people = person_counts.filter(F.col("entry_count") >= min_entries)
    return eligible_people.select("person", "entry_count", profile.alias("profile"))


def cluster_profiles(profiles: DataFrame, num_clusters: int = 12) -> DataFrame:
    """Assign each profile a ``cluster_id`` and compute its Euclidean ``distance`` to the cluster centroid."""
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            predictionCol="cluster_id", k=num_clusters, seed=7, solver="row"
        )
        clustered = k_means.fit(vectors).transform(vectors)

    # The model's centroids lag its assignments by one iteration, so recompute them from the cluster members.
    shares = clustered.select(
        "cluster_id", F.posexplode("profile").alias("slot", "share")
    )
    centroids = (
        shares.groupBy("cluster_id", "slot")
        .agg(F.avg("share").alias("mean"))
        .groupBy("cluster_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: one row per cluster, each of bounded size.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "person",
        "entry_count",
        F.col("cluster_id").cast("long"),
        distance.alias("distance"),
    )


@job
def cluster_work_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people by the mix of tasks they log, regardless of their allocated role."""
    return cluster_profiles(build_work_profiles(TIME_ENTRIES.read(spark, data_dir)))
