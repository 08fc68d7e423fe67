"""Spark session configuration and shared scratch storage for intermediate tables."""

import atexit
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallystar.errors import WriteError

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
PARQUET_CODEC = "zstd"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark otherwise reports average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active override contexts and the original value, per session and config key.
_override_ref_counts: Counter = Counter()
_original_conf_values: dict[tuple[int, str], str | None] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the settings the jobs are tuned for. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("tallystar").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(
        LISTING_TASKS, spark.conf.get(LISTING_TASKS, get_listing_parallelism(spark))
    )
    return spark


def get_listing_parallelism(spark: SparkSession) -> str:
    """Return the number of file listing tasks to use. By default Spark starts one per daily partition."""
    return str(max(8, spark.sparkContext.defaultParallelism))


def default_conf(
    spark: SparkSession, conf_key: str, value: str
) -> AbstractContextManager[None]:
    """Temporarily set a session config, unless the user has already set it."""
    return _override_conf(spark, conf_key, value, stands=lambda current: True)


def capped_conf(
    spark: SparkSession, conf_key: str, max_size: str
) -> AbstractContextManager[None]:
    """Like ``default_conf``, but also override a configured size above ``max_size`` to limit memory use."""
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return _override_conf(
        spark,
        conf_key,
        max_size,
        stands=lambda current: to_bytes(current) <= to_bytes(max_size),
    )


@contextmanager
def _override_conf(
    spark: SparkSession, conf_key: str, value: str, stands: Callable[[str], bool]
) -> Iterator[None]:
    """Temporarily override a session config, unless it is set and ``stands`` returns True for its value.

    Contexts may overlap across threads. The first to enter sets the value, and the last to exit restores the original.
    """
    override_key = (spark._jsparkSession.hashCode(), conf_key)
    with _overrides_lock:
        original_value = spark.conf.get(conf_key, None)
        if original_value is None or not stands(original_value):
            spark.conf.set(conf_key, value)
            _original_conf_values[override_key] = original_value
            _override_ref_counts.setdefault(override_key, 0)
        if is_overridden := override_key in _override_ref_counts:
            _override_ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _overrides_lock:
            if is_overridden:
                _override_ref_counts[override_key] -= 1
                if not _override_ref_counts[override_key]:
                    del _override_ref_counts[override_key]
                    if (
                        original_value := _original_conf_values.pop(override_key)
                    ) is None:
                        spark.conf.unset(conf_key)
                    else:
                        spark.conf.set(conf_key, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions than that.

    Only worthwhile before work that costs much more per row than a shuffle, such as hashing or CSV parsing.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder that every executor can reach, below ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="tallystar-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallystar/{label}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size statistics,
    so downstream joins broadcast the result only if it really is small.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark deletes unused shuffle files now. Its periodic GC only runs every 30 minutes."""
    spark._jvm.System.gc()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a path exists. Works on any file system that Spark can read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def set_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic on every file system, so it can signal completion."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Cache DataFrames for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    # Without this, a cached DataFrame keeps all its shuffle partitions and a small table is written as many tiny files.
    with default_conf(
        dfs[0].sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        for df in dfs:
            df.persist()
    try:
        yield
    finally:
        for df in reversed(dfs):
            df.unpersist()


def run_writes_concurrently(
    spark: SparkSession, writes: Mapping[str, Callable[[], object]]
) -> dict:
    """Run independent writes concurrently and wait for all of them. Raise one ``WriteError`` naming any failures."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write))
            for name, write in writes.items()
        }
    if failures := {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }:
        raise WriteError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}
