"""Base class for streaming jobs, covering query startup and replay from stored tables.

Work is logged months late and exports overlap, so any watermark would drop rows when closing a period.
The jobs therefore keep their state in Parquet tables rather than on executors. Each micro-batch writes
under its own batch ID and reads only earlier batches, so retries are idempotent: a retried batch overwrites
its own output without losing or duplicating data.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystar.jobs import import_job_modules
from tallystar.runtime import new_scratch_path, spread
from tallystar.sources.arrivals import split_by_arrival
from tallystar.sources.tables import SourceTable
from tallystar.warehouse.tables import Warehouse

BATCH_BYTES_PER_CORE = 128 * 2**20


class StreamJob(ABC):
    """A job that updates tables incrementally. It requires a dedicated database, which also holds its checkpoint.

    Attributes:
        sources: The tables read as streams.
        fixed_tables: The static tables passed to the constructor after the warehouse.
    """

    sources: tuple[SourceTable, ...]
    fixed_tables: tuple[SourceTable, ...] = ()

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.checkpoint = f"{warehouse.folder()}/_checkpoint"

    @classmethod
    def open(cls, warehouse: Warehouse, data_dir: str) -> Self:
        """Create the job, reading its static tables from ``data_dir``."""
        return cls(
            warehouse,
            *[table.read(warehouse.spark, data_dir) for table in cls.fixed_tables],
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the ``sources`` streams into one. Columns dropped here are pruned from the file scan."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def start(
        self, data_dir: str, every: str | None = None, **read_options: str
    ) -> StreamingQuery:
        """Start a streaming query over the files in ``data_dir`` that earlier runs have not processed.

        Args:
            every: Trigger interval, such as ``1 minute``. By default, stop once all available files are processed.
            read_options: Options for Spark's file source, such as ``maxBytesPerTrigger``. Unless they set a limit,
                a backlog is processed in micro-batches of ``BATCH_BYTES_PER_CORE`` bytes per core.
        """
        if not any(name.lower().endswith("pertrigger") for name in read_options):
            read_options["maxBytesPerTrigger"] = str(
                BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
        streams = [
            source.stream(self.spark, data_dir, **read_options)
            for source in self.sources
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(*streams).writeStream.foreachBatch(self.process)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    @classmethod
    def catch_up(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the source tables directly from ``data_dir`` into a new database and return the result."""
        stream_job = cls.open(Warehouse.scratch(spark, "stream"), data_dir)
        stream_job.start(data_dir).awaitTermination()
        return stream_job.result()

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str, periods: int = 2) -> DataFrame:
        """Like ``catch_up``, but process rows in arrival order to simulate a series of scheduled runs.

        Rows land one period at a time. The query stops after each period, and the next run resumes from the checkpoint.
        """
        warehouse = Warehouse.scratch(spark, "stream")
        landing_dir = new_scratch_path(spark, "landing")
        for period_dfs in zip(*split_by_arrival(spark, data_dir, cls.sources, periods)):
            for source, df in zip(cls.sources, period_dfs):
                spread(df).write.mode("append").parquet(source.path(landing_dir))
            stream_job = cls.open(warehouse, data_dir)
            stream_job.start(landing_dir).awaitTermination()
        return stream_job.result()


def get_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all streaming jobs in the library, keyed by class name."""
    import_job_modules()
    return dict(
        sorted(
            (job_class.__name__, job_class) for job_class in StreamJob.__subclasses__()
        )
    )
