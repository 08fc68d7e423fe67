"""Merge-on-read upserts for plain Parquet, which does not support in-place updates."""

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.runtime import list_folder, set_marker, get_shuffle_partitions
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

Combiner = Callable[[Column, Column], Column]
# A partition, identified by (revision, bucket).
Folder = tuple[int, int]


def add(stored: Column, new: Column) -> Column:
    """Sum the stored and new values. Like ``least`` and ``greatest``, this ignores a null stored value."""
    return F.coalesce(stored + new, new)


class KeyedTable:
    """A table with one current row per key, bucketed so that a change reads only the affected buckets.

    Each upsert is a numbered revision that stores only the changed rows. It depends only on earlier revisions and
    overwrites its own partition, so retries after a crash are idempotent and streams get exactly-once semantics.
    Every ``snapshot_every``-th revision instead stores a full snapshot of each changed bucket, and the next revision
    drops the superseded partitions. A bucket therefore never has more than ``snapshot_every`` + 1 partitions.

    Args:
        locality: Integer SQL expression that depends only on the key; rows with the same value share a bucket.
            Defaults to a hash of the key. Like ``snapshot_every``, it must not change during the table's lifetime.
        buckets: Number of buckets for a new table. Defaults to the session's shuffle partition count or twice its
            core count, whichever is smaller. An existing table keeps its bucket count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        snapshot_every: int = 16,
        locality: str | None = None,
        buckets: int | None = None,
    ):
        self.name = spec.name
        self.key = list(spec.key)
        self.columns = spec.schema.names
        self.locality = locality or f"xxhash64({', '.join(self.key)})"
        self._snapshot_every = snapshot_every
        self.bucket = (
            f"pmod({self.locality}, {_resolve_bucket_count(warehouse, spec, buckets)})"
        )
        log_spec = replace(
            spec.with_columns("is_live BOOLEAN NOT NULL"),
            derived={"bucket": self.bucket},
        )
        self._log = warehouse.table(log_spec.sliced_by("bucket").sliced_by("revision"))

    def next_revision(self) -> int:
        return max((revision for revision, _ in self._folders()), default=-1) + 1

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to revision ``before``. ``near`` prunes to its rows' buckets."""
        partitions = self._in_use(self._folders(), before)
        if near is not None and partitions:
            buckets = self._buckets_of(near)
            partitions = {
                partition for partition in partitions if partition[1] in buckets
            }
        return self._rows(partitions)

    def upsert(
        self,
        df: DataFrame,
        revision: int | None = None,
        removed: DataFrame | None = None,
        gathered: bool = False,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Delete the keys in ``removed`` unless also in ``df``."""
        revision = self.next_revision() if revision is None else revision
        retained = self._drop_superseded(revision)
        changes_df = df.select(*self.columns, F.lit(True).alias("is_live"))
        if retained and removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(*self.columns, F.lit(False).alias("is_live"))
            )
        if retained and self._is_snapshot(revision):
            changed_buckets = self._buckets_of(changes_df) | {
                bucket for rev, bucket in retained if not self._is_snapshot(rev)
            }
            partitions = {
                partition for partition in retained if partition[1] in changed_buckets
            }
            # Keep the tombstones, or an emptied bucket would have no new partition to supersede its old ones.
            changes_df = self._merged(
                partitions, changes_df.withColumn("revision", F.lit(revision))
            )
        self._log.overwrite_slice(changes_df, revision, gathered)

    def insert_new(self, df: DataFrame, revision: int) -> None:
        """Insert the rows of ``df`` whose key does not exist yet."""
        self.upsert(
            df.join(self.read(before=revision, near=df), self.key, "left_anti"),
            revision,
        )

    def combined(
        self, df: DataFrame, combiners: Mapping[str, Combiner], revision: int
    ) -> DataFrame:
        """Return ``df`` with each column in ``combiners`` combined with its key's stored value before ``revision``."""
        if revision == 0:
            return df
        stored_df = self.read(before=revision, near=df).select(
            *self.key, F.struct(*combiners).alias("stored")
        )
        merged_columns = {
            name: combine(F.col("stored")[name], F.col(name))
            for name, combine in combiners.items()
        }
        return (
            df.join(stored_df, self.key, "left")
            .withColumns(merged_columns)
            .drop("stored")
        )

    def accumulate(
        self,
        df: DataFrame,
        combiners: Mapping[str, Combiner],
        revision: int | None = None,
    ) -> None:
        """Upsert ``df``, inserting new keys and combining existing ones with their stored values."""
        revision = self.next_revision() if revision is None else revision
        self.upsert(self.combined(df, combiners, revision), revision)

    def _is_snapshot(self, revision: int) -> bool:
        return revision % self._snapshot_every == 0

    def _buckets_of(self, df: DataFrame) -> set[int]:
        return set(df.agg(F.collect_set(F.expr(self.bucket))).first()[0])

    def _folders(self) -> set[Folder]:
        partition_rows = self._log.spark.sql(
            f"SHOW PARTITIONS {self._log.name}"
        ).collect()
        return {
            tuple(map(int, re.match(r"revision=(\d+)/bucket=(\d+)", name).groups()))
            for (name,) in partition_rows
        }

    def _in_use(self, partitions: set[Folder], before: int | None) -> set[Folder]:
        """Return each bucket's latest snapshot and subsequent delta partitions, prior to revision ``before``."""
        partitions = sorted(
            partition
            for partition in partitions
            if before is None or partition[0] < before
        )
        latest_snapshots = {
            bucket: revision
            for revision, bucket in partitions
            if self._is_snapshot(revision)
        }
        return {
            (revision, bucket)
            for revision, bucket in partitions
            if revision >= latest_snapshots.get(bucket, 0)
        }

    def _drop_superseded(self, revision: int) -> set[Folder]:
        """Drop superseded partitions and return those that ``revision`` depends on.

        This is safe because earlier revisions are never retried once a later one has started.
        """
        partitions = self._folders()
        retained = self._in_use(partitions, revision)
        retained_revisions = {rev for rev, _ in retained}
        superseded = {
            partition for partition in partitions - retained if partition[0] < revision
        }
        for values in {
            partition if partition[0] in retained_revisions else partition[:1]
            for partition in superseded
        }:
            self._log.drop_slice(*values)
        return retained

    def _rows(self, partitions: set[Folder]) -> DataFrame:
        return self._merged(partitions).filter("is_live").select(*self.columns)

    def _merged(
        self, partitions: set[Folder], pending_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest record per key across ``partitions`` and ``pending_df``, with its ``is_live`` flag."""
        columns = [*self.columns, "is_live"]
        snapshots = {
            partition for partition in partitions if self._is_snapshot(partition[0])
        }
        snapshot_df = self._scan(snapshots).filter("is_live").select(*columns)
        if partitions == snapshots and pending_df is None:
            return snapshot_df
        changes_df = self._scan(partitions - snapshots).drop("bucket")
        changes_df = (
            changes_df if pending_df is None else pending_df.unionByName(changes_df)
        )
        latest_record = F.max_by(F.struct(*columns), F.struct("revision", "is_live"))
        latest_df = (
            changes_df.groupBy(*self.key)
            .agg(latest_record.alias("latest"))
            .select("latest.*")
        )
        return latest_df.unionByName(
            snapshot_df.join(changes_df.select(*self.key), self.key, "left_anti")
        )

    def _scan(self, partitions: Collection[Folder]) -> DataFrame:
        in_list = ", ".join(f"'{revision}/{bucket}'" for revision, bucket in partitions)
        return self._log.read().filter(
            f"concat(revision, '/', bucket) IN ({in_list})" if in_list else "false"
        )


def _resolve_bucket_count(
    warehouse: Warehouse, spec: TableSpec, requested_count: int | None
) -> int:
    spark = warehouse.spark
    marker_dir = f"{warehouse.folder()}/_buckets/{spec.name}"
    if not list_folder(spark, marker_dir):
        default_count = min(
            get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
        )
        set_marker(spark, f"{marker_dir}/{requested_count or default_count}")
    return int(list_folder(spark, marker_dir)[0])
