"""Append-only streaming tables, compacted to avoid accumulating a partition per micro-batch."""

from pyspark.sql import DataFrame

from tallystar.runtime import path_exists, set_marker
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

COMPACTION_LEVELS = 4


class BatchTable:
    """A table partitioned by ``batches``, a range of batch IDs such as ``16-16`` or ``0-15``.

    Each batch overwrites its own partition, so retries after a crash are idempotent. Every ``fan_in`` completed
    batches are compacted into one partition, every ``fan_in`` of those are compacted again, and so on for
    ``COMPACTION_LEVELS`` levels. With the default, a year of one-minute batches leaves at most about 70 partitions,
    and no row is rewritten more than four times.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, fan_in: int = 16):
        self.table = warehouse.table(spec.sliced_by("batches", "STRING"))
        self._fan_in = fan_in
        self._markers = f"{warehouse.folder()}/_folds/{spec.name}"

    def write(
        self, rows: DataFrame, batch_id: int, gathered: bool = False
    ) -> DataFrame:
        """Write a batch and return its rows as stored. Call ``fold`` first if ``rows`` depends on ``read``."""
        self.fold(batch_id)
        partition = f"{batch_id}-{batch_id}"
        self.table.overwrite_slice(rows, partition, gathered)
        return self.table.read_slices([partition]).drop("batches")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only batches earlier than ``before``, which must be the current or next batch ID."""
        partitions = [
            name
            for name in self._complete()
            if before is None or _parse_batch_range(name).stop <= before
        ]
        return self.table.read_slices(partitions).drop("batches")

    def fold(self, batch_id: int) -> None:
        """Compact the partitions that are due at the start of this batch, resuming any interrupted attempt."""
        level_sizes = [self._fan_in**level for level in range(1, COMPACTION_LEVELS + 1)]
        batch_count = max(
            (size for size in level_sizes if batch_id % size == 0), default=0
        )
        if not batch_count or not batch_id:
            return
        target = f"{batch_id - batch_count}-{batch_id - 1}"
        if not self._is_complete(target):
            sources = [
                name for name in self._complete() if _is_strict_subrange(name, target)
            ]
            self.table.overwrite_slice(self.table.read_slices(sources), target)
            set_marker(self.table.spark, f"{self._markers}/{target}")
        for name in self.table.slices():
            if _is_strict_subrange(name, target):
                self.table.drop_slice(name)

    def _is_complete(self, name: str) -> bool:
        return len(_parse_batch_range(name)) == 1 or path_exists(
            self.table.spark, f"{self._markers}/{name}"
        )

    def _complete(self) -> list[str]:
        """Return the partitions that together hold every row exactly once, even during compaction."""
        names = [name for name in self.table.slices() if self._is_complete(name)]
        return [
            name
            for name in names
            if not any(_is_strict_subrange(name, other) for other in names)
        ]


def _parse_batch_range(name: str) -> range:
    first, last = map(int, name.split("-"))
    return range(first, last + 1)


def _is_strict_subrange(name: str, other: str) -> bool:
    return (
        name != other
        and _parse_batch_range(name)[0] in _parse_batch_range(other)
        and _parse_batch_range(name)[-1] in _parse_batch_range(other)
    )
