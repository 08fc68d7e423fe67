"""Stream deduplication that handles arbitrarily late duplicates."""

import datetime
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import date_literal, month_start, utc_date
from tallystar.operators.combine import union_all
from tallystar.warehouse.batches import BatchTable
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse


@dataclass(frozen=True)
class NewArrivals:
    """The rows first seen in a batch, and the UTC date range that contains them."""

    rows: DataFrame
    first_day: datetime.date | None
    last_day: datetime.date | None


class ArrivalLog:
    """A table that stores the first occurrence of each row under the ID of the batch it arrived in.

    Rows with the same ID are duplicates and share a timestamp. A batch is therefore compared only with stored
    rows in its own date range, and the table layout lets Spark skip the rest. Unlike the state of a streaming
    ``dropDuplicates``, the log is not limited by executor capacity. Each batch is shuffled once, range-partitioned
    by ID, and each task sorts and writes its own range; no task keeps a hash table of the rows it has read.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        id_column: str,
        time_column: str,
    ):
        spec = TableSpec(
            name, columns, (id_column,), cluster_by=("arrival_day", id_column)
        )
        self.columns = spec.schema.names
        self._id_column = id_column
        self._time_column = time_column
        partitioned_spec = spec.with_columns("arrival_day DATE NOT NULL").by_month(
            "arrival_day"
        )
        self._table = BatchTable(warehouse, partitioned_spec)

    def admit(self, batch: DataFrame, batch_id: int) -> NewArrivals:
        """Deduplicate the batch, then store and return the rows not seen in earlier batches."""
        self._table.fold(batch_id)
        day = utc_date(self._time_column)
        first_day, last_day = batch.agg(F.min(day), F.max(day)).first()
        df = batch.select(*self.columns, F.lit(True).alias("is_new"))
        if batch_id > 0:
            existing = self.between(first_day, last_day, batch_id - 1)
            df = union_all(
                [df, existing.select(self._id_column, F.lit(False).alias("is_new"))]
            )
        id_window = Window.partitionBy(self._id_column).orderBy("is_new", *self.columns)
        is_duplicate = reduce(
            and_,
            (
                F.lag(name).over(id_window).eqNullSafe(F.col(name))
                for name in df.columns
            ),
        )
        is_first = F.first("is_new").over(id_window) & ~is_duplicate
        new_rows = (
            df.repartitionByRange(self._id_column)
            .withColumn("is_first", is_first)
            .filter("is_first")
        )
        stored = self._table.write(
            new_rows.withColumn("arrival_day", day), batch_id, gathered=True
        )
        return NewArrivals(stored.select(*self.columns), first_day, last_day)

    def between(
        self,
        first_day: datetime.date | None,
        last_day: datetime.date | None,
        batch_id: int,
        margin: int = 0,
    ) -> DataFrame:
        """Read the rows in the date range, extended by ``margin`` days on each side, as of ``batch_id`` inclusive."""
        start = F.date_sub(date_literal(first_day), margin)
        end = F.date_add(date_literal(last_day), margin)
        pruned = self._table.read(before=batch_id + 1).filter(
            F.col("month_start").between(month_start(start), end)
        )
        return pruned.filter(F.col("arrival_day").between(start, end)).select(
            *self.columns
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self.columns)


def create_entry_log(warehouse: Warehouse, columns: str) -> ArrivalLog:
    """Create a time entry log with the given columns plus ``entry_id`` and ``logged_at``."""
    schema = f"entry_id BIGINT NOT NULL, {columns}, logged_at TIMESTAMP NOT NULL"
    return ArrivalLog(warehouse, "entry_arrivals", schema, "entry_id", "logged_at")
