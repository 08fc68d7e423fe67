"""Initial load of the star schema that can be interrupted and resumed at any point."""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import ValidationError
from tallystar.functions.measures import sum_logged_hours, total
from tallystar.jobs import job
from tallystar.operators.combine import join_lookup
from tallystar.operators.facts import StarSchema, build_star_schema
from tallystar.runtime import run_writes_concurrently
from tallystar.sources.tables import read_exports_parallelized
from tallystar.warehouse.specs import FACT, MONTHLY_FACT, NAME_DIMENSIONS, TableSpec
from tallystar.warehouse.star import StoredStar, validate_star
from tallystar.warehouse.tables import Warehouse

LOAD_JOURNAL = TableSpec(
    "load_journal", "step STRING NOT NULL, finished_at TIMESTAMP NOT NULL"
)
STAGED_FACT = replace(MONTHLY_FACT, name="staged_fact", cluster_by=())

_CLAIMED = "claimed"
_STAGED = "staged"

Writes = dict[str, Callable[[], None]]


class ResumableLoad:
    """Loads an empty database in journaled steps: one per dimension, then one per month of facts.

    Steps are idempotent: each overwrites its own table or partitions and is journaled afterwards. A step interrupted
    at any point before it is journaled is rerun without losing or duplicating rows. The facts are built once into a
    staging table partitioned by month, so each monthly step reads only its partition and a restart skips the join.
    """

    def __init__(self, warehouse: Warehouse, fact_spec: TableSpec = FACT):
        self.spark = warehouse.spark
        self.stored = StoredStar(warehouse, fact_spec)
        self.journal = warehouse.table(LOAD_JOURNAL)
        self.staged = warehouse.table(STAGED_FACT)
        self._journal_lock = Lock()

    def run(self, star: StarSchema, max_writes: int | None = None) -> list[str]:
        """Run the pending writes for a validated star schema and return their step names.

        Args:
            max_writes: Maximum number of writes to run, for example to fit within a maintenance window.
        """
        completed_steps = {row.step for row in self.journal.read().collect()}
        if _CLAIMED not in completed_steps:
            self._perform(_CLAIMED, self._require_empty)
        executed_steps = []
        for phase in (
            self._dimension_writes,
            partial(self._fact_writes, is_staged=_STAGED in completed_steps),
        ):
            write_limit = (
                None if max_writes is None else max_writes - len(executed_steps)
            )
            writes = phase(star) if write_limit != 0 else {}
            pending_steps = [step for step in writes if step not in completed_steps][
                :write_limit
            ]
            run_writes_concurrently(
                self.spark,
                {
                    step: partial(self._perform, step, writes[step])
                    for step in pending_steps
                },
            )
            executed_steps += pending_steps
        if len(executed_steps) != max_writes and self.staged.slices():
            self.staged.clear()
        return executed_steps

    def _dimension_writes(self, star: StarSchema) -> Writes:
        tables = self.stored.dimensions
        return {
            table.spec.name: partial(table.overwrite, star[table.spec.name])
            for table in tables
        }

    def _fact_writes(self, star: StarSchema, is_staged: bool) -> Writes:
        if not is_staged:
            self._perform(_STAGED, partial(self.staged.overwrite, star[FACT.name]))

        def copy_month(month: str) -> None:
            self.stored.fact.overwrite_partitions(self.staged.read_slices([month]))

        return {
            f"{FACT.name}/{month[:7]}": partial(copy_month, month)
            for month in sorted(self.staged.slices())
        }

    def _require_empty(self) -> None:
        tables = self.stored.read().items()
        if non_empty_tables := [
            name for name, df in tables if df.inputFiles() and not df.isEmpty()
        ]:
            raise ValidationError(
                f"A resumable load would replace the rows already in {', '.join(non_empty_tables)}"
            )

    def _perform(self, step: str, action: Callable[[], None]) -> None:
        action()
        record = self.spark.sql(
            "SELECT :step AS step, now() AS finished_at", {"step": step}
        )
        # Concurrent appends to the same directory would delete each other's temporary files.
        with self._journal_lock:
            self.journal.append(record)


def compute_daily_control_totals(star: StarSchema) -> DataFrame:
    """Compute daily totals of fact rows, distinct keys, hours, and rows after joining all five name dimensions.

    A difference between ``resolved_rows`` and ``fact_rows`` indicates missing or duplicate dimension rows.
    """
    id_columns = [dimension.id_column for dimension in NAME_DIMENSIONS]
    key_totals = (
        star[FACT.name]
        .groupBy("date", "work_tracking_id", *id_columns)
        .agg(F.count("*").alias("rows"), sum_logged_hours())
    )
    for dimension in NAME_DIMENSIONS:
        id_counts = (
            star[dimension.name]
            .groupBy(dimension.id_column)
            .agg(F.count("*").alias(dimension.name))
        )
        key_totals = join_lookup(key_totals, id_counts, [dimension.id_column])
    joined_row_count = math.prod(
        (F.col(dimension.name) for dimension in NAME_DIMENSIONS), start=F.col("rows")
    )
    return key_totals.groupBy("date").agg(
        F.sum("rows").alias("fact_rows"),
        F.count_distinct("work_tracking_id").alias("distinct_keys"),
        sum_logged_hours(),
        total(joined_row_count).alias("resolved_rows"),
    )


@job
def resume_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a star schema load halfway through the dimensions, resume it, and return daily control totals."""
    warehouse = Warehouse.scratch(spark, "star")
    star = validate_star(build_star_schema(*read_exports_parallelized(spark, data_dir)))
    ResumableLoad(warehouse, MONTHLY_FACT).run(star, max_writes=3)
    resumed_load = ResumableLoad(warehouse, MONTHLY_FACT)
    resumed_load.run(star)
    return compute_daily_control_totals(resumed_load.stored.read())
