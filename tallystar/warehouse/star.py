"""Storage for the star schema: six dimension tables and one fact table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.measures import total
from tallystar.operators.combine import create_literal_df, union_all
from tallystar.operators.facts import StarSchema
from tallystar.operators.validation import (
    check_schemas,
    find_null_violations,
    require_no_violations,
)
from tallystar.runtime import run_writes_concurrently
from tallystar.warehouse.specs import DIMENSION_TABLES, FACT, STAR_TABLES, TableSpec
from tallystar.warehouse.tables import Table, Warehouse

WRITE_MODES = {"append": Table.append, "overwrite": Table.overwrite}


def validate_star(star: StarSchema) -> StarSchema:
    """Check the columns, types and NOT NULL constraints of all seven tables and return ``star``. Nothing is cached."""
    check_schemas(star, STAR_TABLES)
    require_no_violations(find_null_violations(star, STAR_TABLES))
    return star


class StoredStar:
    """The seven star schema tables in a warehouse, created if they do not exist.

    Args:
        fact_spec: The fact table's storage layout.
        numbered: Whether to partition every table by ``load_no``, as ``write_load`` requires.
    """

    def __init__(
        self, warehouse: Warehouse, fact_spec: TableSpec = FACT, numbered: bool = False
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        specs = [
            spec.sliced_by("load_no") if numbered else spec
            for spec in (*DIMENSION_TABLES, fact_spec)
        ]
        table_factories = {
            base.name: partial(warehouse.table, spec)
            for base, spec in zip(STAR_TABLES, specs)
        }
        self.tables: dict[str, Table] = run_writes_concurrently(
            self.spark, table_factories
        )
        *self.dimensions, self.fact = self.tables.values()

    def load(self, star: StarSchema, mode: str = "append") -> None:
        """Validate a star schema, then write it. If validation fails, nothing is written."""
        self.write(validate_star(star), mode)

    def write(
        self, star: StarSchema, mode: str = "append", gathered: bool = False
    ) -> None:
        """Append to the tables, or overwrite all seven or none. A ``WriteError`` lists each table that failed.

        Set ``gathered`` if the fact table has been ``staged``, to write it without a shuffle.
        """
        if mode == "overwrite":
            self.warehouse.replace(
                {table: star[name] for name, table in self.tables.items()}, gathered
            )
        else:
            self._dimensions_then_fact(
                star, partial(WRITE_MODES[mode], gathered=gathered)
            )

    def write_load(self, star: StarSchema, load_no: int) -> None:
        """Write a star schema to each table's ``load_no`` partition, overwriting any output from a failed attempt."""
        self._dimensions_then_fact(star, partial(Table.overwrite_slice, value=load_no))

    def _dimensions_then_fact(
        self, star: StarSchema, write_fn: Callable[[Table, DataFrame], None]
    ) -> None:
        """Write the dimensions before the fact table, so that a failure cannot leave orphaned foreign keys."""
        writes = {
            name: partial(write_fn, table, star[name])
            for name, table in self.tables.items()
        }
        fact_write = {FACT.name: writes.pop(FACT.name)}
        run_writes_concurrently(self.spark, writes)
        run_writes_concurrently(self.spark, fact_write)

    def read(self) -> StarSchema:
        return {name: table.read() for name, table in self.tables.items()}

    def summary(self) -> DataFrame:
        """Return each stored table's row count, distinct key count, and minimum and maximum key."""
        tables = self.tables.values()
        keys_df = union_all(
            table.read()
            .select(F.lit(table.spec.name), F.col(*table.spec.key).cast("string"))
            .toDF("table_name", "key")
            for table in tables
        )
        table_names_df = create_literal_df(
            self.spark, [(table.spec.name,) for table in tables], "table_name STRING"
        )
        return (
            union_all([keys_df.groupBy("table_name", "key").count(), table_names_df])
            .groupBy("table_name")
            .agg(
                total("count").alias("row_count"),
                F.count("key").alias("distinct_keys"),
                F.min("key").alias("min_key"),
                F.max("key").alias("max_key"),
            )
        )
