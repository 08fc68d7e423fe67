"""Parquet tables in the Spark catalog, created and written according to their table specs."""

import secrets
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import WriteError
from tallystar.functions.quoting import identifier, literal
from tallystar.operators.combine import create_literal_df
from tallystar.runtime import (
    LISTING_TASKS,
    PARQUET_CODEC,
    qualify_path,
    capped_conf,
    get_listing_parallelism,
    materialize,
    list_folder,
    path_exists,
    default_conf,
    run_writes_concurrently,
    new_scratch_path,
    set_marker,
)
from tallystar.warehouse.specs import TableSpec

_STATIC_OVERWRITE = "WITH ('partitionOverwriteMode' = 'static')"
_DYNAMIC_OVERWRITE = "WITH ('partitionOverwriteMode' = 'dynamic')"

_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": PARQUET_CODEC,
    # Keep AQE from coalescing a small load into one task that writes hundreds of files sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}
# Each task sorts its entire input. Rows are 10x larger in memory than in Parquet, and 5x larger than in a shuffle.
_TASK_INPUT_LIMITS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


class Table:
    """A catalog table. Writes resolve columns by name, cast them to the schema and enforce ``NOT NULL``.

    Writes shuffle by the partition columns unless ``gathered`` indicates that each partition's rows are already
    co-located, e.g. when read from a table with the same layout. This affects only the file count, never the data.

    A *slice* is a top-level partition: all rows with the same value in the first partition column.
    """

    def __init__(self, warehouse: "Warehouse", spec: TableSpec, suffix: str = ""):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{identifier(warehouse.database)}.{identifier(spec.name + suffix)}"

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        # Streaming queries write through their own session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.spec.schema.names)

    def read_slices(self, values: Collection[str]) -> DataFrame:
        """Read the top-level partitions with the given string values, without listing or scanning the others."""
        field = self.spec.schema[self.spec.partition_by[0]]
        literals = [
            f"CAST({literal(value)} AS {field.dataType.simpleString()})"
            for value in values
        ]
        return self.read().filter(
            f"{identifier(field.name)} IN ({', '.join(literals)})"
            if literals
            else "false"
        )

    def append(self, df: DataFrame, gathered: bool = False) -> None:
        """Append rows, using a unique attempt directory to avoid committing files left by a killed write."""
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        self._insert(
            f"INSERT INTO {self.name} WITH ({attempt_option})",
            df,
            () if gathered else self.spec.partition_by,
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` may read from the table, and a failed write leaves it unchanged."""
        self.warehouse.replace({self: df})

    def clear(self) -> None:
        """Remove all rows."""
        empty = create_literal_df(self.spark, [], self.spec.columns)
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {_STATIC_OVERWRITE} BY NAME SELECT * FROM {{rows}}",
            rows=empty,
        )

    def overwrite_partitions(self, df: DataFrame, gathered: bool = False) -> None:
        """Dynamically overwrite only the partitions present in ``df``, committing once all are written."""
        rebalance_by = () if gathered else self.spec.partition_by
        self._insert(
            f"INSERT OVERWRITE {self.name} {_DYNAMIC_OVERWRITE}", df, rebalance_by
        )

    def overwrite_slice(
        self, df: DataFrame, value: object, gathered: bool = False
    ) -> None:
        """Overwrite the top-level partition ``value`` with ``df``. An empty ``df`` clears the partition."""
        partition_col, *subpartition_cols = self.spec.partition_by
        self.drop_slice(value)
        slice_df = df.withColumn(partition_col, F.lit(value))
        self._insert(
            f"INSERT OVERWRITE {self.name} {_DYNAMIC_OVERWRITE}",
            slice_df,
            () if gathered else subpartition_cols,
        )

    def overwrite_slices(
        self,
        df: DataFrame,
        values: Collection[str],
        gathered: bool = False,
        stage: bool = True,
    ) -> None:
        """Overwrite several top-level partitions, dropping those in ``values`` that have no rows in ``df``.

        With ``stage=False``, ``df`` is computed twice instead of written twice, which suits plans without a shuffle.
        """
        if values:
            df = staged(df, self.spec, gathered) if stage else df
            empty_slices = set(values) - self.slices_of(df)
            self.overwrite_partitions(df, gathered=gathered or stage)
            for value in empty_slices:
                self.drop_slice(value)

    def drop_slice(self, value: object, *subpartition_values: object) -> None:
        """Drop a top-level partition and its data if it exists, or only the given subpartition."""
        static_values = dict(zip(self.spec.partition_by, (value, *subpartition_values)))
        dynamic_cols = self.spec.partition_by[len(static_values) :]
        static_spec = ", ".join(
            f"{identifier(name)} = {literal(str(val))}"
            for name, val in static_values.items()
        )
        if not self.spark.sql(
            f"SHOW PARTITIONS {self.name} PARTITION ({static_spec})"
        ).take(1):
            return
        # DROP PARTITION alone keeps an external table's files, so the rows would reappear on partition recovery.
        target = ", ".join([static_spec, *map(identifier, dynamic_cols)])
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {_STATIC_OVERWRITE} PARTITION ({target}) BY NAME SELECT * FROM {{nothing}}",
            nothing=create_literal_df(self.spark, [], self.spec.columns).drop(
                *static_values
            ),
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({static_spec})"
        )

    def slices(self) -> set[str]:
        """Return the top-level partition values registered in the catalog, as strings."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}").coalesce(1)
        return set(
            partitions_df.agg(
                F.collect_set(F.regexp_extract("partition", "=([^/]*)", 1))
            ).first()[0]
        )

    def slices_of(self, df: DataFrame) -> set[str]:
        """Return the non-null top-level partition values in ``df``, as strings."""
        column = self.spec.partition_by[0]
        values_df = df.selectExpr(
            f"{self.spec.derived.get(column, identifier(column))} AS value"
        ).distinct()
        return {
            value
            for (value,) in values_df.select(F.col("value").cast("string")).collect()
            if value is not None
        }

    def _insert(
        self, statement: str, df: DataFrame, rebalance_by: Sequence[str]
    ) -> None:
        """Rebalance ``df``, sort it locally by the partition and cluster columns, and run the insert."""
        output_df = _rebalance(df, self.spec, rebalance_by)
        if sort_cols := [*self.spec.partition_by, *self.spec.cluster_by]:
            output_df = output_df.sortWithinPartitions(*sort_cols)
        with _apply_write_settings(df.sparkSession):
            df.sparkSession.sql(
                f"{statement} BY NAME SELECT * FROM {{rows}}", rows=output_df
            )


def staged(df: DataFrame, spec: TableSpec, gathered: bool = False) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so that writes can reuse it with ``gathered=True``."""
    with _apply_write_settings(df.sparkSession):
        return materialize(
            _rebalance(df, spec, () if gathered else spec.partition_by), spec.name
        )


def _rebalance(
    df: DataFrame, spec: TableSpec, rebalance_by: Sequence[str]
) -> DataFrame:
    """Conform and rebalance ``df``. Unlike repartitioning, this splits a skewed partition across tasks and files."""
    output_df = _conform_to_schema(df, spec)
    for partition_col in spec.partition_by[:-1]:
        # Catalyst would prune a constant column from the sort, and the writer would then substitute its own sort.
        output_df = output_df.withColumn(
            partition_col, F.explode(F.array(partition_col))
        )
    return output_df.hint("rebalance", *rebalance_by) if rebalance_by else output_df


def _conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the schema's columns. Parquet ignores ``NOT NULL``, so it is enforced here."""
    select_exprs = []
    for field in spec.schema:
        source_expr = spec.derived.get(field.name, identifier(field.name))
        expr = f"CAST({source_expr} AS {field.dataType.simpleString()})"
        if not field.nullable:
            message = literal(f"{spec.name}.{field.name} must not be null")
            expr = f"coalesce({expr}, raise_error({message}))"
        select_exprs.append(f"{expr} AS {identifier(field.name)}")
    return df.selectExpr(*select_exprs)


@contextmanager
def _apply_write_settings(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in {
            **_WRITE_SETTINGS,
            LISTING_TASKS: get_listing_parallelism(spark),
        }.items():
            stack.enter_context(default_conf(spark, key, value))
        for key, limit in _TASK_INPUT_LIMITS.items():
            stack.enter_context(capped_conf(spark, key, limit))
        yield


class Warehouse:
    """A catalog database, created if it does not exist.

    With a ``location``, tables are external and stored in subdirectories named after them, so a session whose
    catalog lacks a table recovers the data from earlier runs. Without one, the catalog manages the files.
    A replaced table is stored in a directory suffixed with its version ID (the ``edition`` table property).
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = qualify_path(spark, location) if location else None
        location_clause = f"LOCATION {literal(self.location)}" if self.location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} {location_clause}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty database in the shared scratch directory."""
        location = new_scratch_path(spark, label)
        return cls(spark, location.rsplit("/", 1)[1], location)

    def folder(self) -> str:
        """Return the database's storage location."""
        return (
            self.location
            or self.spark.catalog.getDatabase(identifier(self.database)).locationUri
        )

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table for ``spec``. An existing table is never altered to match the spec."""
        table = Table(self, spec)
        versions = (
            v
            for v in reversed(self._editions())
            if path_exists(self.spark, self._home(spec, v))
        )
        version = next(versions, "")
        if not self.spark.catalog.tableExists(table.name):
            self._create(table, version)
        elif (
            version
            and self.spark.sql(f"SHOW TBLPROPERTIES {table.name} ('edition')")
            .first()
            .value
            != version
        ):
            # An earlier run committed a new version but exited before this catalog was updated.
            self._switch(table, version)
        return table

    def replace(
        self, table_dfs: Mapping[Table, DataFrame], gathered: bool = False
    ) -> None:
        """Atomically replace the contents of several tables.

        New data is written concurrently to new directories while the old data stays readable. If any write fails, a
        ``WriteError`` lists every failed table. Otherwise one marker commits the version, then the catalog is updated.
        """
        version = f"_{len(self._editions()):08}_{secrets.token_hex(4)}"

        def stage_table(table: Table) -> None:
            staging_table = Table(self, table.spec, version)
            self._create(staging_table, version)
            staging_table.append(table_dfs[table], gathered)

        try:
            run_writes_concurrently(
                self.spark,
                {table.spec.name: partial(stage_table, table) for table in table_dfs},
            )
        except WriteError:
            for table in table_dfs:
                self._discard(Table(self, table.spec, version))
            raise
        set_marker(self.spark, f"{self.folder()}/_editions/{version}")
        for table in table_dfs:
            self._switch(table, version)

    def _editions(self) -> list[str]:
        return list_folder(self.spark, f"{self.folder()}/_editions")

    def _home(self, spec: TableSpec, version: str) -> str:
        return f"{self.folder()}/{spec.name}{version}"

    def _create(self, table: Table, version: str) -> None:
        spec = table.spec
        # NOT NULL is enforced on write instead: declaring it on a partition column makes Spark drop the cluster order.
        statement = f"CREATE TABLE IF NOT EXISTS {table.name} ({spec.schema.toNullable().toDDL()}) USING parquet"
        if spec.partition_by:
            statement += (
                f" PARTITIONED BY ({', '.join(map(identifier, spec.partition_by))})"
            )
        if spec.bucket_by:
            statement += f" CLUSTERED BY ({', '.join(map(identifier, spec.bucket_by))})"
            if spec.cluster_by:
                statement += (
                    f" SORTED BY ({', '.join(map(identifier, spec.cluster_by))})"
                )
            statement += f" INTO {spec.buckets} BUCKETS"
        if table_path := (self.location or version) and self._home(spec, version):
            statement += f" LOCATION {literal(table_path)} TBLPROPERTIES ('edition' = {literal(version)})"
        self.spark.sql(statement)
        if table_path and spec.partition_by and path_exists(self.spark, table_path):
            self.spark.catalog.recoverPartitions(table.name)

    def _switch(self, table: Table, version: str) -> None:
        staging_table = Table(self, table.spec, version)
        old_table = Table(self, table.spec, f"_before{version}")
        if not self.spark.catalog.tableExists(staging_table.name):
            self._create(staging_table, version)
        self.spark.sql(f"ALTER TABLE {table.name} RENAME TO {old_table.name}")
        self.spark.sql(f"ALTER TABLE {staging_table.name} RENAME TO {table.name}")
        self._discard(old_table)

    def _discard(self, table: Table) -> None:
        if self.spark.catalog.tableExists(table.name):
            table.clear()
            self.spark.sql(f"DROP TABLE {table.name}")
