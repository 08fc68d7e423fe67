"""Table specifications. A single spec defines a table's DDL, validation and storage layout."""

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    Attributes:
        name: The table's name within its database.
        columns: Column definitions as DDL. ``NOT NULL`` marks required columns.
        key: The columns that uniquely identify a row.
        partition_by: Partition columns, with one directory per value.
        cluster_by: Columns to sort by within each file, so that readers can skip row groups.
        derived: SQL expressions for columns computed from other columns at write time.
        bucket_by: Columns hashed to distribute rows into ``buckets`` files, so that joins on them avoid a shuffle.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    derived: dict[str, str] = field(default_factory=dict)
    bucket_by: tuple[str, ...] = ()
    buckets: int = 1

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    def with_columns(self, columns: str) -> "TableSpec":
        """Return a copy with additional columns."""
        return replace(self, columns=f"{self.columns}, {columns}")

    def by_month(self, date_column: str) -> "TableSpec":
        """Return a copy partitioned by month, for data where daily partitions would produce small files."""
        return replace(
            self.with_columns("month_start DATE NOT NULL"),
            partition_by=("month_start",),
            derived={**self.derived, "month_start": f"trunc({date_column}, 'month')"},
        )

    def sliced_by(
        self, partition_column: str, data_type: str = "BIGINT"
    ) -> "TableSpec":
        """Return a copy with a top-level partition per write, so that a retry overwrites its own output."""
        extended_spec = self.with_columns(f"{partition_column} {data_type} NOT NULL")
        return replace(
            extended_spec, partition_by=(partition_column, *self.partition_by)
        )


@dataclass(frozen=True)
class NameDimension:
    """A dimension of IDs and names, sourced from one column of ``allocations`` or ``entries``."""

    entity: str
    source: str
    source_column: str
    clustered: bool = False

    @property
    def name(self) -> str:
        return f"dim_{self.entity}s"

    @property
    def id_column(self) -> str:
        return f"{self.entity}_id"

    @property
    def name_column(self) -> str:
        return f"{self.entity}_name"

    @cached_property
    def spec(self) -> TableSpec:
        columns = (
            f"{self.id_column} STRING NOT NULL, {self.name_column} STRING NOT NULL"
        )
        key = (self.id_column,)
        return TableSpec(
            self.name, columns, key, cluster_by=key if self.clustered else ()
        )


CLIENTS = NameDimension("client", "allocations", "client")
PROJECTS = NameDimension("project", "allocations", "project", clustered=True)
PERSONS = NameDimension("person", "allocations", "person")
ROLES = NameDimension("role", "allocations", "job_role")
TASKS = NameDimension("task", "entries", "task", clustered=True)
NAME_DIMENSIONS = (CLIENTS, PROJECTS, PERSONS, ROLES, TASKS)

CALENDAR = TableSpec(
    "dim_time",
    """date DATE NOT NULL, day_of_week STRING NOT NULL, day_of_week_number BIGINT NOT NULL,
       day_of_month BIGINT NOT NULL, day_of_year BIGINT NOT NULL, week_of_year BIGINT NOT NULL,
       month BIGINT NOT NULL, month_name STRING NOT NULL, quarter BIGINT NOT NULL, year BIGINT NOT NULL,
       is_weekend BOOLEAN NOT NULL""",
    key=("date",),
)

# estimated_hours repeats on every entry of an allocation, so it must not be summed over this table.
FACT = TableSpec(
    "fact_work_tracking",
    """work_tracking_id STRING NOT NULL, client_id STRING NOT NULL, project_id STRING NOT NULL,
       person_id STRING NOT NULL, role_id STRING NOT NULL, task_id STRING NOT NULL, date DATE NOT NULL,
       task_note STRING, hours_logged DOUBLE NOT NULL, estimated_hours DOUBLE, billable BOOLEAN NOT NULL,
       start_date DATE NOT NULL, end_date DATE NOT NULL""",
    key=("work_tracking_id",),
    partition_by=("date",),
    cluster_by=("project_id", "client_id", "person_id", "task_id"),
)
MONTHLY_FACT = FACT.by_month("date")

DIMENSION_TABLES = (*(dimension.spec for dimension in NAME_DIMENSIONS), CALENDAR)
STAR_TABLES = (*DIMENSION_TABLES, FACT)
