"""Load the star schema from the raw tables: append, overwrite and quarantine invalid rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.operators.changes import current_entries
from tallystar.operators.combine import create_literal_df, union_all
from tallystar.operators.facts import build_star_schema
from tallystar.operators.quarantine import get_rejected_allocations, rejected_entries
from tallystar.rules import DEFAULT_RULES, Rules
from tallystar.runtime import run_writes_concurrently, spread
from tallystar.sources.tables import (
    ENTRY_CHANGES,
    TIME_ENTRIES,
    read_exports,
    read_exports_parallelized,
)
from tallystar.warehouse.specs import FACT, MONTHLY_FACT, TableSpec
from tallystar.warehouse.star import StoredStar, validate_star
from tallystar.warehouse.tables import Warehouse, staged

# Holds the raw columns of both exports; columns that are not in a row's source export are null.
QUARANTINE = TableSpec(
    "quarantine",
    f"""source_table STRING NOT NULL, reason STRING NOT NULL, {TIME_ENTRIES.schema},
        job_role STRING, start_date STRING, end_date STRING, estimated_hours STRING""",
    partition_by=("source_table",),
)


def build_quarantine_rows(
    allocations: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows from both exports that produce no fact rows, in the quarantine schema."""
    return union_all(
        [
            create_literal_df(allocations.sparkSession, [], QUARANTINE.columns),
            get_rejected_allocations(allocations, entries, rules).withColumn(
                "source_table", F.lit("allocations")
            ),
            rejected_entries(allocations, entries, rules).withColumn(
                "source_table", F.lit("time_entries")
            ),
        ]
    )


@job
def load_star_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the star schema to a new database twice and summarise the tables. Appends do not deduplicate."""
    stored_star = StoredStar(Warehouse.scratch(spark, "star"))
    star = validate_star(build_star_schema(*read_exports_parallelized(spark, data_dir)))
    star[FACT.name] = staged(star[FACT.name], FACT)
    stored_star.write(star, gathered=True)
    stored_star.write(star, gathered=True)
    return stored_star.summary()


@job
def load_star_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from dirty exports and return the quarantined rows with their rejection reasons."""
    allocations, entries = read_exports(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "star")
    stored_star = StoredStar(warehouse, MONTHLY_FACT)
    quarantine = warehouse.table(QUARANTINE)
    star = validate_star(build_star_schema(allocations, spread(entries)))
    rejected = build_quarantine_rows(allocations, entries)
    run_writes_concurrently(
        spark,
        {
            QUARANTINE.name: partial(quarantine.append, rejected),
            "star": partial(stored_star.write, star),
        },
    )
    return quarantine.read().select(
        "source_table", "entry_id", "client", "project", "person", "reason"
    )


@job
def refresh_star_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, overwrite it with the entry changes applied, and summarise the tables."""
    allocations, entries = read_exports(spark, data_dir)
    stored_star = StoredStar(Warehouse.scratch(spark, "star"), MONTHLY_FACT)
    stored_star.load(build_star_schema(allocations, spread(entries)))
    updated_entries = current_entries(entries, ENTRY_CHANGES.read(spark, data_dir))
    stored_star.load(build_star_schema(allocations, updated_entries), mode="overwrite")
    return stored_star.summary()
