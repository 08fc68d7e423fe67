"""Audit the raw exports for missing values, unparseable values, spelling variants and duplicate entries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import seconds_between
from tallystar.functions.keys import fingerprint
from tallystar.functions.measures import most_frequent, total
from tallystar.functions.text import normal_name
from tallystar.functions.values import is_missing, read_text
from tallystar.jobs import job
from tallystar.operators.cleaning import (
    ALLOCATION_NAME_COLUMNS,
    ENTRY_NAME_COLUMNS,
    COLUMN_PARSERS,
    get_valid_entries,
)
from tallystar.operators.combine import join_lookup, create_literal_df, union_all
from tallystar.runtime import spread
from tallystar.sources.tables import (
    ALLOCATION_COLUMNS,
    ENTRY_COLUMNS,
    TIME_ENTRIES,
    read_exports,
)

# Maps each table name to its DataFrame and the string columns to audit.
TextColumns = Mapping[str, tuple[DataFrame, Sequence[str]]]


def _unpivot_tables(tables: TextColumns) -> DataFrame:
    """Unpivot to one row per cell, so a single scan of each table covers all its columns."""
    return union_all(
        df.unpivot([], list(columns), "column_name", "value").withColumn(
            "table_name", F.lit(table)
        )
        for table, (df, columns) in tables.items()
    )


def profile_columns(tables: TextColumns) -> DataFrame:
    """Profile each string column: row, missing, unparseable and distinct counts, max length and most frequent value.

    Rows are grouped by value first, so each distinct value is parsed only once.
    """
    cells = _unpivot_tables(tables)
    group_keys = ["table_name", "column_name"]
    value_counts = (
        cells.groupBy(*group_keys, "value")
        .count()
        .withColumn("value", read_text("value"))
    )
    expected_groups = [
        (table, name) for table, (_, columns) in tables.items() for name in columns
    ]
    placeholder_rows = create_literal_df(
        cells.sparkSession, expected_groups, "table_name STRING, column_name STRING"
    )

    non_null_count = F.when(F.isnotnull("value"), F.col("count"))
    is_unparseable = F.coalesce(
        *[
            F.when(F.col("column_name") == name, parser("value").isNull())
            for name, parser in COLUMN_PARSERS.items()
        ]
    )
    return (
        union_all([value_counts, placeholder_rows])
        .groupBy(*group_keys)
        .agg(
            total("count").alias("row_count"),
            (total("count") - total(non_null_count)).alias("missing_rows"),
            total(F.when(is_unparseable, non_null_count)).alias("unreadable_rows"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).cast("long").alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.coalesce(F.max(non_null_count), F.lit(0)).alias("top_rows"),
        )
    )


def count_spellings(tables: TextColumns) -> DataFrame:
    """Count ``source_rows`` per ``name_kind`` (source column) and exact ``spelling``, and add its ``normal_name``."""
    names = _unpivot_tables(tables).selectExpr(
        "column_name AS name_kind", "value AS spelling"
    )
    spelling_counts = names.groupBy("name_kind", "spelling").agg(
        F.count("*").alias("source_rows")
    )
    return spelling_counts.filter(~is_missing("spelling")).select(
        "name_kind",
        "spelling",
        normal_name("spelling").alias("normal_name"),
        "source_rows",
    )


def find_spelling_variants(spellings: DataFrame) -> DataFrame:
    """Return spellings that normalise to the same name, along with the most frequent spelling in each group."""
    group_keys = ["name_kind", "normal_name"]
    groups = spellings.groupBy(*group_keys).agg(
        most_frequent("spelling", "source_rows").alias("preferred_spelling"),
        F.count("*").alias("variants"),
    )
    return join_lookup(
        spellings, groups.filter("variants > 1").drop("variants"), group_keys, "inner"
    )


def find_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Return valid entries that duplicate an earlier entry on all eight columns but have a different id."""
    # Adding zero normalises -0.0 to 0.0; otherwise the two would produce different fingerprints.
    valid_entries = get_valid_entries(entries).withColumn(
        "hours_logged", F.col("hours_logged") + 0.0
    )
    content_hash = fingerprint(*ENTRY_COLUMNS).alias("work")
    hashed_entries = valid_entries.select(
        content_hash, "logged_at", "entry_id", "hours_logged"
    ).distinct()
    groups = hashed_entries.groupBy("work").agg(
        F.min(F.struct("logged_at", "entry_id")).alias("original"),
        F.count("*").alias("entries"),
    )
    duplicates = join_lookup(
        hashed_entries, groups.filter("entries > 1"), ["work"], "inner"
    )
    # A plain inequality would push a null filter down to only one side of the join, hashing the entries twice.
    return duplicates.filter("entry_id IS DISTINCT FROM original.entry_id").select(
        "entry_id",
        F.col("original.entry_id").alias("original_entry_id"),
        "hours_logged",
        seconds_between("original.logged_at", "logged_at").alias("seconds_after"),
    )


@job
def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in both exports for review before loading."""
    allocations, entries = read_exports(spark, data_dir)
    return profile_columns(
        {
            "allocations": (allocations, ALLOCATION_COLUMNS),
            "time_entries": (entries, ENTRY_COLUMNS),
        }
    )


@job
def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that get separate ids despite differing only in case, spacing or Unicode form."""
    allocations, entries = read_exports(spark, data_dir)
    tables = {
        "allocations": (allocations, [*ALLOCATION_NAME_COLUMNS, "task"]),
        "time_entries": (entries, ENTRY_NAME_COLUMNS),
    }
    return find_spelling_variants(count_spellings(tables))


@job
def double_logged_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate time entries with different entry ids, which could be billed twice."""
    return find_duplicate_entries(spread(TIME_ENTRIES.read(spark, data_dir)))
