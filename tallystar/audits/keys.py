"""Audit the star schema's keys for uniqueness, hash collisions and referential integrity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.keys import composite_key, fact_key_text, surrogate_key
from tallystar.functions.measures import sum_logged_hours, total
from tallystar.jobs import job
from tallystar.operators.cleaning import valid_allocations, get_valid_entries
from tallystar.operators.combine import join_lookup, create_literal_df, union_all
from tallystar.operators.dimensions import build_dimension_tables, union_dimensions
from tallystar.operators.facts import allocation_ids
from tallystar.rules import ASSIGNMENT_KEYS
from tallystar.sources.tables import read_exports
from tallystar.warehouse.specs import DIMENSION_TABLES, FACT, NAME_DIMENSIONS

AUDITED_WIDTHS = (6, 8, 10, 15, 64)

_WORK_GRAIN = [*ASSIGNMENT_KEYS, "task", "work_date"]


def _add_fact_ids(allocations: DataFrame, entry_totals: DataFrame) -> DataFrame:
    """Add the fact table's ids to entries aggregated by assignment, task and day, with one row per planned role."""
    roles = (
        valid_allocations(allocations)
        .groupBy(*ASSIGNMENT_KEYS, "job_role")
        .agg(F.count("*").alias("allocation_rows"))
    )
    joined = join_lookup(
        entry_totals,
        roles.withColumns(allocation_ids()).hint("shuffle_hash"),
        ASSIGNMENT_KEYS,
        "inner",
    )
    return joined.withColumns(
        {"task_id": surrogate_key("task"), "date": F.col("work_date")}
    )


def count_fact_references(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the fact table's five ids and date, with a ``fact_rows`` count instead of the individual rows."""
    # Most groups have one row, so map-side aggregation would make each task hold its whole input split in memory.
    keyed = _add_fact_ids(
        allocations,
        get_valid_entries(entries)
        .repartition(*_WORK_GRAIN)
        .groupBy(*_WORK_GRAIN)
        .count(),
    )
    return keyed.withColumn("fact_rows", F.col("count") * F.col("allocation_rows"))


def find_duplicate_fact_keys(allocations: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``work_tracking_id`` values shared by multiple fact rows, with summary statistics for each."""
    entry_totals = (
        get_valid_entries(entries)
        .groupBy(*_WORK_GRAIN, "entry_id", "billable")
        .agg(F.count("*").alias("copies"), sum_logged_hours())
    )
    facts = _add_fact_ids(allocations, entry_totals).select(
        composite_key().alias("work_tracking_id"),
        (F.col("copies") * F.col("allocation_rows")).alias("fact_rows"),
        (F.col("hours_logged") * F.col("allocation_rows")).alias("hours_logged"),
        "billable",
    )
    key_stats = facts.groupBy("work_tracking_id").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.count("*").alias("distinct_entries"),
        sum_logged_hours(),
        (F.min("billable") != F.max("billable")).alias("mixed_billable"),
    )
    return key_stats.filter("fact_rows > 1")


def count_key_collisions(
    key_texts: DataFrame, tables: Sequence[str], widths: Sequence[int] = AUDITED_WIDTHS
) -> DataFrame:
    """Count truncated-hash collisions among distinct ``key_text`` values, per table and key width.

    Values that collide at any width also collide at the smallest. Repartitioning once by the shortest hash prefix
    therefore lets deduplication and collision detection at every width run without another shuffle.
    """
    digest = F.sha2("key_text", 256)
    partitioned = key_texts.withColumn(
        "narrowest", F.substring(digest, 1, min(widths))
    ).repartition("narrowest")
    hashes = partitioned.distinct().select(
        "table_name", "narrowest", digest.alias("hash")
    )
    window = Window.partitionBy("narrowest", "table_name").orderBy("hash")
    lag_cols = {
        f"hash_{offset}": F.lag("hash", offset).over(window) for offset in (1, 2)
    }
    hashes_by_width = hashes.withColumns(lag_cols).withColumn(
        "key_width", F.explode(F.lit(list(widths)))
    )
    # A key's first value matches no preceding hash prefix and its second matches one, which avoids grouping by key.
    match_count = sum(
        F.left(name, "key_width").eqNullSafe(F.left("hash", "key_width")).cast("int")
        for name in lag_cols
    )
    keys = hashes_by_width.withColumn("sharing", match_count)

    expected_groups = [(table, width) for table in tables for width in widths]
    placeholder_rows = create_literal_df(
        key_texts.sparkSession, expected_groups, "table_name STRING, key_width BIGINT"
    )
    return (
        union_all([keys.select(*placeholder_rows.columns, "sharing"), placeholder_rows])
        .groupBy(*placeholder_rows.columns)
        .agg(
            F.count("sharing").alias("distinct_texts"),
            F.count_if(F.col("sharing") == 0).alias("distinct_keys"),
            F.count_if(F.col("sharing") == 1).alias("colliding_keys"),
        )
    )


def check_referential_integrity(
    dimensions: Mapping[str, DataFrame], facts: DataFrame
) -> DataFrame:
    """Count unreferenced members and orphaned fact rows for each dimension.

    Both sides are unioned and counted by key, which checks all six foreign keys in one scan of the
    facts. If present, the ``fact_rows`` column gives the number of facts each row represents.
    """
    keys = {spec.name: F.col(*spec.key).cast("string") for spec in DIMENSION_TABLES}
    weight = F.col("fact_rows") if "fact_rows" in facts.columns else F.lit(1)
    fact_refs = facts.select(
        weight.alias("facts"), *[key.alias(name) for name, key in keys.items()]
    )
    members = [
        dimensions[name].select(
            F.lit(name).alias("dimension"), key.alias("key"), F.lit(1).alias("members")
        )
        for name, key in keys.items()
    ]
    placeholder_rows = create_literal_df(
        facts.sparkSession, [(name,) for name in keys], "dimension STRING"
    )
    unioned = union_all(
        [
            fact_refs.unpivot("facts", list(keys), "dimension", "key"),
            *members,
            placeholder_rows,
        ]
    )
    key_counts = unioned.groupBy("dimension", "key").agg(
        total("members").alias("members"), total("facts").alias("facts")
    )
    is_orphan = (F.col("members") == 0) & (F.col("facts") > 0)
    return key_counts.groupBy("dimension").agg(
        total("members").alias("member_rows"),
        total(F.when(F.col("facts") == 0, F.col("members"))).alias("unused_members"),
        total(F.when(is_orphan, F.col("facts"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )


@job
def repeated_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fact keys, whose rows an upsert on that key would incorrectly collapse."""
    return find_duplicate_fact_keys(*read_exports(spark, data_dir))


@job
def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count truncated-hash collisions at several key widths, to help choose a safe width for a large star schema."""
    allocations, entries = read_exports(spark, data_dir)
    member_names = union_dimensions(
        build_dimension_tables(allocations, entries)
    ).select("dimension", "member_name")
    fact_keys = count_fact_references(allocations, entries).select(
        F.lit(FACT.name), fact_key_text()
    )
    tables = [*(dimension.name for dimension in NAME_DIMENSIONS), FACT.name]
    return count_key_collisions(
        member_names.union(fact_keys).toDF("table_name", "key_text"), tables
    )


@job
def star_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema's implicit foreign keys for orphaned facts and unreferenced dimension rows."""
    allocations, entries = read_exports(spark, data_dir)
    return check_referential_integrity(
        build_dimension_tables(allocations, entries),
        count_fact_references(allocations, entries),
    )
