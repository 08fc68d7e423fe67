"""Remove former staff and recalled deliveries from a stored star schema without reading the exports.

Both operations rewrite only the affected fact partitions and delete dimension members last. This preserves
referential integrity throughout, and an interrupted run can safely be retried.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import CALENDAR_END, utc_date
from tallystar.functions.keys import composite_key, surrogate_key
from tallystar.functions.measures import sum_logged_hours
from tallystar.jobs import job
from tallystar.operators.combine import join_lookup, create_literal_df, held
from tallystar.operators.dimensions import build_dimension, union_dimensions
from tallystar.operators.facts import StarSchema, build_star_schema
from tallystar.operators.gate import screened
from tallystar.plans.intake import extract_member_names
from tallystar.rules import DEFAULT_RULES, Rules
from tallystar.runtime import materialize, spread
from tallystar.sources.tables import DELIVERIES, read_exports_parallelized
from tallystar.warehouse.specs import (
    FACT,
    MONTHLY_FACT,
    NAME_DIMENSIONS,
    PERSONS,
    TableSpec,
)
from tallystar.warehouse.star import StoredStar
from tallystar.warehouse.tables import Warehouse

FORMER_STAFF = "Former Staff"
MEMBER_SOURCES = TableSpec(
    "member_sources",
    "dimension STRING NOT NULL, member_name STRING NOT NULL, delivery_id BIGINT NOT NULL",
    partition_by=("dimension",),
)


def find_inactive_persons(
    star: StarSchema, start_date: datetime.date, end_date: datetime.date = CALENDAR_END
) -> DataFrame:
    """Return the person dimension members with no fact rows in the inclusive date range."""
    active_ids = (
        star[FACT.name]
        .filter(F.col("date").between(start_date, end_date))
        .select("person_id")
        .distinct()
    )
    return star[PERSONS.name].join(active_ids, "person_id", "left_anti")


def anonymize_persons(
    stored_star: StoredStar, persons: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Reassign the given persons' facts to ``Former Staff``, clear their notes and delete their dimension rows.

    All hours are preserved. IDs and keys are also replaced because they could be recomputed from a name. ``persons``
    is evaluated several times while the star schema is modified, so it must not be a view over those tables.
    """
    dimension = stored_star.tables[PERSONS.name]
    fact = stored_star.fact
    placeholder_id = surrogate_key(F.lit(FORMER_STAFF), rules)
    ids_to_erase = persons.select("person_id").filter(
        F.col("person_id") != placeholder_id
    )
    placeholder = build_dimension(
        create_literal_df(stored_star.spark, [(FORMER_STAFF,)], "person STRING"),
        PERSONS,
        rules,
    )
    dimension.append(placeholder.join(dimension.read(), "person_id", "left_anti"))

    partition_rows = fact.read_slices(
        fact.slices_of(fact.read().join(held(ids_to_erase), "person_id", "left_semi"))
    )
    updated_rows = join_lookup(
        partition_rows,
        held(ids_to_erase.distinct().withColumn("is_erased", F.lit(True))),
        ["person_id"],
    )
    # Update the composite key last because it is derived from the new person_id.
    replacements = {
        "person_id": placeholder_id,
        "task_note": F.lit(None),
        "work_tracking_id": composite_key(rules),
    }
    for name, value in replacements.items():
        updated_rows = updated_rows.withColumn(
            name, F.when(F.col("is_erased"), value).otherwise(F.col(name))
        )
    fact.overwrite_partitions(updated_rows)

    remaining_persons = (
        dimension.read()
        .join(ids_to_erase, "person_id", "left_anti")
        .filter(F.col("person_id") != placeholder_id)
    )
    dimension.overwrite(remaining_persons.unionByName(placeholder))


class LineageTrackedStar:
    """A stored star schema that tracks the source deliveries of its fact rows and dimension members."""

    def __init__(self, warehouse: Warehouse, fact_spec: TableSpec = FACT):
        self.stored = StoredStar(
            warehouse, fact_spec.with_columns("delivery_id BIGINT NOT NULL")
        )
        self.sources = warehouse.table(MEMBER_SOURCES)

    def load(self, deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
        """Append the deliveries that pass validation."""
        intake = screened(deliveries, rules)
        self.sources.append(extract_member_names(intake, "delivery_id").distinct())
        self.stored.load(intake.star())

    def recall(self, deliveries: DataFrame) -> None:
        """Delete the fact rows for each ``delivery_id`` and any dimension members with no other source delivery."""
        recalled_ids = deliveries.select("delivery_id")
        fact = self.stored.fact
        affected_partitions = fact.slices_of(
            fact.read().join(recalled_ids, "delivery_id", "left_semi")
        )
        fact.overwrite_slices(
            fact.read_slices(affected_partitions).join(
                recalled_ids, "delivery_id", "left_anti"
            ),
            affected_partitions,
        )

        remaining_sources = self.sources.read().join(
            recalled_ids, "delivery_id", "left_anti"
        )
        replacements = {self.sources: remaining_sources}
        for dimension in NAME_DIMENSIONS:
            table = self.stored.tables[dimension.name]
            name_column = dimension.name_column
            retained_names = remaining_sources.filter(
                F.col("dimension") == dimension.name
            ).select(F.col("member_name").alias(name_column))
            replacements[table] = table.read().join(
                retained_names.distinct(), name_column, "left_semi"
            )
        self.stored.warehouse.replace(replacements)


def compute_member_usage(star: StarSchema) -> DataFrame:
    """Count the referencing ``fact_rows`` and sum ``hours_logged`` for each member of the five name dimensions."""
    id_columns = [
        F.col(dimension.id_column).alias(dimension.name)
        for dimension in NAME_DIMENSIONS
    ]
    references = star[FACT.name].unpivot(
        "hours_logged", id_columns, "dimension", "member_id"
    )
    usage = references.groupBy("dimension", "member_id").agg(
        F.count("*").alias("fact_rows"), sum_logged_hours()
    )
    return (
        union_dimensions(star)
        .distinct()
        .join(usage, ["dimension", "member_id"], "left")
        .fillna(0)
    )


@job
def erase_former_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, anonymize people with no work from 2025 on, and return the facts with all hours intact."""
    stored_star = StoredStar(Warehouse.scratch(spark, "star"), MONTHLY_FACT)
    stored_star.load(build_star_schema(*read_exports_parallelized(spark, data_dir)))
    inactive_ids = find_inactive_persons(
        stored_star.read(), datetime.date(2025, 1, 1)
    ).select("person_id")
    anonymize_persons(stored_star, materialize(inactive_ids, "former_staff"))
    star = stored_star.read()
    facts_with_names = star[FACT.name].join(
        held(star[PERSONS.name]), "person_id", "left"
    )
    return facts_with_names.select(*FACT.schema.names, "person_name")


@job
def roll_back_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, roll back those received in quarter-end months, and report the effect on each member."""
    deliveries = DELIVERIES.read(spark, data_dir)
    star = LineageTrackedStar(Warehouse.scratch(spark, "star"), MONTHLY_FACT)
    star.load(spread(deliveries))
    member_keys = ["dimension", "member_name", "member_id"]
    usage_before = materialize(
        compute_member_usage(star.stored.read()).selectExpr(
            *member_keys, "fact_rows AS rows_before"
        ),
        "usage",
    )
    star.recall(deliveries.filter(F.month(utc_date("received_at")).isin(3, 6, 9, 12)))
    return (
        usage_before.join(compute_member_usage(star.stored.read()), member_keys, "left")
        .selectExpr(
            *member_keys,
            "fact_rows IS NULL AS removed",
            "rows_before",
            "fact_rows AS rows_after",
            "hours_logged AS hours_after"
        )
        .fillna(0)
    )
