"""Quarantine for raw rows excluded from the fact table, each tagged with its first rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.cleaning import (
    allocation_error,
    entry_error,
    valid_allocations,
    get_valid_entries,
)
from tallystar.operators.combine import join_lookup, cluster_within_partitions
from tallystar.rules import ASSIGNMENT_KEYS, DEFAULT_RULES, Rules


def get_rejected_allocations(
    allocations: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return raw allocations that are invalid or ``unmatched`` by any valid entry, with the rejection ``reason``."""
    return _get_rejected_rows(
        allocations, allocation_error(rules), get_valid_entries(entries, rules)
    )


def rejected_entries(
    allocations: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return raw entries that are invalid or ``unmatched`` by any valid allocation, with the rejection ``reason``."""
    return _get_rejected_rows(
        entries, entry_error(rules), valid_allocations(allocations, rules)
    )


def _get_rejected_rows(
    df: DataFrame, error: Column, reference_df: DataFrame
) -> DataFrame:
    lookup_df = (
        reference_df.select(*ASSIGNMENT_KEYS)
        .distinct()
        .withColumn("is_matched", F.lit(True))
    )
    joined_df = join_lookup(
        cluster_within_partitions(df, ASSIGNMENT_KEYS).withColumn("reason", error),
        lookup_df,
        ASSIGNMENT_KEYS,
    )
    rejected_df = joined_df.filter("reason IS NOT NULL OR is_matched IS NULL")
    return rejected_df.fillna("unmatched", ["reason"]).drop("is_matched")
