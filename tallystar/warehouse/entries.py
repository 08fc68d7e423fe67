"""The stored time entries, kept current by merging the change feed into them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.changes import first_versions, live, newer_versions
from tallystar.operators.combine import cluster_within_partitions
from tallystar.rules import ASSIGNMENT_KEYS
from tallystar.sources.tables import ENTRY_RAW_SCHEMA
from tallystar.warehouse.keyed import KeyedTable
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

CURRENT_ENTRIES = TableSpec(
    "current_entries",
    f"""entry_id BIGINT NOT NULL, {ENTRY_RAW_SCHEMA},
        version_at TIMESTAMP NOT NULL, change_id BIGINT, is_deleted BOOLEAN NOT NULL""",
    key=("entry_id",),
    cluster_by=("entry_id",),
)


class EntryStore:
    """Stores the latest version of every entry. A merge writes only the changed entries.

    Ranges of consecutive IDs share a bucket. Most changes affect recent entries, so a merge reads few buckets,
    and a late update to an old entry adds only that entry's bucket to the scan.
    """

    def __init__(self, warehouse: Warehouse):
        self.versions = KeyedTable(
            warehouse, CURRENT_ENTRIES, locality="shiftright(entry_id, 16)"
        )

    def is_seeded(self) -> bool:
        return self.versions.next_revision() > 0

    def seed(self, entries_df: DataFrame) -> None:
        """Load the initial version of each entry, unless the table is already seeded."""
        if not self.is_seeded():
            bucketed_df = cluster_within_partitions(
                entries_df, ASSIGNMENT_KEYS
            ).withColumn("bucket", F.expr(self.versions.bucket))
            self.seed_versions(
                first_versions(
                    bucketed_df.repartitionByRange("bucket", "entry_id"),
                    within=["bucket"],
                )
            )

    def seed_versions(self, versions_df: DataFrame) -> None:
        """Like ``seed``, but for initial versions that are already deduplicated and need no shuffle."""
        if not self.is_seeded():
            self.versions.upsert(versions_df, revision=0, gathered=True)

    def merge(self, changes_df: DataFrame) -> None:
        """Apply inserts, updates and deletes, ignoring duplicate or stale changes."""
        self.versions.upsert(
            newer_versions(self.versions.read(near=changes_df), changes_df)
        )

    def read(self) -> DataFrame:
        """Return the current, non-deleted entries with their raw string values."""
        return live(self.versions.read())
