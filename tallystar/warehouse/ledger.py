"""A persistent ledger of deliveries, used to avoid loading duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.keys import fingerprint
from tallystar.operators.combine import join_lookup
from tallystar.runtime import materialize
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

DELIVERY_LEDGER = TableSpec(
    "delivery_ledger",
    "delivery_id BIGINT NOT NULL, received_at TIMESTAMP NOT NULL, content_hash BINARY NOT NULL",
).sliced_by("load_no")


class DeliveryLedger:
    """Tracks deliveries by a hash of both their files, computed before any shuffle. Only hashes are compared.

    Deliveries may provide a ``content_hash`` instead of their CSV content, as long as all deliveries in the ledger do.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(DELIVERY_LEDGER)

    def next_load(self) -> int:
        """Return the load number that ``record`` will commit next. Until then, data under it may be overwritten."""
        return max(map(int, self.table.slices()), default=-1) + 1

    def record(self, deliveries_df: DataFrame) -> None:
        """Add the deliveries that are not yet in the ledger, in a single write."""
        new_df = _hash_deliveries(deliveries_df).join(
            self.table.read(), ["delivery_id", "content_hash"], "left_anti"
        )
        self.table.overwrite_slice(new_df, self.next_load())

    def unseen(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the earliest delivery for each content hash that is not yet in the ledger."""
        new_hashes_df = _group_by_content_hash(_hash_deliveries(deliveries_df)).join(
            _group_by_content_hash(self.table.read()), "content_hash", "left_anti"
        )
        original_ids_df = materialize(
            new_hashes_df.selectExpr("original_id AS delivery_id"), "originals"
        )
        return deliveries_df.join(original_ids_df, "delivery_id", "left_semi")

    def resends(self) -> DataFrame:
        """For each recorded delivery, return the earliest delivery with the same content and the number of copies."""
        ledger_df = self.table.read()
        return join_lookup(
            ledger_df, _group_by_content_hash(ledger_df), ["content_hash"]
        ).selectExpr(
            "delivery_id",
            "original_id",
            "delivery_id <> original_id AS is_resend",
            "copies",
        )


def _hash_deliveries(deliveries_df: DataFrame) -> DataFrame:
    if "content_hash" not in deliveries_df.columns:
        deliveries_df = deliveries_df.withColumn(
            "content_hash", fingerprint("allocations_csv", "entries_csv")
        )
    return deliveries_df.select("delivery_id", "received_at", "content_hash")


def _group_by_content_hash(hashed_df: DataFrame) -> DataFrame:
    return hashed_df.groupBy("content_hash").agg(
        F.min(F.struct("received_at", "delivery_id"))["delivery_id"].alias(
            "original_id"
        ),
        F.count("*").alias("copies"),
    )
