"""Tests for the results and idempotency of anonymization, delivery recall and held-entry loads."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from tallystar.operators.facts import build_star_schema
from tallystar.plans.holding import HoldingLoad
from tallystar.plans.removals import LineageTrackedStar, anonymize_persons
from tallystar.sources.tables import (
    ALLOCATION_SNAPSHOTS,
    ALLOCATIONS,
    DELIVERIES,
    TIME_ENTRIES,
)
from tallystar.warehouse.specs import FACT, PERSONS, TASKS
from tallystar.warehouse.star import StoredStar
from tests.comparison import collect_rows
from tests.samples import (
    ENTRIES_CSV,
    make_allocation,
    day,
    make_delivery,
    entry,
    make_df,
)


def make_exports(spark, *entries):
    allocations = [make_allocation(), make_allocation(person="Sam")]
    return make_df(spark, ALLOCATIONS, allocations), make_df(
        spark, TIME_ENTRIES, list(entries)
    )


def test_anonymization_removes_pii_from_all_files_and_preserves_hours(spark, warehouse):
    stored_star = StoredStar(warehouse)
    star = build_star_schema(
        *make_exports(spark, entry(1), entry(2, person="Sam", note="dentist"))
    )
    stored_star.load(star)
    sam_df = star[PERSONS.name].filter("person_name = 'Sam'")
    pii_values = [
        "Sam",
        "dentist",
        *star[FACT.name]
        .join(sam_df, "person_id")
        .select("person_id", "work_tracking_id")
        .first(),
    ]
    for _ in range(2):
        anonymize_persons(stored_star, sam_df)
        assert collect_rows(stored_star.read()[PERSONS.name], "person_name") == [
            ("Former Staff",),
            ("Zoë",),
        ]
        assert collect_rows(stored_star.fact.read(), "hours_logged") == [(1.0,), (1.0,)]
    files = Path(urlparse(warehouse.location).path).rglob("*.parquet")
    contents = str([pq.ParquetFile(path).read().to_pylist() for path in files])
    assert (
        "Zoë" in contents and [value for value in pii_values if value in contents] == []
    )


def test_recall_preserves_identical_facts_and_shared_dimension_members_of_other_deliveries(
    spark, warehouse
):
    modified_csv = ENTRIES_CSV.replace("Meeting,2024-03-02", "Workshop,2024-03-03")
    deliveries_df = make_df(
        spark,
        DELIVERIES,
        [make_delivery(1), make_delivery(2, entries_csv=modified_csv)],
    )
    star = LineageTrackedStar(warehouse)
    star.load(deliveries_df)
    for _ in range(2):
        star.recall(deliveries_df.filter("delivery_id = 2"))
        assert collect_rows(star.stored.fact.read(), "delivery_id") == [(1,)] * 5
        tasks = collect_rows(star.stored.read()[TASKS.name], "task_name")
        assert tasks == [("Audit",), ("Build",), ("Interviews",), ("Meeting",)]
    assert "2024-03-03" not in star.stored.fact.slices()


def test_held_entry_is_released_by_later_run(spark, warehouse):
    persons_by_snapshot = {
        "2024-04-01": ["Zoë"],
        "2024-05-01": ["Zoë"],
        "2024-06-01": ["Sam", "Sam"],
    }
    snapshots = [
        make_allocation(snapshot_date=day(date), person=name)
        for date, names in persons_by_snapshot.items()
        for name in names
    ]
    entries = [
        entry(1),
        entry(1),
        entry(2, person="Sam"),
        entry(3, at="2024-05-01"),
        entry(4, at="2024-06-01"),
    ]
    snapshots_df = make_df(spark, ALLOCATION_SNAPSHOTS, snapshots)
    entries_df = make_df(spark, TIME_ENTRIES, entries)
    assert [
        HoldingLoad(warehouse).run(snapshots_df, entries_df, limit)
        for limit in (1, None, None)
    ] == [1, 2, 0]
    assert collect_rows(
        HoldingLoad(warehouse).status(entries_df).drop("hours_logged")
    ) == [
        (1, "loaded", 1, day("2024-04-01"), 1),
        (2, "released", 3, day("2024-06-01"), 2),
        (3, "held", 1, None, 0),
        (4, "pending", 0, None, 0),
    ]
