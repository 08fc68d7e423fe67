"""Tests that scheduled routines resume from state persisted by a previous Spark application."""

import itertools

import pytest

from tallystar.cli import main
from tallystar.history.plan import PLAN_HISTORY
from tallystar.plans.incremental import IncrementalFact
from tallystar.plans.routines import EDITED_FACT, LOGGED_FACT
from tallystar.warehouse.keyed import KeyedTable
from tallystar.warehouse.specs import FACT
from tallystar.warehouse.tables import Warehouse
from tests.comparison import collect_rows
from tests.samples import make_allocation, make_change, day, entry, write_tables


@pytest.fixture
def update(spark, warehouse, tmp_path):
    """Return a function that runs a routine on the given tables, using a new catalog database for each call."""
    databases = (f"{warehouse.database}_{i}" for i in itertools.count())

    def run_routine(routine, **tables):
        data_dir = write_tables(tmp_path, allocations=[make_allocation()], **tables)
        database = next(databases)
        assert (
            main(
                [
                    "update",
                    routine,
                    data_dir,
                    database,
                    "--location",
                    warehouse.location,
                ]
            )
            == 0
        )
        return Warehouse(spark, database, warehouse.location)

    return run_routine


def test_first_load_is_idempotent(update):
    for _ in range(2):
        assert (
            update("first_load", time_entries=[entry(1)]).table(FACT).read().count()
            == 1
        )


def test_only_new_entries_are_appended(update):
    update("new_entries", time_entries=[entry(1)])
    updated_warehouse = update(
        "new_entries", time_entries=[entry(1), entry(2, "2024-03-05", hours_logged="2")]
    )
    assert collect_rows(
        IncrementalFact(updated_warehouse, LOGGED_FACT).read(),
        "load_no",
        "hours_logged",
    ) == [(0, 1.0), (1, 2.0)]


def test_change_feed_is_applied_incrementally_to_edited_fact(update):
    entries = [entry(1), entry(2)]
    changes = [make_change(1, 1, "update", work_date="2024-03-06")]
    update("entry_changes", time_entries=entries, entry_changes=changes)
    entries += [entry(3, work_date="2024-03-07"), entry(4)]
    changes += [make_change(2, 2, "delete"), make_change(3, 4, "delete")]
    updated_warehouse = update(
        "entry_changes", time_entries=entries, entry_changes=changes
    )
    assert collect_rows(updated_warehouse.table(EDITED_FACT).read(), "date") == [
        (day("2024-03-06"),),
        (day("2024-03-07"),),
    ]


def test_plan_history_merges_multiple_new_snapshots(update):
    estimates = {
        "2024-01-01": "40",
        "2024-02-01": "40",
        "2024-03-01": "60",
        "2024-04-01": "40",
    }
    snapshots = [
        make_allocation(snapshot_date=day(date), estimated_hours=hours)
        for date, hours in estimates.items()
    ]
    update("plan_history", allocation_snapshots=snapshots[:2])
    history = KeyedTable(
        update("plan_history", allocation_snapshots=snapshots), PLAN_HISTORY
    )
    assert collect_rows(
        history.read(), "valid_from", "valid_to", "estimated_hours"
    ) == [
        (day("2024-01-01"), day("2024-03-01"), 40.0),
        (day("2024-03-01"), day("2024-04-01"), 60.0),
        (day("2024-04-01"), None, 40.0),
    ]
