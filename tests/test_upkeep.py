"""Tests for jobs that resume from persisted state: rewrite scope, failure recovery and idempotency."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallystar.errors import ValidationError
from tallystar.history.plan import PLAN_HISTORY, merge_snapshot, build_plan_history
from tallystar.operators.facts import build_fact, build_star_schema
from tallystar.plans.incremental import IncrementalFact
from tallystar.plans.intake import DIMENSION_MEMBERS, upsert_members
from tallystar.plans.maintenance import MutableFact
from tallystar.plans.resumable import ResumableLoad
from tallystar.sources.tables import (
    ALLOCATION_SNAPSHOTS,
    ALLOCATIONS,
    DELIVERIES,
    ENTRY_CHANGES,
    TIME_ENTRIES,
)
from tallystar.warehouse.entries import EntryStore
from tallystar.warehouse.keyed import KeyedTable
from tallystar.warehouse.ledger import DeliveryLedger
from tallystar.warehouse.specs import FACT, MONTHLY_FACT
from tallystar.warehouse.star import StoredStar
from tallystar.warehouse.tables import Warehouse
from tests.comparison import collect_rows
from tests.samples import (
    make_allocation,
    make_change,
    day,
    make_delivery,
    entry,
    make_df,
)


@pytest.fixture
def allocations(spark):
    return make_df(spark, ALLOCATIONS, [make_allocation()])


@pytest.fixture
def star(spark, allocations):
    return build_star_schema(
        allocations,
        make_df(
            spark, TIME_ENTRIES, [entry(1), entry(1), entry(2, work_date="2025-01-02")]
        ),
    )


def fail(*_args):
    raise OSError("connection lost")


def list_stored_files(table) -> set[str]:
    return set(table.read().inputFiles())


def test_load_resumes_in_new_catalog_after_journal_write_fails(spark, warehouse, star):
    initial_load = ResumableLoad(warehouse)
    assert len(initial_load.run(star, max_writes=6)) == 6
    assert initial_load.stored.fact.read().isEmpty()
    initial_load.journal.append = fail
    with pytest.raises(OSError):
        initial_load.run(star)

    resumed_load = ResumableLoad(
        Warehouse(spark, f"{warehouse.database}_again", warehouse.location)
    )
    assert resumed_load.run(star) == [
        "fact_work_tracking/2024-03",
        "fact_work_tracking/2025-01",
    ]
    assert resumed_load.run(star) == []
    for name, df in resumed_load.stored.read().items():
        assert collect_rows(df) == collect_rows(star[name])


def test_resumed_load_writes_only_pending_months_without_recomputing_fact(
    warehouse, star
):
    load = ResumableLoad(warehouse)
    assert load.run(star, max_writes=7)[-1] == "fact_work_tracking/2024-03"
    march_files = list_stored_files(load.stored.fact)
    failing_star = {
        **star,
        FACT.name: star[FACT.name].filter("raise_error('built again') IS NULL"),
    }
    assert ResumableLoad(warehouse).run(failing_star) == ["fact_work_tracking/2025-01"]
    assert march_files < list_stored_files(load.stored.fact)
    assert load.staged.read().isEmpty()


def test_resumable_load_rejects_database_with_preexisting_rows(warehouse, star):
    StoredStar(warehouse).fact.append(star[FACT.name])
    with pytest.raises(ValidationError, match="already in fact_work_tracking"):
        ResumableLoad(warehouse).run(star)


def test_incremental_load_resumes_from_watermark_and_preserves_existing_files(
    spark, warehouse, allocations
):
    initial_entries = [entry(1, at="2024-03-31 23:00")]
    all_entries = [
        *initial_entries,
        entry(2, at="2024-03-31 23:59:59.999999"),
        entry(3, at="2024-04-01 00:00"),
    ]
    assert (
        IncrementalFact(warehouse).append_new(
            allocations, make_df(spark, TIME_ENTRIES, initial_entries)
        )
        == 1
    )

    incremental_fact = IncrementalFact(warehouse)
    files_before = list_stored_files(incremental_fact.facts)
    assert (
        incremental_fact.append_new(
            allocations, make_df(spark, TIME_ENTRIES, all_entries)
        )
        == 2
    )
    assert (
        incremental_fact.append_new(
            allocations, make_df(spark, TIME_ENTRIES, all_entries)
        )
        == 0
    )
    assert files_before < list_stored_files(incremental_fact.facts)
    assert collect_rows(
        incremental_fact.read(), "load_no", "load_quarter_start", "date"
    ) == [
        (0, day("2024-01-01"), day("2024-03-04")),
        (1, day("2024-01-01"), day("2024-03-04")),
        (2, day("2024-04-01"), day("2024-03-04")),
    ]


def test_uncommitted_incremental_load_is_hidden_and_overwritten(
    spark, warehouse, allocations
):
    failing_fact = IncrementalFact(warehouse)
    failing_fact.loads.append = fail
    with pytest.raises(OSError):
        failing_fact.append_new(
            allocations,
            make_df(spark, TIME_ENTRIES, [entry(1, work_date="2024-03-01")]),
        )
    incremental_fact = IncrementalFact(warehouse)
    assert incremental_fact.read().isEmpty()
    incremental_fact.append_new(allocations, make_df(spark, TIME_ENTRIES, [entry(1)]))
    assert collect_rows(incremental_fact.read(), "date") == [(day("2024-03-04"),)]


def test_refresh_reads_and_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, warehouse, allocations
):
    entries = [
        entry(entry_id, work_date=f"2024-03-0{entry_id}") for entry_id in (1, 2, 3)
    ]
    mutable_fact = MutableFact(warehouse, allocations)
    mutable_fact.seed(
        make_df(spark, TIME_ENTRIES, [*entries, entry(4, work_date="2024-03-02")])
    )
    (unchanged_file,) = [
        path
        for path in list_stored_files(mutable_fact.fact)
        if "date=2024-03-03" in path
    ]
    (pruned_file,) = [
        path
        for path in list_stored_files(mutable_fact.daily)
        if "date=2024-03-03" in path
    ]
    Path(urlparse(pruned_file).path).write_text(
        "Corrupted for the test, so that reading this day would fail."
    )

    def apply_and_verify(*rows):
        changes_df = make_df(spark, ENTRY_CHANGES, list(rows))
        refreshed_dates = mutable_fact.apply(changes_df)
        files_before = list_stored_files(mutable_fact.fact)
        assert (
            mutable_fact.apply(changes_df) == []
            and list_stored_files(mutable_fact.fact) == files_before
        )
        assert collect_rows(mutable_fact.fact.read()) == collect_rows(
            build_fact(allocations, mutable_fact.store.read())
        )
        return [day(work_date).day for work_date in refreshed_dates]

    assert apply_and_verify(
        make_change(1, 1, "delete"), make_change(2, 2, "update", work_date="2024-03-09")
    ) == [1, 2, 9]
    assert apply_and_verify(
        make_change(3, 2, "update", at="2024-05-01", work_date="2024-03-08")
    ) == [8, 9]
    assert apply_and_verify(make_change(4, 1, "update", at="2024-03-20")) == []
    assert unchanged_file in list_stored_files(mutable_fact.fact)
    assert mutable_fact.fact.slices() == {"2024-03-02", "2024-03-03", "2024-03-08"}


def test_partitions_from_failed_refresh_are_rebuilt_after_work_date_changes_again(
    spark, warehouse, allocations
):
    failing_fact = MutableFact(warehouse, allocations)
    failing_fact.seed(make_df(spark, TIME_ENTRIES, [entry(1)]))
    failing_fact.store.versions.upsert = fail
    changes = [
        make_change(1, 1, "update", work_date="2024-03-05"),
        make_change(2, 1, "update", work_date="2024-03-06"),
    ]
    with pytest.raises(OSError):
        failing_fact.apply(make_df(spark, ENTRY_CHANGES, changes[:1]))
    MutableFact(warehouse, allocations).apply(make_df(spark, ENTRY_CHANGES, changes))
    assert collect_rows(failing_fact.fact.read(), "date") == [(day("2024-03-06"),)]


def test_seed_deduplicates_entry_id_with_conflicting_dates(
    spark, warehouse, allocations
):
    mutable_fact = MutableFact(warehouse, allocations)
    mutable_fact.seed(
        make_df(spark, TIME_ENTRIES, [entry(1), entry(1, work_date="2024-03-05")])
    )
    assert collect_rows(mutable_fact.store.read(), "entry_id") == [(1,)]
    assert collect_rows(mutable_fact.fact.read()) == collect_rows(
        build_fact(allocations, mutable_fact.store.read())
    )


def test_mutable_fact_rejects_monthly_partitioning(warehouse, allocations):
    with pytest.raises(ValueError, match="not partitioned by day"):
        MutableFact(warehouse, allocations, MONTHLY_FACT)


def test_merging_duplicate_or_stale_changes_writes_nothing(spark, warehouse):
    store = EntryStore(warehouse)
    store.seed(make_df(spark, TIME_ENTRIES, [entry(1), entry(2), entry(2)]))
    changes = [
        make_change(1, 1, "delete"),
        make_change(2, 2, "update", hours_logged="5"),
        make_change(3, 3, "insert"),
    ]
    store.merge(make_df(spark, ENTRY_CHANGES, changes))
    files_before = list_stored_files(store)
    store.seed(make_df(spark, TIME_ENTRIES, [entry(9)]))
    store.merge(
        make_df(
            spark,
            ENTRY_CHANGES,
            [*changes, make_change(4, 1, "update", at="2024-03-10")],
        )
    )
    assert list_stored_files(store) == files_before
    assert collect_rows(store.read(), "entry_id", "hours_logged") == [
        (2, "5"),
        (3, "1"),
    ]


def test_upsert_members_is_idempotent_and_order_independent(spark, warehouse):
    members = KeyedTable(warehouse, DIMENSION_MEMBERS)
    for received_at in ("2025-03-01", "2025-01-01", "2025-03-01"):
        upsert_members(
            members, make_df(spark, DELIVERIES, [make_delivery(1, received_at)])
        )
    durations_df = members.read().selectExpr(
        "unix_seconds(last_received_at) - unix_seconds(first_received_at)"
    )
    assert collect_rows(durations_df) == [(59 * 86_400,)] * 11


def test_ledger_detects_duplicate_delivery_across_runs(spark, warehouse):
    DeliveryLedger(warehouse).record(
        make_df(
            spark, DELIVERIES, [make_delivery(5), make_delivery(6, entries_csv=None)]
        )
    )
    reopened_ledger = DeliveryLedger(warehouse)
    reopened_ledger.record(
        make_df(
            spark,
            DELIVERIES,
            [
                make_delivery(5),
                make_delivery(2, "2025-06-01"),
                make_delivery(7, entries_csv=""),
            ],
        )
    )
    assert collect_rows(reopened_ledger.resends()) == [
        (2, 5, True, 2),
        (5, 5, False, 2),
        (6, 6, False, 1),
        (7, 7, False, 1),
    ]


def test_incremental_snapshot_merge_matches_full_history_build(spark, warehouse):
    plans_by_date = {
        day("2024-01-01"): [make_allocation(), make_allocation(person="Sam")],
        day("2024-02-01"): [make_allocation(start_date="3/4/2024")],
        day("2024-03-01"): [
            make_allocation(estimated_hours=None),
            make_allocation(person="Sam"),
        ],
    }
    rows = [
        {**row, "snapshot_date": snapshot_date}
        for snapshot_date, plan in plans_by_date.items()
        for row in plan
    ]
    snapshots_df = make_df(spark, ALLOCATION_SNAPSHOTS, rows)
    history = KeyedTable(warehouse, PLAN_HISTORY)
    for snapshot_date in [*plans_by_date, max(plans_by_date)]:
        merge_snapshot(
            history,
            snapshots_df.filter(snapshots_df.snapshot_date == snapshot_date),
            snapshot_date,
        )
    assert history.read().count() == 4
    assert collect_rows(history.read()) == collect_rows(
        build_plan_history(snapshots_df)
    )
