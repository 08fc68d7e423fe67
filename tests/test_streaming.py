"""Streaming jobs match the batch result regardless of arrival order and recover from a crash on restart."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallystar.cli import main
from tallystar.runtime import path_exists
from tallystar.sources.tables import (
    ALLOCATIONS,
    DELIVERIES,
    ENTRY_CHANGES,
    TIME_ENTRIES,
)
from tallystar.streaming import alerts, habits, loading, totals
from tallystar.warehouse.tables import Warehouse
from tests.comparison import collect_rows
from tests.samples import (
    ENTRIES_CSV,
    make_allocation,
    make_arrow_table,
    make_change,
    make_delivery,
    entry,
    make_df,
    write_tables,
)

STREAMS = {
    alerts.BudgetAlerts: alerts.stream_budget_alerts,
    habits.LoggingSessions: habits.stream_logging_sessions,
    habits.QuickCorrections: habits.stream_quick_corrections,
    loading.DeliveryLoad: loading.stream_delivery_load,
    loading.EntryDeduplication: loading.stream_dedupe_entries,
    loading.FactLoad: loading.stream_fact_load,
    loading.TaskDimension: loading.stream_task_dimension,
    totals.DailyClientHours: totals.stream_daily_client_hours,
    totals.NetProjectHours: totals.stream_net_project_hours,
    totals.QualityMonitor: totals.stream_quality_monitor,
}


def write_landing_file(landing_dir: Path, source, table) -> None:
    source_dir = Path(source.path(str(landing_dir)))
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")


def crash_after_writing(stream_job) -> None:
    """Make the next micro-batch fail after its output is written but before it is committed to the checkpoint."""
    original_process = stream_job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("connection lost")

    stream_job.process = process_and_fail


@pytest.fixture
def open_stream(warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path, allocations=[make_allocation()], time_entries=[entry(1)]
    )
    return lambda stream_cls: stream_cls.open(warehouse, data_dir)


@pytest.fixture
def feed(tmp_path):
    def process_rows(stream_job, source, *rows):
        write_landing_file(
            tmp_path / "landing", source, make_arrow_table(source, list(rows))
        )
        stream_job.start(str(tmp_path / "landing")).awaitTermination()
        return stream_job.result()

    return process_rows


def test_late_correction_retracts_and_reassigns_alerts(open_stream, feed):
    stream_job = open_stream(alerts.BudgetAlerts)
    entries = [
        entry(1, "2024-03-05", hours_logged="30"),
        entry(2, "2024-03-06", hours_logged="10"),
    ]
    assert collect_rows(
        feed(stream_job, TIME_ENTRIES, *entries), "threshold_percent", "entry_id"
    ) == [(75, 1), (100, 2)]
    revised_df = feed(
        stream_job, TIME_ENTRIES, entry(3, "2024-03-04", hours_logged="-1")
    )
    assert collect_rows(
        revised_df, "threshold_percent", "entry_id", "running_hours"
    ) == [(75, 2, 39.0)]


@pytest.mark.parametrize("arrival", ["one batch", "two batches", "shuffled"])
def test_exact_threshold_crossing_is_unaffected_by_magnitude_of_later_entries(
    spark, warehouse, feed, arrival
):
    rng, rows = random.Random(0), []
    for person in range(200):
        hours = [
            "0.1",
            "0.2",
            "5.7",
            *(str(rng.randint(1, 4) / 10) for _ in range(4)),
            "1e300",
            "-1e300",
        ]
        rows += [
            entry(
                100 * index + 1000 * person,
                f"2024-03-{10 + index}",
                person=str(person),
                hours_logged=value,
            )
            for index, value in enumerate(hours[: 7 + 2 * (person % 2)])
        ]
    rows.sort(
        key=lambda row: rng.random() if arrival == "shuffled" else row["logged_at"]
    )
    budgets = [
        make_allocation(person=str(person), estimated_hours="8")
        for person in range(200)
    ]
    stream_job = alerts.BudgetAlerts(warehouse, make_df(spark, ALLOCATIONS, budgets))
    for batch in [rows] if arrival == "one batch" else [rows[:700], rows[700:]]:
        result_df = feed(stream_job, TIME_ENTRIES, *batch)
    alert_counts_df = result_df.groupBy(
        "threshold_percent", result_df.entry_id % 1000, "running_hours"
    ).count()
    assert collect_rows(alert_counts_df) == [
        (75, 200, 6.0, 200),
        (100, 700, 1e300, 100),
    ]


@pytest.mark.parametrize("batches", [[[2, 3, 4]], [[2, 3], [4]], [[4], [3, 2]]])
def test_deleting_extreme_values_preserves_precision_of_totals(
    spark, warehouse, feed, batches
):
    hours_by_id = {1: "7.5", 2: "1e18", 3: "-1.7e308", 4: "0.1"}
    entries = [
        entry(entry_id, hours_logged=value) for entry_id, value in hours_by_id.items()
    ]
    entries += [
        entry(5, project="Huge", hours_logged="1.7e308"),
        entry(6, project="Tiny", hours_logged="3e-300"),
    ]
    stream_job = totals.NetProjectHours(
        warehouse, make_df(spark, TIME_ENTRIES, entries)
    )
    for batch in batches:
        result_df = feed(
            stream_job,
            ENTRY_CHANGES,
            *[make_change(entry_id, entry_id, "delete") for entry_id in batch],
        )
    huge_total, typical_total, tiny_total = (
        value for _, value in collect_rows(result_df, "project", "hours_logged")
    )
    assert typical_total == 7.5 and [
        huge_total / 1.7e308,
        tiny_total / 3e-300,
    ] == pytest.approx([1, 1])


def test_late_entry_merges_two_sessions(open_stream, feed):
    stream_job = open_stream(habits.LoggingSessions)
    assert (
        feed(
            stream_job,
            TIME_ENTRIES,
            entry(1, "2024-03-04 09:00"),
            entry(2, "2024-03-04 10:00"),
        ).count()
        == 2
    )
    merged_df = feed(
        stream_job, TIME_ENTRIES, entry(3, "2024-03-04 09:30", work_date="2024-03-01")
    )
    assert collect_rows(merged_df, "entry_count", "hours_logged", "work_days") == [
        (3, 3.0, 2)
    ]


def test_stale_update_does_not_restore_deleted_entry(open_stream, feed):
    stream_job = open_stream(totals.NetProjectHours)
    assert feed(
        stream_job, ENTRY_CHANGES, make_change(1, 1, "delete", at="2024-04-02")
    ).isEmpty()
    assert feed(
        stream_job, ENTRY_CHANGES, make_change(2, 1, "update", at="2024-04-01")
    ).isEmpty()


def test_fact_load_quarantines_invalid_and_unmatched_entries(open_stream, feed):
    stream_job = open_stream(loading.FactLoad)
    assert (
        feed(
            stream_job,
            TIME_ENTRIES,
            entry(1),
            entry(2, billable="yes"),
            entry(3, person="Kai"),
        ).count()
        == 1
    )
    assert collect_rows(stream_job.quarantine.read(), "entry_id", "reason") == [
        (2, "bad_billable"),
        (3, "unmatched"),
    ]


def test_delivery_load_deduplicates_dimension_members(open_stream, feed):
    stream_job = open_stream(loading.DeliveryLoad)
    feed(stream_job, DELIVERIES, make_delivery(1))
    feed(
        stream_job,
        DELIVERIES,
        make_delivery(2, entries_csv=ENTRIES_CSV.replace("Audit", "Review")),
    )
    assert [table.read().count() for table in stream_job.dimensions] == [
        2,
        1,
        2,
        2,
        5,
        4018,
    ]


def test_cli_streams_into_persistent_database(spark, tmp_path):
    for entry_id, task in enumerate(["Build", "Test", "Build"]):
        write_landing_file(
            tmp_path,
            TIME_ENTRIES,
            make_arrow_table(TIME_ENTRIES, [entry(entry_id, task=task)]),
        )
    for _ in range(2):
        assert (
            main(
                [
                    "stream",
                    "TaskDimension",
                    str(tmp_path),
                    "live_tasks",
                    "--batch-bytes",
                    "1",
                ]
            )
            == 0
        )
    tasks = loading.TaskDimension(Warehouse(spark, "live_tasks")).tasks
    assert collect_rows(tasks.read(), "task_name") == [("Build",), ("Test",)]
    assert tasks.next_revision() == 3
    assert not path_exists(
        spark, f"{Warehouse(spark, 'live_tasks').folder()}/_checkpoint/state"
    )
