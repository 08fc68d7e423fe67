"""Tests that resource levelling resolves overbooking, preserves all work and makes few changes."""

from collections import defaultdict

import numpy as np
import pytest

from tallystar.sources.tables import ALLOCATIONS
from tallystar.staffing.levelling import level_plan
from tests.comparison import collect_rows
from tests.samples import make_allocation, day, make_df

CALENDAR = np.arange("2020-01-01", "2031-01-01", dtype="datetime64[D]")
WORKING_DAYS = CALENDAR[np.is_busday(CALENDAR)]


def compute_peak_loads(bookings) -> dict[str, float]:
    """Return each person's peak daily hours, summing their bookings per working day."""
    loads = defaultdict(lambda: np.zeros(len(WORKING_DAYS)))
    for person, start, end, hours in bookings:
        start = np.datetime64(start)
        end = np.datetime64(end)
        if (hours or 0) > 0 and (days := np.busday_count(start, end + 1)) > 0:
            loads[person][(WORKING_DAYS >= start) & (WORKING_DAYS <= end)] += (
                hours / days
            )
    return {person: load.max() for person, load in loads.items()}


def run_levelling(spark, *allocations, **options):
    return level_plan(make_df(spark, ALLOCATIONS, list(allocations)), **options)


def test_reassigns_booking_to_available_colleague_with_same_role(spark):
    colleague = make_allocation(
        person="Sam", start_date="2024-05-06", end_date="2024-05-10"
    )
    plan_df = run_levelling(
        spark,
        make_allocation(),
        make_allocation(),
        colleague,
        {**colleague, "person": "Kai", "job_role": "Analyst"},
    )
    assert collect_rows(
        plan_df.filter("action <> 'kept'"), "action", "new_person", "new_start_date"
    ) == [("reassigned", "Sam", day("2024-03-04"))]


def test_keeps_non_conflicting_bookings_regardless_of_count(spark):
    bookings = [
        make_allocation(start_date=str(date), end_date=str(date), estimated_hours="1")
        for date in WORKING_DAYS[:1200]
    ]
    plan_df = run_levelling(spark, *bookings, bookings_per_task=10)
    assert collect_rows(plan_df.groupBy("action").count()) == [("kept", 1200)]


@pytest.mark.parametrize("engineers", [201, 2000])
def test_finds_available_colleague_with_zero_booked_hours_regardless_of_pool_size(
    spark, engineers
):
    busy_allocations = [
        make_allocation(person=f"Engineer {i}") for i in range(engineers - 2)
    ]
    plan_df = run_levelling(
        spark,
        make_allocation(),
        make_allocation(),
        make_allocation(person="Idle", estimated_hours="0"),
        *busy_allocations,
    )
    assert collect_rows(plan_df.filter("action <> 'kept'"), "action", "new_person") == [
        ("reassigned", "Idle")
    ]


def test_reassigns_booking_by_shared_secondary_role(spark):
    may_fields = {
        "start_date": "2024-05-06",
        "end_date": "2024-05-10",
        "estimated_hours": "8",
    }
    conflicting_bookings = [
        make_allocation(estimated_hours="20"),
        make_allocation(estimated_hours="20"),
        make_allocation(job_role="Trainer"),
    ]
    colleague_bookings = [
        make_allocation(person="Sam", job_role=role, **may_fields)
        for role in ("Analyst", "Analyst", "Trainer")
    ]
    changed_df = run_levelling(
        spark, *conflicting_bookings, *colleague_bookings
    ).filter("action <> 'kept'")
    assert collect_rows(changed_df, "job_role", "action", "new_person") == [
        ("Trainer", "reassigned", "Sam")
    ]


def test_reschedules_to_next_free_days_when_no_colleague_is_available(spark):
    plan_df = run_levelling(
        spark,
        make_allocation(),
        make_allocation(estimated_hours="80"),
        make_allocation(estimated_hours="1e12"),
    )
    assert collect_rows(plan_df, "action", "new_start_date", "new_end_date") == [
        ("kept", day("2024-03-04"), day("2024-03-08")),
        ("moved", day("2024-03-11"), day("2024-03-22")),
        ("unplaceable", None, None),
    ]
