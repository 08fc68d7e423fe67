"""Tests for reports and audits using small synthetic inputs and manually calculated expected results."""

from dataclasses import dataclass, field

import pytest

from tallystar.jobs import all_jobs
from tests.comparison import collect_rows
from tests.parallel import run_cases_concurrently
from tests.samples import make_allocation, make_change, entry, write_tables


@dataclass
class Example:
    """Input tables and the sorted rows expected for the selected columns. Dates are given as strings."""

    columns: str
    expected: list[tuple]
    entries: list[dict] = field(default_factory=list)
    allocations: list[dict] = field(default_factory=list)
    changes: list[dict] = field(default_factory=list)
    where: str = "true"


def work(entry_id: int, hours: object = 1, on: str = "2024-03-04", **overrides) -> dict:
    return entry(entry_id, hours_logged=str(hours), work_date=on, **overrides)


def booking(
    hours: object = 40, start: str = "2024-03-04", end: str = "2024-03-08", **overrides
) -> dict:
    return make_allocation(
        estimated_hours=str(hours), start_date=start, end_date=end, **overrides
    )


EXAMPLES = {
    "estimate_vs_actual": Example(
        "person, estimated_hours, hours_logged, variance_hours, status",
        [
            ("Ida", 2, 2.5, 0.5, "over"),
            ("Kai", 5, 0, -5, "not_started"),
            ("Max", None, -1, None, "unplanned"),
            ("Sam", None, 1, None, "no_estimate"),
            ("Zoë", 80, 80, 0, "within"),
        ],
        [
            work(1, 80),
            work(1, 80),
            work(2, person="Sam"),
            work(3, 2.5, person="Ida"),
            work(4, -1, person="Max"),
        ],
        [
            booking(),
            booking(),
            booking("", person="Sam"),
            booking(5, person="Kai"),
            booking(2, person="Ida"),
        ],
    ),
    "project_burn_up": Example(
        "project, work_date, cumulative_hours, remaining_hours, first_overrun",
        [
            ("App", "2024-03-04", 1, None, False),
            ("Portal", "2024-03-04", 8, 0, False),
            ("Portal", "2024-03-05", 9, -1, True),
            ("Portal", "2024-03-06", 7, 1, False),
            ("Portal", "2024-03-07", 10, -2, False),
        ],
        [
            work(1, 8),
            work(2, 1, "3/5/2024"),
            work(3, -2, "3/6/2024"),
            work(4, 3, "3/7/2024"),
            work(5, project="App"),
        ],
        [booking(4), booking(4)],
    ),
    "planned_vs_logged_weekly": Example(
        "week_start, planned_hours, hours_logged",
        [
            ("2024-03-04", 10, 2),
            ("2024-03-11", 10, 0),
            ("2024-03-18", 0, 1),
            ("2030-12-30", 4, 0),
        ],
        [
            work(1, 2, "2024-03-10"),
            work(1, 2, "2024-03-10"),
            work(2, 1, "2024-03-18"),
            work(3, 9, "2019-12-31"),
        ],
        [booking(20, "3/7/2024", "3/12/2024"), booking(8, "12/30/2030", "1/2/2031")]
        + [booking(9, "4/6/2024", "4/7/2024")],
    ),
    "project_schedule_slip": Example(
        "project, worked_first, worked_last, slip_days, hours_after_plan",
        [
            ("App", None, None, None, 0),
            ("Portal", "2024-03-08", "2024-03-11", 3, 3),
            ("Shop", "2024-03-04", "2024-03-04", -4, 0),
        ],
        [
            work(1, 2, "3/8/2024"),
            work(2, 3, "3/11/2024", person="Sam"),
            work(3, 5, "1/1/2042"),
        ]
        + [work(4, project="Shop")],
        [booking(), booking(project="App"), booking(project="Shop")],
    ),
    "top_projects_per_client": Example(
        "client, project_rank, project, client_share",
        [
            ("Acme", 1, "Z", 0.4),
            ("Acme", 2, "a", 0.4),
            ("Acme", 3, "c", 0.1),
            ("Minus", 1, "Portal", None),
        ],
        [
            work(1, 4, project="a"),
            work(2, 4, project="Z"),
            work(3, project="c"),
            *[work(4, project="d")] * 2,
        ]
        + [work(5, -1, client="Minus")],
    ),
    "client_monthly_trend": Example(
        "month_start, hours_logged, month_change, year_change, year_to_date_hours",
        [
            ("2024-01-01", 2, None, None, 2),
            ("2024-02-01", 0, -2, None, 2),
            ("2024-03-01", 5, 5, None, 7),
            ("2024-04-01", 0, -5, None, 7),
            *[(f"2024-{month:02}-01", 0, 0, None, 7) for month in range(5, 13)],
            ("2025-01-01", 3, 3, 1, 3),
        ],
        [
            work(1, 2, "2024-01-31"),
            work(2, 5, "2024-03-01"),
            work(3, 3, "2025-01-01"),
            work(4, 9, "1970-01-01"),
        ],
    ),
    "client_retention_cohorts": Example(
        "*",
        [
            ("2024-01-01", 0, 2, 2, 1),
            ("2024-01-01", 2, 2, 1, 0.5),
            ("2024-03-01", 0, 1, 1, 1),
        ],
        [work(1, 1, "1/31/2024"), work(2), work(3, 0, "1/1/2024", client="B")]
        + [work(4, 1, "1/9/2024", client="C", billable="No"), work(5, client="C")],
    ),
    "daily_calendar_hours": Example(
        "date, is_weekend, entry_count, person_count, hours_logged, billable_hours",
        [("2024-03-03", True, 0, 0, 0, 0), ("2024-03-04", False, 3, 2, 4, 1)],
        [work(1, 2), work(1, 2), work(2, -1), work(3, 3, person="Sam", billable="No")],
        where="date IN ('2024-03-03', '2024-03-04')",
    ),
    "work_report_export": Example(
        "date, person_name, day_of_week, is_weekend, task_note",
        [
            *[("2019-12-31", "Zoë", None, None, None)] * 2,
            ("2024-03-09", "Zoë", "Saturday", True, ' a,"b"\r\n\\ '),
        ],
        [
            *[work(1, 1, "2019-12-31")] * 2,
            work(2, 1, "2024-03-09", note=' a,"b"\r\n\\ '),
            work(3, person="Kai"),
        ],
        [booking()],
    ),
    "hours_rollup": Example(
        "*",
        [
            (0, None, None, None, 3, 2, 5, 4),
            (1, "Acme", None, None, 3, 2, 5, 4),
            (2, "Acme", "Portal", None, 3, 2, 5, 4),
            (3, "Acme", "Portal", "Build", 2, 1, 4, 4),
            (3, "Acme", "Portal", "Test", 1, 1, 1, 0),
        ],
        [work(1, 2), work(2, person="Sam", task="Test", billable="No")],
        [booking(), booking(), booking(person="Sam")],
    ),
    "role_quarter_cube": Example(
        "*",
        [
            (role, *cell)
            for role in (None, "Engineer")
            for cell in [
                (None, None, 2, 3, 2),
                (None, False, 1, 1, 0),
                (None, True, 1, 2, 2),
                ("2024-01-01", None, 1, 2, 2),
                ("2024-01-01", True, 1, 2, 2),
                ("2024-04-01", None, 1, 1, 0),
                ("2024-04-01", False, 1, 1, 0),
            ]
        ],
        [
            work(1, 2, "2024-03-31"),
            work(2, 1, "2024-04-01", billable="No"),
            work(3, 9, "2019-12-31"),
        ],
        [booking()],
    ),
    "planned_vs_logged_tasks": Example(
        "*",
        [
            (None, "Build", 1, -1, None),
            ("Build", "Build", 1, 3, 0.75),
            ("Build", "Test", 1, 1, 0.25),
        ],
        [work(1, 3), work(2, task="Test"), work(3, -1, person="Sam")],
        [booking(), booking(person="Sam", task="N/A")],
    ),
    "monthly_billable_hours": Example(
        "month_start, billable_hours, non_billable_hours, billable_share, entry_count, person_count",
        [("2024-03-01", 3, 1, 0.75, 2, 2), ("2024-04-01", -2, 0, None, 1, 1)],
        [
            *[work(1, 3, "3/31/2024")] * 2,
            work(2, person="Sam", billable="No"),
            work(3, -2, "4/1/2024"),
        ]
        + [work(4, person="Kai")],
        [booking(), booking(), booking(person="Sam")],
    ),
    "logging_delay": Example(
        "*",
        [("Acme", 4, 0, 8, 8, 1)],
        [
            work(1, 1, "3/5/2024"),
            work(2, at="2024-03-04"),
            work(3, 1, "2/26/2024"),
            *[work(4, 1, "2/25/2024")] * 2,
        ],
    ),
    # Among IDs 1 to 21, the lowest SHA-256 prefixes are 19 (ID 9) and 2c (ID 8). Non-billable ID 39 has prefix 0b.
    "billing_audit_sample": Example(
        "entry_id, client_entries, sample_weight",
        [(8, 21, 10.5), (9, 21, 10.5), (30, 1, 1)],
        [
            *map(work, range(1, 22)),
            work(9),
            work(39, billable="No"),
            work(30, client="Small"),
        ],
    ),
    "weekly_timesheet": Example(
        "* EXCEPT (person)",
        [
            ("2024-12-30", 30, 0, -1, 0, 0, 0, 12, 41, 1),
            ("2025-01-06", 40, 0, 0, 0, 0, 0, 0, 40, 0),
        ],
        [
            work(1, 30, "12/30/2024"),
            work(2, -1, "1/1/2025"),
            work(3, 12, "1/5/2025"),
            *[work(4, 40, "1/6/2025")] * 2,
        ],
    ),
    "person_utilization": Example(
        "person, hours_logged, capacity_hours, utilization, month_rank",
        [("Kai", 90, 168, 0, 3), ("Sam", 84, 168, 0.5, 1), ("Zoë", 84, 168, 0.5, 1)],
        [work(1, 84, "2/29/2024"), work(2, 84, "2/3/2024", person="Sam")]
        + [work(3, 90, "2/1/2024", person="Kai", billable="No")],
    ),
    "rolling_workload": Example(
        "day(work_date), hours_7d, hours_28d, streak_days",
        [(1, 1, 1, 1), (2, 1, 1, 2), (7, 3, 3, 1), (8, 6, 7, 2), (29, 8, 14, 1)],
        [
            work(day, hours, f"3/{day}/2024")
            for day, hours in {1: 1, 2: 0, 7: 2, 8: 4, 29: 8}.items()
        ],
    ),
    "source_column_profile": Example(
        "* EXCEPT (table_name)",
        [
            ("hours_logged", 5, 1, 2, 2, 2, "1", 2),
            ("note", 5, 5, 0, 0, None, None, 0),
            ("person", 5, 0, 0, 1, 3, "Zoë", 5),
        ],
        [work(1, "2h"), work(1, "2h"), work(2), work(3), work(4, "N/A")],
        where="table_name = 'time_entries' AND column_name IN ('hours_logged', 'note', 'person')",
    ),
    "name_spelling_variants": Example(
        "spelling, normal_name, source_rows, preferred_spelling",
        [
            (" zoë ", "zoë", 2, " zoë "),
            ("Zoe\u0308", "zoë", 1, " zoë "),
            ("Zoë", "zoë", 2, " zoë "),
        ],
        [
            work(1),
            work(2, person="Zoe\u0308"),
            *[work(3, person=" zoë ")] * 2,
            work(4, person="Zoe"),
        ],
        [booking()],
    ),
    "double_logged_entries": Example(
        "*",
        [(2, 5, 2, 30), (7, 5, 2, 0)],
        [work(5, 2), work(5, 2), work(7, 2), work(8, 2, note="other")]
        + [work(2, "2.00", "3/4/2024", note="N/A", at="2024-03-04 17:00:30.9")],
    ),
    "unallocated_work": Example(
        "cause, person, entry_rows, billable_hours",
        [
            ("not_staffed", "Sam", 1, 0),
            ("unknown_client", "Zoë", 1, 1),
            ("unknown_person", "Kai", 2, 2),
        ]
        + [("unknown_project", "Kai", 1, 1)],
        [
            work(1),
            work(2, client="acme"),
            work(3, project="Shop", person="Kai"),
            *[work(4, person="Kai")] * 2,
        ]
        + [work(5, person="Sam", billable="No")],
        [
            booking(),
            booking(project="App", person="Sam"),
            booking("many", person="Kai"),
        ],
    ),
    "recoverable_work": Example(
        "client, person, hours_logged, planned_client, planned_person, candidates",
        [("ACME", " Zoë", 2, "acme", "Zoë", 2)],
        [work(1), work(2, 2, client="ACME", person=" Zoë"), work(3, person="Kai")],
        [booking(), booking(client="acme"), booking(client="acme")],
    ),
    "join_fanout_audit": Example(
        "allocation_rows, role_count, entry_rows, fact_rows, hours_logged, excess_hours",
        [(3, 2, 2, 6, 3, 6)],
        [work(1, 1.5), work(1, 1.5), work(2, person="Sam")],
        [
            booking(),
            booking(),
            booking(job_role="Lead"),
            booking(person="Sam"),
            *[booking(person="Kai")] * 2,
        ],
    ),
    "hours_reconciliation": Example(
        "*",
        [(None, 1, 8, 8, 0, 0, 0, 0), ("Acme", 4, 7, 2, 1, 4, 2, 8)],
        [
            work(1, 4),
            work(2, 2, billable="yes"),
            work(3, person="Kai"),
            work(4, "2h"),
            work(5, 8, client="null"),
        ],
        [booking(), booking()],
    ),
    "shared_project_names": Example(
        "client, project_id, client_count, hours_logged, merged_hours",
        [("Acme", "b65ffe0cec61786", 2, 2, 5), ("B", "b65ffe0cec61786", 2, 3, 5)],
        [
            work(1),
            work(2, 3, client="B"),
            work(3, client="Unplanned"),
            work(4, project="App"),
        ],
        [
            booking(),
            booking(),
            booking(client="B"),
            booking(client="Idle"),
            booking(project="App"),
        ],
    ),
    "repeated_fact_keys": Example(
        "fact_rows, distinct_entries, hours_logged, mixed_billable",
        [(2, 1, 8, False), (2, 2, 2, True)],
        [
            work(1),
            work(2, billable="No"),
            *[work(3, 4, "2024-03-05")] * 2,
            work(4, task="Test"),
        ],
        [booking()],
    ),
    # The SHA-256 hashes of these two names collide on the first six hex digits.
    "key_collision_audit": Example(
        "* EXCEPT (table_name)",
        [(6, 2, 1, 1), (8, 2, 2, 0), (10, 2, 2, 0), (15, 2, 2, 0), (64, 2, 2, 0)],
        allocations=[
            booking(person="Temp 1210"),
            booking(person="Temp 3586"),
            booking(person="Temp 3586"),
        ],
        where="table_name = 'dim_persons'",
    ),
    "star_referential_integrity": Example(
        "*",
        [
            ("dim_clients", 1, 0, 0, 0),
            ("dim_persons", 2, 1, 0, 0),
            ("dim_projects", 1, 0, 0, 0),
            ("dim_roles", 1, 0, 0, 0),
            ("dim_tasks", 2, 1, 0, 0),
            ("dim_time", 4018, 4017, 2, 1),
        ],
        [
            work(1, 1, "2030-12-31"),
            *[work(2, 1, "2031-01-01")] * 2,
            work(3, person="Kai", task="Audit"),
        ],
        [booking(), booking(person="Sam")],
    ),
    "overbooked_days": Example(
        "*",
        [("Zoë", "2024-03-08", 10, 3, 2)],
        allocations=[
            booking(),
            *[booking(2, "2024-03-08", "2024-03-11", project="App")] * 2,
            booking(person="Sam"),
        ],
    ),
    "weekly_backlog_carryover": Example(
        "week_start, planned_hours, backlog_hours",
        [
            ("2024-03-04", 90, 50),
            ("2024-03-11", 0, 10),
            ("2024-03-18", 0, 0),
            ("2024-03-25", 45, 5),
        ],
        allocations=[booking(45), booking(45), booking(45, "2024-03-25", "2024-03-31")],
    ),
    "bench_gaps": Example(
        "*",
        [("Zoë", "2024-03-21", "2024-03-25", 3)],
        allocations=[
            booking(0, f"3/{start}/2024", f"3/{end}/2024")
            for start, end in [(4, 8), (11, 20), (12, 13), (26, 26), (31, 29)]
        ],
    ),
    "missing_timesheet_spells": Example(
        "*",
        [
            ("Zoë", "2024-03-04", "2024-03-05", 2),
            ("Zoë", "2024-03-07", "2024-03-12", 4),
        ],
        [
            work(1, 0, "2024-03-06", project="App"),
            work(2, 8, "2024-03-09"),
            work(3, "8h", "2024-03-11"),
        ],
        [booking(), booking(8, "2024-03-07", "2024-03-12")],
    ),
    "person_name_clusters": Example(
        "*",
        [
            ("Anna", "Anna", 2, 3),
            ("Annie", "Anna", 1, 3),
            ("Bo", "Bo", 1, 1),
            ("anne ", "Anna", 2, 3),
        ],
        [
            work(1, person="Anna"),
            *[work(2, person="anne ")] * 2,
            work(3, person="Annie"),
            work(4, person="Bo"),
        ],
        [booking(person="Anna"), booking(person="NA")],
    ),
    "unusual_hours": Example(
        "entry_id, median_hours, deviation",
        [(28, 2, 9), (29, 2, -9)],
        [
            work(entry_id, hours)
            for entry_id, hours in enumerate([2] * 27 + [4, 4.25, -0.25])
        ]
        + [
            work(entry_id, hours, task="Rare")
            for entry_id, hours in enumerate([2] * 28 + [99], 100)
        ]
        * 2,
    ),
    "role_staffing_rules": Example(
        "*",
        [("A", "B", 2, 2 / 3, 4 / 3), ("B", "A", 2, 1, 4 / 3)],
        allocations=[
            booking(project=str(project_index), job_role=role)
            for project_index, roles in enumerate(["ABB", "AB", "A", "CD"])
            for role in roles
        ],
    ),
    "merge_entry_changes": Example(
        "entry_id, hours_logged",
        [(2, "5"), (3, "bad"), (9, "1")],
        [work(1), work(2), work(3, "bad"), work(3, "bad")],
        changes=[
            make_change(1, 1, "delete"),
            make_change(6, 1, "update", at="2024-03-05"),
            make_change(2, 2, "delete"),
        ]
        + [
            make_change(3, 2, "update", hours_logged="5"),
            make_change(4, 9, "update"),
            make_change(5, 8, "delete"),
        ],
    ),
    "entry_version_history": Example(
        "version_no, hours_logged, unix_seconds(valid_to) - unix_seconds(valid_from), is_current",
        [(1, "1", 3600, False), (3, "2", 0, False), (4, "2", None, True)],
        [work(1), work(1)],
        changes=[make_change(9, 1, "delete", at="2024-03-04 18:00")]
        + [
            make_change(change_id, 1, "update", hours_logged="2")
            for change_id in (2, 2, 3)
        ],
    ),
    "month_close_restatement": Example(
        "*",
        [("Acme", "2024-03-01", 5, 6, 1)],
        [
            work(1, 4, at="2024-03-31 23:59:59"),
            work(2, 2, at="2024-04-01 00:00"),
            work(3),
            work(4, 8),
        ],
        changes=[
            make_change(1, 3, "delete", at="2024-04-01 00:00"),
            make_change(2, 4, "delete", at="2024-03-31 23:59:59"),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcome(request, spark, tmp_path_factory):
    jobs = all_jobs()
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def run_example(name):
        example = EXAMPLES[name]
        tables = {
            "allocations": example.allocations,
            "time_entries": example.entries,
            "entry_changes": example.changes,
        }
        result_df = jobs[name](spark, write_tables(data_dirs[name], **tables))
        actual_df = result_df.filter(example.where).selectExpr(
            *example.columns.split(", ")
        )
        date_columns = [
            column for column, data_type in actual_df.dtypes if data_type == "date"
        ]
        return collect_rows(
            actual_df.withColumns(
                {column: actual_df[column].cast("string") for column in date_columns}
            )
        )

    yield from run_cases_concurrently(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcome, name):
    assert outcome(name=name) == [pytest.approx(row) for row in EXAMPLES[name].expected]
