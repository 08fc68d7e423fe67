"""Test CSV parsing and validation. All malformed files are synthetic."""

import csv
import random

import pytest
from hypothesis import strategies as st
from tallystar.operators.gate import compute_delivery_statuses
from tallystar.sources.deliveries import detect_header_drift
from tallystar.sources.tables import DELIVERIES, ENTRY_COLUMNS
from tests.comparison import collect_rows
from tests.samples import ALLOCATIONS_CSV, ENTRIES_CSV, make_delivery, entry, make_df

HEADER = ENTRIES_CSV.splitlines()[0]
TEXTS = st.text(alphabet='a,"\r\n\\ \t#é🚀\0\ufeff \x85', max_size=6)
RECORDS = st.lists(
    st.fixed_dictionaries(dict.fromkeys(ENTRY_COLUMNS, TEXTS)), max_size=8
)


def test_delivery_status_reports_first_validation_failure(spark):
    cases = [
        ({}, "ok", 5),
        ({"entries_csv": None, "allocations_csv": "Client\n"}, "unreadable_file", 0),
        ({"entries_csv": "\ufeff\r\n"}, "unreadable_file", 0),
        ({"entries_csv": ENTRIES_CSV + '"open'}, "unreadable_file", 0),
        ({"entries_csv": ENTRIES_CSV + "1,2,3,4,5,6,7,8,9\n"}, "unreadable_file", 0),
        ({"entries_csv": ENTRIES_CSV.replace("Hours", "hours")}, "missing_column", 0),
        ({"entries_csv": ENTRIES_CSV.replace("Audit", "N/A")}, "missing_name", 0),
        (
            {"allocations_csv": ALLOCATIONS_CSV.replace("Analyst", "")},
            "missing_name",
            0,
        ),
        ({"entries_csv": HEADER}, "unmatched_allocation", 0),
        ({"entries_csv": ENTRIES_CSV.replace("6.5", "6h")}, "bad_value", 0),
        ({"entries_csv": ENTRIES_CSV.replace("2024-12-31", "never")}, "ok", 5),
        (
            {"entries_csv": HEADER, "allocations_csv": ALLOCATIONS_CSV.splitlines()[0]},
            "ok",
            0,
        ),
    ]
    deliveries = make_df(
        spark,
        DELIVERIES,
        [
            make_delivery(delivery_id, **case[0])
            for delivery_id, case in enumerate(cases)
        ],
    )
    assert collect_rows(compute_delivery_statuses(deliveries)) == [
        (delivery_id, *case[1:]) for delivery_id, case in enumerate(cases)
    ]


def test_header_drift_lists_missing_columns_in_schema_order(spark):
    drifted_delivery = make_delivery(
        1, entries_csv='Billable,"Client",Project,Name,Name,Task,Date,hours,\n"open'
    )
    assert collect_rows(
        detect_header_drift(make_df(spark, DELIVERIES, [drifted_delivery]))
    ) == [
        (1, "allocations", "", 0, True),
        (1, "entries", "Hours,Note", 2, False),
    ]


def make_edge_case_files() -> list[str]:
    record = "A,B,C,D,E,F,G,H"
    reordered_header = HEADER.replace("Client,Project", "Project,Client")
    prefixes = ("\n", "\r\n", "\ufeff\n\n")
    suffixes = ("", ",", ",Name")
    texts = [
        f"{prefix}{HEADER}{suffix}\n{record}\n"
        for prefix in prefixes
        for suffix in suffixes
    ]
    texts += [
        f"{reordered_header},\n{record}\n",
        f',"two\nlines",{HEADER}\r\nx,y,{record}',
        HEADER,
        f'"{HEADER}\n{record}\n',
    ]
    texts += [
        f"{HEADER}\n{record.replace(field, chr(34) + field)}\n" + f"{record}\n" * 5
        for field in "ABCDEFGH"
    ]
    rng = random.Random(2)
    fragments = ["a", "a", ",", '"', '""', ',"b",', "\n", "\r\n", "\rb", "é"]
    return texts + [
        f"{HEADER}\n{''.join(rng.choices(fragments, k=30))}" for _ in range(40)
    ]
