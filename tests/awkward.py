"""A small synthetic dataset with many ties, duplicates, boundary cases and invalid values."""

import csv
import datetime
import random
from tests.samples import ENTRIES_CSV, day

MISSING = [None, "", "N/A", "null", "#N/A N/A", "nan"]
# Maps each field to (typical values, occasional edge cases).
VALUES = {
    "client": (
        ["Acme", "Acme", "Borealis, Ltd.", 'The "Crème"'],
        ["acme", " Acme", "Acme  Inc", "😀", "Ａ"],
    ),
    "project": (
        ["Portal", "Portal", "App", "Film", "Audit"],
        ["portal", "Portal ", "x" * 300, "a|b"],
    ),
    "person": (
        ["Zoë", "Zoë", "Zoë", "Sam", "Kai", "Юлия", "Li Na", "O'Neil"],
        [
            "Zoë",
            "ZOË",
            "Zo",
            "Zoës",
            "Sma",
            "Li  Na",
            "Юля",
            "😀",
            "😁",
            " ",
            "Solo",
            "Ｓam",
        ],
    ),
    "job_role": (
        ["Engineer", "Engineer", "Analyst", "Designer", "Lead"],
        ["engineer", "Éditeur", "a|b"],
    ),
    "task": (
        ["Build", "Build", "Build", "Meeting", "Test"],
        ["build", "Ticket 1", "Ticket 2", "N/A "],
    ),
    "hours_logged": (
        ["0.25", "0.5", "1", "1.0", "2", "2.00", "4", "7.5"],
        [
            "-1",
            "-8",
            "0",
            "-0",
            "96",
            " 2.25 ",
            "+1",
            ".5",
            "3.",
            "2.5E-1",
            "1,5",
            "2h",
            "1d",
            "1e999",
            "Infinity",
            "0x10",
            "1\n",
            "\t1",
            "٣",
            ".",
        ],
    ),
    "estimated_hours": (
        ["8", "20", "40", "33", "100.5", "7"],
        ["0", "-5", "400", "1e2", "tbd", "5d", "1,200"],
    ),
    "billable": (["Yes", "Yes", "No"], ["yes", "Yes ", "TRUE", "0"]),
    "note": (
        [None, "fixed login page", "team sync"],
        [
            'say "hi", then go',
            "back\\slash\\",
            "two\nlines",
            "two\r\nlines",
            "lone\rreturn",
            " padded ",
            '"',
            "確認済み 🚀",
            "#comment",
            "\n",
            'long, "quoted" ' * 2_000,
        ],
    ),
    "date": (
        [],
        [
            "2024-02-30",
            "2025",
            "2024-03-04 tbc",
            "2024-03-04 24:00:00",
            "2024-3-4",
            "0000-01-01",
            "13/1/2024",
            "2024-03-04T10:00:00",
            " 2024-03-04",
            "2024-03-04\n",
            "1970-01-01",
            "2019-12-31",
            "2020-01-01",
            "2030-12-31",
            "2031-01-01",
            "2099-12-31",
            "2/29/2024",
            "2/29/2023",
        ],
    ),
}
FAR_DATES = ["0001-01-01", "1582-10-10", "9999-12-31", "1/1/0001"]
ANCHOR_DATES = [day("2024-02-15"), day("2024-12-15"), day("2025-06-20")]

EDGE_CASE_FILES = [
    None,
    "",
    "\n\r\n",
    "\ufeff",
    '"Client,Project',
    ENTRIES_CSV.splitlines()[0],
    "\ufeff\r\n" + ENTRIES_CSV.replace("\n", "\r\n\r\n"),
    ENTRIES_CSV.rstrip(),
    ENTRIES_CSV + '"never closed',
    ENTRIES_CSV + 'Acme,Portal,Sam,Build,2024-03-01,1,x,"Yes""',
    ENTRIES_CSV + "Acme,Portal,Sam,Build,2024-03-01,1,x,Yes,\n",
    ENTRIES_CSV + 'Acme,Portal,Sam,Build,2024-03-01,1,a 5" disk,Yes\n',
    ENTRIES_CSV + 'Acme,Portal,Sam,Build,2024-03-01,1,"half" quoted,Yes\n',
    ENTRIES_CSV + "Nobody,Portal,Sam,Build\n",
    ENTRIES_CSV + "Nobody,Portal,Sam\n",
    ENTRIES_CSV + '""\n',
    ENTRIES_CSV + " \n",
    ENTRIES_CSV.replace("Billable", "Billable,Hours,,hours"),
    ENTRIES_CSV.replace("Hours,Note", "hours,Note "),
    ENTRIES_CSV.replace("Hours", "hours") + '"never closed',
]
