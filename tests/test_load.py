"""End-to-end tests for loading two CSV exports into the star schema. Invalid exports are synthetic."""

import json
import uuid

import pytest

from tallystar.cli import main
from tallystar.errors import ValidationError
from tallystar.jobs import all_jobs
from tallystar.plans.config import LoadConfig
from tallystar.plans.etl import REJECTED_DELIVERIES, run_load
from tallystar.plans.loads import QUARANTINE
from tallystar.plans.routines import ROUTINES
from tallystar.rules import Rules
from tallystar.sources.tables import DELIVERIES
from tallystar.streaming.base import get_stream_jobs
from tallystar.warehouse.external import ExternalWarehouse
from tallystar.warehouse.ledger import DeliveryLedger
from tallystar.warehouse.specs import FACT, NAME_DIMENSIONS
from tallystar.warehouse.star import StoredStar
from tests.comparison import collect_rows
from tests.samples import ALLOCATIONS_CSV, ENTRIES_CSV, day, make_delivery, write_tables

ACME = "37036cd8f9746d3"
BOREALIS = "443cdce2cb33895"
PORTAL = "b65ffe0cec61786"
ZOE_ENGINEER = ("c6a12698582fc11", "d93352a70395db3")
SAM_ANALYST = ("4ecde249d747d51", "80b1357de3f6c4a")
BUILD = "bdd254b65baac16"
MEETING = "8b8b8871bbfba74"
INTERVIEWS = "0b9e49cf035bd75"
SPRING_DATE_RANGE = (day("2024-02-26"), day("2024-03-29"))

EXPECTED_FACT = sorted(
    [
        (
            "1e0ed42f7b19e99",
            ACME,
            PORTAL,
            *ZOE_ENGINEER,
            BUILD,
            day("2024-02-29"),
            "login, logout",
            6.5,
            80.0,
            True,
            *SPRING_DATE_RANGE,
        ),
        (
            "1e0ed42f7b19e99",
            ACME,
            PORTAL,
            *ZOE_ENGINEER,
            BUILD,
            day("2024-02-29"),
            "hotfix",
            1.0,
            80.0,
            False,
            *SPRING_DATE_RANGE,
        ),
        (
            "10fd0b324328f33",
            ACME,
            PORTAL,
            *ZOE_ENGINEER,
            MEETING,
            day("2024-03-02"),
            "planning",
            0.5,
            80.0,
            False,
            *SPRING_DATE_RANGE,
        ),
        (
            "b86be0881731ac5",
            ACME,
            PORTAL,
            *SAM_ANALYST,
            INTERVIEWS,
            day("2024-03-11"),
            "after the end date",
            4.0,
            20.0,
            True,
            day("2024-02-26"),
            day("2024-03-08"),
        ),
        (
            "36a2cdb545cb0ed",
            BOREALIS,
            PORTAL,
            *ZOE_ENGINEER,
            BUILD,
            day("2024-12-30"),
            "setup",
            7.25,
            0.0,
            True,
            day("2024-12-16"),
            day("2025-01-10"),
        ),
    ]
)


@pytest.fixture
def export_paths(tmp_path):
    def write_exports(allocations=ALLOCATIONS_CSV, entries=ENTRIES_CSV):
        paths = {
            name: tmp_path / f"{uuid.uuid4().hex}.csv"
            for name in ("allocations_csv", "entries_csv")
        }
        for path, text in zip(paths.values(), (allocations, entries)):
            path.write_text(text, encoding="utf-8")
        return {name: str(path) for name, path in paths.items()}

    return write_exports


@pytest.fixture
def load(spark, warehouse):
    return lambda **options: run_load(
        spark, LoadConfig(warehouse.database, warehouse.location, **options)
    )


def test_csv_exports_produce_expected_star_schema(load, export_paths):
    star = load(**export_paths()).read()
    assert collect_rows(star[FACT.name]) == EXPECTED_FACT
    assert star["dim_time"].count() == 4018
    assert {
        dim.name: {name for _, name in star[dim.name].collect()}
        for dim in NAME_DIMENSIONS
    } == {
        "dim_clients": {"Acme", "Borealis"},
        "dim_projects": {"Portal"},
        "dim_persons": {"Zoë", "Sam"},
        "dim_roles": {"Engineer", "Analyst"},
        "dim_tasks": {"Build", "Meeting", "Interviews", "Audit"},
    }


def test_append_duplicates_rows_and_overwrite_replaces_them(load, export_paths):
    load(**export_paths())
    appended = load(**export_paths()).read()
    assert (appended[FACT.name].count(), appended["dim_time"].count()) == (10, 8036)
    overwritten = load(
        **export_paths(entries=ENTRIES_CSV.replace("12-30", "12-29")), mode="overwrite"
    ).read()
    assert (overwritten[FACT.name].count(), overwritten["dim_time"].count()) == (
        5,
        4018,
    )
    assert overwritten[FACT.name].filter("date = '2024-12-30'").isEmpty()


def test_alternate_date_formats_and_invalid_unallocated_entries_do_not_affect_fact(
    load, export_paths
):
    reformatted_csv = ENTRIES_CSV.replace("2024-02-29", "2/29/2024", 1).replace(
        "2024-02-29", "2024-02-29 17:30:00"
    )
    stored_star = load(
        **export_paths(
            entries=reformatted_csv.replace("2024-12-31,2.0", "someday,plenty")
        )
    )
    assert collect_rows(stored_star.fact.read()) == EXPECTED_FACT


def test_load_accepts_blank_optional_values_numeric_names_multiple_roles_and_early_dates(
    load, export_paths
):
    allocations = (
        ALLOCATIONS_CSV + "Acme,Portal,Lead,Zoë,Build,2024-02-26,2024-03-29,\n"
    )
    entries = ENTRIES_CSV.replace("1.0,hotfix", "1,").replace(
        "2024-12-30", "2019-12-31"
    )
    paths = export_paths(
        allocations.replace("Acme", "42"), entries.replace("Acme", "42")
    )
    fact_df = load(**paths, partition_by="month", rules=Rules(key_width=20)).fact.read()
    stats_df = fact_df.selectExpr(
        "count(*)",
        "count(task_note)",
        "count(estimated_hours)",
        "min(date)",
        "min(length(work_tracking_id))",
    )
    assert collect_rows(stats_df) == [(8, 6, 5, day("2019-12-31"), 20)]


@pytest.mark.parametrize(
    ("old", "new", "finding"),
    [
        ("Analyst,Sam", "Analyst,Nobody", "work_tracking_id fails unmatched in 1 rows"),
        ("Analyst", "", "dim_roles.role_name fails not_null"),
        ("Audit", "", "dim_tasks.task_name fails not_null"),
        ("setup,Yes", "setup,yes", "billable fails type"),
        ("setup,Yes", "setup,", "billable fails not_null"),
        ("2024-03-02", "2024-02-30", "date fails type"),
        ("03-29,80", "03-29,ten", "estimated_hours fails type in 3 rows"),
        ("2024-12-16", "", "start_date fails not_null"),
        ("7.25", "", "hours_logged fails not_null"),
        ("Start Date,End Date", "From,To", "lacks the columns Start Date, End Date"),
    ],
)
def test_strict_load_fails_validation_before_writing(
    load, export_paths, warehouse, old, new, finding
):
    with pytest.raises(ValidationError, match=finding):
        load(
            **export_paths(
                ALLOCATIONS_CSV.replace(old, new), ENTRIES_CSV.replace(old, new)
            )
        )
    assert all(df.isEmpty() for df in StoredStar(warehouse).read().values())


def test_rejects_invalid_deliveries_and_loads_valid_ones(load, warehouse, tmp_path):
    invalid_delivery = make_delivery(
        3, allocations_csv=ALLOCATIONS_CSV.replace("Borealis", "Cobalt")
    )
    data_dir = write_tables(
        tmp_path, deliveries=[make_delivery(1), make_delivery(2), invalid_delivery]
    )
    star = load(deliveries_table=DELIVERIES.path(data_dir)).read()
    assert collect_rows(star[FACT.name]) == sorted(EXPECTED_FACT * 2)
    assert collect_rows(star["dim_clients"], "client_name") == [
        ("Acme",),
        ("Borealis",),
    ]
    assert (star["dim_tasks"].count(), star["dim_time"].count()) == (4, 4018)
    assert collect_rows(warehouse.table(REJECTED_DELIVERIES).read()) == [
        (3, "unmatched_allocation")
    ]


def test_quarantines_invalid_export_rows(load, export_paths, warehouse):
    allocations = ALLOCATIONS_CSV + "Acme,App,Lead,Sam,Build,2024-02-26,2024-03-29,8\n"
    entries = ENTRIES_CSV + "Acme,Portal,Sam,Build,2024-03-01,2h,,Yes\n"
    assert (
        collect_rows(
            load(**export_paths(allocations, entries), quarantine=True).fact.read()
        )
        == EXPECTED_FACT
    )
    assert collect_rows(
        warehouse.table(QUARANTINE).read(),
        "source_table",
        "person",
        "hours_logged",
        "reason",
    ) == [
        ("allocations", "Sam", None, "unmatched"),
        ("time_entries", "Kai", "2.0", "unmatched"),
        ("time_entries", "Sam", "2h", "bad_hours"),
    ]


def test_skip_resends_deduplicates_deliveries_within_and_across_runs(load, tmp_path):
    new_delivery = make_delivery(4, entries_csv=ENTRIES_CSV.replace("hotfix", "patch"))
    for deliveries, expected_count in (
        ([make_delivery(1), make_delivery(2)], 5),
        ([make_delivery(1), make_delivery(3), new_delivery], 10),
    ):
        table_path = DELIVERIES.path(write_tables(tmp_path, deliveries=deliveries))
        assert (
            load(deliveries_table=table_path, skip_resends=True).fact.read().count()
            == expected_count
        )


def test_retry_after_ledger_write_failure_creates_no_duplicates(
    load, tmp_path, monkeypatch
):
    def raise_connection_error(*_args):
        raise OSError("connection lost")

    table_path = DELIVERIES.path(write_tables(tmp_path, deliveries=[make_delivery(1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DeliveryLedger, "record", raise_connection_error)
        load(deliveries_table=table_path, skip_resends=True)
    star = load(deliveries_table=table_path, skip_resends=True).read()
    assert (star[FACT.name].count(), star["dim_clients"].count()) == (5, 2)


def test_publishes_star_schema_to_external_warehouse(
    spark, load, export_paths, tmp_path
):
    external_warehouse = ExternalWarehouse(
        "orc", {"path": f"{tmp_path}/published/{{table}}"}
    )
    for name, df in (
        load(**export_paths(), publish_to=external_warehouse).read().items()
    ):
        assert collect_rows(
            spark.read.orc(f"{tmp_path}/published/{name}")
        ) == collect_rows(df)
    with pytest.raises(ValueError, match="one place"):
        ExternalWarehouse("orc", {"path": str(tmp_path)})


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"allocations_csv": "a.csv"},
        {"deliveries_table": "table", "deliveries_folder": "inbox"},
        {"deliveries_table": "table", "mode": "merge"},
        {"deliveries_table": "table", "partition_by": "week"},
        {"deliveries_table": "table", "quarantine": True},
        {"deliveries_table": "table", "skip_resends": True, "mode": "overwrite"},
    ],
)
def test_load_config_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        LoadConfig("work", **options)


def test_cli_loads_from_config_file(spark, warehouse, export_paths, tmp_path):
    def run_cli(**csv_contents):
        target = {"database": warehouse.database, "location": warehouse.location}
        config = {
            **target,
            **export_paths(**csv_contents),
            "rules": {"null_tokens": ["", "hotfix"]},
        }
        (tmp_path / "load.json").write_text(json.dumps(config))
        return main(["load", str(tmp_path / "load.json")])

    assert run_cli(entries=ENTRIES_CSV.replace("Yes", "yes")) == 1
    assert run_cli(entries=ENTRIES_CSV.replace("setup", "N/A")) == 0
    notes = [
        note for (note,) in collect_rows(StoredStar(warehouse).fact.read(), "task_note")
    ]
    assert notes == [None, "N/A", "after the end date", "login, logout", "planning"]


def test_cli_lists_and_runs_jobs(spark, typical_data, tmp_path, capsys):
    assert main(["list"]) == 0
    jobs_by_command = {
        "run": all_jobs(),
        "update": ROUTINES,
        "stream": get_stream_jobs(),
    }
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == [
        f"{command} {name}"
        for command, names in jobs_by_command.items()
        for name in names
    ]
    assert (
        main(["run", "dim_roles", typical_data, "--output", str(tmp_path / "roles")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "roles")).columns == [
        "role_id",
        "role_name",
    ]
