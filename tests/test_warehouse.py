"""Tests for warehouse table creation, file layout, validation and upserts."""

import os
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar.audits.layout import profile_partitions
from tallystar.errors import ValidationError, WriteError
from tallystar.operators.combine import create_literal_df
from tallystar.operators.dimensions import build_calendar, resolve_ids
from tallystar.operators.facts import build_star_schema
from tallystar.operators.validation import (
    check_schemas,
    find_null_violations,
    require_matched,
)
from tallystar.runtime import LISTING_TASKS
from tallystar.sources.tables import ALLOCATIONS, TIME_ENTRIES, read_exports
from tallystar.warehouse import batches
from tallystar.warehouse.batches import BatchTable
from tallystar.warehouse.keyed import KeyedTable, add
from tallystar.warehouse.specs import CALENDAR, CLIENTS, FACT, PROJECTS, TableSpec
from tallystar.warehouse.star import StoredStar
from tallystar.warehouse.tables import Warehouse
from tests.comparison import get_physical_plan, collect_rows
from tests.samples import make_allocation, entry, make_df

PARTS = TableSpec(
    "parts", "part BIGINT NOT NULL, name STRING NOT NULL", partition_by=("part",)
)
COUNTS = TableSpec(
    "counts", "name STRING NOT NULL, total BIGINT NOT NULL", key=("name",)
)


@pytest.fixture
def star(spark):
    return build_star_schema(
        make_df(spark, ALLOCATIONS, [make_allocation()]),
        make_df(spark, TIME_ENTRIES, [entry(1)]),
    )


def make_spec_df(spark, spec, *rows):
    return create_literal_df(spark, rows, spec.columns)


def list_input_files(df) -> list[Path]:
    return [
        Path(urlparse(path).path)
        for (path,) in df.select(F.input_file_name()).distinct().collect()
    ]


def test_table_creation_is_idempotent(spark, warehouse):
    warehouse.table(PARTS).append(make_spec_df(spark, PARTS, (1, "kept")))
    reopened_warehouse = Warehouse(spark, warehouse.database, warehouse.location)
    assert collect_rows(reopened_warehouse.table(PARTS).read()) == [(1, "kept")]


def test_new_catalog_recovers_partitions_except_dropped_ones(spark, warehouse):
    table = warehouse.table(PARTS)
    table.append(make_spec_df(spark, PARTS, (1, "kept"), (2, "dropped")))
    table.drop_slice(2)
    reopened_warehouse = Warehouse(
        spark, f"{warehouse.database}_again", warehouse.location
    )
    assert collect_rows(reopened_warehouse.table(PARTS).read()) == [(1, "kept")]


def test_relative_location_with_spaces_can_be_reopened(spark, tmp_path):
    location = os.path.relpath(tmp_path / "our warehouse")
    Warehouse(spark, "relative", location).table(PARTS).append(
        make_spec_df(spark, PARTS, (1, "kept"))
    )
    assert (tmp_path / "our warehouse" / PARTS.name / "part=1").is_dir()
    assert collect_rows(
        Warehouse(spark, "relative_again", location).table(PARTS).read()
    ) == [(1, "kept")]


def test_managed_table_supports_append_and_partition_overwrite(spark):
    table = Warehouse(spark, "managed_parts").table(PARTS)
    table.append(make_spec_df(spark, PARTS, (1, "a"), (2, "b")))
    table.overwrite_slice(make_spec_df(spark, PARTS, (2, "c")), 2)
    assert collect_rows(table.read()) == [(1, "a"), (2, "c")]


def test_append_resolves_columns_by_name_and_casts_types(spark, warehouse):
    table = warehouse.table(PARTS)
    table.append(spark.sql("SELECT 'bolt' AS name, 'unused' AS extra, '7' AS part"))
    assert collect_rows(table.read()) == [(7, "bolt")]


def test_not_null_violation_aborts_append(spark, warehouse):
    table = warehouse.table(PARTS)
    with pytest.raises(Exception, match="parts.name must not be null"):
        table.append(make_spec_df(spark, PARTS, (1, "fine"), (2, None)))
    assert table.read().isEmpty()


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrites_ignore_session_partition_overwrite_mode(
    spark, warehouse, configure, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    table = warehouse.table(PARTS)
    table.append(make_spec_df(spark, PARTS, (1, "a"), (2, "b"), (3, "c")))
    table.overwrite_partitions(make_spec_df(spark, PARTS, (1, "new")))
    table.overwrite_slice(make_spec_df(spark, PARTS), 2)
    assert collect_rows(table.read()) == [(1, "new"), (3, "c")]
    table.overwrite(make_spec_df(spark, PARTS, (4, "only")))
    assert collect_rows(table.read()) == [(4, "only")]


@pytest.mark.parametrize("is_managed", [False, True])
def test_overwrite_preserves_rows_on_failure_and_can_read_from_target(
    spark, warehouse, is_managed
):
    table = (Warehouse(spark, "managed_overwrites") if is_managed else warehouse).table(
        PARTS
    )
    table.append(make_spec_df(spark, PARTS, (1, "old"), (2, "old")))
    with pytest.raises(WriteError, match="(?s)parts: .*must not be null"):
        table.overwrite(make_spec_df(spark, PARTS, (1, "new"), (3, None)))
    assert collect_rows(table.read()) == [(1, "old"), (2, "old")]
    for _ in range(2):
        table.overwrite(table.read().selectExpr("part + 1 AS part", "name"))
    assert collect_rows(table.read()) == [(3, "old"), (4, "old")]
    assert [
        table_info.name
        for table_info in spark.catalog.listTables(table.warehouse.database)
    ] == ["parts"]


def test_overwrite_is_visible_from_all_catalogs(spark, warehouse):
    def open_table(suffix):
        return Warehouse(spark, warehouse.database + suffix, warehouse.location).table(
            PARTS
        )

    open_table("_stale").append(make_spec_df(spark, PARTS, (1, "old")))
    open_table("").overwrite(make_spec_df(spark, PARTS, (2, "new")))
    assert (
        collect_rows(open_table("_stale").read())
        == collect_rows(open_table("_new").read())
        == [(2, "new")]
    )


def test_star_schema_validates_without_scanning_and_loads_without_caching(
    warehouse, star, monkeypatch
):
    assert get_physical_plan(
        find_null_violations(star, [FACT, CLIENTS.spec])
    ).startswith("LocalTableScan <empty>")
    monkeypatch.setattr(type(star[FACT.name]), "persist", None)
    StoredStar(warehouse).load(star)


def test_load_preserves_session_config(spark, configure, star):
    configure({LISTING_TASKS: "8"})
    spark.conf.unset(LISTING_TASKS)
    conf_before = spark.conf.getAll
    StoredStar(Warehouse.scratch(spark, "test")).load(star)
    assert spark.conf.getAll == conf_before


def test_append_does_not_commit_orphaned_files_from_aborted_write(spark, warehouse):
    table = warehouse.table(COUNTS)
    orphaned_task_dir = (
        f"{warehouse.location}/{COUNTS.name}/_temporary/0/task_1_0001_m_000000"
    )
    make_spec_df(spark, COUNTS, ("left over", 1)).write.parquet(orphaned_task_dir)
    table.append(make_spec_df(spark, COUNTS, ("new", 1)))
    assert collect_rows(table.read()) == [("new", 1)]


def test_project_dimension_is_clustered_by_id(spark, warehouse, typical_data):
    table = warehouse.table(PROJECTS.spec)
    table.append(build_star_schema(*read_exports(spark, typical_data))[PROJECTS.name])
    for path in list_input_files(table.read()):
        ids = pq.read_table(path)["project_id"].to_pylist()
        assert ids == sorted(ids)


def test_layout_audit_detects_excess_and_unsorted_files(spark, warehouse):
    table = warehouse.table(replace(PARTS, cluster_by=("name",)))
    table.append(make_spec_df(spark, PARTS, (1, "b"), (1, "a"), (2, "d")))
    table_dir = Path(urlparse(warehouse.location).path, PARTS.name)
    pq.write_table(
        pa.table({"name": ["z", "c"]}), table_dir / "part=2" / "foreign.parquet"
    )
    sizes = {
        part: sum(
            path.stat().st_size for path in table_dir.glob(f"part={part}/*.parquet")
        )
        for part in (1, 2)
    }
    assert collect_rows(profile_partitions(table)) == [
        (1, 2, 1, sizes[1], 0, 0),
        (2, 3, 2, sizes[2], 1, 1),
    ]


def test_schema_check_reports_all_errors_and_ignores_order_extra_columns_and_integer_width(
    spark,
):
    calendar_df = build_calendar(spark)
    compatible_df = calendar_df.select(*reversed(calendar_df.columns)).withColumns(
        {"year": F.year("date"), "x": F.lit(1)}
    )
    check_schemas({CALENDAR.name: compatible_df}, [CALENDAR])
    invalid_df = calendar_df.drop("month", "quarter").withColumn("year", F.lit("2024"))
    with pytest.raises(ValidationError) as exc_info:
        check_schemas({CALENDAR.name: invalid_df}, [CALENDAR, FACT])
    assert str(exc_info.value).split("; ") == [
        "dim_time lacks the columns month, quarter",
        "dim_time.year is string, not bigint",
        "fact_work_tracking is absent",
    ]


def test_invalid_star_schema_does_not_overwrite_tables(warehouse, star):
    stored_star = StoredStar(warehouse)
    stored_star.load(star)
    summary_before = collect_rows(stored_star.summary())
    invalid_star = {
        **star,
        FACT.name: star[FACT.name].withColumn("billable", F.lit(None).cast("boolean")),
    }
    with pytest.raises(ValidationError, match="billable fails not_null"):
        stored_star.load(
            {**invalid_star, CLIENTS.name: star[CLIENTS.name].limit(0)},
            mode="overwrite",
        )
    assert collect_rows(stored_star.summary()) == summary_before


def test_fact_is_not_written_if_dimension_write_fails(warehouse, star):
    stored_star = StoredStar(warehouse)
    failing_df = star[CLIENTS.name].withColumn(
        "client_name", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(WriteError, match="(?s)dim_clients: .*disk full"):
        stored_star.write({**star, CLIENTS.name: failing_df})
    assert stored_star.fact.read().isEmpty()


def test_require_matched_rejects_allocation_without_entries(spark):
    entries_df = make_df(spark, TIME_ENTRIES, [entry(1)])
    require_matched(make_df(spark, ALLOCATIONS, [make_allocation()]), entries_df)
    with pytest.raises(ValidationError, match="1 allocations have no time entry.*Sam"):
        require_matched(
            make_df(
                spark, ALLOCATIONS, [make_allocation(), make_allocation(person="Sam")]
            ),
            entries_df,
        )


def test_lookup_uses_supplied_dimension_ids_and_tolerates_duplicate_rows(spark):
    clients_df = make_spec_df(
        spark,
        CLIENTS.spec,
        ("C-1", "Acme"),
        ("C-1", "Acme"),
        ("C-2", None),
        ("C-3", "NA"),
    )
    names = ["Acme", "acme", None, "NA"]
    entries_df = make_df(
        spark,
        TIME_ENTRIES,
        [entry(entry_id, client=name) for entry_id, name in enumerate(names, 1)],
    )
    resolved_df = resolve_ids(entries_df, {CLIENTS.name: clients_df}, [CLIENTS])
    assert collect_rows(resolved_df, "entry_id", "client_id") == [
        (1, "C-1"),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_lookup_fails_on_conflicting_ids_for_same_name(spark):
    clients_df = make_spec_df(spark, CLIENTS.spec, ("C-1", "Acme"), ("C-2", "Acme"))
    with pytest.raises(Exception, match="dim_clients has conflicting ids C-1 C-2"):
        resolve_ids(
            make_df(spark, TIME_ENTRIES, [entry(1)]),
            {CLIENTS.name: clients_df},
            [CLIENTS],
        ).collect()


def test_keyed_table_matches_reference_dict_across_snapshots_and_replayed_revisions(
    spark, warehouse
):
    table, expected = KeyedTable(warehouse, COUNTS, snapshot_every=3), {}
    steps = [
        ("ab", ""),
        ("bc", "a"),
        ("", ""),
        ("a", "ab"),
        ("d", ""),
        ("", "c"),
        ("", "ad"),
        ("", ""),
        ("e", ""),
    ]
    for revision, (upsert_keys, delete_keys) in enumerate(steps):
        for _ in range(2):
            deletes_df = table.read(before=revision).filter(
                F.col("name").isin(*delete_keys)
            )
            table.upsert(
                make_spec_df(
                    spark, COUNTS, *[(name, revision) for name in upsert_keys]
                ),
                revision,
                deletes_df,
            )
        expected = {
            name: total for name, total in expected.items() if name not in delete_keys
        }
        expected.update(dict.fromkeys(upsert_keys, revision))
        assert collect_rows(table.read()) == sorted(expected.items())


def test_accumulate_is_idempotent_per_revision(spark, warehouse):
    table = KeyedTable(warehouse, COUNTS)
    table.accumulate(make_spec_df(spark, COUNTS, ("a", 1)), {"total": add})
    for _ in range(2):
        table.accumulate(
            make_spec_df(spark, COUNTS, ("a", 2), ("b", 5)), {"total": add}, revision=1
        )
    assert collect_rows(table.read()) == [("a", 3), ("b", 5)]


def test_single_row_update_reads_one_bucket_and_cleans_up_old_revisions(
    spark, warehouse
):
    table = KeyedTable(warehouse, COUNTS, snapshot_every=3, buckets=5)
    update_df = make_spec_df(spark, COUNTS, ("7", 1))
    table.upsert(make_spec_df(spark, COUNTS, *[(str(key), 0) for key in range(100)]))
    table_dir = Path(urlparse(warehouse.location).path, COUNTS.name)
    (bucket_file,) = list_input_files(table.read(near=update_df))
    other_bucket_files = {
        path: path.read_bytes()
        for path in table_dir.rglob("*.parquet")
        if path != bucket_file
    }
    for path in other_bucket_files:
        path.write_text(
            "Corrupted for the test, so that reading this bucket would fail."
        )
    for _ in range(8):
        KeyedTable(warehouse, COUNTS, snapshot_every=3).accumulate(
            update_df, {"total": add}
        )
        assert (
            len(list(table_dir.rglob("*.parquet"))) <= len(other_bucket_files) + 4 == 8
        )
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    assert collect_rows(table.read().groupBy("total").count()) == [(0, 99), (8, 1)]


def test_batch_compaction_recovers_from_crash_before_or_after_commit(
    spark, warehouse, monkeypatch
):
    def crash(*_args):
        raise OSError("connection lost")

    table = BatchTable(warehouse, PARTS, fan_in=2)
    # Batch 2 fails before its compaction is committed; batch 4 fails before the superseded partitions are dropped.
    original_set_marker = batches.set_marker
    failures_by_batch = {2: crash, 4: lambda *args: crash(original_set_marker(*args))}
    for batch_id in range(9):
        batch_df = make_spec_df(spark, PARTS, (batch_id % 2, str(batch_id)))
        if batch_id in failures_by_batch:
            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(batches, "set_marker", failures_by_batch[batch_id])
                table.write(batch_df, batch_id)
            assert table.read().count() == batch_id
        table.write(batch_df, batch_id)
    assert table.table.slices() == {"0-7", "8-8"}
    assert (
        collect_rows(table.read(), "name")
        == collect_rows(table.table.read(), "name")
        == [(str(i),) for i in range(9)]
    )
