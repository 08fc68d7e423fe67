"""Test the jobs' shuffle volume, broadcasts and per-task memory footprint. All rows and files are synthetic."""

from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallystar.audits.keys import count_key_collisions
from tallystar.learning.recommendations import recommend_clients
from tallystar.operators.cleaning import deduplicate_valid_entries
from tallystar.operators.dimensions import build_dimension
from tallystar.operators.facts import build_fact, build_star_schema
from tallystar.plans.holding import HoldingLoad
from tallystar.plans.loads import load_star_append
from tallystar.plans.maintenance import MutableFact, fact_partition_compaction
from tallystar.plans.modeling import fact_work_tracking
from tallystar.plans.removals import erase_former_staff
from tallystar.reports.attribution import allocation_consumption
from tallystar.reports.star import export_work_report
from tallystar.runtime import materialize
from tallystar.sources.tables import (
    ALLOCATION_SNAPSHOTS,
    ALLOCATIONS,
    ENTRY_CHANGES,
    ENTRY_RAW_SCHEMA,
    read_exports,
)
from tallystar.streaming.alerts import BudgetAlerts
from tallystar.streaming.arrivals import create_entry_log
from tallystar.warehouse.entries import EntryStore
from tallystar.warehouse.specs import FACT, TASKS, TableSpec
from tallystar.warehouse.tables import staged
from tests.comparison import get_physical_plan, collect_rows
from tests.samples import (
    make_allocation,
    make_change,
    day,
    entry,
    make_df,
    write_tables,
)

ROWS = 3000
NAME_BYTES = 512


@pytest.fixture
def data(tmp_path, configure):
    """Write source tables that produce one fact row per entry, and disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries = [entry(i, person=f"P{i % 10}", note=f"note {i}") for i in range(ROWS)]
    allocations = [make_allocation(person=f"P{i}") for i in range(10)]
    return write_tables(tmp_path, allocations=allocations, time_entries=entries)


@pytest.fixture
def long_names(spark, configure):
    """Return allocations and entries for 100 people with long names, with entries assigned round-robin."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    name_parts = [
        F.sha2(F.concat(F.col("id") % 100, F.lit(f"/{part}")), 512)
        for part in range(NAME_BYTES // 128)
    ]

    def build_table(num_rows, template_row):
        columns = {name: F.lit(value) for name, value in template_row.items()}
        columns.update(person=F.concat(*name_parts), entry_id=F.col("id"))
        return materialize(
            spark.range(num_rows, numPartitions=1)
            .withColumns(columns)
            .select(*template_row),
            "test",
        )

    return build_table(100, make_allocation()), build_table(ROWS, entry(0, note="work"))


@contextmanager
def watched(spark):
    """Capture physical ``plans``, shuffle records (``shuffled``) and shuffle bytes (``size``), populated on exit."""
    context = spark.sparkContext._jsc.sc()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    context.listenerBus().waitUntilEmpty()
    latest_executions = as_list(
        status_store.executionsList(max(0, status_store.executionsCount() - 1), 1)
    )
    execution_id = latest_executions[0].executionId() + 1 if latest_executions else 0
    metrics = SimpleNamespace(plans=[], shuffled=0, size=0)
    yield metrics
    context.listenerBus().waitUntilEmpty()
    while (execution := status_store.execution(execution_id)).isDefined():
        metrics.plans.append(execution.get().physicalPlanDescription())
        # Spark may already have evicted skipped stages from its status store.
        for stage_id in filter(
            spark.sparkContext.statusTracker().getStageInfo,
            as_list(execution.get().stages().toList()),
        ):
            stage_metrics = context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled += stage_metrics.shuffleWriteRecords()
            metrics.size += stage_metrics.shuffleWriteBytes()
        execution_id += 1
    assert metrics.plans


def test_recommendations_do_not_broadcast(spark):
    allocations = [
        make_allocation(person=f"P{i // 2}", client=f"C{i % 7}") for i in range(20)
    ]
    with watched(spark) as metrics:
        assert recommend_clients(make_df(spark, ALLOCATIONS, allocations)).count() == 50
    assert not any("BroadcastExchange" in plan for plan in metrics.plans)


def test_fact_plan_has_no_sort(spark, data):
    assert "Sort" not in get_physical_plan(fact_work_tracking(spark, data))


def test_holding_load_avoids_shuffling_names_for_every_entry(
    spark, warehouse, long_names
):
    snapshots = make_df(
        spark, ALLOCATION_SNAPSHOTS, [make_allocation(snapshot_date=day("2024-04-01"))]
    )
    load = HoldingLoad(warehouse)
    with watched(spark) as metrics:
        load.run(snapshots, long_names[1])
    assert load.held.read().count() == ROWS
    assert metrics.size < ROWS * NAME_BYTES * 0.4


def test_star_schema_is_computed_once_when_appended_twice(spark, data):
    with watched(spark) as metrics:
        summary = load_star_append(spark, data)
    assert (FACT.name, 2 * ROWS) in collect_rows(summary, "table_name", "row_count")
    assert sum("Join" in plan for plan in metrics.plans) == 1


def test_entry_log_ingests_batch_with_one_shuffle(spark, warehouse, data):
    entries = read_exports(spark, data)[1]
    entry_log = create_entry_log(warehouse, ENTRY_RAW_SCHEMA)
    entry_log.admit(entries.filter("entry_id < 10"), 0)
    with watched(spark) as metrics:
        entry_log.admit(entries.union(entries.filter("entry_id < 20")), 1)
    assert collect_rows(entry_log.read()) == collect_rows(entries)
    assert metrics.shuffled < 1.5 * ROWS


def test_budget_alerts_shuffle_daily_entries_at_most_three_times(
    spark, warehouse, data
):
    allocations, entries = read_exports(spark, data)
    daily_entries = entries.withColumn(
        "logged_at", F.expr("timestampadd(DAY, entry_id DIV 10, logged_at)")
    )
    alerts = BudgetAlerts(warehouse, allocations)
    with watched(spark) as metrics:
        alerts.process(alerts.prepare(daily_entries), 0)
    assert (
        collect_rows(alerts.result(), "threshold_percent", "running_hours")
        == [(75, 30.0)] * 10 + [(100, 40.0)] * 10
    )
    assert metrics.shuffled < 4 * ROWS


def test_entry_store_is_seeded_with_one_shuffle(spark, warehouse, data):
    entries = read_exports(spark, data)[1]
    store = EntryStore(warehouse)
    with watched(spark) as metrics:
        store.seed(entries.union(entries.filter("entry_id < 20")))
    assert collect_rows(store.read()) == collect_rows(entries)
    assert metrics.shuffled < 1.5 * ROWS


def test_join_to_small_dimension_from_large_source_avoids_fact_shuffle(
    spark, configure, data, tmp_path
):
    allocations, entries = read_exports(spark, data)
    large_df = spark.range(1_000_000).withColumn(
        "task", F.expr("IF(id > 0, 'Build', 'Plan')")
    )
    star = {
        **build_star_schema(allocations, entries),
        TASKS.name: build_dimension(large_df, TASKS),
    }
    star[FACT.name] = materialize(star[FACT.name], "test")
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    with watched(spark) as metrics:
        export_work_report(star, f"{tmp_path}/report")
    assert metrics.shuffled < ROWS / 4


def test_entry_allocation_join_uses_shuffled_hash_join(spark, data):
    joins = [
        line
        for line in get_physical_plan(allocation_consumption(spark, data)).splitlines()
        if "Join" in line
    ]
    assert ["ShuffledHashJoin" in line for line in joins if "work_date" in line] == [
        True
    ]


def test_entry_deduplication_has_no_map_side_aggregation(spark, data):
    _, scan_stage = get_physical_plan(
        deduplicate_valid_entries(read_exports(spark, data)[1], "person")
    ).split("Exchange")
    assert "Aggregate" not in scan_stage


def test_key_collision_audit_uses_one_shuffle(spark):
    key_texts = spark.range(ROWS + 20).selectExpr(
        "'facts' AS table_name", f"string(id % {ROWS}) AS key_text"
    )
    with watched(spark) as metrics:
        audit = collect_rows(count_key_collisions(key_texts, ["facts"], [1, 64]))
    assert audit == [("facts", 1, ROWS, 16, 16), ("facts", 64, ROWS, ROWS, 0)]
    assert metrics.shuffled < 1.5 * ROWS


def test_mutable_fact_shuffles_entries_once_on_seed_and_not_on_refresh(
    spark, warehouse, long_names
):
    allocations, entries = long_names
    note = F.concat(
        *[
            F.sha2(F.concat("entry_id", F.lit(f"/{part}")), 512)
            for part in range(NAME_BYTES // 128)
        ]
    )
    entries = materialize(entries.withColumn("note", note), "test")
    mutable_fact = MutableFact(warehouse, allocations)
    with watched(spark) as seed_metrics:
        mutable_fact.seed(entries)
    with watched(spark) as refresh_metrics:
        mutable_fact.apply(make_df(spark, ENTRY_CHANGES, [make_change(1, 7, "delete")]))
    assert collect_rows(mutable_fact.fact.read()) == collect_rows(
        build_fact(allocations, entries.filter("entry_id <> 7"))
    )
    assert seed_metrics.size < ROWS * NAME_BYTES * 2
    assert refresh_metrics.size < ROWS * NAME_BYTES * 0.25


@pytest.mark.parametrize("split_size, tasks", [("128m", 2), ("16m", 4)])
def test_sorted_write_caps_split_size_and_restores_session_config(
    spark, configure, warehouse, split_size, tasks
):
    df = materialize(spark.range(ROWS, numPartitions=4), "test")
    # The open cost makes each of the four files count as 20 MB.
    split_config = {
        "openCostInBytes": "20m",
        "minPartitionNum": "1",
        "maxPartitionBytes": split_size,
    }
    configure(
        {f"spark.sql.files.{name}": value for name, value in split_config.items()}
    )
    table = warehouse.table(TableSpec("numbers", "id BIGINT", cluster_by=("id",)))
    table.append(df)
    assert (
        collect_rows(table.read().groupBy(F.input_file_name()).count(), "count")
        == [(ROWS // tasks,)] * tasks
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size


def test_staff_erasure_avoids_sort_merge_join_on_facts(spark, data):
    with watched(spark) as metrics:
        facts = erase_former_staff(spark, data).collect()
    assert [(fact.person_name, fact.task_note) for fact in facts] == [
        ("Former Staff", None)
    ] * ROWS
    assert not any(
        "SortMergeJoin" in plan for plan in metrics.plans if "task_note" in plan
    )


def test_compaction_summary_has_no_map_side_aggregation(spark, data):
    monthly_summary = fact_partition_compaction(spark, data)
    assert "Aggregate" not in get_physical_plan(monthly_summary).split("Exchange")[-1]
    assert collect_rows(monthly_summary, "fact_rows", "work_days", "distinct_keys") == [
        (ROWS, 1, 10)
    ]
