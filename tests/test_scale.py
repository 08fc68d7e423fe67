"""Tests for cluster scalability: skew handling, scan counts and column pruning."""

import re
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallystar.jobs import all_jobs
from tallystar.operators.facts import build_fact, match_entries
from tallystar.operators.quarantine import rejected_entries
from tallystar.reports.attribution import attribute_entries
from tallystar.runtime import materialize, default_conf, new_scratch_path, spread
from tallystar.sources.tables import ALLOCATIONS, TIME_ENTRIES
from tallystar.warehouse.specs import FACT
from tests.comparison import get_physical_plan
from tests.samples import make_allocation, entry, make_df

JOBS = all_jobs()


@pytest.fixture
def hot_exports(spark, configure):
    """Return exports skewed to one assignment and a single date, with Spark configured to treat them as large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    allocations_df = make_df(
        spark, ALLOCATIONS, [make_allocation(person=f"{i}") for i in range(100)]
    )
    columns = {name: F.lit(value) for name, value in entry(0).items()}
    per_row_exprs = {
        "entry_id": "id",
        "person": "string(IF(id % 50 = 0, id % 97, 0))",
        "note": "md5(string(id))",
    }
    columns.update({name: F.expr(sql) for name, sql in per_row_exprs.items()})
    return allocations_df, materialize(
        spark.range(20_000, numPartitions=8).withColumns(columns), "test"
    )


def get_executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "join", [build_fact, match_entries, rejected_entries, attribute_entries]
)
def test_hot_assignment_key_triggers_skew_join(hot_exports, join):
    assert "skew=true" in get_executed_plan(join(*hot_exports))


def test_skewed_date_partition_is_written_by_multiple_tasks(hot_exports, warehouse):
    fact_table = warehouse.table(FACT)
    fact_table.append(build_fact(*hot_exports))
    assert len(fact_table.slices()) == 1
    assert len(fact_table.read().inputFiles()) >= 4
    assert fact_table.read().count() == 20_000


@pytest.mark.parametrize(
    "name",
    [
        "attribute_entries_to_allocations",
        "billing_audit_sample",
        "hours_reconciliation",
        "hours_rollup",
        "logging_delay",
        "month_close_restatement",
        "shared_project_names",
        "top_projects_per_client",
        "validate_star",
    ],
)
def test_reports_scan_entries_once_and_prune_note_column(
    spark, configure, typical_data, name
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (read_schema,) = re.findall(
        r"time_entries\.parquet.*ReadSchema: (\S+)",
        get_executed_plan(JOBS[name](spark, typical_data)),
    )
    assert "note" not in read_schema


def test_fact_plan_has_one_join_and_no_python_udfs(spark, typical_data):
    plan = get_executed_plan(JOBS["fact_work_tracking"](spark, typical_data))
    assert plan.count("Join ") == 1
    assert "Python" not in plan


def test_spread_repartitions_only_when_input_has_too_few_partitions(
    spark, typical_data
):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        spread(TIME_ENTRIES.read(spark, typical_data)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(100, numPartitions=parallelism))
    )


def test_default_conf_resets_on_exit_and_preserves_user_settings(spark):
    unset_key = "spark.sql.files.openCostInBytes"
    user_set_key = "spark.sql.shuffle.partitions"
    with default_conf(spark, unset_key, "1m"), default_conf(spark, user_set_key, "3"):
        assert (spark.conf.get(unset_key), spark.conf.get(user_set_key)) == ("1m", "8")
    assert spark.conf.get(unset_key, None) is None


def test_materialize_truncates_lineage_using_shared_storage(spark):
    materialized_df = materialize(spark.range(3).selectExpr("id * 7 AS value"), "test")
    assert "Range" not in get_physical_plan(materialized_df)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in path for path in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
