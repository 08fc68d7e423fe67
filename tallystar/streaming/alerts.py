"""Budget alerts for assignments whose logged hours reach a percentage of their estimate."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import utc_date
from tallystar.functions.exact import MANTISSA_SUM, extreme_part, ordinary_part
from tallystar.jobs import job
from tallystar.operators.cleaning import valid_allocations, get_valid_entries
from tallystar.operators.combine import join_lookup, cluster_within_partitions
from tallystar.operators.ordered import with_running_totals
from tallystar.rules import ASSIGNMENT_KEYS
from tallystar.sources.tables import ALLOCATIONS, TIME_ENTRIES
from tallystar.streaming.arrivals import create_entry_log
from tallystar.streaming.base import StreamJob
from tallystar.warehouse.keyed import KeyedTable, add
from tallystar.warehouse.specs import TableSpec
from tallystar.warehouse.tables import Warehouse

_ASSIGNMENT_SCHEMA = (
    "client STRING NOT NULL, project STRING NOT NULL, person STRING NOT NULL"
)
# Most assignments have one entry per day, so daily subtotals would barely reduce the row count.
_SUBTOTAL_DAYS = 16

# all_hours sums values of ordinary magnitude; first_extreme_at is when an extreme value was first logged.
ASSIGNMENT_PROGRESS = TableSpec(
    "assignment_progress",
    f"{_ASSIGNMENT_SCHEMA}, all_hours {MANTISSA_SUM} NOT NULL, first_extreme_at TIMESTAMP",
    key=tuple(ASSIGNMENT_KEYS),
)
BUDGET_ALERTS = TableSpec(
    "budget_alerts",
    f"""{_ASSIGNMENT_SCHEMA}, threshold_percent BIGINT NOT NULL, entry_id BIGINT NOT NULL,
        logged_at TIMESTAMP NOT NULL, running_hours DOUBLE NOT NULL, budget_hours DOUBLE NOT NULL""",
    key=(*ASSIGNMENT_KEYS, "threshold_percent"),
)


class BudgetAlerts(StreamJob):
    """Stores the entry at which each assignment's hours first reach a percentage of its estimate.

    A late entry can move an alert or, if it is a correction, retract it, but affects nothing before its own
    timestamp. Each batch therefore rolls the affected assignments back only to their earliest new entry and
    replays from there, leaving earlier alerts unchanged.

    Rolling back requires subtraction, which is exact only for decimals. Hours too large or small for decimals are
    summed separately and never subtracted: an assignment with such values is rolled back to the first of them.
    """

    sources = (TIME_ENTRIES,)
    fixed_tables = (ALLOCATIONS,)

    def __init__(
        self,
        warehouse: Warehouse,
        allocations: DataFrame,
        thresholds: tuple[int, ...] = (75, 100),
    ):
        super().__init__(warehouse)
        self.thresholds = thresholds
        estimate = F.col("estimated_hours")
        budgets = (
            valid_allocations(allocations)
            .groupBy(*ASSIGNMENT_KEYS)
            .agg(
                F.sum(ordinary_part(estimate)).alias("budget"),
                F.sum(extreme_part(estimate)).alias("extreme_budget"),
            )
        )
        self.budgets = budgets.selectExpr(
            "*", "budget + extreme_budget AS budget_hours"
        ).filter("budget_hours > 0")
        self.entries = create_entry_log(
            warehouse, f"{_ASSIGNMENT_SCHEMA}, hours_logged DOUBLE NOT NULL"
        )
        self.progress = KeyedTable(warehouse, ASSIGNMENT_PROGRESS)
        self.alerts = KeyedTable(
            warehouse, BUDGET_ALERTS, locality=self.progress.locality
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return get_valid_entries(*streams).select(*self.entries.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrivals = self.entries.admit(batch, batch_id)
        hours = F.col("hours_logged")
        deltas = arrivals.rows.groupBy(*ASSIGNMENT_KEYS).agg(
            F.sum(ordinary_part(hours)).alias("all_hours"),
            F.min(F.when(extreme_part(hours) != 0, F.col("logged_at"))).alias(
                "first_extreme_at"
            ),
            F.min("logged_at").alias("first_new_at"),
        )
        progress = self.progress.combined(
            deltas, {"all_hours": add, "first_extreme_at": F.least}, batch_id
        )
        self.progress.upsert(progress, batch_id)
        changed_since = F.least("first_new_at", "first_extreme_at")
        affected = progress.withColumn("changed_since", changed_since).join(
            self.budgets, ASSIGNMENT_KEYS
        )

        (first_day,) = progress.agg(utc_date(F.min(changed_since))).first()
        entries = cluster_within_partitions(
            self.entries.between(first_day, datetime.date.max, batch_id),
            ASSIGNMENT_KEYS,
        )
        recent = join_lookup(
            entries, affected.hint("shuffle_hash"), ASSIGNMENT_KEYS, "inner"
        )
        # Referencing entry_id prevents it from being pruned, so the subtotals and running sums reuse one shuffle.
        recomputed = self._first_crossings(
            recent.filter("(logged_at, entry_id) >= (changed_since, entry_id)")
        )
        stored = self.alerts.read(before=batch_id, near=arrivals.rows).join(
            affected.drop("budget_hours"), ASSIGNMENT_KEYS
        )
        unchanged = stored.filter("logged_at < changed_since")
        updates = recomputed.join(unchanged, self.alerts.key, "left_anti")
        self.alerts.upsert(
            updates, batch_id, removed=stored.filter("logged_at >= changed_since")
        )

    def _first_crossings(self, entries: DataFrame) -> DataFrame:
        order_by = ["logged_at", "entry_id"]
        hours = F.col("hours_logged")
        parts = {"ordinary": ordinary_part(hours), "extreme": extreme_part(hours)}
        period = F.floor(F.unix_date(utc_date("logged_at")) / _SUBTOTAL_DAYS)
        running_totals = with_running_totals(
            entries, ASSIGNMENT_KEYS, order_by, parts, period
        )
        used_hours = F.expr("all_hours - total_ordinary + running_ordinary")
        with_thresholds = running_totals.withColumn(
            "running_hours", used_hours + F.col("running_extreme")
        ).withColumn("threshold_percent", F.explode(F.lit(list(self.thresholds))))
        # Reduce the precision so that the products fit Spark's 38-digit decimal limit without rounding.
        decimal_type = "decimal(32, 18)"
        percent = F.col("threshold_percent")
        excess = used_hours.cast(decimal_type) * 100 - F.col("budget").cast(
            decimal_type
        ) * percent.cast("decimal(4)")
        extreme_excess = F.col("running_extreme") - F.col("extreme_budget") * (
            percent / 100
        )
        reached = with_thresholds.filter(
            excess.cast("double") / 100 + extreme_excess >= 0
        )
        first_crossing = F.min(F.struct(*order_by, "running_hours", "budget_hours"))
        return (
            reached.groupBy(*self.alerts.key)
            .agg(first_crossing.alias("first"))
            .select(*self.alerts.key, "first.*")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


@job
def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when an assignment's logged hours reach 75 and 100 percent of its estimate."""
    return BudgetAlerts.replay(spark, data_dir)
