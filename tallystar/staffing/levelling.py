"""Greedy resource levelling: resolve overbooking with as few changes to the plan as the search can find.

Bookings that overlap no overbooked day are unchanged. Of the conflicting bookings, each person keeps as many as fit.
The rest are reassigned to a colleague with the same role who is free on those dates, or else delayed to an early
available slot. Bookings that fit nowhere in the calendar are scheduled after their owner's last booking. No booking
loses hours or starts earlier.

The search is iterative. People are partitioned into disjoint pools, so pools never compete for capacity and can be
scheduled in parallel. A booking is first tried in its owner's pool. If it does not fit, every pool with a matching
role reports its earliest slot, and the booking is retried in the best pool on the next pass.
"""

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    workday,
    workdays_before,
    workdays_through,
)
from tallystar.functions.measures import most_frequent
from tallystar.jobs import job
from tallystar.operators.cleaning import valid_allocations
from tallystar.operators.combine import join_lookup, union_all
from tallystar.operators.ordered import with_running_total
from tallystar.rules import HOURS_PER_DAY, HOURS_TOLERANCE
from tallystar.runtime import materialize, get_shuffle_partitions
from tallystar.sources.tables import ALLOCATION_COLUMNS, ALLOCATIONS
from tallystar.staffing import pool

# Serialize the module with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(pool)

_HORIZON = int(np.busday_count(CALENDAR_START, np.datetime64(CALENDAR_END) + 1))
_LAST_WRITABLE_DAY = int(np.busday_count(CALENDAR_START, "9999-12-31"))
_CAPACITY = HOURS_PER_DAY + HOURS_TOLERANCE / 2
_SLOT_SCHEMA = (
    "booking BIGINT, hours DOUBLE, new_person STRING, new_first BIGINT, new_stop BIGINT"
)


def level_plan(
    allocations: DataFrame, pool_size: int = 200, bookings_per_task: int = 10_000
) -> DataFrame:
    """Return each valid allocation with its ``new_person``, ``new_start_date``, ``new_end_date`` and ``action``.

    The action is ``kept``, ``reassigned``, ``moved`` or ``reassigned_and_moved``. An allocation too large to
    finish by the year 9999 is ``unplaceable`` and its new dates are null.

    Args:
        pool_size: Approximate number of people per task.
        bookings_per_task: Approximate number of bookings per task; the excess is deferred to the next pass.
            Neither setting limits which bookings or colleagues the search considers.
    """
    origin = workdays_before(F.lit(CALENDAR_START))
    all_bookings = valid_allocations(allocations).select(
        *ALLOCATION_COLUMNS,
        (workdays_before("start_date") - origin).alias("first"),
        (workdays_through("end_date") - origin).alias("stop"),
        F.coalesce("estimated_hours", F.lit(0)).alias("hours"),
        F.monotonically_increasing_id().alias("booking"),
    )
    all_bookings = materialize(all_bookings, "bookings")
    uses_capacity = F.expr(
        f"hours > 0 AND greatest(first, 0) < least(stop, {_HORIZON})"
    )
    bookings = all_bookings.where(uses_capacity)

    slots = _find_slots(
        bookings,
        materialize(_assign_staff_pools(all_bookings, pool_size), "staff"),
        bookings_per_task,
    )
    placed = bookings.join(slots.drop("hours"), "booking")
    queued = _schedule_sequentially(
        bookings.join(slots, "booking", "left_anti"), placed
    )
    return _format_plan(
        union_all([placed, queued, all_bookings.where(~uses_capacity)]), origin
    )


def _assign_staff_pools(bookings: DataFrame, pool_size: int) -> DataFrame:
    """Collect each person's ``roles`` and assign them to a ``pool`` of people with the same main role."""
    people = (
        bookings.groupBy("person", "job_role")
        .count()
        .groupBy("person")
        .agg(
            most_frequent("job_role", "count").alias("main_role"),
            F.collect_set("job_role").alias("roles"),
        )
    )
    shard_counts = people.groupBy("main_role").agg(
        F.ceil(F.count("*") / pool_size).alias("shards")
    )
    pool_id = F.xxhash64("main_role", F.pmod(F.xxhash64("person"), "shards"))
    return join_lookup(people, shard_counts, ["main_role"]).select(
        "person", "roles", pool_id.alias("pool")
    )


def _find_slots(
    bookings: DataFrame, staff: DataFrame, bookings_per_task: int
) -> DataFrame:
    """Return the original or newly assigned slot of every booking that fits within the calendar."""
    flagged = materialize(_flag_conflicts(bookings), "contested")
    slots = _get_original_slots(flagged.where("NOT is_contested"))
    unplaced = flagged.where("is_contested").drop("is_contested")
    candidates = unplaced.join(staff.select("person", "pool"), "person").withColumn(
        "max_delay", F.lit(0)
    )
    members = _with_loads(staff, slots)
    for attempt in itertools.count():
        # Only one task can schedule a pool at a time, so each pass handles one salt bucket per pool.
        batch = _salt_bookings(candidates, bookings_per_task, attempt).where("part = 0")
        new_slots = _apply_per_pool(
            pool.place,
            members.withColumn("part", F.lit(0).cast("long")),
            batch,
            _SLOT_SCHEMA,
        )
        new_slots = materialize(new_slots, "slots")
        slots = slots.unionByName(new_slots)
        unplaced = materialize(
            candidates.join(new_slots, "booking", "left_anti").select(
                *unplaced.columns
            ),
            "unplaced",
        )
        if unplaced.isEmpty():
            return slots
        members = _with_loads(staff, slots)
        extra_delay = min(8**attempt - 1, _HORIZON)
        candidates = materialize(
            _find_earliest_pools(unplaced, members, bookings_per_task, extra_delay),
            "applicants",
        )


def _get_original_slots(bookings: DataFrame) -> DataFrame:
    return bookings.selectExpr(
        "booking",
        "hours",
        "person AS new_person",
        "first AS new_first",
        "stop AS new_stop",
    )


def _compute_daily_loads(slots: DataFrame) -> DataFrame:
    """Return each person's ``load`` per interval [``day``, ``until``), with at most one row per person and day."""
    deltas = slots.withColumn(
        "rate", F.expr("hours / (new_stop - new_first)")
    ).selectExpr(
        "new_person AS person",
        f"stack(2, greatest(new_first, 0), rate, least(new_stop, {_HORIZON}), -rate) AS (day, step)",
    )
    steps = deltas.groupBy("person", "day").agg(F.sum("step").alias("step"))
    by_day = Window.partitionBy("person").orderBy("day")
    return steps.withColumns(
        {
            "load": F.sum("step").over(by_day),
            "until": F.lead("day", 1, _HORIZON).over(by_day),
        }
    )


def _flag_conflicts(bookings: DataFrame) -> DataFrame:
    """Select the search columns and flag bookings that alone exceed daily capacity or overlap an overbooked day."""
    oversized = F.expr("hours / (stop - first)") > _CAPACITY
    overbooked = _compute_daily_loads(
        _get_original_slots(bookings.where(~oversized))
    ).where(F.col("load") > _CAPACITY)
    overbooked_periods = overbooked.groupBy("person").agg(
        F.collect_list(F.struct("day", "until")).alias("spells")
    )
    overlaps = F.expr(
        "exists(spells, spell -> spell.day < stop AND first < spell.until) IS TRUE"
    )
    # Break ties with a content hash so that the result does not depend on the generated row IDs.
    row_hash = F.xxhash64(*ALLOCATION_COLUMNS).alias("lot")
    return join_lookup(bookings, overbooked_periods, ["person"]).select(
        "booking",
        "person",
        "job_role",
        "first",
        "stop",
        "hours",
        row_hash,
        (oversized | overlaps).alias("is_contested"),
    )


def _with_loads(staff: DataFrame, slots: DataFrame) -> DataFrame:
    loads = (
        _compute_daily_loads(slots)
        .groupBy("person")
        .agg(F.collect_list(F.struct("day", "until", "load")).alias("loads"))
    )
    return materialize(staff.join(loads, "person", "left"), "members")


def _salt_bookings(
    bookings: DataFrame, bookings_per_task: int, seed: int = 0
) -> DataFrame:
    """Add a ``part`` salt that splits each pool's bookings into buckets of about ``bookings_per_task`` rows."""
    counts = bookings.groupBy("pool").agg(
        F.ceil(F.count("*") / bookings_per_task).alias("parts")
    )
    return join_lookup(bookings, counts, ["pool"]).withColumn(
        "part", F.pmod(F.xxhash64(F.lit(seed), "booking"), "parts")
    )


def _apply_per_pool(
    func: Callable, members: DataFrame, bookings: DataFrame, schema: str
) -> DataFrame:
    """Cogroup members and bookings by pool and salt bucket, and apply ``func`` to each group."""

    def apply_to_group(
        members_pdf: pd.DataFrame, batch_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return pd.DataFrame(
            func(pool.StaffPool(members_pdf, _HORIZON, _CAPACITY), batch_pdf)
            if len(batch_pdf)
            else []
        )

    num_partitions = get_shuffle_partitions(members.sparkSession)
    left, right = (
        df.repartition(num_partitions, "pool", "part").groupBy("pool", "part")
        for df in (members, bookings)
    )
    return left.cogroup(right).applyInPandas(apply_to_group, schema)


def _find_earliest_pools(
    unplaced: DataFrame, members: DataFrame, bucket_size: int, extra_delay: int
) -> DataFrame:
    """Return the ``pool`` with the earliest slot, and the ``max_delay`` allowed there, for each booking that fits.

    Another booking may take that slot first, so later slots are allowed up to the delay of the next-best pool.
    A booking that is delayed regardless also allows ``extra_delay`` more days, which keeps the number of passes small.
    """
    pools = members.select("pool", F.explode("roles").alias("job_role")).distinct()
    salted = materialize(
        _salt_bookings(
            join_lookup(unplaced, pools, ["job_role"], "inner"), bucket_size
        ),
        "visits",
    )
    staff = members.join(
        salted.selectExpr("pool AS visited", "part AS part").distinct(),
        F.expr("pool = visited"),
    )
    offers = _apply_per_pool(
        pool.offers,
        staff,
        salted,
        "booking BIGINT, pool BIGINT, delay BIGINT, changes_hands BOOLEAN",
    )

    by_delay = Window.partitionBy("booking").orderBy(
        "delay", "changes_hands", F.xxhash64("booking", "pool")
    )
    tolerated_delay = F.when(F.col("delay") > 0, F.col("delay") + extra_delay)
    max_delay = F.greatest(F.lead("delay", 1, _HORIZON).over(by_delay), tolerated_delay)
    best = offers.withColumns(
        {"max_delay": max_delay, "merit": F.row_number().over(by_delay)}
    ).where("merit = 1")
    return unplaced.join(best.select("booking", "pool", "max_delay"), "booking")


def _schedule_sequentially(unplaced: DataFrame, placed: DataFrame) -> DataFrame:
    """Schedule bookings full-time and back to back, once their owner is free and all their start dates are reached."""
    start_bounds = union_all(
        [placed.selectExpr("new_person AS person", "new_stop AS first"), unplaced]
    )
    free_from = start_bounds.groupBy("person").agg(F.max("first").alias("free_from"))
    days = F.ceil(
        F.least(F.col("hours") / HOURS_PER_DAY, F.lit(_LAST_WRITABLE_DAY + 1))
    )
    # Schedule the shortest bookings first to minimize the total delay.
    queued = with_running_total(
        unplaced.withColumn("days", days),
        ["person"],
        ALLOCATION_COLUMNS,
        F.col("days"),
        F.struct("days", "first"),
    )
    new_stop = F.greatest("free_from", F.lit(0)) + F.col("running")
    return join_lookup(queued, free_from, ["person"]).select(
        *unplaced.columns,
        (new_stop - F.col("days")).alias("new_first"),
        new_stop.alias("new_stop"),
    )


def _format_plan(plan: DataFrame, origin: Column) -> DataFrame:
    is_reassigned = F.col("new_person") != F.col("person")
    is_moved = (F.col("new_first") != F.col("first")) | (
        F.col("new_stop") != F.col("stop")
    )
    is_unplaceable = F.col("new_stop") > _LAST_WRITABLE_DAY

    def build_new_date(name: str, offset: Column) -> Column:
        day = (
            F.when(is_unplaceable, None)
            .when(is_moved, workday(origin + offset))
            .otherwise(F.col(name))
        )
        return day.alias(f"new_{name}")

    action = (
        F.when(is_unplaceable, "unplaceable")
        .when(is_reassigned & is_moved, "reassigned_and_moved")
        .when(is_reassigned, "reassigned")
        .when(is_moved, "moved")
        .otherwise("kept")
    )
    return plan.select(
        *ALLOCATION_COLUMNS,
        F.coalesce("new_person", "person").alias("new_person"),
        build_new_date("start_date", F.col("new_first")),
        build_new_date("end_date", F.col("new_stop") - 1),
        action.alias("action"),
    )


@job
def level_staffing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reschedule allocations, or reassign them within their role, until nobody is overbooked."""
    return level_plan(ALLOCATIONS.read(spark, data_dir))
