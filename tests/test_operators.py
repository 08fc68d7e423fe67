"""Tests comparing the generic operators with plain Python reference implementations."""

import datetime
import statistics
from collections import Counter
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.operators.combine import create_literal_df
from tallystar.operators.components import with_components
from tallystar.operators.facts import build_fact
from tallystar.operators.ordered import compute_exact_medians, with_running_total
from tallystar.operators.ranges import merge_ranges
from tallystar.reports.attribution import attribute_entries
from tallystar.sources.tables import ALLOCATIONS, TIME_ENTRIES
from tallystar.staffing.network import count_coworkers, build_team_memberships
from tallystar.staffing.overlap import find_overlap_periods, summarize_pair_overlaps
from tests.comparison import collect_rows
from tests.samples import make_allocation, day, entry, make_df

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)

GROUPS = st.sampled_from("abcd")
NUMBERS = st.lists(st.tuples(GROUPS, st.integers(-40, 40)), min_size=10, max_size=60)
SPANS = st.lists(
    st.tuples(GROUPS, st.integers(0, 50), st.integers(0, 12)), min_size=8, max_size=25
)


def on(offset: int) -> datetime.date:
    return day("2024-03-01") + datetime.timedelta(offset)


def make_allocations_df(spark, spans):
    rows = [
        make_allocation(
            person=name, start_date=f"{on(start)}", end_date=f"{on(start + days)}"
        )
        for name, start, days in spans
    ]
    return make_df(spark, ALLOCATIONS, rows)


def get_booked_days(spans, person) -> set[int]:
    return {
        offset
        for name, start, days in spans
        if name == person
        for offset in range(start, start + days + 1)
    }


@few_examples
@given(planned=st.lists(GROUPS), logged=st.lists(GROUPS), partitions=st.integers(1, 5))
def test_fact_has_one_row_per_matching_pair_regardless_of_partitioning(
    spark, planned, logged, partitions
):
    allocations_df = make_df(
        spark, ALLOCATIONS, [make_allocation(person=person) for person in planned]
    )
    entries_df = make_df(
        spark, TIME_ENTRIES, [entry(1, person=person) for person in logged]
    ).repartition(partitions)
    assert build_fact(allocations_df, entries_df).count() == sum(
        Counter(planned)[person] for person in logged
    )


@few_examples
@given(numbers=NUMBERS)
def test_running_totals_carry_over_between_chunks(spark, numbers):
    rows = [(group, position, value) for position, (group, value) in enumerate(numbers)]
    input_df = create_literal_df(spark, rows, "key STRING, place INT, value INT")
    totals_df = with_running_total(
        input_df, ["key"], ["place"], F.col("value"), F.floor(F.col("place") / 7)
    )
    expected = []
    for group in sorted({group for group, _ in numbers}):
        values = [value for key, value in numbers if key == group]
        expected += [
            (running_total, sum(values)) for running_total in accumulate(values)
        ]
    assert [row[3:] for row in collect_rows(totals_df)] == expected


@few_examples
@given(numbers=NUMBERS)
def test_histogram_medians_are_exact(spark, numbers):
    histogram_df = (
        create_literal_df(spark, numbers, "key STRING, value DOUBLE")
        .groupBy("key", "value")
        .count()
    )
    expected = {
        group: statistics.median(value for key, value in numbers if key == group)
        for group, _ in numbers
    }
    assert (
        dict(
            collect_rows(
                compute_exact_medians(histogram_df, ["key"], "value"), "key", "median"
            )
        )
        == expected
    )


@few_examples
@given(spans=SPANS)
def test_merge_ranges_combines_overlapping_and_adjacent_ranges(spark, spans):
    schema = "person STRING, start_date DATE, end_date DATE"
    ranges_df = create_literal_df(
        spark,
        [(name, on(start), on(start + days)) for name, start, days in spans],
        schema,
    )
    covered = sorted(
        {
            (name, offset)
            for name, _, _ in spans
            for offset in get_booked_days(spans, name)
        }
    )
    starts = [
        (name, on(offset))
        for name, offset in covered
        if (name, offset - 1) not in covered
    ]
    ends = [on(offset) for name, offset in covered if (name, offset + 1) not in covered]
    assert collect_rows(merge_ranges(ranges_df, ["person"])) == [
        (*start, end) for start, end in zip(starts, ends)
    ]


@few_examples
@given(spans=SPANS)
def test_entries_are_attributed_to_nearest_allocation(spark, spans):
    person_days = [
        (person, offset)
        for person in sorted({name for name, _, _ in spans})
        for offset in range(-2, 66)
    ]
    entries = [
        entry(entry_id, person=person, work_date=f"{on(offset)}")
        for entry_id, (person, offset) in enumerate(person_days)
    ]
    expected = []
    for entry_id, (person, offset) in enumerate(person_days):
        candidates = [
            (max(start - offset, offset - start - days, 0), -start, days)
            for name, start, days in spans
            if name == person
        ]
        distance, neg_start, days = min(candidates)
        expected.append((entry_id, on(-neg_start), on(days - neg_start), distance))
    attributed_df = attribute_entries(
        make_allocations_df(spark, spans), make_df(spark, TIME_ENTRIES, entries)
    )
    assert (
        collect_rows(
            attributed_df, "entry_id", "start_date", "end_date", "days_outside"
        )
        == expected
    )


@few_examples
@given(spans=SPANS)
def test_salting_skewed_project_does_not_drop_or_duplicate_overlaps(spark, spans):
    pair_overlaps = [
        (a, b, 1, len(get_booked_days(spans, a) & get_booked_days(spans, b)))
        for a in "abcd"
        for b in "abcd"
        if a < b
    ]
    result_df = summarize_pair_overlaps(
        find_overlap_periods(make_allocations_df(spark, spans), stays_per_salt=2)
    )
    assert collect_rows(result_df) == [pair for pair in pair_overlaps if pair[3]]


def test_long_chains_and_hubs_each_form_one_connected_component(spark):
    chain = [i * 37 % 101 for i in range(101)]
    edges = [*zip(chain, chain[1:]), *[(300, spoke) for spoke in range(200, 300)]]
    edges_df = create_literal_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high BIGINT, low BIGINT"
    )
    component_by_node = dict(
        collect_rows(with_components(spark.range(301), "id", edges_df))
    )
    assert component_by_node == {
        node: 0 if node <= 100 else min(node, 200) for node in range(301)
    }


def test_coworkers_are_counted_once_across_large_overlapping_teams(spark):
    teams = [
        set(range(150)),
        set(range(100, 230)),
        set(range(0, 300, 3)),
        {5, 299},
        {400},
    ]
    rows = [
        make_allocation(project=f"{i}", person=f"{member}")
        for i, team in enumerate(teams)
        for member in team
    ]
    counts_df = count_coworkers(
        build_team_memberships(make_df(spark, ALLOCATIONS, rows))
    )
    assert dict(collect_rows(counts_df)) == {
        f"{person}": len(set().union(*[team for team in teams if person in team])) - 1
        for person in set().union(*teams)
    }
