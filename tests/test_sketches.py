"""Tests that sketch estimates stay within their error bounds."""

import numpy as np
import pytest

from tallystar.reports import sketches
from tallystar.sources.tables import TIME_ENTRIES
from tests.comparison import collect_rows
from tests.samples import entry, make_df


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2), key


def test_sketches_from_separate_loads_can_be_merged(spark):
    first_df, second_df = (
        sketches.headcount_sketches(
            make_df(spark, TIME_ENTRIES, [entry(1), entry(2, person=person)])
        )
        for person in ("Sam", "Kai")
    )
    assert set(
        collect_rows(
            sketches.estimate_headcounts(first_df.union(second_df)),
            "entry_rows",
            "approx_persons",
        )
    ) == {(4, 3)}
