"""Tests for ingesting delivery files. Malformed files are synthetic."""

import pytest
from tallystar.sources.deliveries import parse_deliveries
from tallystar.sources.tables import DELIVERIES
from tests.comparison import collect_rows
from tests.samples import ENTRIES_CSV, make_delivery, make_df

HEADER, *RECORDS = ENTRIES_CSV.splitlines()


def test_content_hashes_match_only_for_parseable_deliveries_with_same_records(spark):
    reordered = "\r\n".join([HEADER, *reversed(RECORDS)])
    variants = [
        ENTRIES_CSV + f"{RECORDS[0]}\n" * 2,
        ENTRIES_CSV.replace("hotfix", ""),
        HEADER,
        '"open',
        '"open',
    ]
    deliveries = [
        make_delivery(i, entries_csv=text)
        for i, text in enumerate([ENTRIES_CSV, reordered, *variants])
    ]
    contents_df = parse_deliveries(make_df(spark, DELIVERIES, deliveries)).contents()
    hashes = [
        value for _, value in collect_rows(contents_df, "delivery_id", "content_hash")
    ]
    assert [hashes.index(value) for value in hashes] == [0, 0, 2, 3, 4, 5, 6]
