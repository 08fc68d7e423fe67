"""Tests for multiset fingerprints."""

import pytest
from pyspark.sql import functions as F

from tallystar.llm.fingerprints import (
    compare_versions,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    fingerprint_similarity,
)
from tests.comparison import collect_rows
from tests.llm.corpus import documents


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    cases = [
        ("a\nb\nb", "b\r\n\na\nb\n", True),
        (None, "\n", True),
        ("a\nb\nb", "a\na\nb", False),
        ("a b", "b a", False),
        ("a\n" * 65_536, "", False),
    ]
    df = spark.createDataFrame(cases, "one STRING, other STRING, expected BOOLEAN")
    assert (
        collect_rows(
            df.select((fingerprint("one") == fingerprint("other")) == F.col("expected"))
        )
        == [(True,)] * 5
    )


def test_incremental_updates_match_recomputed_fingerprint(spark):
    edits = [
        ("a\nb\nc", "d\nd", "b", "d\na\nc\nd"),
        (None, "x", None, "x"),
        ("x\n" * 40_000, "", "x\n" * 39_999, "x"),
    ]
    df = spark.createDataFrame(
        edits, "old STRING, added STRING, removed STRING, new STRING"
    )
    old_fingerprint = F.when(F.isnotnull("old"), fingerprint("old"))
    updated_fingerprint = insert_paragraphs(
        delete_paragraphs(old_fingerprint, "removed"), "added"
    )
    assert (
        collect_rows(df.select(updated_fingerprint == fingerprint("new")))
        == [(True,)] * 3
    )


def test_similarity_approximates_paragraph_overlap(spark):
    rows = [
        (offset, make_paragraphs(range(offset, offset + 40)))
        for offset in (0, 10, 20, 30, 40)
    ] + [(41, None)]
    similarity = fingerprint_similarity(
        fingerprint("text"), fingerprint(F.lit(make_paragraphs(range(40))))
    )
    actual = [
        value
        for _, value in collect_rows(
            documents(spark, rows).select("doc_id", similarity)
        )
    ]
    assert actual == pytest.approx([1, 0.75, 0.5, 0.25, 0, 0], abs=0.15)
    assert (actual[0], actual[-1]) == (1, 0)


def test_compare_versions_preserves_rows_and_handles_column_name_collision(spark):
    rows = [(1, "a\nb", "b\na"), (1, "a\nb", "b\na"), (2, "a", None), (None, None, "")]
    docs_df = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, draft_fingerprint STRING"
    )
    result_df = compare_versions(docs_df, {"draft": "draft_fingerprint"})
    actual = collect_rows(
        result_df.selectExpr("doc_id", "fingerprint = draft_fingerprint", "near_draft")
    )
    assert actual == [(None, True, 1), (1, True, 1), (1, True, 1), (2, False, 0)]
