"""Tests for license detection, using a brute-force phrase search as the reference."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallystar.llm.licenses import build_license_index, license_report
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_search(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in FAMILIES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.fixture(scope="module")
def index(spark):
    return build_license_index(
        documents(spark, [(0, "the general public"), (1, "the public"), (2, "the the")])
    )


def labels(index, text: str) -> set[str]:
    return {match["label"] for match in index.scan([text])[0]["matches"].as_py()}


def test_finds_all_license_family_matches_within_document_boundaries(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "GNU general",
        "Public",
        "LICENSE",
        "license",
        "apache",
        "MIT",
        "MİT",
        "cc",
        "by",
        "licenseé",
        "2",
        "x_",
    ]
    texts = [
        rng.choice([" ", "-", ",\n"]).join(rng.choices(parts, k=i % 30))
        for i in range(600)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                "the MIT",
                "License",
                f"{generate_text(0, 90_000)} GNU General Public License",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), ["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )

    report = collect_rows(license_report(spark, str(tmp_path)))
    assert sort_rows(row[:6] for row in report) == sort_rows(
        (doc_id, *reference_search(text)) for doc_id, text in rows
    )
    for *_, base_labels, all_labels, score in report:
        assert set(base_labels.split(",")) <= set(all_labels.split(","))
        assert 0 < score <= 1 if all_labels else score == 0


def test_indexes_phrases_by_their_rarest_words(index):
    indexed_words = {
        word for word, count in zip(index.vocabulary, index.posting_counts) if count
    }
    assert b"gnu" in indexed_words
    assert not indexed_words & {b"the", b"general"}


def test_match_requires_all_key_phrases_near_expected_offsets(index):
    grant = "Permission is hereby granted, free of charge,"
    assert labels(index, f"{grant} to anyone at all obtaining a copy") == {"mit"}
    assert labels(index, f"{grant} to visit the garden") == set()
    assert labels(index, f"{grant} {generate_text(0)} obtaining a copy") == set()
    assert labels(index, "under the GNU General Public License, version 3") == {
        "gpl",
        "gpl-3.0",
    }
    assert labels(index, "the GNU Imaginary Private License") == set()


def test_coverage_increases_with_matched_notice_text(index):
    scans = index.scan(["MIT license", "Released under the MIT License"]).to_pylist()
    partial_match, full_match = (scan["matches"][0] for scan in scans)
    assert 0 < partial_match["coverage"] < full_match["coverage"] == 1
    assert (partial_match["word"], full_match["word"]) == (0, 3)


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        build_license_index(documents(spark, []), [("own", "no brackets here")])
