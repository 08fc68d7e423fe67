"""Test suffix arrays and exact substring deduplication against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.repeats import _find_repeated_spans, remove_repeats, repeated_bytes
from tallystar.llm.suffix_groups import build_suffix_arrays
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text
from tests.parallel import run_cases_concurrently

PASSAGE = generate_text("shared", 200).encode("ascii", "ignore").decode()


def random_letters(seed: int, size: int) -> str:
    return "".join(random.Random(seed).choices("ab", k=size))


# Corpus name -> (window size in bytes, texts).
CORPORA = {
    "edges": (
        200,
        [
            f"<{PASSAGE[:200]}>",
            f"[{PASSAGE[:200]}]",
            f"<{PASSAGE[300:499]}>",
            f"[{PASSAGE[300:499]}]",
            PASSAGE[600:700],
            PASSAGE[700:800],
            PASSAGE[600:800],
            "y" * 200,
            "z" * 201,
            "spam " * 3000,
            f"{generate_text(1)}|{generate_text(2)}#{generate_text(1)}",
            f"é{PASSAGE[820:1030]}é",
            f"ǩ{PASSAGE[820:1030]}è",
            None,
            "",
        ],
    ),
    "crowded": (
        200,
        [
            f"{generate_text(seed, 50)}{PASSAGE[: 150 + seed % 100]}{generate_text(-seed, 50)}"
            for seed in range(400)
        ]
        + [generate_text(7)] * 200,
    ),
    "two letters": (14, [random_letters(seed, 30 * seed) for seed in range(20)]),
    "single bytes": (1, ["abc", "cd", "ee", "f"]),
}


def brute_force(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from([0, 1, 97, 255]), max_size=40).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_build_suffix_arrays_sorts_suffixes_per_string(strings):
    expected, offset = [], 0
    for string in strings:
        expected += [
            offset + start
            for _, start in sorted(
                (string[start:], start) for start in range(len(string))
            )
        ]
        offset += len(string)
    sizes = np.array([len(string) for string in strings])
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(strings), np.uint8), sizes).tolist()
        == expected
    )


@pytest.fixture(scope="module")
def outcome(request, spark):
    def run_case(corpus):
        window_size, texts = CORPORA[corpus]
        return sorted(
            remove_repeats(
                documents(spark, list(enumerate(texts))), window_size
            ).collect()
        )

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("corpus", CORPORA)
def test_remove_repeats_matches_brute_force(outcome, corpus):
    window_size, texts = CORPORA[corpus]
    assert [
        (list(map(tuple, row.removed)), row.kept) for row in outcome(corpus=corpus)
    ] == brute_force(texts, window_size)


def test_report_matches_brute_force(spark, typical_data):
    docs = (
        pq.read_table(f"{typical_data}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            docs["doc_id"], docs["text"], brute_force(docs["text"], 200)
        )
    ]
    assert collect_rows(repeated_bytes(spark, typical_data)) == expected


def test_exact_duplicate_among_near_duplicates_yields_single_span(spark):
    # Synthetic data. With a two-letter alphabet, one letter anchors nearly every window and becomes a hot key.
    near_duplicates = [
        (b"near %d" % seed, random_letters(seed, 60).encode()) for seed in range(300)
    ]
    exact_duplicates = [(b"copy", b"aabbab" * 10)] * 50
    spans_df = _find_repeated_spans(
        spark.createDataFrame(
            near_duplicates + exact_duplicates, "id BINARY, data BINARY"
        ),
        14,
        [1, 14],
    )
    assert (
        collect_rows(spans_df.filter("string(id) = 'copy'"), "start", "end")
        == [(0, 60)] * 50
    )
