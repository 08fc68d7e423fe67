"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tallystar.llm import simhash
from tallystar.llm.simhash import (
    HalfRadiusHammingBall,
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_groups,
)
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, radius: int = 3) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= radius
    ]


def random_walks(seed: int, num_walks: int, max_bit_flips: int) -> list[int]:
    rng, fingerprints = random.Random(seed), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(num_walks))]:
        for _ in range(6):
            fingerprints.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
            )
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", range(6))
def test_half_radius_ball_components_match_pairwise_comparison(radius):
    fingerprints = random_walks(radius, 40, radius + 1)
    ball = HalfRadiusHammingBall(radius)
    edges = ball.links(
        ball.variants(np.array(fingerprints, dtype=np.uint64))
    ).T.tolist()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, radius)
    )


def test_fingerprints_at_hamming_distance_three_share_a_variant():
    ball = HalfRadiusHammingBall(3)
    center = np.array([0x0123_4567_89AB_CDEF], dtype=np.uint64)
    center_variants = np.sort(ball.variants(center)["value"])
    neighbors = center ^ np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        dtype=np.uint64,
    )
    for batch in np.array_split(neighbors, 20):
        variants = ball.variants(batch)
        variants = variants[np.bitwise_count(variants["value"] ^ center) <= 2]
        shared_variants = variants[np.isin(variants["value"], center_variants)]
        assert set(
            shared_variants["value"] ^ ball.flips[shared_variants["flip"]]
        ) == set(batch)


def test_dense_group_is_connected_across_cells_with_few_edges(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_VARIANTS", 100_000)
    fingerprints = sorted({*random_walks(0, 30, 4), *range(1 << 20, (1 << 20) + 1024)})
    signed_fingerprints = np.array(fingerprints, dtype=np.uint64).view(np.int64)
    edges = collect_rows(
        build_fingerprint_edges(
            spark.createDataFrame(
                pa.table({"fingerprint": np.repeat(signed_fingerprints, 3)})
            )
        )
    )
    unsigned_edges = [(high % 2**64, low % 2**64) for high, low in edges]
    pairs = find_close_pairs(fingerprints)
    assert reference_components(fingerprints, unsigned_edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 10


def test_groups_match_brute_force(spark, tmp_path):
    rows = (
        EDGE_CASE_ROWS
        + [
            (100 + size, generate_text("family", 3000 + 10 * size))
            for size in range(12)
        ]
        + [(99, "oNE")]
    )
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), ["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    groups = reference_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints)
    )
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(group):
        return min(
            (
                doc_id
                for doc_id, value in doc_fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )

    expected = sort_rows(
        (doc_id, f"{value:016x}", get_min_doc_id(groups[value]))
        for doc_id, value in doc_fingerprints
    )
    assert collect_rows(simhash_groups(spark, str(tmp_path))) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c"),
        (None, "A  B C"),
        (9, "a b c"),
        (6, "twice"),
        (6, "twice"),
        (6, "other"),
        (2, None),
        (3, ""),
    ]
    docs = documents(spark, [*rows, (None, "lone")]).withColumns(
        dict.fromkeys(["row", "copy"], F.lit("mine"))
    )
    expected = [(None, "lone"), (2, None), (5, "a b c"), (6, "other"), (6, "twice")]
    assert collect_rows(drop_near_duplicates(docs)) == [
        (*row, "mine", "mine") for row in expected
    ]
