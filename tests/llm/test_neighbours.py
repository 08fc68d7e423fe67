"""Tests for approximate nearest neighbour search, using brute force as the reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar.llm import neighbours
from tallystar.llm.neighbours import embedding_neighbours, find_nearest_neighbours
from tallystar.llm.polytopes import CrossPolytopeLsh, hadamard_transform
from tests.comparison import collect_rows


def vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(["id", "vector", "bucket", "score"], F.lit("mine"))
    )


def compute_recall(results: list[tuple], embeddings: np.ndarray) -> float:
    """Validate the scores and ranking of the results, then return the mean recall@20."""
    recalls = []
    for query_id in range(0, len(embeddings), 20):
        scores = (embeddings.astype(float) * embeddings[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:20]
        ranks, ids, actual_scores = zip(
            *[row[1:] for row in results if row[0] == query_id]
        )
        assert ranks == tuple(range(1, 21)) and query_id not in ids
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(ids) == [
            vec_id for _, vec_id in sorted(zip(np.negative(actual_scores), ids))
        ]
        recalls.append(len(set(ids) & set(expected_ids)) / 20)
    return np.mean(recalls)


def test_hadamard_transform_of_identity_is_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() / 4 for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


@pytest.mark.parametrize("bits", [1, 4, 7])
def test_probes_start_at_query_bucket_and_cover_all_buckets(bits):
    unit_vectors = np.random.default_rng(0).normal(size=(50, 6))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    lsh = CrossPolytopeLsh(6, 1.0, tables=3, bits=bits, seed=0)
    assert (lsh.probes(5 * unit_vectors, 1) == lsh.buckets(unit_vectors)).all()
    assert (np.sort(lsh.probes(unit_vectors, 1 << bits)) == np.arange(3 << bits)).all()


def test_embedding_neighbours_meets_recall_threshold(spark, large_data):
    table = pq.read_table(f"{large_data}/embeddings.parquet").sort_by("vec_id")
    result_df = embedding_neighbours(spark, large_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            collect_rows(result_df), np.array(table["embedding"].to_pylist())
        )
        >= 0.9
    )


def test_recall_with_unsampled_queries_varying_norms_duplicates_and_sharded_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    rng = np.random.default_rng(1)
    embeddings = np.float32(
        rng.normal(size=(4500, 12)) * rng.uniform(0.5, 2, size=(4500, 1))
    )
    embeddings[::3] = embeddings[0]
    df = vectors(spark, enumerate(embeddings.tolist()))
    result = find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), sampled_queries=50
    )
    assert result.recall >= 0.96
    assert compute_recall(collect_rows(result.neighbours), embeddings) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, -2.0]),
        (1, [-1.0, -2.0]),
        (3, [3.0]),
        (2, [1.0, 1.0, 9.0]),
    ]
    df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 10")
    ).neighbours
    assert collect_rows(result_df) == [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            vectors(spark, rows), vectors(spark, rows)
        ).neighbours.collect()
        == []
    )


def test_returns_k_neighbours_when_all_probed_buckets_are_empty(spark):
    cluster = 1 + 0.01 * np.random.default_rng(0).normal(size=(8000, 15))
    schema = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    df = spark.createDataFrame(list(enumerate(cluster.tolist())), schema)
    outlier_df = spark.createDataFrame([(-1, [-1.0] * 15)], schema)
    actual = find_nearest_neighbours(
        df, df.filter("vec_id < 100").union(outlier_df), count=5
    ).neighbours.collect()
    assert sorted(row[:2] for row in actual) == [
        (query, rank) for query in range(-1, 100) for rank in range(1, 6)
    ]
