"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes several. Both sides are cogrouped by bucket, where
the candidates are scored exactly. The probe count is calibrated by running a brute-force search for a sample of the
queries and adding probes until the target recall is reached. Queries that return too few neighbours are retried with
more probes, up to an exhaustive search of all buckets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tallystar.llm.batches import find_runs, concat_ranges
from tallystar.llm.polytopes import CrossPolytopeLsh
from tallystar.runtime import materialize

BUCKET_ROWS = 256
# Buckets with more vectors or more queries than this are salted into a grid of shards.
SHARD_ROWS = 2048
# Factor by which the probe count grows when a query returns too few neighbours.
PROBE_MULTIPLIER = 8
_BLOCK_VALUES = 1 << 21
_SCORE_COLUMNS = ["query_id", "vec_id", "score"]
_SCORE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_TOP_K_SCHEMA = "query_id BIGINT, vec_id_list ARRAY<BIGINT>, score_list ARRAY<DOUBLE>"


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the calibrated ``probes`` per table, and the ``recall`` on the sampled queries."""

    neighbours: DataFrame
    probes: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    target_recall: float = 0.96,
    tables: int = 8,
    sampled_queries: int = 200,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> SearchResult:
    """Find each query's top ``count`` neighbours by inner product, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact, in double precision, and ties are broken by the smaller id. Vectors with the query's own id are
    excluded. A row is dropped if its id is null, or if its vector is null, zero, or contains a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows count once, and queries with the same id share one result
    list. A list is shorter than ``count`` only if it contains every candidate. Other columns are ignored. The result is
    empty if there are no vectors or no queries.
    """
    vectors_df = materialize(
        _limit_duplicate_vectors(
            _filter_valid_vectors(vectors, id_column, vector_column), count
        ),
        "vectors",
    )
    queries_df = materialize(
        _filter_valid_vectors(queries, id_column, vector_column), "queries"
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    num_vectors, max_norm = vectors_df.agg(
        F.count("*"), F.sqrt(F.max(squared_norm))
    ).first()
    query_sample = (
        queries_df.orderBy(F.xxhash64("id"), "id").limit(sampled_queries).toArrow()
    )
    if not num_vectors or not len(query_sample):
        return SearchResult(
            _rank_candidates(
                vectors.sparkSession.createDataFrame([], _SCORE_SCHEMA), count
            ),
            0,
            1.0,
        )

    dimensions = vectors_df.union(queries_df).agg(F.max(F.size("vector"))).first()[0]
    lsh = CrossPolytopeLsh(
        dimensions,
        max_norm,
        tables,
        max(1, round(math.log2(num_vectors / BUCKET_ROWS))),
        seed,
    )
    num_probes, recall = _calibrate_probes(
        lsh,
        query_sample,
        _brute_force_search(vectors_df, query_sample, count, dimensions),
        target_recall,
    )
    index_df = _assign_buckets(vectors_df, lsh, lsh.buckets, 1)
    return SearchResult(
        _search_with_fallback(queries_df, index_df, lsh, num_probes, count),
        num_probes,
        recall,
    )


def _search_with_fallback(
    queries_df: DataFrame,
    index_df: DataFrame,
    lsh: CrossPolytopeLsh,
    num_probes: int,
    count: int,
) -> DataFrame:
    """Return ranked neighbours, retrying with more probes for queries that found fewer than ``count``."""
    neighbours_df = _probe_buckets(queries_df, index_df, lsh, num_probes, count)
    num_buckets = 1 << lsh.bits
    if num_probes >= num_buckets:
        return neighbours_df
    neighbours_df = materialize(neighbours_df, "neighbours")
    complete_ids_df = neighbours_df.filter(F.col("rank") == count).select("query_id")
    incomplete_queries_df = queries_df.join(
        complete_ids_df.toDF("id"), "id", "left_anti"
    )
    if incomplete_queries_df.isEmpty():
        return neighbours_df
    fallback_df = _search_with_fallback(
        incomplete_queries_df,
        index_df,
        lsh,
        min(num_probes * PROBE_MULTIPLIER, num_buckets),
        count,
    )
    return neighbours_df.join(complete_ids_df, "query_id", "left_semi").unionByName(
        fallback_df
    )


def _probe_buckets(
    queries_df: DataFrame,
    index_df: DataFrame,
    lsh: CrossPolytopeLsh,
    num_probes: int,
    count: int,
) -> DataFrame:
    """Probe each query's nearest buckets in every table and return its top ``count`` candidates, ranked."""
    probes_df = _assign_buckets(
        queries_df, lsh, lambda block: lsh.probes(block, num_probes), num_probes
    )

    def compute_bucket_top_k(
        bucket_queries: pa.Table, bucket_vectors: pa.Table
    ) -> pa.Table:
        top_k = _compute_top_k(
            bucket_queries, bucket_vectors, count, lsh.dimensions
        ).group_by("query_id", use_threads=False)
        return top_k.aggregate([("vec_id", "list"), ("score", "list")])

    grouped_queries, grouped_vectors = _group_by_salted_bucket(probes_df, index_df)
    candidates_df = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        compute_bucket_top_k, _TOP_K_SCHEMA
    )
    return _rank_candidates(
        candidates_df.mapInArrow(
            lambda batches: _merged(batches, count), _SCORE_SCHEMA
        ),
        count,
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _limit_duplicate_vectors(rows: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` smallest ids per vector, since duplicates tie, plus one in case the query's own is excluded."""
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        rows.withColumn("place", id_rank)
        .filter(F.col("place") <= count + 1)
        .drop("place")
        .distinct()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _compute_top_k(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, count: int, dimensions: int
) -> pa.Table:
    """Return the ``count`` highest-scoring rows for each query."""
    query_ids = queries["id"].to_numpy()
    vector_ids = rows["id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"], dimensions)
    vector_matrix = _to_matrix(rows["vector"], dimensions).T.copy()
    results = [(query_ids[:0], vector_ids[:0], np.zeros(0))]
    block_size = _BLOCK_VALUES // 4 // max(len(vector_ids), 1) + 1
    for start in range(0, len(query_matrix) if len(vector_ids) else 0, block_size):
        block = query_matrix[start : start + block_size]
        block_ids = query_ids[start : start + block_size]
        is_candidate = block_ids[:, None] != vector_ids
        approx_scores = np.where(is_candidate, block @ vector_matrix, -np.inf)
        kth = max(len(vector_ids) - count, 0)
        tolerance = 1e-12 * np.abs(block) @ np.abs(vector_matrix).max(axis=1)
        query_idx, vector_idx = np.nonzero(
            is_candidate
            & (
                approx_scores
                >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[
                    :, None
                ]
            )
        )
        # Matrix product rounding depends on position. Sum in a fixed order so a pair scores the same in every bucket.
        scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(block.T, vector_matrix):
            scores += query_component[query_idx] * vector_component[vector_idx]
        run_starts, run_lengths = find_runs(query_idx)
        top_idx = np.lexsort((vector_ids[vector_idx], -scores, query_idx))[
            concat_ranges(run_starts, np.minimum(run_lengths, count))
        ]
        results.append(
            (
                block_ids[query_idx[top_idx]],
                vector_ids[vector_idx[top_idx]],
                scores[top_idx],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _SCORE_COLUMNS
    )


def _merged(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-bucket top-k lists within a partition, so that extra probes do not add output rows."""
    buffer = []
    for batch in batches:
        vector_ids, scores = batch["vec_id_list"], batch["score_list"]
        exploded = (
            batch["query_id"].take(vector_ids.value_parent_indices()),
            vector_ids.flatten(),
            scores.flatten(),
        )
        query_ids, vector_ids, scores = map(
            np.concatenate, zip(*buffer, [column.to_numpy() for column in exploded])
        )
        order = np.lexsort((vector_ids, -scores, query_ids))
        is_distinct = np.ones(len(order), dtype=bool)
        is_distinct[1:] = np.any(
            [
                column[order[1:]] != column[order[:-1]]
                for column in (query_ids, vector_ids, scores)
            ],
            axis=0,
        )
        run_starts, run_lengths = find_runs(query_ids[order[is_distinct]])
        top_idx = order[is_distinct][
            concat_ranges(run_starts, np.minimum(run_lengths, count))
        ]
        buffer = [[query_ids[top_idx], vector_ids[top_idx], scores[top_idx]]]
        if len(top_idx) > _BLOCK_VALUES // 4:
            yield pa.record_batch(buffer.pop(), _SCORE_COLUMNS)
    if buffer:
        yield pa.record_batch(buffer.pop(), _SCORE_COLUMNS)


def _rank_candidates(scores_df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` distinct candidates per query. Spark limits each partition before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        scores_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= count)
        .distinct()
    )


def _brute_force_search(
    rows: DataFrame, query_sample: pa.Table, count: int, dimensions: int
) -> pa.Table:
    """Scan all rows in batches and return ``query_id`` and ``vector`` for the sampled queries' exact neighbours."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_top_k(
                query_sample, batch, count, dimensions
            ).to_batches()

    # Small enough to broadcast: at most ``count`` rows per sampled query.
    ground_truth_df = F.broadcast(
        _rank_candidates(rows.mapInArrow(score_batches, _SCORE_SCHEMA), count)
    )
    return (
        rows.join(ground_truth_df, F.col("id") == F.col("vec_id"))
        .select("query_id", "vector")
        .toArrow()
    )


def _calibrate_probes(
    lsh: CrossPolytopeLsh,
    query_sample: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
) -> tuple[int, float]:
    """Increase the probe count in small steps until the target recall is met. Return the count and measured recall."""
    if not len(ground_truth):
        return 1 << lsh.bits, 1.0
    neighbour_buckets = lsh.buckets(_to_matrix(ground_truth["vector"], lsh.dimensions))
    neighbour_buckets = [
        neighbour_buckets[ground_truth["query_id"].to_numpy() == query_id]
        for query_id in query_sample["id"].to_pylist()
    ]
    num_probes = 2
    while True:
        probed_buckets = _hash_in_blocks(
            query_sample["vector"],
            lsh,
            lambda block: lsh.probes(block, num_probes),
            num_probes,
        )
        recall = np.concatenate(
            [
                np.isin(expected, probed).any(axis=1)
                for expected, probed in zip(neighbour_buckets, probed_buckets)
            ]
        ).mean()
        if recall >= target_recall or num_probes >= 1 << lsh.bits:
            return num_probes, float(recall)
        num_probes = min(math.ceil(num_probes * 1.2), 1 << lsh.bits)


def _hash_in_blocks(
    vectors: pa.Array, lsh: CrossPolytopeLsh, hash_fn: Callable, num_probes: int
) -> np.ndarray:
    block_size = _BLOCK_VALUES // (8 * lsh.size * num_probes) + 1
    blocks = (
        _to_matrix(vectors[start : start + block_size], lsh.dimensions)
        for start in range(0, len(vectors), block_size)
    )
    return np.vstack([hash_fn(block) for block in blocks])


def _assign_buckets(
    rows: DataFrame, lsh: CrossPolytopeLsh, hash_fn: Callable, num_probes: int
) -> DataFrame:
    """Hash each vector with ``hash_fn`` and explode the result to one row per ``bucket``."""

    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        bucket_ids = _hash_in_blocks(vectors, lsh, hash_fn, num_probes)
        return pa.ListArray.from_arrays(
            np.arange(len(bucket_ids) + 1) * bucket_ids.shape[1], bucket_ids.ravel()
        )

    hashed_df = materialize(
        rows.withColumn("buckets", hash_vectors("vector")), "buckets"
    )
    return hashed_df.select("id", "vector", F.explode("buckets").alias("bucket"))


def _group_by_salted_bucket(
    probes_df: DataFrame, index_df: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Group both sides by bucket, salting skewed buckets so that every query shard pairs with every vector shard."""
    combined_df = probes_df.selectExpr("bucket", "true AS asks").union(
        index_df.selectExpr("bucket", "false")
    )
    query_shards, vector_shards = (
        F.ceil(F.count_if(F.col("asks") == is_query) / SHARD_ROWS)
        for is_query in (True, False)
    )
    shard_counts_df = combined_df.groupBy("bucket").agg(
        query_shards.alias("query_shards"), vector_shards.alias("vector_shards")
    )
    shard_counts_df = materialize(
        shard_counts_df.filter("query_shards > 1 OR vector_shards > 1"),
        "crowded_buckets",
    )

    def salt_and_group(
        rows: DataFrame, salt_column: str, replica_column: str
    ) -> GroupedData:
        num_salts, num_replicas = (
            F.greatest(f"{column}s", F.lit(1))
            for column in (salt_column, replica_column)
        )
        rows = rows.join(shard_counts_df, "bucket", "left").withColumn(
            salt_column, F.pmod(F.xxhash64("id", "vector"), num_salts)
        )
        rows = rows.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        group_keys = ["bucket", "query_shard", "vector_shard"]
        return rows.select(*group_keys, "id", "vector").groupBy(*group_keys)

    return salt_and_group(probes_df, "query_shard", "vector_shard"), salt_and_group(
        index_df, "vector_shard", "query_shard"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours among all embeddings for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0")
    ).neighbours
