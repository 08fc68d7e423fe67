"""Near-duplicate detection using SimHash and a meet-in-the-middle search over Hamming balls.

Two fingerprints are within a given radius if and only if their half-radius Hamming balls share a variant. Each distinct
fingerprint is expanded into its variants, the variants are shuffled, and colliding fingerprints are verified.
Fingerprints are deduplicated first, and the number of source fingerprints per variant is bounded by the ball size, so
even large groups produce no hot keys.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.batches import binary_array, find_runs, map_texts
from tallystar.llm.tables import (
    read_documents,
    row_key,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from tallystar.operators.components import with_components
from tallystar.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Variants are hash-partitioned into buckets (cells) of about this size, each sorted in memory by one task.
CELL_VARIANTS = 1 << 20
_VARIANT_DTYPE = np.dtype([("value", "<u8"), ("flip", "<u2")])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _fingerprint(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: the bitwise majority of its shingles' XXH64 hashes (seed 42).

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles are counted, and ties give 0.
    Text with fewer than ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to 0.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(doc_text, shingle_words) for doc_text in texts),
                "<i8",
            )
        )

    return map_texts(compute_fingerprints, "long", text)


class HalfRadiusHammingBall:
    """Bit-flip masks that give any two fingerprints within a Hamming radius a common variant.

    Includes all masks of up to ``radius // 2`` bits. For an odd radius, one fingerprint must flip one extra bit, but
    only a quarter of those flips are needed: at least ``radius // 2 + 1`` of the differing bits always fall in the same
    32-bit half, and exactly one of the two fingerprints has the lowest of them set.
    """

    def __init__(self, radius: int):
        if not 0 <= radius <= 6:
            raise ValueError("max_distance must be between 0 and 6.")
        self.radius = radius
        inner_flips = [
            bits
            for num_bits in range(radius // 2 + 1)
            for bits in combinations(range(64), num_bits)
        ]
        halves = (range(32), range(32, 64)) if radius % 2 else ()
        boundary_flips = [
            bits for half in halves for bits in combinations(half, radius // 2 + 1)
        ]
        self.flips = np.array(
            [sum(1 << bit for bit in bits) for bits in inner_flips + boundary_flips],
            dtype=np.uint64,
        )
        self.needs_set = np.array(
            [0] * len(inner_flips) + [1 << bits[0] for bits in boundary_flips],
            dtype=np.uint64,
        )
        self.mean_size = len(inner_flips) + len(boundary_flips) // 2

    def variants(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each variant's value and the index of the flip mask that recovers its source fingerprint."""
        source_indices, flip_indices = np.nonzero(
            ~fingerprints[:, None] & self.needs_set == 0
        )
        variants = np.empty(len(source_indices), _VARIANT_DTYPE)
        variants["value"], variants["flip"] = (
            fingerprints[source_indices] ^ self.flips[flip_indices],
            flip_indices,
        )
        return variants

    def links(self, variants: np.ndarray) -> np.ndarray:
        """Return verified pairs, as a 2 x N array, linking each variant's source fingerprints to its nearest source.

        If two sources are within the radius via a variant, each is also within the radius of the nearest source.
        One pair per source therefore gives the same connected components as all pairs would.
        """
        variants = variants[np.argsort(variants["value"])]
        _, run_lengths = find_runs(variants["value"])
        collisions = variants[np.repeat(run_lengths > 1, run_lengths)]
        run_starts, run_lengths = find_runs(collisions["value"])
        nearest_flips = np.repeat(
            np.minimum.reduceat(collisions["flip"], run_starts), run_lengths
        )
        pairs = (
            collisions["value"]
            ^ self.flips[np.stack([collisions["flip"], nearest_flips])]
        )
        distances = np.bitwise_count(pairs[0] ^ pairs[1])
        return pairs[:, (distances > 0) & (distances <= self.radius)]


def _build_spanning_forest(pairs: np.ndarray) -> pa.Table:
    """Reduce the pairs to a spanning forest, so even a dense component emits at most one edge per fingerprint."""
    nodes, endpoints = np.unique(pairs.view(np.int64), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    has_parent = nodes[root] != nodes
    return pa.table({"high": nodes[has_parent], "low": nodes[root][has_parent]})


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges (``high``, ``low``) between values of the ``fingerprint`` column.

    The edges give the same connected components as linking all pairs within ``max_distance``.
    """
    ball = HalfRadiusHammingBall(max_distance)
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct_fingerprints"
    )
    num_buckets = distinct_fingerprints.count() * ball.mean_size // CELL_VARIANTS + 1
    chunk_size = max(1, CELL_VARIANTS // len(ball.flips))

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Pack variants for the same bucket into one row, so each adds only 10 bytes to the shuffle.
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(values), chunk_size):
                variants = ball.variants(values[start : start + chunk_size])
                bucket_ids = (
                    (variants["value"] * _HASH_MULTIPLIER >> 32) * num_buckets >> 32
                ).astype(np.min_scalar_type(num_buckets))
                order = np.argsort(bucket_ids, kind="stable")
                run_starts, run_lengths = find_runs(bucket_ids[order])
                packed = binary_array(
                    variants[order].view(np.uint8),
                    run_lengths * _VARIANT_DTYPE.itemsize,
                )
                yield pa.record_batch(
                    {
                        "cell": bucket_ids[order[run_starts]].astype(np.int64),
                        "variants": packed,
                    }
                )

    def build_bucket_edges(bucket: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            ball.links(
                np.frombuffer(b"".join(bucket["variants"].to_pylist()), _VARIANT_DTYPE)
            )
        )

    # Each fingerprint fans out to several hundred variants, so size partitions by output rather than input.
    num_partitions = max(
        min(
            num_buckets,
            2 * distinct_fingerprints.sparkSession.sparkContext.defaultParallelism,
        ),
        num_buckets // 16,
    )
    variants = distinct_fingerprints.repartition(num_partitions).mapInArrow(
        generate_variants, "cell BIGINT, variants BINARY"
    )
    return (
        variants.groupBy("cell")
        .applyInArrow(build_bucket_edges, "high BIGINT, low BIGINT")
        .distinct()
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_column: str, text: str
) -> DataFrame:
    fingerprints = docs.select(
        row_key(id_column, text).alias("row"),
        simhash(text, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    return materialize_and_clean_shuffle(
        with_components(
            fingerprints,
            "fingerprint",
            build_fingerprint_edges(fingerprints, max_distance),
        ),
        "simhash_groups",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null and empty texts are matched like
    any other. Duplicate rows are preserved. ``component_id`` is null only if every ID in the group is null. Other
    columns are ignored.
    """
    components = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text
    )
    component_ids = materialize(
        components.groupBy("component").agg(F.min("row.id").alias("component_id")),
        "simhash_names",
    )
    return components.join(component_ids, "component").select(
        F.col("row.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ID is kept. Null IDs sort last, and a hash of the text breaks ties.
    """
    components = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text
    )
    join_key = unique_column_name(docs, "row")
    row_number_column = unique_column_name(docs, "copy")
    representatives = components.groupBy("component").agg(
        F.min_by("row", F.struct(F.isnull("row.id"), "row")).alias(join_key)
    )
    # Spark also applies this window group limit before the shuffle, and the join then reuses the partitioning.
    row_number = F.row_number().over(Window.partitionBy(join_key).orderBy(join_key))
    distinct_docs = (
        docs.withColumn(join_key, row_key(id_column, text))
        .withColumn(row_number_column, row_number)
        .filter(F.col(row_number_column) == 1)
    )
    return distinct_docs.join(
        representatives.select(join_key), join_key, "left_semi"
    ).drop(join_key, row_number_column)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
