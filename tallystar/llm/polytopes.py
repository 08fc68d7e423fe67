"""Cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", NeurIPS 2015)."""

from functools import reduce

import numpy as np


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. Column length must be a power of two."""
    size, num_columns = columns.shape
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, size >> (level + 1), num_columns)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(size, num_columns) * size**-0.5


class CrossPolytopeLsh:
    """LSH tables of ``2**bits`` buckets each, for maximum inner product search over vectors with norm <= ``max_norm``.

    Each hash rotates a unit vector with three rounds of random sign flips and a Hadamard transform, then picks the
    nearest signed axis. A bucket ID concatenates enough hashes to fill ``bits``; the last hash may use fewer axes.
    Indexed vectors are augmented with one extra coordinate to give them unit norm, so the smallest angle to a query
    corresponds to the largest inner product.
    """

    def __init__(
        self, dimensions: int, max_norm: float, tables: int, bits: int, seed: int
    ):
        self.dimensions = dimensions
        self.max_norm = max_norm
        self.tables = tables
        self.bits = bits
        self.size = 1 << dimensions.bit_length()
        bits_per_hash = self.size.bit_length()
        self.hash_bits = [
            min(bits_per_hash, bits - offset)
            for offset in range(0, bits, bits_per_hash)
        ]
        shape = (tables, len(self.hash_bits), 3, self.size, 1)
        self.signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each indexed vector's bucket ID in every table. Bucket IDs are unique across tables."""
        scaled = vectors / self.max_norm
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._nearest(np.column_stack([scaled, extra_coordinate]), 1)

    def probes(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets per table whose axes are nearest to each query."""
        return self._nearest(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), num_probes
        )

    def _nearest(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        padded = np.zeros((self.size, len(unit_vectors)), dtype=np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        buckets_per_table = []
        for table, table_signs in enumerate(self.signs):
            buckets = np.full((len(unit_vectors), 1), table)
            top_scores = np.zeros((len(unit_vectors), 1), dtype=np.float32)
            for bits, hash_signs in zip(self.hash_bits, table_signs):
                rotated = reduce(
                    lambda acc, signs: hadamard_transform(acc * signs),
                    hash_signs,
                    padded,
                )[: 1 << (bits - 1)].T
                scores = (
                    top_scores[:, :, None] + np.hstack([rotated, -rotated])[:, None, :]
                ).reshape(len(unit_vectors), -1)
                top_indices = np.argpartition(
                    -scores, min(k, scores.shape[1]) - 1, axis=1
                )[:, :k]
                top_scores = np.take_along_axis(scores, top_indices, axis=1)
                buckets = np.take_along_axis(
                    buckets, top_indices >> bits, axis=1
                ) << bits | top_indices & ((1 << bits) - 1)
            buckets_per_table.append(buckets)
        return np.hstack(buckets_per_table)
