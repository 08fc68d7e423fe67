"""Document fingerprints based on a homomorphic multiset hash of paragraphs.

Each paragraph (non-empty line) is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo powers
of two (Bellare and Micciancio, EUROCRYPT 1997). Fingerprints are therefore order-independent and incremental: a
paragraph is inserted or deleted by adding or subtracting its vector, without reading the rest of the document.

Four uniform lanes modulo 2**64 determine equality. 256 lanes of plus or minus one modulo 2**16 form a random projection
of the paragraph counts, used to estimate cosine similarity. The hash is not secure against deliberate collisions.
"""

from collections.abc import Mapping
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import binary_array, map_texts

FINGERPRINT_DTYPE = np.dtype([("uniform", "<u8", 4), ("signs", "<i2", 256)])


def fingerprint(text: Column | str) -> Column:
    """Compute a text's 544-byte fingerprint. Duplicate paragraphs count; null or empty text yields all zeros."""
    return map_texts(_compute_fingerprints, "binary", text)


def insert_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Add the paragraphs of ``text`` to an existing fingerprint. A null fingerprint is treated as all zeros."""
    return _combine_fingerprints(np.add, base_fingerprint, fingerprint(text))


def delete_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Remove the paragraphs of ``text`` from an existing fingerprint. The inverse of ``insert_paragraphs``."""
    return _combine_fingerprints(np.subtract, base_fingerprint, fingerprint(text))


def fingerprint_similarity(
    left_column: Column | str, right_column: Column | str
) -> Column:
    """Estimate the cosine similarity (0 to 1) of two documents' paragraph counts from their fingerprints.

    The standard error is at most 0.06. Equal fingerprints score exactly 1; empty versus non-empty scores 0.
    """

    @F.arrow_udf("double")
    def cosine_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left = _unpack_fingerprints(left_batch)
        right = _unpack_fingerprints(right_batch)
        norm_product = np.sqrt(_dot(left, left) * _dot(right, right))
        return pa.array(
            np.where(
                left == right,
                1.0,
                np.clip(_dot(left, right) / np.maximum(norm_product, 1), 0, 1),
            )
        )

    return cosine_similarity(left_column, right_column)


def compare_versions(
    docs: DataFrame, versions: Mapping[str, Column | str], text: str = "text"
) -> DataFrame:
    """Add each text's ``fingerprint``, plus ``<name>_fingerprint`` and ``near_<name>`` for each of ``versions``.

    ``near_<name>`` is the ``fingerprint_similarity`` of the text and that version. Null text is treated as empty, and
    no shuffle is needed. All rows are kept, including duplicates. Existing columns with these names are overwritten,
    and other columns pass through.
    """
    base_fingerprint = fingerprint(text)
    new_columns = {"fingerprint": base_fingerprint}
    for name, version in versions.items():
        version_fingerprint = fingerprint(version)
        new_columns |= {
            f"{name}_fingerprint": version_fingerprint,
            f"near_{name}": fingerprint_similarity(
                base_fingerprint, version_fingerprint
            ),
        }
    return docs.withColumns(new_columns)


def _compute_fingerprints(texts: list[str]) -> pa.Array:
    sums = np.zeros(len(texts), FINGERPRINT_DTYPE)
    for uniform, signs, text in zip(sums["uniform"], sums["signs"], texts):
        digests = b"".join(
            [blake2b(line).digest() for line in text.encode().splitlines() if line]
        )
        vectors = np.frombuffer(digests, np.uint8).reshape(-1, 64)
        uniform[:] = vectors.view("<u8")[:, :4].sum(axis=0)
        signs[:] = 2 * np.unpackbits(vectors[:, 32:], axis=1).sum(
            axis=0, dtype=np.int32
        ) - len(vectors)
    return _pack_fingerprints(sums)


def _combine_fingerprints(
    operation: np.ufunc, left_column: Column | str, right_column: Column
) -> Column:
    @F.arrow_udf("binary")
    def combine_elementwise(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left = _unpack_fingerprints(left_batch)
        right = _unpack_fingerprints(right_batch)
        result = np.empty(len(left_batch), FINGERPRINT_DTYPE)
        for name in FINGERPRINT_DTYPE.names:
            result[name] = operation(left[name], right[name])
        return _pack_fingerprints(result)

    return combine_elementwise(left_column, right_column)


def _unpack_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(fingerprints.fill_null(bytes(FINGERPRINT_DTYPE.itemsize)).to_pylist()),
        FINGERPRINT_DTYPE,
    )


def _pack_fingerprints(fingerprints: np.ndarray) -> pa.Array:
    return binary_array(
        fingerprints.view(np.uint8),
        np.full(len(fingerprints), FINGERPRINT_DTYPE.itemsize),
    )


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left["signs"], right["signs"], dtype=np.float64)
