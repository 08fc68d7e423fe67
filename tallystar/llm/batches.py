"""Helpers for processing texts with NumPy in size-bounded chunks, and array utilities shared by the operators."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.llm.tables import sanitize_text

CHUNK_BYTES = 1 << 19


def chunk_ranges(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges totalling about ``chunk_size`` each, exceeding it by at most one item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // chunk_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[list]:
    """Yield consecutive chunks of whole texts, so task memory scales with the longest text, not the batch size."""
    for start, end in chunk_ranges(
        pc.binary_length(texts).to_numpy() + 16, chunk_bytes
    ):
        yield texts[start:end].to_pylist()


def map_texts(
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column chunk by chunk in an Arrow UDF, producing one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    return apply_in_chunks(sanitize_text(text))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Wrap a buffer as a zero-copy Arrow binary array whose values have the given byte lengths."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _char_shape(character: str) -> str:
    if character.isspace():
        return "\n" if character == "\n" else " "
    if character.isdecimal():
        return "0"
    if unicodedata.category(character)[0] in "LM":
        return "A" if character.isupper() else "a"
    return character if character.isascii() and character.isprintable() else "~"


_SHAPE_LOOKUP = np.frombuffer(
    "".join(_char_shape(chr(code)) for code in range(0x10000)).encode(), dtype=np.uint8
)


def to_char_shapes(char_codes: np.ndarray) -> np.ndarray:
    """Map each code point to an ASCII shape: ``a``, ``A``, ``0``, space, newline, punctuation as is, else ``~``."""
    return _SHAPE_LOOKUP.take(char_codes, mode="clip")
