"""Exact substring deduplication of a corpus using suffix arrays.

A window is a substring of ``min_bytes`` bytes. A suffix array of the whole corpus does not fit on one machine, but
identical windows only need to be co-located in the same small one. Windows are therefore partitioned by their anchor
(minimizer): the minimum hash of their fixed-length substrings, which depends only on the window's bytes.

1. Split texts into passages: runs of windows with the same anchor. Only their positions are shuffled at first, since
   a window can repeat only if its anchor does.
2. Deduplicate identical passages and keep a count, so a group of duplicates costs no more than one text.
3. Build a suffix array over each anchor's passages. Identical windows are adjacent in it and are compared byte for byte.
4. Split skewed anchors, which have too many passages, by treating the passages as texts and recursing with longer anchors.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.batches import (
    CHUNK_BYTES,
    find_runs,
    sizes_to_offsets,
    concat_ranges,
    runs,
    chunk_ranges,
)
from tallystar.llm.suffix_groups import build_suffix_arrays
from tallystar.llm.tables import (
    read_documents,
    materialize_and_clean_shuffle,
    unique_column_name,
)
from tallystar.operators.combine import join_lookup
from tallystar.runtime import materialize

MIN_BYTES = 200
PASSAGE_WINDOWS = 256
# Maximum bytes per suffix array (lane), and approximate bytes a task sorts in one batch (block).
LANE_BYTES = 1 << 13
BLOCK_BYTES = 1 << 20

_ID_BYTES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, text: str = "text"
) -> DataFrame:
    """Remove every UTF-8 byte covered by a window of ``min_bytes`` that occurs more than once in the corpus.

    Adds ``removed`` (maximal spans as byte offsets ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes).
    A span boundary may fall inside a multi-byte character. All occurrences are removed, including overlapping ones
    within a text, but windows never cross text boundaries. Null text is treated as empty. All rows are preserved, and
    duplicate rows count as repeats of each other. No ID column is required. Existing ``removed`` and ``kept`` columns
    are overwritten; other columns pass through.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    text_bytes = _text_to_bytes(text)
    join_key = unique_column_name(docs, "text_id")
    spans_column = unique_column_name(docs, "found")
    text_id = F.unhex(F.substring(F.sha2(text_bytes, 256), 1, 2 * _ID_BYTES))
    texts = docs.select(text_id.alias("id"), text_bytes.alias("data")).filter(
        F.length("data") >= min_bytes
    )
    anchor_sizes = sorted(
        {max(1, min_bytes // 4), max(1, min_bytes * 7 // 8), min_bytes}
    )

    spans = _find_repeated_spans(texts, min_bytes, anchor_sizes).groupBy(
        F.col("id").alias(join_key)
    )
    spans = materialize_and_clean_shuffle(
        spans.agg(F.collect_set(F.array("start", "end")).alias(spans_column)),
        "repeated_spans",
    )
    result = F.arrow_udf(
        _remove_spans, "removed ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept BINARY"
    )(text_bytes, spans_column)
    joined = docs.join(spans, text_id == F.col(join_key), "left")
    return joined.withColumns(
        {"removed": result["removed"], "kept": result["kept"]}
    ).drop(join_key, spans_column)


def _text_to_bytes(text: str) -> Column:
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def _find_repeated_spans(
    texts: DataFrame, window_size: int, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Return spans (``id``, ``start``, ``end``) covering exactly the repeated windows in ``data``. Spans may overlap."""
    anchor_size, *remaining_sizes = anchor_sizes
    passages = _find_candidate_passages(texts, window_size, anchor_size)
    passage_counts = passages.groupBy("anchor", "id", "size").agg(
        F.count("*").alias("copies")
    )
    passage_counts = materialize_and_clean_shuffle(passage_counts, "distinct_passages")
    repeated_spans = passage_counts.filter("copies > 1").selectExpr(
        "id", "0L AS start", "size AS end"
    )

    anchor_stats = passage_counts.groupBy("anchor").agg(
        F.sum("size").alias("bytes"), F.min("copies").alias("fewest")
    )
    # An anchor as long as the window has at most one passage per length, so it never needs splitting.
    is_skewed = ((F.col("bytes") > LANE_BYTES) & F.lit(bool(remaining_sizes))).alias(
        "crowded"
    )
    unresolved = join_lookup(
        passage_counts, anchor_stats.filter("fewest = 1"), ["anchor"], "inner"
    ).select("anchor", "id", "size", is_skewed)
    unresolved = materialize_and_clean_shuffle(
        passages.select("id", "data").dropDuplicates(["id"]).join(unresolved, "id"),
        "undecided",
    )
    bytes_by_skew = dict(unresolved.groupBy("crowded").sum("size").collect())
    if bytes_by_skew.get(False):
        block_id = F.pmod("anchor", F.lit(bytes_by_skew[False] // BLOCK_BYTES + 1))
        blocks = (
            unresolved.filter("NOT crowded")
            .withColumn("block", block_id)
            .groupBy("block")
        )
        spans = blocks.applyInArrow(
            lambda block: _find_suffix_array_repeats(block, window_size),
            "id BINARY, start BIGINT, end BIGINT",
        )
        repeated_spans = repeated_spans.union(
            materialize_and_clean_shuffle(spans, "sorted_repeats")
        )
    if bytes_by_skew.get(True):
        repeated_spans = repeated_spans.union(
            _find_repeated_spans(
                unresolved.filter("crowded").select("id", "data"),
                window_size,
                remaining_sizes,
            )
        )

    passages_with_spans = passages.join(
        materialize_and_clean_shuffle(_merge_spans(repeated_spans), "passage_spans"),
        "id",
    )
    spans = passages_with_spans.select("text_id", "position", F.inline("spans"))
    return spans.selectExpr(
        "text_id AS id", "position + start AS start", "position + end AS end"
    )


def _merge_spans(found: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one ``spans`` array per passage. A duplicated passage has a single span."""
    bounds = found.groupBy("id").agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")]
    )
    starts = F.filter(
        "start", lambda start, i: F.coalesce(start > F.get("end", i - 1), F.lit(True))
    )
    ends = F.filter(
        "end", lambda end, i: F.coalesce(end < F.get("start", i + 1), F.lit(True))
    )
    return bounds.select(
        "id", F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )


def _find_candidate_passages(
    texts: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    """Return every passage whose anchor occurs more than once, with its source text ID and position."""

    def locate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches, CHUNK_BYTES // 4):
            text_indices, columns = _split_by_anchor(
                *_concat_bytes(chunk["data"]), window_size, anchor_size
            )
            yield pa.record_batch({"id": chunk["id"].take(text_indices), **columns})

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches, CHUNK_BYTES):
            text_indices, source_texts = (
                pc.list_parent_indices(chunk["places"]),
                chunk["data"].to_pylist(),
            )
            anchors, starts, ends = chunk["places"].flatten().flatten()
            bounds = zip(
                *(column.to_numpy().tolist() for column in (text_indices, starts, ends))
            )
            data = [
                source_texts[text_index][start:end] for text_index, start, end in bounds
            ]
            passage_ids = [sha256(passage).digest()[:_ID_BYTES] for passage in data]
            yield pa.record_batch(
                {
                    "text_id": chunk["id"].take(text_indices),
                    "position": starts,
                    "anchor": anchors,
                    "id": passage_ids,
                    "data": data,
                }
            )

    locations = texts.mapInArrow(
        locate_passages,
        "id BINARY, anchor BIGINT, start BIGINT, end BIGINT, occurrences BIGINT",
    )
    locations = materialize(locations, "anchors")
    repeated_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter("occurrences > 1")
    )
    candidates = locations.join(
        materialize(repeated_anchors.select("anchor"), "shared_anchors"),
        "anchor",
        "left_semi",
    ).groupBy("id")
    candidates = materialize_and_clean_shuffle(
        candidates.agg(
            F.collect_set(F.struct("anchor", "start", "end")).alias("places")
        ),
        "shared_places",
    )
    schema = "text_id BINARY, position BIGINT, anchor BIGINT, id BINARY, data BINARY"
    passages = texts.join(candidates, "id").mapInArrow(extract_passages, schema)
    return materialize_and_clean_shuffle(
        passages.withColumn("size", F.length("data").cast("long")), "passages"
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["data"]).to_numpy(), chunk_bytes
        ):
            yield batch[start:end]


def _concat_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the strings into one byte array and return it with the string offsets."""
    return np.frombuffer(b"".join(strings.to_pylist()), np.uint8), sizes_to_offsets(
        pc.binary_length(strings).to_numpy()
    )


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a rolling aggregate from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into passages and return each passage's text index, anchor, byte range and anchor occurrence count.

    Every text must be at least one window long.
    """
    width = 8 if anchor_size >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    for shift in _doubling_shifts(width, anchor_size):
        hashes = (
            (hashes[:-shift] ^ hashes[:-shift] >> 29) + hashes[shift:]
        ) * _HASH_MULTIPLIER
    anchors = hashes = hashes.view(np.int64)
    for shift in _doubling_shifts(1, window_size - anchor_size + 1):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])

    last_window_starts = offsets[1:] - window_size
    boundaries = np.unique(
        np.concatenate([find_runs(anchors)[0], offsets[:-1], last_window_starts + 1])
    )
    passages_per_run = -(-np.diff(boundaries) // PASSAGE_WINDOWS)
    starts = (
        np.repeat(boundaries[:-1], passages_per_run)
        + concat_ranges(np.zeros_like(passages_per_run), passages_per_run)
        * PASSAGE_WINDOWS
    )
    stops = np.append(starts[1:], len(anchors))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts <= last_window_starts[text_indices]
    text_indices = text_indices[in_bounds]
    starts = starts[in_bounds]
    stops = stops[in_bounds]

    # A window can repeat within a passage only if the anchor occurs again after the first window.
    anchor_entries = np.flatnonzero(hashes[window_size - anchor_size :] == anchors)
    occurrences = (
        1
        + np.searchsorted(anchor_entries, stops)
        - np.searchsorted(anchor_entries, starts, "right")
    )
    bounds = {
        "start": starts - offsets[text_indices],
        "end": stops + window_size - 1 - offsets[text_indices],
    }
    return text_indices, {
        "anchor": anchors[starts],
        **bounds,
        "occurrences": occurrences,
    }


def _find_suffix_array_repeats(passages: pa.Table, window_size: int) -> pa.Table:
    """Return the spans of repeated windows, found by comparing adjacent entries in each anchor's suffix array."""
    passages = passages.sort_by("anchor")
    data, offsets = _concat_bytes(passages["data"])
    run_starts, run_lengths = find_runs(passages["anchor"].to_numpy())
    suffixes = build_suffix_arrays(
        data, offsets[run_starts + run_lengths] - offsets[run_starts]
    )

    is_window_start, is_repeated = np.zeros((2, len(data)), dtype=bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)] = (
        True
    )
    suffixes = suffixes[is_window_start[suffixes]]
    windows = sliding_window_view(data, window_size)
    chunk_size = max(1, BLOCK_BYTES // window_size)
    for first in range(0, len(suffixes), chunk_size):
        neighbours = suffixes[first : first + chunk_size + 1]
        window_bytes = windows[neighbours]
        matches_next = (window_bytes[1:] == window_bytes[:-1]).all(axis=1)
        is_repeated[neighbours[1:][matches_next]] = is_repeated[
            neighbours[:-1][matches_next]
        ] = True

    starts, stops = runs(is_repeated)
    # A run can span several passages only with single-byte windows, which leave no gap between passages.
    first, last = np.searchsorted(offsets, [starts, stops - 1], "right") - 1
    passage_indices = concat_ranges(first, last - first + 1)
    starts, ends = (
        np.repeat([starts, stops + window_size - 1], last - first + 1, axis=1)
        - offsets[passage_indices]
    )
    passage_sizes = np.diff(offsets)[passage_indices]
    return pa.table(
        {
            "id": passages["id"].take(passage_indices),
            "start": starts.clip(0),
            "end": np.minimum(ends, passage_sizes),
        }
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    spans = found.flatten().flatten().to_numpy().reshape(-1, 2)
    offsets = sizes_to_offsets(found.value_lengths().fill_null(0).to_numpy()).tolist()
    removed_spans, cleaned_texts = [], []
    for text, start_offset, end_offset in zip(texts, offsets, offsets[1:]):
        boundaries = []
        for start, end in sorted(spans[start_offset:end_offset].tolist()):
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += start, end
        data = text.as_py()
        removed_spans.append(list(zip(boundaries[::2], boundaries[1::2])))
        cleaned_texts.append(
            b"".join(
                data[start:end]
                for start, end in zip([0, *boundaries[1::2]], [*boundaries[::2], None])
            )
        )
    return pa.StructArray.from_arrays(
        [
            pa.array(removed_spans, _SPANS_ARROW_TYPE),
            pa.array(cleaned_texts, pa.binary()),
        ],
        ["removed", "kept"],
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per document, the number of bytes in repeated 200-byte substrings and a SHA-256 of the remaining bytes."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeats(read_documents(spark, sf_dir)).select(
        "doc_id",
        F.length(_text_to_bytes("text")).cast("long").alias("n_bytes"),
        F.aggregate(
            span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
