"""Small synthetic text corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "tö", "vu", "zé"]


def generate_text(seed: object, num_words: int = 120) -> str:
    """Generate deterministic text from random pseudo-words, one sentence per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


# Covers null IDs and texts, blank and very long texts, a duplicate row, a duplicate ID, and min/max int64 IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉTÉ 🚀 確認\x00 é İx"),
    (6, generate_text("long", 90_000)),
    (7, generate_text("twice")),
    (7, generate_text("twice")),
    (8, generate_text("first of an id")),
    (8, generate_text("second of an id")),
    (None, generate_text("no id")),
    (None, None),
    (2**63 - 1, "two words"),
    (-(2**63), "x" * 3000),
]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def examples(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of training examples from (label, text) tuples."""
    return documents(spark, rows).withColumnRenamed("doc_id", "label")


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as ``collect_rows``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
