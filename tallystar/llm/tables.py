"""Corpus table definitions and DataFrame helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.runtime import materialize, spread
from tallystar.sources.tables import SourceTable

DOCUMENTS = SourceTable(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = SourceTable("labels", "doc_id BIGINT, quality INT, toxic INT")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, partitioned across all cores even if it is a single small file."""
    return spread(DOCUMENTS.read(spark, data_dir))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key(id_column: str, text: str) -> Column:
    """Build a composite key from the ID and text hash, to distinguish rows even if IDs are null or duplicated."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_by_operator(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column | str
) -> DataFrame:
    """Filter rows by a condition on the operator's output, returning only their original columns and values."""
    original_row_column = unique_column_name(df, "original")
    return (
        operator(df.withColumn(original_row_column, F.struct("*")))
        .filter(condition)
        .select(f"{original_row_column}.*")
    )


def hash_sample(df: DataFrame, sample_size: int, *key_columns: str) -> DataFrame:
    """Return a deterministic sample of at most ``sample_size`` rows: those with the smallest key hashes.

    A top-k alone would send ``sample_size`` rows from every partition to a single task. Pre-filtering on a hash
    threshold reduces the total to a small multiple of ``sample_size``.
    """
    key_hash = F.xxhash64(*key_columns)
    fraction = (4 * sample_size + 1000) / max(df.count(), 1)
    return (
        df.filter(key_hash <= (fraction - 0.5) * 2.0**64)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def materialize_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize the result of a large shuffle, then trigger a JVM GC to clean up its shuffle files.

    Spark deletes shuffle files once their plan is garbage collected, and its periodic GC runs only every 30 minutes.
    """
    materialized = materialize(df, label)
    df.sparkSession._jvm.System.gc()
    return materialized
