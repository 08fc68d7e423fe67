"""Helpers for building labelled training data and reporting classifier scores with a held-out fold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.tables import hash_sample, sanitize_text

MAX_LABELS = 50_000
THRESHOLD = 0.3


def in_fold(fold: int, fold_count: int, id_column: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``fold_count``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col(id_column).cast("string")) % fold_count).eqNullSafe(fold)


def join_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_labels: int = MAX_LABELS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Join documents to at most ``max_labels`` labels, sampled by id hash, and return ``text`` and ``label``.

    The limit allows a broadcast join, which avoids shuffling the corpus. Labels other than 0 and 1 and those with a
    null id are dropped. Labels are deduplicated, but conflicting labels for the same id are both kept.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)").distinct()
    sampled_labels = hash_sample(valid_labels, max_labels, "id")
    texts = docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
    return texts.join(F.broadcast(sampled_labels), "id").select("text", "label")


def with_prediction(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add or replace ``score`` and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise."""
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def score_report(scored_docs: DataFrame, held_out: Column) -> DataFrame:
    """Return each document's score and prediction, and whether its label was held out from training."""
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
