"""Build a tokenised training mix from raw documents: filter, deduplicate, redact, rebalance and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. Empty input produces
empty output. Each result is written as Parquet to shared storage, so losing an executor costs at most one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.mixing import sample_balanced, with_tokens_and_topic
from tallystar.llm.pieces import load_piece_model, tokenize
from tallystar.llm.pii import fit_pii_tagger, redact_pii
from tallystar.llm.pii_examples import generate_synthetic_examples
from tallystar.llm.quality import train_corpus_quality_model, score_quality
from tallystar.llm.simhash import drop_near_duplicates
from tallystar.llm.tables import (
    filter_by_operator,
    read_documents,
    materialize_and_clean_shuffle,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    model = train_corpus_quality_model(docs, sf_dir)
    return filter_by_operator(
        docs, lambda df: score_quality(df, model), "predicted = 1"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates using SimHash, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = redact_pii(docs, fit_pii_tagger(generate_synthetic_examples(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to half the tokens, balanced by source, language and topic. Nulls form their own stratum."""
    return filter_by_operator(
        docs, lambda df: sample_balanced(with_tokens_and_topic(df)), "selected"
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids (none for null text) and a flag for whether they decode to the original text."""
    return tokenize(docs, load_piece_model())


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs
