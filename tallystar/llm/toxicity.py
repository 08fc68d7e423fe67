"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (ACL 2012). With a uniform penalty, the scaling regularises discriminative
n-grams less. Unlike word features, n-grams generalise to inflections and compounds not seen in the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallystar.llm.batches import (
    code_points,
    find_runs,
    map_texts,
    sizes_to_offsets,
    to_char_shapes,
    chunk_texts,
)
from tallystar.llm.labels import (
    THRESHOLD,
    in_fold,
    join_labels,
    score_report,
    with_prediction,
)
from tallystar.llm.tables import LABELS, read_documents, sanitize_text
from tallystar.runtime import materialize

NGRAM_LENGTHS = range(4, 8)
HASH_BITS = 22
# Smoothing term added to the text length when normalising counts, so one n-gram cannot dominate a very short text.
LENGTH_PRIOR = 500
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def count_ngrams(
    texts: list[str], vocab_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of (text index, n-gram hash, count), optionally limited to the n-grams set in ``vocab_mask``.

    Each n-gram falls within a single lower-cased word and may include the word boundary on either side.
    """
    padded = [f" {text.lower()} " for text in texts]
    char_codes = code_points("".join(padded))
    char_shapes = to_char_shapes(char_codes)
    is_word_char = (char_shapes == ord("a")) | (char_shapes == ord("0"))
    char_codes = np.where(is_word_char, char_codes, np.uint32(ord(" ")))
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )

    keys = []
    hashes = char_codes * _HASH_MULTIPLIER
    valid_mask = np.ones(len(char_codes), dtype=bool)
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ char_codes[length - 1 :]
        ) * _HASH_MULTIPLIER
        valid_mask = (
            valid_mask[:-1] & is_word_char[length - 2 : -1]
            if length > 2
            else valid_mask[:-1]
        )
        if length in NGRAM_LENGTHS:
            ngrams = hashes >> (32 - HASH_BITS)
            positions = np.flatnonzero(
                valid_mask
                if vocab_mask is None
                else valid_mask & vocab_mask.take(ngrams)
            )
            keys.append(
                text_indices[positions].astype(np.int64) << HASH_BITS
                | ngrams[positions]
            )
    keys = np.sort(np.concatenate(keys))
    run_starts, counts = find_runs(keys)
    return (
        keys[run_starts] >> HASH_BITS,
        keys[run_starts] & ((1 << HASH_BITS) - 1),
        counts,
    )


@dataclass(frozen=True)
class NgramFeatures:
    """A model's vocabulary of n-gram hashes, in ascending order, and their log-count ratios."""

    grams: np.ndarray
    ratios: np.ndarray

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as (rows, columns, values), with values sqrt(normalised count) * ratio."""
        vocab_mask = np.zeros(1 << HASH_BITS, dtype=bool)
        vocab_mask[self.grams] = True
        rows, ngrams, counts = count_ngrams(texts, vocab_mask)
        columns = np.searchsorted(self.grams, ngrams)
        length_norms = 1 + np.array([len(text) for text in texts]) / LENGTH_PRIOR
        return (
            rows,
            columns,
            np.sqrt(counts / length_norms[rows]) * self.ratios[columns],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over scaled n-gram features."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: list[str]) -> pa.Array:
        rows, columns, values = self.features.of(texts)
        margins = self.intercept + np.bincount(
            rows, values * self.weights[columns], minlength=len(texts)
        )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))


def fit_toxicity(
    examples: DataFrame, max_features: int = 4096, l2_penalty: float = 10.0
) -> ToxicityModel:
    """Train a model on the ``text`` and ``label`` columns, using the ``max_features`` most discriminative n-grams.

    Labels other than 0 and 1 are ignored. If either class is absent, the model predicts the smoothed fraction of
    toxic examples for every text, which is 0.01 for an empty training set.
    """
    examples = examples.select(
        sanitize_text("text").alias("text"), F.col("label").cast("double")
    )
    examples = materialize(
        examples.where("label IN (0, 1)").hint("rebalance"), "toxicity_examples"
    )
    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    features = _select_ngram_features(
        examples, n_toxic, n_clean, max_features if n_toxic and n_clean else 0
    )
    if not len(features.grams):
        return ToxicityModel(
            features, np.zeros(0), float(np.log((n_toxic + 0.01) / (n_clean + 0.99)))
        )

    # Standardisation would undo the log-count ratio scaling.
    lr = LogisticRegression(
        regParam=l2_penalty / (n_toxic + n_clean),
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    lr_model = lr.fit(
        materialize(_vectorize_examples(examples, features), "toxicity_vectors")
    )
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability that the whole text is toxic) and ``predicted`` without a shuffle.

    All rows are preserved, including duplicates. Null and empty texts score the same as a text with no known n-grams.
    Existing ``score`` and ``predicted`` columns are overwritten; other columns pass through.
    """
    return with_prediction(
        docs, map_texts(model.probabilities, "double", text_col), threshold
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros((2, 1 << HASH_BITS), dtype=np.int32)
    for batch in batches:
        for label, label_freqs in enumerate(doc_freqs):
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                np.add.at(label_freqs, count_ngrams(texts)[1], np.int32(1))
    seen_ngrams = np.flatnonzero(doc_freqs.any(axis=0))
    yield pa.record_batch(
        {
            "gram": seen_ngrams,
            "clean": doc_freqs[0, seen_ngrams],
            "toxic": doc_freqs[1, seen_ngrams],
        }
    )


def _select_ngram_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> NgramFeatures:
    """Select the n-grams whose log-count ratios have the largest absolute z-scores."""
    counts = examples.mapInArrow(
        _count_document_frequencies, "gram BIGINT, clean INT, toxic INT"
    ).groupBy("gram")
    counts = counts.agg(
        (F.sum("toxic") + 1).alias("toxic"), (F.sum("clean") + 1).alias("clean")
    )
    log_ratio = F.log(F.col("toxic") / (n_toxic + 2)) - F.log(
        F.col("clean") / (n_clean + 2)
    )
    z_score = F.abs(log_ratio) / F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    top_ngrams = (
        counts.orderBy(z_score.desc(), "gram")
        .limit(max_features)
        .select("gram", log_ratio.alias("ratio"))
    )
    table = top_ngrams.toArrow().sort_by("gram")
    return NgramFeatures(table["gram"].to_numpy(), table["ratio"].to_numpy())


def _vectorize_examples(examples: DataFrame, features: NgramFeatures) -> DataFrame:
    """Convert the examples to sparse feature vectors for Spark ML."""
    vector_type = to_arrow_type(VectorUDT())

    def vectorize_texts(texts: list[str]) -> pa.Array:
        rows, columns, values = features.of(texts)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        type_codes = np.zeros(len(texts), np.int8)
        sizes = np.full(len(texts), len(features.grams), np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (columns.astype(np.int32), values)
        ]
        return pa.StructArray.from_arrays(
            [type_codes, sizes, *list_arrays], vector_type.names
        ).cast(vector_type)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pa.concat_arrays(
                [vectorize_texts(texts) for texts in chunk_texts(batch["text"])]
            )
            yield pa.record_batch({"features": vectors, "label": batch["label"]})

    return examples.mapInArrow(
        vectorize_batches,
        StructType().add("features", VectorUDT()).add("label", "double"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on three quarters of the labels."""
    docs = read_documents(spark, sf_dir)
    is_holdout = in_fold(2, 4)
    model = fit_toxicity(
        join_labels(docs, LABELS.read(spark, sf_dir).where(~is_holdout), "toxic")
    )
    return score_report(score_toxicity(docs, model), is_holdout)
