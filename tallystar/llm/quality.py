"""Quality scoring with Gaussian-kernel ridge regression over document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, NeurIPS 2007) approximate the kernel with a fixed-size linear model. Its
normal equations are sums over rows, so each partition computes partial sums and only the aggregated system is solved
on the driver. Isotonic regression then maps each example's leave-one-out score to the fraction of high-quality documents.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.batches import code_points, map_texts, to_char_shapes
from tallystar.llm.labels import (
    THRESHOLD,
    in_fold,
    join_labels,
    score_report,
    with_prediction,
)
from tallystar.llm.tables import LABELS, read_documents
from tallystar.runtime import materialize

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "distinct_lines",
    "finished_lines",
)
# Scores are rounded to this many steps per unit to bound the size of the calibration input.
CALIBRATION_STEPS = 1000
_BLOCK_ROWS = 2048


def statistics_of(text: str) -> list[float]:
    """Compute the language-independent values listed in ``STATISTICS``. All are zero if the text has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    num_non_whitespace = word_lengths.sum()
    shape_counts = np.bincount(to_char_shapes(code_points(text)), minlength=128)
    num_lowercase, num_uppercase, num_digits = shape_counts[list(b"aA0")]
    num_punctuation = shape_counts[list(b".,;:?'\"()-")].sum()
    return [
        np.log1p(len(words)),
        np.log(num_non_whitespace / len(words)),
        np.log(len(words) / len(lines)),
        num_uppercase / num_non_whitespace,
        num_digits / num_non_whitespace,
        num_punctuation / num_non_whitespace,
        (
            num_non_whitespace
            - num_lowercase
            - num_uppercase
            - num_digits
            - num_punctuation
        )
        / num_non_whitespace,
        np.count_nonzero(word_lengths <= 3) / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        (len(set(zip(words, words[1:]))) + 1) / len(words),
        len(set(lines)) / len(lines),
        sum(line.endswith((".", "?", "!", '"')) for line in lines) / len(lines),
    ]


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel, plus a constant feature for the intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, num_features: int, seed: int) -> "FourierMap":
        """Sample ``num_features`` features for a kernel with the given bandwidth per input dimension."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), num_features)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, num_features),
        )

    def blocks(self, points: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and feature matrix for each block of at most ``_BLOCK_ROWS`` points."""
        for start in range(0, len(points), _BLOCK_ROWS):
            row_slice = slice(start, start + _BLOCK_ROWS)
            features = np.cos(
                points[row_slice] @ self.frequencies + self.phases
            ) * np.sqrt(2 / len(self.phases))
            yield row_slice, np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with an isotonic calibration curve that maps scores to probabilities."""

    fourier: FourierMap
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def probabilities(self, texts: list[str]) -> pa.Array:
        points = np.array([statistics_of(text) for text in texts])
        scores = np.concatenate(
            [features @ self.weights for _, features in self.fourier.blocks(points)]
        )
        return pa.array(
            np.interp(scores, self.curve_scores, self.curve_probabilities)
            * points.any(axis=1)
        )


def fit_quality(
    examples: DataFrame,
    features: int = 512,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on columns ``text`` and ``label``. ``bandwidth`` is the kernel width in standard deviations.

    Labels other than 0 and 1 are ignored. If there are no training examples, every text that has words scores 0.5.
    """
    statistics = map_texts(
        lambda texts: pa.array(map(statistics_of, texts)), "array<double>", "text"
    )
    train_df = examples.filter("label IN (0, 1)").select(
        statistics.alias("point"), F.col("label").cast("double")
    )
    train_df = materialize(train_df.hint("rebalance"), "quality_examples")
    if train_df.isEmpty():
        fourier = FourierMap.draw(np.ones(len(STATISTICS)), features, seed)
        return QualityModel(
            fourier, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5)
        )

    stddevs = (
        train_df.select(Summarizer.std(array_to_vector("point"))).first()[0].toArray()
    )
    # The lower bound prevents a low-variance statistic from dominating the distance.
    fourier = FourierMap.draw(bandwidth * np.maximum(stddevs, 0.05), features, seed)
    gram, moments = _compute_normal_equations(train_df, fourier)
    # Avoid ``inv``: the threaded LU in some OpenBLAS builds deadlocks after a fork, and Spark startup forks.
    gram_inverse = np.linalg.pinv(gram + penalty * np.eye(features + 1), hermitian=True)
    weights = gram_inverse @ moments
    return QualityModel(
        fourier, weights, *_fit_calibration(train_df, fourier, weights, gram_inverse)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability that the full text is high quality) and ``predicted``, without a shuffle.

    All rows are preserved, including duplicates. Null, empty or blank text scores 0. Existing ``score`` and
    ``predicted`` columns are overwritten; other columns pass through.
    """
    return with_prediction(
        docs, map_texts(model.probabilities, "double", text), threshold
    )


def _iter_labelled_blocks(
    batches: Iterator[pa.RecordBatch], fourier: FourierMap
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        points = batch["point"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        for row_slice, features in fourier.blocks(points):
            yield features, batch["label"].to_numpy()[row_slice]


def _compute_normal_equations(
    train_df: DataFrame, fourier: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix ``X.T @ X`` and ``X.T @ y``, summing within each partition and then by equation."""
    num_equations = len(fourier.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_equations, num_equations + 1))
        for features, labels in _iter_labelled_blocks(batches, fourier):
            total += features.T @ np.column_stack([features, labels])
        yield pa.record_batch(
            {"equation": np.arange(num_equations), "terms": list(total)}
        )

    partial_sums = train_df.mapInArrow(
        compute_partial_sums, "equation BIGINT, terms ARRAY<DOUBLE>"
    )
    equations = dict(
        partial_sums.groupBy("equation")
        .agg(Summarizer.sum(array_to_vector("terms")))
        .collect()
    )
    augmented_matrix = np.array([equations[i].toArray() for i in range(num_equations)])
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _fit_calibration(
    train_df: DataFrame,
    fourier: FourierMap,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the leave-one-out scores of the training examples."""

    def compute_loo_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels in _iter_labelled_blocks(batches, fourier):
            leverage = ((features @ gram_inverse) * features).sum(axis=1)
            scores = np.clip(
                (features @ weights - leverage * labels) / (1 - leverage), -1, 2
            )
            yield pa.record_batch(
                {
                    "score": np.round(scores * CALIBRATION_STEPS) / CALIBRATION_STEPS,
                    "label": labels,
                }
            )

    score_bins = train_df.mapInArrow(
        compute_loo_scores, "score DOUBLE, label DOUBLE"
    ).groupBy("score")
    score_bins = score_bins.agg(
        F.avg("label").alias("label"), F.count("*").alias("examples")
    )
    calibrator = IsotonicRegression(featuresCol="score", weightCol="examples").fit(
        score_bins
    )
    return calibrator.boundaries.toArray(), np.clip(
        calibrator.predictions.toArray(), 0, 1
    )


def _is_held_out() -> Column:
    return in_fold(0, 5)


def train_corpus_quality_model(docs: DataFrame, sf_dir: str) -> QualityModel:
    """Train a quality model on ``docs`` using the 80% training split of the labels in ``sf_dir``."""
    return fit_quality(
        join_labels(
            docs,
            LABELS.read(docs.sparkSession, sf_dir).filter(~_is_held_out()),
            "quality",
        )
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality with a model trained on 80% of the labels."""
    docs = read_documents(spark, sf_dir)
    return score_report(
        score_quality(docs, train_corpus_quality_model(docs, sf_dir)), _is_held_out()
    )
