"""Tests for the toxicity and quality classifiers. All toxic terms are synthetic."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallystar.llm.labels import in_fold, join_labels
from tallystar.llm.quality import (
    STATISTICS,
    FourierMap,
    fit_quality,
    quality_scores,
    statistics_of,
)
from tallystar.llm.tables import LABELS
from tallystar.llm.toxicity import (
    NGRAM_LENGTHS,
    fit_toxicity,
    count_ngrams,
    toxicity_scores,
)
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import documents, examples, generate_text


@pytest.mark.parametrize(
    ("report", "label", "fold", "folds"),
    [(toxicity_scores, "toxic", 2, 4), (quality_scores, "quality", 0, 5)],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_data, report, label, fold, folds
):
    scores = report(spark, large_data)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    scores = scores.toPandas()
    assert scores["doc_id"].nunique() == len(scores) == 10_000
    assert list(scores["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores["doc_id"]
    ]
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()
    held_out = scores[scores["held_out"]].merge(
        LABELS.read(spark, large_data).toPandas()
    )
    assert (held_out["predicted"] == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.93


def test_join_labels_filters_limits_and_broadcasts_labels(spark):
    docs_df = documents(
        spark, [(i, f"text {i}") for i in range(40)] + [(None, "no id"), (40, None)]
    )
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (40, 0),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")
    assert collect_rows(join_labels(docs_df, labels_df, "toxic")) == [
        ("", 0),
        ("text 0", 1),
        ("text 1", 0),
        ("text 1", 1),
    ]

    train_labels_df = (
        spark.range(40).selectExpr("id AS doc_id", "1 AS toxic").where(~in_fold(2, 4))
    )
    train_df = join_labels(docs_df, train_labels_df, "toxic", max_labels=12)
    assert [
        zlib.crc32(text[5:].encode()) % 4 != 2 for text, _ in train_df.collect()
    ] == [True] * 12
    assert "BroadcastHashJoin" in get_physical_plan(train_df)


def test_hashed_ngram_counts_match_exact_counts():
    texts = [generate_text(1, 30), "", "Banana, banana-BANANA!", "a b c", "x" * 50]
    row_indices, _, counts = count_ngrams(texts)
    for row_index, text in enumerate(texts):
        words = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        ngrams = [
            word[i : i + n]
            for word in words
            for n in NGRAM_LENGTHS
            for i in range(len(word) - n + 1)
        ]
        assert sorted(counts[row_indices == row_index]) == sorted(
            Counter(ngrams).values()
        )


def test_toxicity_uses_log_count_ratios_and_does_not_truncate_text(spark):
    rows = [(0, generate_text(seed, 40)) for seed in range(60)] + [
        (1, f"{generate_text(seed, 40)} grubwort") for seed in range(60, 80)
    ]
    model = fit_toxicity(examples(spark, rows))
    _, ngrams, _ = count_ngrams(["grubwort"])
    ratios = model.features.ratios[np.searchsorted(model.features.grams, ngrams)]
    assert ratios == pytest.approx(np.log((21 / 22) / (1 / 62)))
    clean, inflected = model.probabilities(
        [generate_text(100, 40), f"{generate_text(100, 40)} GRUBWORTS!"]
    ).to_pylist()
    assert clean < 0.1 and inflected > 0.5
    before, after = model.probabilities(
        [generate_text(0, 50_000), generate_text(0, 50_000) + " grubwort" * 2000]
    ).to_pylist()
    assert before < 0.3 < after


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], 0.01), ([(1, "only toxic")], 1.01 / 2), ([(0, None)], 0.01 / 2)],
)
def test_toxicity_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, expected
):
    assert fit_toxicity(examples(spark, rows)).probabilities(
        ["", "any"]
    ).to_pylist() == pytest.approx([expected] * 2)


def test_computes_statistics_for_short_text():
    stats = dict(zip(STATISTICS, statistics_of("Go go go go\n\nNo. 42 #")))
    assert stats == pytest.approx(
        {
            "log_words": np.log(8),
            "log_word_length": np.log(2),
            "log_line_words": np.log(3.5),
            "capitals": 2 / 14,
            "digits": 2 / 14,
            "punctuation": 1 / 14,
            "symbols": 1 / 14,
            "short_words": 1,
            "distinct_words": 5 / 7,
            "commonest_word": 2 / 7,
            "distinct_word_pairs": 6 / 7,
            "distinct_lines": 1,
            "finished_lines": 0,
        }
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    bandwidths = np.array([1.0, 2.0, 0.5])
    points = np.random.default_rng(0).normal(size=(20, 3))
    ((_, features),) = FourierMap.draw(bandwidths, 20_000, seed=1).blocks(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - 1 - kernel).max() < 0.04


def test_distributed_ridge_regression_matches_local_solution(spark):
    rows = [(1, generate_text(seed)) for seed in range(50)] + [
        (0, "BUY!! " * size) for size in range(20, 45)
    ]
    model = fit_quality(examples(spark, rows).repartition(5), features=32, penalty=0.5)
    ((_, features),) = model.fourier.blocks(
        np.array([statistics_of(text) for _, text in rows])
    )
    augmented_features = np.vstack([features, np.sqrt(0.5) * np.eye(33)])
    expected, *_ = np.linalg.lstsq(
        augmented_features, [label for label, _ in rows] + [0] * 33
    )
    assert model.weights == pytest.approx(expected)
    assert (np.diff(model.curve_probabilities) >= 0).all()
    scores = model.probabilities(
        [generate_text("new"), "SALE!! " * 30, "", " \n"]
    ).to_pylist()
    assert scores == pytest.approx([1, 0, 0, 0], abs=0.1)


def test_quality_defaults_to_one_half_without_labelled_examples(spark):
    assert fit_quality(examples(spark, [(None, "no label")])).probabilities(
        ["any", ""]
    ).to_pylist() == [0.5, 0]
