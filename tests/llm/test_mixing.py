"""Tests for raking token weights to target marginals and sampling with those weights."""

import numpy as np
import pytest

from tallystar.llm import mixing
from tallystar.llm.mixing import (
    sample_balanced,
    sample_mixture,
    fit_mixture,
    source_mixture,
    compute_temperature_targets,
    token_totals,
    with_tokens_and_topic,
)
from tallystar.operators.combine import create_literal_df
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import documents

UNIFORM_WEIGHTS = {"source": {"web": 1, "books": 1}, "lang": {"en": 1, "de": 1}}


def probabilities(spark, rows, targets, **fit_kwargs):
    docs_df = create_literal_df(
        spark, rows, "source STRING, lang STRING, n_tokens BIGINT"
    )
    mixture = fit_mixture(
        token_totals(docs_df, ["source", "lang"]), targets, **fit_kwargs
    )
    return mixture, [
        row.probability
        for row in sample_mixture(docs_df, mixture, key=["source"]).collect()
    ]


def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark):
    rows = [
        ("web", "en", 4000),
        ("web", "de", 1000),
        ("books", "en", 500),
        ("books", "de", 500),
    ]
    mixture, actual = probabilities(spark, rows, UNIFORM_WEIGHTS, keep_share=0.1)
    assert actual == pytest.approx(
        [200 / 4000, 100 / 1000, 100 / 500, 200 / 500], rel=1e-4
    )
    assert mixture.expected_tokens == pytest.approx(600)


def test_reduces_token_budget_until_small_source_meets_its_target(spark):
    rows = [
        ("web", "en", 900),
        ("books", "en", 100),
        ("unnamed", "en", 50),
        (None, None, None),
        ("web", "de", -5),
    ]
    targets = {"source": {"web": 1, "books": 1, "absent": 5}}
    mixture, actual = probabilities(
        spark, rows, targets, keep_share=0.9, least_share=0.1
    )
    assert 0.9 <= actual[1] <= 1 and actual[0] * 900 == pytest.approx(actual[1] * 100)
    assert actual[2:4] == [0, 0] and mixture.error < 1e-6


def test_reports_residual_error_for_conflicting_targets(spark):
    targets = {**UNIFORM_WEIGHTS, "lang": {"en": 9, "de": 1}}
    mixture, _ = probabilities(
        spark, [("web", "en", 100), ("books", "de", 100)], targets, keep_share=0.2
    )
    assert mixture.error == pytest.approx(0.4)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        probabilities(spark, [], {"source": {"web": -1}}, keep_share=0.2)


def test_sampled_tokens_match_targets_regardless_of_partitioning(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id % 500)) AS source",
        "CASE WHEN id % 7 < 4 THEN 'en' WHEN id % 7 < 6 THEN 'de' END AS lang",
        "int(sqrt(id % 11)) AS topic",
        "50 + id % 101 AS n_tokens",
    )
    targets = {
        "source": {"hot": 1, None: 9},
        "lang": {"en": 2, "de": 2, None: 1},
        "topic": {"2": 1, None: 1},
    }
    mixture = fit_mixture(token_totals(docs_df), targets, keep_share=0.3)
    sample_df = sample_mixture(docs_df, mixture).where("selected")
    sample = sample_df.toPandas()
    masks = [
        sample["source"] == "hot",
        sample["lang"] == "de",
        sample["lang"].isna(),
        sample["topic"] == 2,
    ]
    token_shares = [np.average(mask, weights=sample["n_tokens"]) for mask in masks]
    assert token_shares == pytest.approx([0.1, 0.4, 0.2, 0.5], abs=0.015)
    assert "hashpartitioning" not in get_physical_plan(sample_df)
    assert collect_rows(
        sample_mixture(docs_df.repartition(3), mixture).where("selected"), "doc_id"
    ) == collect_rows(sample_df, "doc_id")


def test_temperature_targets_cover_all_values_and_null_with_shares_capped_at_2x(spark):
    token_counts = [("a", 100), ("b", 64), ("c", 9), ("d", 4), (None, 1)]
    docs_df = create_literal_df(spark, token_counts, "source STRING, n_tokens BIGINT")
    targets = compute_temperature_targets(token_totals(docs_df, ["source"]))
    expected = {
        "a": 10 / 24,
        "b": 8 / 24,
        "c": 2 * 9 / 178,
        "d": 2 * 4 / 178,
        None: 2 * 1 / 178,
    }
    assert {name: dict(weights.collect()) for name, weights in targets.items()} == {
        "source": pytest.approx(expected)
    }


@pytest.mark.parametrize("by_joins", [False, True])
def test_equal_size_sources_get_equal_probabilities_at_high_cardinality(
    spark, monkeypatch, by_joins
):
    if by_joins:
        monkeypatch.setattr(mixing, "IN_MEMORY_CELLS", 0)
    docs_df = spark.range(1100).selectExpr(
        "id AS doc_id",
        "CASE id WHEN 0 THEN NULL WHEN 100 THEN '' ELSE string(id) END AS source",
        "'en' AS lang",
        "0 AS topic",
        "IF(id < 100, 1000000, 10000) AS n_tokens",
    )
    actual = [
        probability
        for _, probability in collect_rows(
            sample_balanced(docs_df), "doc_id", "probability"
        )
    ]
    # Weights total 1/2 for the large sources and 2/11 for the small ones, which is feasible after four budget cuts.
    budget = 110e6 * 0.5 * 0.9**4
    assert actual == pytest.approx(
        [budget * 11 / 15 / 100e6] * 100 + [budget * 4 / 15 / 10e6] * 1000
    )


def test_supports_over_a_million_target_combinations(spark):
    weights = {str(i): 1 + i for i in range(1001)}
    rows = [("0", "0", 100), ("2", "2", 100)]
    _, actual = probabilities(
        spark, rows, {"source": weights, "lang": weights}, keep_share=0.2
    )
    assert actual == pytest.approx([0.1, 0.3])


def test_join_based_raking_matches_in_memory_when_a_cell_is_fully_sampled(
    spark, monkeypatch
):
    rows = [
        ("web", "en", 4000),
        ("web", "de", 3000),
        ("books", "en", 2000),
        ("books", "de", 20),
    ]
    targets = {"source": {"web": 3, "books": 2}, "lang": {"en": 3, "de": 2}}
    in_memory, expected = probabilities(spark, rows, targets, keep_share=0.3)
    monkeypatch.setattr(mixing, "IN_MEMORY_CELLS", 0)
    join_based, actual = probabilities(spark, rows, targets, keep_share=0.3)
    assert actual == pytest.approx(expected, rel=1e-12) and actual[3] == 1
    assert (
        join_based.error == pytest.approx(in_memory.error) and join_based.error < 1e-6
    )


def test_documents_with_same_keyword_get_same_topic(spark):
    docs_df = documents(
        spark,
        [
            (1, "the Glacier and the glacier melted"),
            (2, "a glacier"),
            (3, "a b c"),
            (4, None),
        ],
    )
    first, second, *others = collect_rows(
        with_tokens_and_topic(docs_df), "doc_id", "n_tokens", "topic"
    )
    assert (first[1], second[1]) == (6, 2) and first[2] == second[2] is not None
    assert others == [(3, 3, None), (4, 0, None)]


def test_source_mixture_matches_square_root_scaled_marginals(spark, large_data):
    result = source_mixture(spark, large_data).toPandas()
    assert len(result) == 10_000
    result["expected"] = result["n_tokens"] * result["probability"]
    for dimension in ("source", "lang", "topic"):
        totals = result.groupby(dimension, dropna=False)[["n_tokens", "expected"]].sum()
        corpus_shares, sample_shares = (totals / totals.sum()).to_numpy().T
        target_weights = np.minimum(
            np.sqrt(corpus_shares) / np.sqrt(corpus_shares).sum(), 2 * corpus_shares
        )
        assert sample_shares == pytest.approx(
            target_weights / target_weights.sum(), abs=1e-4
        )
    assert result["expected"].sum() >= 0.3 * result["n_tokens"].sum()
