"""Tests for model accuracy on holdout data, data leakage, and handling of unusual or sparse input."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from tallystar.learning.billable import predict_billable
from tallystar.learning.estimates import corrected_estimates, predict_assignment_hours
from tallystar.learning.recommendations import (
    recommend_clients_for_staff,
    recommend_clients,
)
from tallystar.learning.tasks import predict_task_from_note, suggest_tasks
from tallystar.learning.themes import aggregate_theme_hours
from tallystar.sources.tables import ALLOCATIONS, TIME_ENTRIES
from tests.comparison import query, collect_rows
from tests.samples import make_allocation, entry, make_df, write_tables

BEFORE_CUTOFF = "epoch(logged_at) < epoch(DATE '2025-07-01')"
AFTER_CUTOFF_DATE = "2025-08-01"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_billable_classifier_meets_auc_threshold(spark, large_data):
    predictions = to_pandas(predict_billable(spark, large_data)).dropna()
    is_billable = predictions["actual_billable"].astype(bool)
    ranks = predictions["probability"].rank()
    auc = (ranks[is_billable].mean() - (is_billable.sum() + 1) / 2) / (
        ~is_billable
    ).sum()
    assert auc >= 0.8


def test_predicts_billable_when_all_training_rows_are_billable(spark, tmp_path):
    entries = [*map(entry, range(10)), entry(10, AFTER_CUTOFF_DATE, billable="No")]
    predictions_df = predict_billable(
        spark, write_tables(tmp_path, time_entries=entries)
    )
    assert collect_rows(
        predictions_df, "entry_id", "actual_billable", "predicted_billable"
    ) == [(10, False, True)]


def test_task_classifier_meets_accuracy_threshold(spark, large_data):
    predictions = to_pandas(predict_task_from_note(spark, large_data)).dropna()
    assert (predictions["actual_task"] == predictions["predicted_task"]).mean() >= 0.75


def test_task_classifier_does_not_train_on_entries_after_cutoff(spark):
    entries_df = make_df(
        spark, TIME_ENTRIES, [entry(1, AFTER_CUTOFF_DATE, note="fixed login")]
    )
    assert collect_rows(suggest_tasks(entries_df)) == [(1, "Build", None)]


def test_predicted_hours_have_lower_median_error_than_estimates(spark, large_data):
    predictions = to_pandas(predict_assignment_hours(spark, large_data)).dropna()
    errors = (
        predictions[["estimated_hours", "predicted_hours"]]
        .sub(predictions["actual_hours"], axis=0)
        .abs()
        .median()
    )
    assert len(predictions) >= 1_000
    assert errors["predicted_hours"] <= 0.8 * errors["estimated_hours"]


@pytest.mark.parametrize("own_hours", ["1", "900"])
def test_estimate_bias_is_learned_per_role_without_target_leakage(spark, own_hours):
    history = [
        (f"{role} {i}", role, hours)
        for role, hours in (("A", "80"), ("B", "20"))
        for i in range(60)
    ]
    allocations = [
        make_allocation(person=person, job_role=role) for person, role, _ in history
    ]
    entries = [
        entry(i, person=person, hours_logged=hours)
        for i, (person, _, hours) in enumerate(history)
    ]
    predictions_df = corrected_estimates(
        make_df(
            spark,
            ALLOCATIONS,
            [*allocations, make_allocation(job_role="A", start_date=AFTER_CUTOFF_DATE)],
        ),
        make_df(spark, TIME_ENTRIES, [*entries, entry(-1, hours_logged=own_hours)]),
    )
    assert collect_rows(predictions_df, "predicted_hours") == [
        (pytest.approx(80, rel=0.15),)
    ]


def get_staffing_history(
    data_dir: str,
) -> tuple[dict[str, set[str]], set[tuple[str, str]]]:
    """Return each person's clients before the cutoff, and the (person, client) pairs first seen on or after it."""
    pairs = query(
        data_dir,
        "SELECT person, client, min(start_date) < '2025-07-01' FROM valid_allocations GROUP BY ALL",
    )
    history = {}
    for person, client, is_before_cutoff in pairs:
        if is_before_cutoff:
            history.setdefault(person, set()).add(client)
    return history, {
        (person, client)
        for person, client, is_before_cutoff in pairs
        if not is_before_cutoff
    }


def test_client_recommendations_outperform_popularity_baseline(spark, large_data):
    history, holdout_pairs = get_staffing_history(large_data)
    staff_counts = pd.Series(
        [client for clients in history.values() for client in clients]
    ).value_counts()
    popular = sorted(
        staff_counts.index, key=lambda client: (-staff_counts[client], client)
    )
    baseline = {
        (person, client)
        for person, seen in history.items()
        for client in [c for c in popular if c not in seen][:5]
    }
    recommended = set(
        collect_rows(recommend_clients_for_staff(spark, large_data), "person", "client")
    )
    assert len(recommended & holdout_pairs) >= 2 * len(baseline & holdout_pairs) > 0


def test_client_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    clients = [f"Client {i}" for i in range(60)]
    history = {
        str(person): set(rng.choices(clients, range(1, 61), k=3))
        for person in range(150)
    }
    rows = [
        make_allocation(person=person, client=client)
        for person, seen in history.items()
        for client in seen
    ]
    allocations_df = make_df(spark, ALLOCATIONS, rows)
    signature = "transform(sequence(0, 15), seed -> xxhash64(seed, client))"
    hashes = dict(allocations_df.selectExpr("client", signature).collect())
    buckets = {
        person: {"everyone", *map(min, zip(*map(hashes.get, seen)))}
        for person, seen in history.items()
    }

    expected = []
    for person, seen in sorted(history.items()):
        scores = Counter()
        for bucket in buckets[person]:
            members = [other for other in history if bucket in buckets[other]]
            for client, count in Counter(
                client for other in members for client in history[other] - seen
            ).items():
                vote = (
                    (0.01 if bucket == "everyone" else 1) * count / (len(members) + 5)
                )
                scores[client] += Decimal(repr(vote)).quantize(
                    Decimal("1e-15"), ROUND_HALF_UP
                )
        top_k = sorted((-score, client) for client, score in scores.items())[:5]
        expected += [
            (person, rank, client, pytest.approx(-float(neg_score)))
            for rank, (neg_score, client) in enumerate(top_k, 1)
        ]
    assert collect_rows(recommend_clients(allocations_df)) == expected


def test_phrase_shared_across_tasks_is_detected_as_hidden_theme(spark):
    verbs = ["fixed", "tested", "wrote", "read", "moved"]
    tasks = ["Build", "Test", "Docs", "Design"]
    notes = [
        f"{verb} {noun}" for verb in verbs for noun in ("page", "form", "chart", "menu")
    ]
    entries = [entry(i, note=note) for i, note in enumerate(notes * 3)]
    entries += [
        entry(
            i,
            note=f"{note}, Rework at no charge",
            task=tasks[i % 4],
            hours_logged="2",
            billable="No",
        )
        for i, note in enumerate(notes, start=100)
    ]
    themes_df = aggregate_theme_hours(make_df(spark, TIME_ENTRIES, entries))
    assert collect_rows(
        themes_df,
        "theme",
        "entry_count",
        "hours_logged",
        "billable_hours",
        "hidden_share",
    ) == [
        (None, 60, 60.0, 60.0, 0.0),
        ("rework at no charge", 20, 40.0, 0.0, 0.75),
    ]
