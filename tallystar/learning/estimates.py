"""Bias correction for estimates and forecasts of weekly hours per client."""

import datetime
import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.learning.features import TRAINING_CUTOFF, feature_terms
from tallystar.operators.cleaning import deduplicate_valid_entries, valid_allocations
from tallystar.reports.budgets import sum_hours_by_assignment
from tallystar.rules import ASSIGNMENT_KEYS
from tallystar.runtime import materialize
from tallystar.sources.tables import TIME_ENTRIES, read_exports

FORECAST_HISTORY_START = datetime.date(2025, 6, 30)

_NUM_FEATURES = 2**16
# Errors beyond this factor indicate a timer left running or a typo rather than estimation bias.
_MAX_ERROR_RATIO = 20


def _clip_log_ratio(log_ratio: Column) -> Column:
    limit = math.log(_MAX_ERROR_RATIO)
    return F.least(F.greatest(log_ratio, F.lit(-limit)), F.lit(limit))


def corrected_estimates(
    allocations: DataFrame, entries: DataFrame, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict hours for assignments starting on or after the cutoff, using a model trained on earlier ones.

    Ridge regression models log(actual / estimated hours) from role, task, person and client. Rare categories
    are shrunk towards the overall bias. With no training data, the estimate is returned unchanged.
    """
    plans = (
        valid_allocations(allocations)
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(
            F.sum("estimated_hours").alias("estimated_hours"),
            F.min(F.struct("start_date", "job_role", "task")).alias("opening"),
        )
    )
    actuals = sum_hours_by_assignment(entries).withColumnRenamed(
        "hours_logged", "actual_hours"
    )
    assignments = materialize(
        plans.filter("estimated_hours > 0").join(actuals, ASSIGNMENT_KEYS, "left"),
        "assignments",
    )
    terms = feature_terms(
        role="opening.job_role", task="opening.task", person="person", client="client"
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    examples = hasher.transform(assignments.withColumn("terms", terms))

    is_new = F.col("opening.start_date") >= cutoff
    log_ratio = _clip_log_ratio(F.log(F.col("actual_hours") / F.col("estimated_hours")))
    training_data = examples.filter(~is_new & F.isnotnull("actual_hours")).withColumn(
        "label", log_ratio
    )
    num_examples, min_label, max_label = training_data.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        scored = examples.withColumn("prediction", F.lit(min_label or 0.0))
    else:
        regression = LinearRegression(
            regParam=5 / num_examples, standardization=False, maxIter=20
        )
        scored = regression.fit(training_data).transform(examples)
    predicted_hours = F.col("estimated_hours") * F.exp(
        _clip_log_ratio(F.col("prediction"))
    )
    return scored.filter(is_new).select(
        *ASSIGNMENT_KEYS,
        "estimated_hours",
        "actual_hours",
        predicted_hours.alias("predicted_hours")
    )


def client_trends(
    entries: DataFrame,
    first_monday: datetime.date = FORECAST_HISTORY_START,
    history_weeks: int = 26,
    forecast_weeks: int = 4,
) -> DataFrame:
    """Forecast each client's weekly hours from a least-squares linear trend, treating missing weeks as 0.

    All clients share the same weeks, so the fit reduces to two sums and missing weeks need no gap filling.
    """
    week = F.floor(F.datediff("work_date", F.lit(first_monday)) / 7).alias("week")
    history = deduplicate_valid_entries(entries, "client", week, "hours_logged").filter(
        F.col("week").between(0, history_weeks - 1)
    )
    centred_week = F.col("week") - (history_weeks - 1) / 2
    sum_of_squares = history_weeks * (history_weeks**2 - 1) / 12
    trends = history.groupBy("client").agg(
        (F.sum(centred_week * F.col("hours_logged")) / sum_of_squares).alias(
            "weekly_slope"
        ),
        (F.sum("hours_logged") / history_weeks).alias("mean_hours"),
    )
    return trends.withColumn(
        "week",
        F.explode(
            F.sequence(F.lit(history_weeks), F.lit(history_weeks + forecast_weeks - 1))
        ),
    ).select(
        "client",
        F.date_add(F.lit(first_monday), F.col("week") * 7).alias("week_start"),
        "weekly_slope",
        F.greatest(
            F.col("mean_hours") + F.col("weekly_slope") * centred_week, F.lit(0)
        ).alias("forecast_hours"),
    )


@job
def predict_assignment_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict actual hours for newly planned assignments by correcting for historical estimation bias."""
    return corrected_estimates(*read_exports(spark, data_dir))


@job
def forecast_client_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend for every client and forecast its hours for the next four weeks."""
    return client_trends(TIME_ENTRIES.read(spark, data_dir))
