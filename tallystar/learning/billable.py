"""Billable entry classification using logistic regression on categorical columns and note tokens."""

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.text import words
from tallystar.functions.values import read_flag, read_text
from tallystar.jobs import job
from tallystar.learning.features import TRAINING_CUTOFF, logged_before, feature_terms
from tallystar.operators.combine import create_literal_df, union_all
from tallystar.runtime import cached, new_scratch_path
from tallystar.sources.tables import TIME_ENTRIES

_TEXT_COLUMNS = ("client", "project", "person", "task", "note")
_NUM_FEATURES = 2**17


def _prepare_examples(entries: DataFrame) -> DataFrame:
    text_columns = [read_text(name).alias(name) for name in _TEXT_COLUMNS]
    return entries.select(
        "entry_id", *text_columns, read_flag("billable").alias("actual_billable")
    ).distinct()


def _with_features(examples: DataFrame, num_features: int) -> DataFrame:
    categorical_terms = feature_terms(
        client="client",
        project=F.concat_ws("/", "client", "project"),
        person="person",
        task="task",
    )
    tokenized = examples.withColumn("terms", F.concat(categorical_terms, words("note")))
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    ).transform(tokenized)


def is_training_entry(cutoff: datetime.date = TRAINING_CUTOFF) -> Column:
    """Return a predicate for raw entries logged before the cutoff with a parseable billable flag."""
    return logged_before(cutoff) & read_flag("billable").isNotNull()


def train_billable_model(entries: DataFrame, model_path: str) -> None:
    """Fit the model on deduplicated raw entries with a parseable billable flag and save it to a new directory."""
    # Add one blank example per class so the model still fits when a class is missing or the input is empty.
    placeholders = create_literal_df(
        entries.sparkSession, [(True,), (False,)], "actual_billable BOOLEAN"
    )
    examples = union_all(
        [_prepare_examples(entries).filter("actual_billable IS NOT NULL"), placeholders]
    )
    training_data = _with_features(examples, _NUM_FEATURES).selectExpr(
        "features", "double(actual_billable) AS label"
    )
    with cached(training_data):
        model = LogisticRegression(
            regParam=0.0002, standardization=False, maxIter=25
        ).fit(training_data)
    model.save(model_path)


def score_billable(entries: DataFrame, model_path: str) -> DataFrame:
    """Score deduplicated raw entries with the saved model, returning the actual flag, probability and prediction."""
    model = LogisticRegressionModel.load(model_path)
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(
        _with_features(_prepare_examples(entries), model.numFeatures)
    ).select(
        "entry_id",
        "actual_billable",
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted_billable"),
    )


@job
def predict_billable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the billable classifier, then score newer entries and those without a valid flag."""
    entries = TIME_ENTRIES.read(spark, data_dir)
    model_path = new_scratch_path(spark, "billable_model")
    train_billable_model(entries.filter(is_training_entry()), model_path)
    return score_billable(entries.filter(~is_training_entry()), model_path)
