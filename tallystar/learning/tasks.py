"""Task classification using naive Bayes on the unigrams and bigrams of entry notes."""

import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.text import bigrams, words
from tallystar.functions.values import is_missing, read_text
from tallystar.jobs import job
from tallystar.learning.features import TRAINING_CUTOFF, logged_before
from tallystar.runtime import cached
from tallystar.sources.tables import TIME_ENTRIES

_NUM_FEATURES = 2**14


def _with_features(notes: DataFrame) -> DataFrame:
    tokenized = notes.withColumn("words", words("note")).withColumn(
        "terms", F.concat("words", bigrams("words"))
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hasher.transform(tokenized)


def suggest_tasks(
    entries: DataFrame, cutoff: datetime.date = TRAINING_CUTOFF, max_classes: int = 100
) -> DataFrame:
    """Train on labelled notes logged before the cutoff and predict the task of every other entry with a note.

    Args:
        max_classes: Number of most frequent tasks the model can predict. This bounds the model size; one-off
            tickets have too few notes to train on anyway.
    """
    entries_with_notes = entries.filter(~is_missing("note")).withColumn(
        "actual_task", read_text("task")
    )
    is_training = logged_before(cutoff) & F.isnotnull("actual_task")
    training_data, scoring_data = (
        entries_with_notes.filter(condition)
        .select("entry_id", "actual_task", "note")
        .distinct()
        for condition in (is_training, ~is_training)
    )
    examples = training_data.groupBy("actual_task", "note").count()
    with cached(examples):
        task_counts = examples.groupBy("actual_task").agg(
            F.sum("count").alias("entries")
        )
        top_tasks = [
            task
            for task, _ in task_counts.orderBy(F.desc("entries"), "actual_task").take(
                max_classes
            )
        ]
        if len(top_tasks) < 2:
            fallback_task = F.lit(top_tasks[0] if top_tasks else None).cast("string")
            return scoring_data.select(
                "entry_id", "actual_task", fallback_task.alias("predicted_task")
            )
        labels = F.lit(top_tasks)
        labelled = examples.withColumn(
            "label", F.array_position(labels, F.col("actual_task")) - 1
        )
        model = NaiveBayes(smoothing=0.05, weightCol="count").fit(
            _with_features(labelled.filter("label >= 0"))
        )
    predicted_task = F.get(labels, F.col("prediction").cast("int")).alias(
        "predicted_task"
    )
    return model.transform(_with_features(scoring_data)).select(
        "entry_id", "actual_task", predicted_task
    )


@job
def predict_task_from_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an entry's task from its note, since a missing task fails a strict load."""
    return suggest_tasks(TIME_ENTRIES.read(spark, data_dir))
