"""Entity resolution for person names with multiple spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.audits.exports import count_spellings
from tallystar.functions.measures import most_frequent
from tallystar.jobs import job
from tallystar.operators.combine import join_lookup
from tallystar.operators.components import build_group_edges, with_components
from tallystar.runtime import materialize
from tallystar.sources.tables import read_exports


def generate_one_edit_patterns(names: DataFrame) -> DataFrame:
    """Generate a (``form``, ``pattern``) row for each way to insert or substitute a wildcard in ``normal_name``.

    A pattern is the wildcard position plus the remaining text. Two distinct names share a pattern if and only if
    they differ by one insertion, deletion or substitution, so no pairwise comparison is needed.
    Patterns are hashed to keep the shuffle size linear in the name length.
    """
    positions = names.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length("normal_name")))
    )
    edits = positions.withColumn("width", F.explode(F.lit([0, 1]))).filter(
        "place + width <= length(normal_name)"
    )
    pattern = F.expr(
        "concat(place, ':', left(normal_name, place), substr(normal_name, place + width + 1))"
    )
    return edits.select("form", F.unhex(F.sha2(pattern, 256)).alias("pattern"))


def cluster_spellings(spellings: DataFrame) -> DataFrame:
    """Cluster spellings into connected components, linking normalized names within edit distance 1.

    The most frequent spelling in each cluster becomes its canonical name.
    """
    hashed = materialize(
        spellings.withColumn("form", F.unhex(F.sha2("normal_name", 256))), "spellings"
    )
    patterns = generate_one_edit_patterns(
        hashed.select("form", "normal_name").distinct()
    )
    clustered = with_components(
        hashed, "form", build_group_edges(patterns, "form", ["pattern"])
    )
    clusters = clustered.groupBy("component").agg(
        most_frequent("spelling", "source_rows").alias("canonical"),
        F.count("*").alias("cluster_spellings"),
    )
    resolved = join_lookup(clustered, clusters, ["component"])
    return resolved.select("spelling", "canonical", "source_rows", "cluster_spellings")


@job
def person_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map person name variants in both exports to a canonical name, so entries can be joined to allocations."""
    allocations, entries = read_exports(spark, data_dir)
    spellings = count_spellings(
        {"allocations": (allocations, ["person"]), "entries": (entries, ["person"])}
    )
    column_mapping = {"spelling": "person", "canonical": "canonical_person"}
    return cluster_spellings(spellings).withColumnsRenamed(column_mapping)
