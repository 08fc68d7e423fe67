"""Graph analysis of people who share client projects.

A team of n people has O(n^2) edges, so the full edge list is never built. All computations use the
memberships instead, with one row per person and team.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.keys import fingerprint
from tallystar.jobs import job
from tallystar.operators.cleaning import valid_allocations
from tallystar.operators.combine import join_lookup
from tallystar.operators.components import build_group_edges, with_components
from tallystar.rules import ASSIGNMENT_KEYS, CLIENT_PROJECT_KEYS
from tallystar.runtime import materialize
from tallystar.sources.tables import ALLOCATIONS

_ITERATIONS_PER_WRITE = 5
_WORD_BITS = 64
_PERSONS_PER_SHARD = 4_096


def memberships(allocations: DataFrame) -> DataFrame:
    """Return the distinct client, project and person combinations in the valid allocations."""
    return valid_allocations(allocations).select(*ASSIGNMENT_KEYS).distinct()


def find_connected_components(allocations: DataFrame) -> DataFrame:
    """Return each person's connected component in the graph of shared client projects."""
    members = memberships(allocations)
    # Attribute each team to its minimum member to count a component's projects without a distinct count.
    team_counts = (
        members.groupBy(*CLIENT_PROJECT_KEYS)
        .agg(F.min("person").alias("person"))
        .groupBy("person")
        .count()
    )
    persons = members.select("person").distinct().join(team_counts, "person", "left")
    labelled = with_components(
        persons, "person", build_group_edges(members, "person", CLIENT_PROJECT_KEYS)
    )
    component_stats = labelled.groupBy("component").agg(
        F.count("*").alias("group_persons"), F.sum("count").alias("group_projects")
    )
    return join_lookup(labelled, component_stats, ["component"]).selectExpr(
        "person", "component AS group_name", "group_persons", "group_projects"
    )


def build_team_memberships(allocations: DataFrame) -> DataFrame:
    """Return each ``person`` and ``team`` with the ``team_size``, materialized because it is read many times."""
    members = memberships(allocations).select(
        "person", fingerprint(*CLIENT_PROJECT_KEYS).alias("team")
    )
    team_sizes = members.groupBy("team").agg(F.count("*").alias("team_size"))
    return materialize(join_lookup(members, team_sizes, ["team"]), "memberships")


def count_coworkers(members: DataFrame) -> DataFrame:
    """Return the exact number of distinct people who share a team with each person.

    A person's largest team (``home``) is counted from its size alone, so the largest team overall is never
    expanded. Their other teams are encoded as membership bitmaps, with adjacent bits for people who have the
    same home team. The bitmaps are OR-ed together, and the bits outside the home team are counted.
    """
    home_teams = members.groupBy("person").agg(
        F.max(F.struct("team_size", "team")).alias("home")
    )
    shard = F.pmod(
        F.xxhash64("person"), F.ceil(F.col("home.team_size") / _PERSONS_PER_SHARD)
    )
    bit_index = F.row_number().over(
        Window.partitionBy("home", "shard").orderBy("person")
    )
    person_bits = (
        home_teams.withColumn("shard", shard)
        .withColumn("seat", bit_index)
        .selectExpr(
            "person",
            "home.team AS home",
            f"struct(home.team, shard, seat DIV {_WORD_BITS} AS place) AS word",
            f"shiftleft(1L, seat % {_WORD_BITS}) AS bit",
        )
    )
    member_bits = materialize(join_lookup(members, person_bits, ["person"]), "seats")
    bitmaps = member_bits.groupBy("team", "word").agg(F.bit_or("bit").alias("bits"))

    other_teams = member_bits.filter("team <> home").select("person", "home", "team")
    merged_bitmaps = (
        join_lookup(other_teams, bitmaps, ["team"], "inner")
        .groupBy("person", "home", "word")
        .agg(F.bit_or("bits").alias("reached"))
    )
    other_counts = join_lookup(
        merged_bitmaps, bitmaps.withColumnRenamed("team", "home"), ["home", "word"]
    ).selectExpr("person", "bit_count(reached & ~coalesce(bits, 0L)) AS coworkers")
    home_counts = home_teams.selectExpr("person", "home.team_size - 1 AS coworkers")
    return (
        home_counts.unionByName(other_counts)
        .groupBy("person")
        .agg(F.sum("coworkers").alias("coworkers"))
    )


def compute_page_rank(
    members: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's PageRank ``score``, with one edge between two people for every team they share.

    A person contributes score / links to a bucket for each of their teams and receives each bucket's total. Those
    totals include their own contributions, which a per-person bucket with a negative weight cancels out. An
    iteration therefore takes two passes over the memberships, regardless of team size. Dangling nodes (people with
    no edges) distribute their score across everyone; they all have the same score, which is tracked as a scalar.
    """
    degrees = members.groupBy("person").agg(
        F.sum(F.col("team_size") - 1).alias("links"), F.count("*").alias("teams")
    )
    num_nodes, num_dangling = degrees.agg(
        F.count("*"), F.count_if(F.col("links") == 0)
    ).first()
    weight = "IF(links > 0, 1 / links, 0) AS pays"
    team_buckets = join_lookup(members, degrees, ["person"]).selectExpr(
        "person", "team AS pot", weight, "1 AS draws"
    )
    person_buckets = degrees.withColumn("pot", fingerprint("person")).selectExpr(
        "person", "pot", weight, "-teams"
    )
    buckets = materialize(team_buckets.union(person_buckets), "pots")

    dangling_score = 1 / max(num_nodes, 1)
    scores = buckets.filter("draws < 0").select(
        "person", F.lit(dangling_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        dangling_score = (1 - damping + damping * num_dangling * dangling_score) / max(
            num_nodes, 1
        )
        bucket_totals = (
            join_lookup(buckets, scores, ["person"], "inner")
            .groupBy("pot")
            .agg(F.expr("sum(score * pays) AS amount"))
        )
        scores = (
            join_lookup(buckets, bucket_totals, ["pot"], "inner")
            .groupBy("person")
            .agg(
                (dangling_score + damping * F.expr("sum(amount * draws)")).alias(
                    "score"
                )
            )
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores, "scores")
    return scores


@job
def staffing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the workforce into groups that share no projects and can be planned independently."""
    return find_connected_components(ALLOCATIONS.read(spark, data_dir))


@job
def staffing_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each person's centrality in the graph of shared projects, as an indicator of key-person risk."""
    members = build_team_memberships(ALLOCATIONS.read(spark, data_dir))
    return count_coworkers(members).join(compute_page_rank(members), "person")
