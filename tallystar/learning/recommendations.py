"""Client recommendations for staffing.

Uses collaborative filtering with MinHash clustering (Das et al., WWW 2007). Each hash function assigns a
person to one *peer group* (the ``circle`` column). Two people share that group with probability equal to the
Jaccard similarity of their client sets, so no pairwise comparison of people or clients is needed.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.learning.features import TRAINING_CUTOFF
from tallystar.operators.cleaning import valid_allocations
from tallystar.operators.combine import join_lookup, union_all
from tallystar.operators.ordered import with_running_total
from tallystar.runtime import materialize
from tallystar.sources.tables import ALLOCATIONS

# The global group contains everyone. It is a low-weight fallback when peer groups yield too few candidates.
_GLOBAL_GROUP = 0
_GLOBAL_GROUP_WEIGHT = 0.01
# Pseudocount added to each group's size so that small groups do not produce overconfident scores.
_SMOOTHING = 5


def recommend_clients(
    allocations: DataFrame,
    cutoff: datetime.date = TRAINING_CUTOFF,
    top_k: int = 5,
    num_hashes: int = 16,
) -> DataFrame:
    """Recommend the ``top_k`` highest-scoring new clients for each person allocated before the cutoff.

    Each peer group gives each of its clients a partial score (``vote``): the smoothed share of members who work
    for that client. A client's score is the sum over the person's groups. Ties are broken by ascending name.

    The threshold algorithm (Fagin et al., PODS 2001) finds the exact top k without scoring every client. Clients
    within the search depth of any group's ranking are fully scored unless they can be pruned. The partial scores
    just past that depth give an upper bound for all other clients, and the depth is increased only for people
    whose top k could still change.
    """
    history = valid_allocations(allocations).filter(F.col("start_date") < cutoff)
    known_clients = materialize(
        history.select("person", "client").distinct(), "known_clients"
    )
    signature = [F.min(F.xxhash64(F.lit(seed), "client")) for seed in range(num_hashes)]
    # The initial depth covers top_k clients that are new to the person, if the ranking has that many.
    pending_people = known_clients.groupBy("person").agg(
        (F.count("*") + top_k).alias("depth"),
        F.array(F.lit(_GLOBAL_GROUP), *signature).alias("circles"),
    )
    rankings = materialize(
        _rank_clients_by_peer_group(
            known_clients,
            pending_people.select("person", F.explode("circles").alias("circle")),
        ),
        "circles",
    )

    final_results = []
    while not final_results or not pending_people.isEmpty():
        top_clients = materialize(
            _rank_top_clients(pending_people, known_clients, rankings, top_k), "leaders"
        )
        final_results.append(top_clients.filter("is_final"))
        pending_people = top_clients.filter("NOT is_final").select(
            "person", (F.col("depth") * 4).alias("depth"), "circles"
        )
    return (
        union_all(final_results)
        .select("person", F.posexplode("leaders"))
        .selectExpr(
            "person",
            "pos + 1L AS suggestion_rank",
            "col.client",
            "double(-col.cost) AS score",
        )
    )


def _rank_top_clients(
    people: DataFrame, known_clients: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return each person's top clients within ``depth``, with ``is_final`` set if no deeper client can outrank them."""
    # Spark's size estimates ignore the rows added by explode, so hint every join to prevent oversized broadcasts.
    rankings = rankings.hint("merge")
    memberships = people.select("person", "depth", F.explode("circles").alias("circle"))
    frontier = memberships.withColumn("place", F.col("depth") + 1).join(
        rankings, ["circle", "place"], "left"
    )
    # To reach the bound, a client must tie with the next entry in every ranking, so its name cannot sort earlier.
    bound = F.struct((-F.sum("vote")).alias("cost"), F.max("client").alias("client"))
    bounds = (
        frontier.groupBy("person")
        .agg(F.when(F.count("vote") > 0, bound).alias("bound"))
        .hint("merge")
    )

    candidates = _prune_candidates(
        frontier, bounds, known_clients, rankings, top_k
    ).join(people.hint("merge"), "person")
    lookup_keys = candidates.select(
        "person", "client", F.explode("circles").alias("circle")
    )
    partial_scores = lookup_keys.join(rankings, ["circle", "client"])
    scored = partial_scores.groupBy("person", "client").agg(
        (-F.sum("vote")).alias("cost")
    )
    ranked = scored.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("person").orderBy("cost", "client")),
    )
    top_clients = (
        ranked.filter(F.col("rank") <= top_k)
        .groupBy("person")
        .agg(F.sort_array(F.collect_list(F.struct("cost", "client"))).alias("leaders"))
    )
    is_final = F.isnull("bound") | (F.element_at("leaders", -1) < F.col("bound"))
    return (
        people.join(top_clients.hint("merge"), "person")
        .join(bounds, "person", "left")
        .withColumn("is_final", is_final)
    )


def _prune_candidates(
    frontier: DataFrame,
    bounds: DataFrame,
    known_clients: DataFrame,
    rankings: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return the new clients within each person's search depth that could still rank in the ``top_k``.

    A client's partial scores within the depth sum to a lower bound on its score. Each remaining ranking can add
    at most the partial score of its ``frontier`` row, the first one past the depth.
    """
    ranking_lengths = rankings.groupBy("circle").agg(F.max("place").alias("length"))
    memberships = join_lookup(
        frontier, ranking_lengths.hint("merge"), ["circle"], "inner"
    )
    position = F.explode(F.sequence(F.lit(1), F.least("depth", "length"))).alias(
        "place"
    )
    top_positions = memberships.select(
        "person", "circle", F.coalesce("vote", F.lit(0)).alias("next_vote"), position
    )
    partial_scores = top_positions.join(rankings, ["circle", "place"]).select(
        "person", "client", "vote", "next_vote"
    )
    combined = union_all(
        [partial_scores, known_clients.withColumn("is_known", F.lit(True))]
    ).repartition("person")
    score_totals = combined.groupBy("person", "client").agg(
        F.sum("vote").alias("sure"),
        F.sum(F.expr("vote - next_vote")).alias("lead"),
        F.count("is_known").alias("known"),
    )
    worst_case = F.struct((-F.col("sure")).alias("cost"), "client")
    min_cost = F.coalesce("bound.cost", F.lit(0)) - F.col("lead")
    best_case = F.struct(
        min_cost.cast(score_totals.schema["sure"].dataType).alias("cost"), "client"
    )
    running_window = (
        Window.partitionBy("person")
        .orderBy(F.desc("sure"), "client")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = (
        score_totals.filter("known = 0")
        .withColumn("to_beat", F.nth_value(worst_case, top_k).over(running_window))
        .join(bounds, "person")
    )
    return ranked.filter(F.isnull("to_beat") | (best_case <= F.col("to_beat"))).select(
        "person", "client"
    )


def _rank_clients_by_peer_group(
    known_clients: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each client's rank (``place``) and partial score (``vote``) within each peer group.

    Clients are ordered by descending member count, then by name.
    """
    client_counts = (
        join_lookup(known_clients, memberships.hint("merge"), ["person"], "inner")
        .groupBy("circle", "client")
        .count()
    )
    chunk_key = F.struct(-F.col("count"), F.substring("client", 1, 2))
    ranked = with_running_total(
        client_counts.hint("merge"), ["circle"], ["client"], F.lit(1), chunk_key
    )
    group_sizes = memberships.groupBy("circle").agg(F.count("*").alias("size"))
    weight = F.when(F.col("circle") == _GLOBAL_GROUP, _GLOBAL_GROUP_WEIGHT).otherwise(1)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    partial_score = (weight * F.col("count") / (F.col("size") + _SMOOTHING)).cast(
        "decimal(16,15)"
    )
    rankings = join_lookup(ranked, group_sizes.hint("merge"), ["circle"])
    return rankings.select(
        "circle", F.col("running").alias("place"), "client", partial_score.alias("vote")
    )


@job
def recommend_clients_for_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new clients for each person based on allocation history."""
    return recommend_clients(ALLOCATIONS.read(spark, data_dir))
