"""Association rules between the roles on a client project."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.operators.cleaning import valid_allocations
from tallystar.operators.combine import union_all
from tallystar.rules import CLIENT_PROJECT_KEYS
from tallystar.runtime import materialize
from tallystar.sources.tables import ALLOCATIONS


def find_frequent_role_sets(
    project_roles: DataFrame, min_support_count: int, max_size: int
) -> DataFrame:
    """Return frequent itemsets of up to ``max_size`` sorted ``roles``, with their support count as ``projects``.

    The search is level-wise and extends only frequent itemsets. Infrequent roles are dropped before baskets are
    built, and projects with identical roles collapse into one weighted basket. MLlib's FP-growth has no itemset
    size limit, so two large projects with the same roles would make it enumerate all their subsets.
    """

    def filter_by_support(occurrences: DataFrame) -> DataFrame:
        support_counts = occurrences.groupBy("roles").agg(
            F.sum("count").alias("projects")
        )
        return materialize(
            support_counts.filter(F.col("projects") >= min_support_count), "role_sets"
        )

    singletons = project_roles.withColumns(
        {"roles": F.array("job_role"), "count": F.lit(1)}
    )
    levels = [filter_by_support(singletons)]
    project_baskets = (
        singletons.join(levels[0], "roles", "left_semi")
        .groupBy(*CLIENT_PROJECT_KEYS)
        .agg(F.sort_array(F.collect_list("job_role")).alias("rest"))
    )
    weighted_baskets = materialize(project_baskets.groupBy("rest").count(), "baskets")
    occurrences = _extend_itemsets(
        weighted_baskets.withColumn("roles", F.array().cast("array<string>"))
    )
    while len(levels) < max_size:
        occurrences = _extend_itemsets(
            occurrences.join(levels[-1], "roles", "left_semi")
        )
        levels.append(filter_by_support(occurrences))
    return union_all(levels)


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset (``roles``) with each remaining role in its basket (``rest``)."""
    return occurrences.select(
        "*", F.posexplode("rest").alias("place", "role")
    ).selectExpr(
        "array_append(roles, role) AS roles",
        "slice(rest, place + 2, size(rest)) AS rest",
        "count",
    )


def mine_association_rules(
    allocations: DataFrame,
    min_support_percent: int = 1,
    min_confidence: float = 0.25,
    max_antecedent_size: int = 3,
) -> DataFrame:
    """Mine association rules that have a single role as the consequent.

    A rule must be supported by at least two projects and by ``min_support_percent`` percent of all projects.
    """
    project_roles = materialize(
        valid_allocations(allocations)
        .select(*CLIENT_PROJECT_KEYS, "job_role")
        .distinct(),
        "roles",
    )
    num_projects = project_roles.select(*CLIENT_PROJECT_KEYS).distinct().count()
    itemsets = find_frequent_role_sets(
        project_roles,
        max(2, -(-num_projects * min_support_percent // 100)),
        max_antecedent_size + 1,
    )

    rules = itemsets.select("*", F.explode("roles").alias("suggested_role")).selectExpr(
        "array_remove(roles, suggested_role) AS given",
        "suggested_role",
        "projects AS project_count",
    )
    antecedents = itemsets.selectExpr("roles AS given", "projects AS given_count")
    consequents = itemsets.filter("size(roles) = 1").selectExpr(
        "get(roles, 0) AS suggested_role", "projects"
    )
    confidence = F.col("project_count") / F.col("given_count")
    return (
        rules.join(antecedents, "given")
        .join(consequents, "suggested_role")
        .filter(confidence >= min_confidence)
        .select(
            F.array_join("given", "|").alias("given_roles"),
            "suggested_role",
            "project_count",
            confidence.alias("confidence"),
            (confidence * num_projects / F.col("projects")).alias("lift"),
        )
    )


@job
def role_staffing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles that are often staffed together, to suggest roles missing from a project plan."""
    return mine_association_rules(ALLOCATIONS.read(spark, data_dir))
