"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Spark sums the tokens for each combination of dimensions, such as source, language and topic. Raking (Deming and
Stephan, 1940) then fits one factor per value so that their products, used as sampling probabilities, meet the targets
of all dimensions. Totals, targets and probabilities are DataFrames, so dimensions may have any cardinality.
"""

import math
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.batches import map_texts
from tallystar.llm.tables import read_documents, unique_column_name
from tallystar.runtime import materialize, new_scratch_path

# Weights keyed by value as a string. In a DataFrame of ``value`` and ``weight``, null is an ordinary value, and
# unlisted values have zero weight. In a mapping, the key None covers null and all unlisted values.
Weights = DataFrame | Mapping[str | None, float]
Targets = Mapping[str, Weights]

DIMENSIONS = ("source", "lang", "topic")
# Maximum number of cells to rake on the driver, which saves several Spark jobs per sweep and gives the same result.
IN_MEMORY_CELLS = 250_000
MAX_SWEEPS = 500
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Sampling probabilities per cell, where a cell combines one level from each dimension.

    ``error`` is the largest difference between the expected and target share of any subset of a dimension's values,
    so errors across many small values accumulate.
    """

    targets: Targets
    probabilities: DataFrame
    expected_tokens: float
    error: float


def with_tokens_and_topic(
    docs: DataFrame, topic_count: int = 8, text: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens`` (the word count) and ``topic``, for a corpus without topic labels.

    The topic is the hash bucket of the document's keyword: its most frequent word of at least five letters, with
    ties broken by first occurrence. Text without a keyword, such as null or empty text, gets a null topic.
    """

    def profile_document(document: str) -> tuple[int, int | None]:
        words = document.lower().split()
        keyword = Counter(
            [word for word in words if len(word) >= 5 and word.isalpha()]
        ).most_common(1)
        return len(words), (
            zlib.crc32(keyword[0][0].encode()) % topic_count if keyword else None
        )

    profile_type = pa.struct({"n_tokens": pa.int64(), "topic": pa.int32()})
    profile = map_texts(
        lambda texts: pa.array(map(profile_document, texts), profile_type),
        "n_tokens BIGINT, topic INT",
        text,
    )
    return docs.withColumns(
        {"n_tokens": profile["n_tokens"], "topic": profile["topic"]}
    )


def token_totals(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Sum ``tokens`` by ``stratum``, a struct of the dimensions as strings. Null and negative counts become zero."""
    stratum = F.struct(*[F.col(name).cast("string").alias(name) for name in dimensions])
    doc_tokens = docs.select(
        stratum.alias("stratum"), F.greatest(tokens_column, F.lit(0)).alias("tokens")
    )
    return materialize(
        doc_tokens.groupBy("stratum").agg(F.sum("tokens").alias("tokens")),
        "token_totals",
    )


def compute_temperature_targets(
    totals: DataFrame, exponent: float = 0.5, max_boost: float = 2.0
) -> dict[str, DataFrame]:
    """Compute targets proportional to ``tokens ** exponent``, upweighting rare values relative to common ones.

    Each weight is capped at ``max_boost`` times the value's current share, since a very rare value would have too few
    tokens to meet its target. Every value with tokens gets its own target, including null.
    """
    targets = {}
    for name in totals.schema["stratum"].dataType.names:
        value_totals = totals.groupBy(F.col("stratum")[name].alias("value")).agg(
            F.sum("tokens").alias("tokens")
        )
        value_totals = value_totals.filter("tokens > 0").withColumn(
            "power", F.pow("tokens", exponent)
        )
        total_tokens, power_sum = (
            total or 1
            for total in value_totals.agg(F.sum("tokens"), F.sum("power")).first()
        )
        weight = F.least(
            F.col("power") / power_sum, max_boost * F.col("tokens") / total_tokens
        )
        targets[name] = value_totals.select("value", weight.alias("weight"))
    return targets


def fit_mixture(
    totals: DataFrame,
    targets: Targets,
    keep_share: float = 0.5,
    least_share: float = 0.3,
) -> Mixture:
    """Fit sampling probabilities so that a sample of ``keep_share`` of the tokens meets the targets in expectation.

    Sampling is without replacement, so if a value has too few tokens the sample shrinks until the targets are feasible.
    If it would fall below ``least_share``, the requested size is used instead, the first dimension takes precedence,
    and ``error`` reports the deviation. Weights are relative, and those of values without tokens are ignored.
    """
    levels = _level_columns(targets, F.col("stratum"))
    cells = materialize(
        totals.withColumns(levels)
        .groupBy(*levels)
        .agg(F.sum("tokens").alias("tokens")),
        "cells",
    )
    marginals = {
        level: _compute_marginal(cells, level, weights)
        for level, weights in zip(levels, targets.values())
    }
    if keep_share <= 0 or any(marginal is None for marginal in marginals.values()):
        return Mixture(targets, cells.withColumn("probability", F.lit(0.0)), 0.0, 0.0)

    cell_count, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    rake = cache(
        partial(
            _rake_in_memory if cell_count <= IN_MEMORY_CELLS else _rake_by_joins,
            cells,
            marginals,
            total_tokens,
        )
    )
    requested_share, *fallback_shares = (
        min(keep_share, 1.0) * 0.9**step for step in range(100)
    )
    shares = [
        requested_share,
        *(share for share in fallback_shares if share >= least_share),
    ]
    fits = map(rake, _get_feasible_shares(shares, marginals, total_tokens))
    probabilities, error = next(
        (fit for fit in fits if fit[1] < TOLERANCE), None
    ) or rake(requested_share)
    (expected_tokens,) = probabilities.agg(
        F.sum(F.col("probability") * F.col("tokens"))
    ).first()
    return Mixture(targets, probabilities, expected_tokens, error)


def sample_mixture(
    docs: DataFrame, mixture: Mixture, key: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``selected`` flag.

    Sampling hashes the seed and the ``key`` columns, so reruns and task retries select the same rows, and rows with
    equal keys, including null keys, get the same random draw. Combinations not seen during fitting are never
    selected. Existing columns with these two names are overwritten, and other columns pass through. The documents
    are shuffled only if there are too many cells to broadcast.
    """
    cell_column = unique_column_name(docs, "cell")
    probability_column = unique_column_name(docs, "chance")
    levels = _level_columns(mixture.targets, F.struct(*mixture.targets))
    lookup = mixture.probabilities.select(
        F.array(*levels).alias(cell_column),
        F.col("probability").alias(probability_column),
    )
    joined = docs.join(lookup, F.array(*levels.values()) == F.col(cell_column), "left")
    probability = F.coalesce(probability_column, F.lit(0.0))
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(
        1 << 53
    )
    return joined.withColumns(
        {"probability": probability, "selected": uniform_draw < probability}
    ).drop(cell_column, probability_column)


def _null_safe_key(value: Column) -> Column:
    """Encode a value as a non-null join key that distinguishes null from the empty string."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _level_columns(targets: Targets, stratum: Column) -> dict[str, Column]:
    """Return the stratum's level expression for each dimension, keyed by its column name in the cells table."""
    levels = {}
    for index, (name, weights) in enumerate(targets.items()):
        value = stratum[name].cast("string")
        if isinstance(weights, Mapping):
            value = F.when(
                value.isin([key for key in weights if key is not None]), value
            )
        levels[f"level_{index}"] = _null_safe_key(value)
    return levels


def _compute_marginal(
    cells: DataFrame, level: str, weights: Weights
) -> DataFrame | None:
    """Return ``available`` tokens and target share (``wanted``) per level, or None if none has tokens and weight."""
    if isinstance(weights, Mapping):
        weight_arrays = {
            "value": pa.array(weights, pa.string()),
            "weight": np.array(list(weights.values()), float),
        }
        weights = cells.sparkSession.createDataFrame(pa.table(weight_arrays))
    weight = F.col("weight").cast("double")
    if not weights.filter(
        weight.isNull() | F.isnan(weight) | (weight < 0) | (weight == math.inf)
    ).isEmpty():
        raise ValueError("Target weights must be finite and not negative.")

    weights = weights.groupBy(_null_safe_key(F.col("value")).alias(level)).agg(
        F.sum(weight).alias("weight")
    )
    level_totals = (
        cells.groupBy(level)
        .agg(F.sum("tokens").alias("available"))
        .join(weights, level, "left")
    )
    effective_weight = F.coalesce(F.when(F.col("available") > 0, weight), F.lit(0.0))
    marginal = materialize(
        level_totals.withColumn("weight", effective_weight), "margin"
    )
    (total_weight,) = marginal.agg(F.sum(weight)).first()
    return (
        marginal.select(level, "available", (weight / total_weight).alias("wanted"))
        if total_weight
        else None
    )


def _get_feasible_shares(
    shares: Sequence[float], marginals: Mapping[str, DataFrame], total_tokens: int
) -> list[float]:
    """Return the shares at which every level has enough tokens for its target. Raking cannot converge otherwise."""
    shortfall_exprs = [
        F.greatest(
            F.col("wanted") - F.col("available") / (share * total_tokens), F.lit(0.0)
        )
        for share in shares
    ]
    shortfall_rows = [
        marginal.agg(*map(F.sum, shortfall_exprs)).first()
        for marginal in marginals.values()
    ]
    return [
        share
        for share, *shortfalls in zip(shares, *shortfall_rows)
        if max(shortfalls) < TOLERANCE
    ]


def _rake_by_joins(
    cells: DataFrame,
    marginals: Mapping[str, DataFrame],
    total_tokens: int,
    keep_share: float,
) -> tuple[DataFrame, float]:
    """Iteratively scale each dimension to its targets using Spark joins, capping each cell's probability at 1."""
    spark = cells.sparkSession
    token_budget = keep_share * total_tokens
    probability = F.least("factor", F.lit(1.0))
    residual = F.col("reached") - F.col("wanted")
    adjustment = F.col("wanted") / F.greatest("reached", F.lit(1e-100))
    # Each step reads only the previous step's output, so alternating between two checkpoint paths is enough.
    checkpoint_paths = cycle([new_scratch_path(spark, "factors") for _ in range(2)])
    raked = cells.withColumn("factor", F.lit(keep_share))

    def compute_expected_shares(level: str) -> DataFrame:
        share = F.sum(probability * F.col("tokens")) / token_budget
        return (
            raked.groupBy(level)
            .agg(share.alias("reached"))
            .join(marginals[level], level)
        )

    for _ in range(MAX_SWEEPS):
        for level in reversed(marginals):
            path = next(checkpoint_paths)
            factor = F.least(F.col("factor") * adjustment, F.lit(1e100))
            scaled = raked.join(compute_expected_shares(level), level).select(
                *cells.columns, factor.alias("factor")
            )
            scaled.write.parquet(path, mode="overwrite")
            raked = spark.read.schema(scaled.schema).parquet(path)
        error = max(
            _marginal_error(
                *compute_expected_shares(level)
                .agg(F.sum(F.abs(residual)), F.sum(residual))
                .first()
            )
            for level in marginals
        )
        if error < TOLERANCE:
            break
    return raked.select(*cells.columns, probability.alias("probability")), error


def _rake_in_memory(
    cells: DataFrame,
    marginals: Mapping[str, DataFrame],
    total_tokens: int,
    keep_share: float,
) -> tuple[DataFrame, float]:
    """Run the ``_rake_by_joins`` algorithm on the driver with NumPy. No marginal has more rows than ``cells``."""
    table = cells.toArrow().sort_by([(level, "ascending") for level in marginals])
    tokens = table["tokens"].to_numpy().astype(float)
    token_budget = keep_share * total_tokens
    factors, dimensions = np.full(len(tokens), keep_share), []
    for level, marginal in marginals.items():
        rows = marginal.toArrow().sort_by(level)
        dimensions.append(
            (
                pc.index_in(table[level], rows[level]).to_numpy(),
                rows["wanted"].to_numpy(),
            )
        )

    def compute_expected_shares(level_ids: np.ndarray) -> np.ndarray:
        return np.bincount(level_ids, np.minimum(factors, 1) * tokens) / token_budget

    for _ in range(MAX_SWEEPS):
        for level_ids, target_shares in reversed(dimensions):
            adjustments = target_shares / np.maximum(
                compute_expected_shares(level_ids), 1e-100
            )
            factors = np.minimum(factors * adjustments[level_ids], 1e100)
        residuals = [
            compute_expected_shares(level_ids) - target_shares
            for level_ids, target_shares in dimensions
        ]
        error = max(
            _marginal_error(np.abs(residual).sum(), residual.sum())
            for residual in residuals
        )
        if error < TOLERANCE:
            break
    table = table.append_column("probability", pa.array(np.minimum(factors, 1)))
    return F.broadcast(cells.sparkSession.createDataFrame(table)), error


def _marginal_error(abs_residual_sum: float, residual_sum: float) -> float:
    """Return the larger of a dimension's total excess and total shortfall, given its summed residuals."""
    return float(abs_residual_sum + abs(residual_sum)) / 2


def sample_balanced(profiled_docs: DataFrame) -> DataFrame:
    """Sample up to half the tokens, weighting sources, languages and topics by the square root of their token count."""
    totals = token_totals(profiled_docs)
    return sample_mixture(
        profiled_docs, fit_mixture(totals, compute_temperature_targets(totals))
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's stratum, token count, calibrated probability and membership in the balanced sample."""
    profiled_docs = with_tokens_and_topic(read_documents(spark, sf_dir)).select(
        "doc_id", *DIMENSIONS, "n_tokens"
    )
    return sample_balanced(materialize(profiled_docs, "document_profiles"))
