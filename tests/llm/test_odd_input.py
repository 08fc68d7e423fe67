"""Operators that add columns preserve all rows and unrelated columns, including on edge-case input."""

import pytest
from pyspark.sql import functions as F

from tallystar.llm import (
    fingerprints,
    licenses,
    mixing,
    pieces,
    pii,
    quality,
    repeats,
    toxicity,
)
from tallystar.llm.pii_examples import generate_synthetic_examples
from tallystar.llm.tables import filter_by_operator
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.parallel import run_cases_concurrently

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "label",
    "id",
    "data",
    "start",
    "end",
    "found",
    "text_id",
    "removed",
    "kept",
    "spans",
    "matches",
    "n_words",
    "cell",
    "chance",
    "probability",
    "selected",
    "tokens",
    "n_tokens",
    "topic",
    "token_ids",
    "stratum",
    "fingerprint",
    "dotted.name",
]


def add_labels(docs):
    return docs.withColumn("label", F.col("doc_id") % 2)


OPERATORS = {
    "toxicity": (
        lambda docs: toxicity.score_toxicity(
            docs, toxicity.fit_toxicity(add_labels(docs))
        ),
        "score predicted",
    ),
    "quality": (
        lambda docs: quality.score_quality(docs, quality.fit_quality(add_labels(docs))),
        "score predicted",
    ),
    "pieces": (
        lambda docs: pieces.tokenize(docs, pieces.load_piece_model()),
        "token_ids n_tokens round_trip",
    ),
    "pii": (
        lambda docs: pii.find_pii(
            docs, pii.fit_pii_tagger(generate_synthetic_examples(docs, 200))
        ),
        "pattern_spans spans",
    ),
    "fingerprints": (
        lambda docs: fingerprints.compare_versions(docs, {"upper": F.upper("text")}),
        "fingerprint upper_fingerprint near_upper",
    ),
    "repeats": (repeats.remove_repeats, "removed kept"),
    "licenses": (
        lambda docs: licenses.scan_licenses(docs, licenses.build_license_index(docs)),
        "n_words matches",
    ),
    "mixing": (
        lambda docs: mixing.sample_balanced(mixing.with_tokens_and_topic(docs)),
        "n_tokens probability selected",
    ),
}
TABLES = {"odd": EDGE_CASE_ROWS, "empty": [], "null": [(None, None)]}


@pytest.fixture(scope="module")
def outcome(request, spark):
    def run_case(name, table):
        null_columns = dict.fromkeys(["lang", "source"], F.lit(None).cast("string"))
        docs = documents(spark, TABLES[table]).withColumns(
            {**null_columns, **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))}
        )
        result_df = OPERATORS[name][0](docs)
        return docs.columns, result_df.toArrow(), get_physical_plan(result_df)

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("table", TABLES)
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_populates_outputs_and_preserves_rows_and_columns(
    outcome, name, table
):
    input_columns, result, plan = outcome(name=name, table=table)
    added_columns = set(OPERATORS[name][1].split())
    assert sorted(result.column_names) == sorted(added_columns.union(input_columns))
    rows = result.to_pylist()
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        TABLES[table]
    )
    passthrough_columns = (
        set(CONFLICTING_COLUMNS)
        - added_columns
        - ({"topic"} if name == "mixing" else set())
    )
    assert all(row[column] == "mine" for row in rows for column in passthrough_columns)
    assert all(
        row[column] not in (None, "mine") for row in rows for column in added_columns
    )
    assert all(0 <= row["score"] <= 1 for row in rows if "score" in added_columns)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_rows(
        docs.select(
            fingerprints.fingerprint("text") == fingerprints.fingerprint(F.lit("a�b"))
        )
    ) == [(True,)]


def test_filter_by_operator_restores_overwritten_columns(spark):
    input_df = spark.range(4).selectExpr(
        "id", "'mine' AS score", "'mine too' AS original"
    )
    filtered_df = filter_by_operator(
        input_df, lambda df: df.withColumn("score", F.col("id") * 2), "score > 4"
    )
    assert collect_rows(filtered_df) == [(3, "mine", "mine too")]
