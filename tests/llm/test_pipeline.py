"""Test the corpus pipeline stages. All email addresses are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallystar.llm.pii_patterns import pattern_spans
from tallystar.llm.tables import DOCUMENTS, LABELS
from tallystar.runtime import materialize
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.parallel import run_cases_concurrently

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "row",
    "copy",
    "spans",
    "topic",
    "selected",
    "probability",
    "original",
]
ROWS = [*EDGE_CASE_ROWS, (9, "Write to jo@mail.example")]


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    stage_outputs = []
    docs = DOCUMENTS.read(spark, data_dir)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == DOCUMENTS.read(spark, data_dir).dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    filtered, deduped, redacted, sampled, encoded = stage_outputs

    labels = collect_rows(LABELS.read(spark, data_dir), "doc_id", "quality")
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert len({row.text for row in deduped.values()}) == len(deduped) >= 0.8 * len(
        filtered
    ) and len(deduped) < len(filtered)
    assert redacted.keys() == deduped.keys() and any(
        pattern_spans(row.text) for row in deduped.values()
    )
    assert all(
        not pattern_spans(row.text) and row.n_chars == len(row.text)
        for row in redacted.values()
    )
    assert sum(
        redacted[doc_id] == row for doc_id, row in deduped.items()
    ) >= 0.85 * len(deduped)
    assert 0.25 * len(redacted) < len(sampled) < 0.7 * len(redacted)
    assert all(redacted[doc_id] == row for doc_id, row in sampled.items())
    assert encoded.keys() == sampled.keys() and all(
        row.round_trip for row in encoded.values()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        spark.createDataFrame([], table.schema).coalesce(1).write.parquet(
            table.path(str(tmp_path))
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns


@pytest.fixture(scope="module")
def outcome(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame(
        [(7, 1, None), (None, None, None)], LABELS.schema
    ).write.parquet(LABELS.path(data_dir))
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in map(str.split, DOCUMENTS.schema.split(",")[2:])
    }
    docs = documents(spark, ROWS).withColumns(
        {**null_columns, **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))}
    )
    yield from run_cases_concurrently(
        request,
        lambda stage: (docs.columns, STAGES[stage](spark, docs, data_dir).toArrow()),
    )


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(outcome, stage):
    input_columns, result = outcome(stage=stage)
    assert result.column_names == input_columns + [
        "token_ids",
        "n_tokens",
        "round_trip",
    ] * (stage == "sentencepiece")
    assert all(
        row[name] == "mine"
        for row in result.to_pylist()
        for name in CONFLICTING_COLUMNS
    )
    output_rows = sort_rows(
        zip(result["doc_id"].to_pylist(), result["text"].to_pylist())
    )
    non_blank_rows = [row for row in ROWS if (row[1] or "").strip()]
    expected = {
        "quality": non_blank_rows,
        "near_dedup": {*non_blank_rows, (1, None)},
        "pii": [*EDGE_CASE_ROWS, (9, "Write to [EMAIL]")],
        "mixing": [row for row in ROWS if row in output_rows],
        "sentencepiece": ROWS,
    }
    assert output_rows == sort_rows(expected[stage])
