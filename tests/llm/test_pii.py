"""Test PII detection and redaction. All addresses, numbers, names and secrets are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.crf import LinearChainCrf, PackedSequences, forward_backward
from tallystar.llm.pii import fit_pii_tagger, personal_data, redact_pii
from tallystar.llm.pii_examples import SPANS_SCHEMA, generate_synthetic_examples
from tallystar.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text

FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "1",
    "25",
    "0256",
    "1.2.3",
    "b.c",
    "4111 1111",
    "٣",
    "é",
    "+1 555",
]


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def reference_spans(text: str) -> list[tuple]:
    """Find PII spans with naive regexes, as a reference for the optimized patterns."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda _candidate, _digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, _digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _candidate, digits: 14 <= len(digits) <= 19
            and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _candidate, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(
        generate_synthetic_examples(
            documents(spark, [(seed, generate_text(seed)) for seed in range(100)])
        )
    )


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_time_patterns_match_naive_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = "a" * 10**6 + " " + "7" * 10**6 + " " + "0" * 5000 + "1.2.3.4"
    assert pattern_spans(text) == [("ip", 2_000_002, 2_005_009)]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    word_types = rng.integers(0, 2, lengths.sum())
    sequences = PackedSequences([["x"], ["y"]], word_types, lengths)
    crf = LinearChainCrf(
        {"x": 0, "y": 1, "edge": 2},
        rng.normal(size=(3, 3, 3)),
        2 * rng.normal(size=(3, 3)),
    )

    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for words in np.split(word_types, np.cumsum(lengths)[:-1]):
        padded = [2, *words, 2]
        emissions = sum(
            crf.weights[offset][padded[offset : offset + len(words)]]
            for offset in range(3)
        )
        paths = np.array(list(itertools.product(range(3), repeat=len(words))))
        scores = emissions[range(len(words)), paths].sum(axis=1) + crf.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        path_probs = np.exp(scores) / np.exp(scores).sum()
        best_labels += list(paths[scores.argmax()])
        marginals += list(np.tensordot(path_probs, np.eye(3)[paths], 1))
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])

    assert list(crf.decode(sequences)) == best_labels
    actual_marginals, actual_transition_counts = forward_backward(
        sequences, sequences.emissions(crf.weights), crf.transitions
    )
    assert actual_marginals == pytest.approx(np.array(marginals)[sequences.words])
    assert actual_transition_counts == pytest.approx(transition_counts)


def test_exact_match_accuracy_on_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(
        documents(spark, [(seed, generate_text(seed)) for seed in range(500, 540)]), 400
    ).collect()
    predictions = tagger.tag([row.text for row in held_out])
    assert (
        np.mean(
            [
                spans == list(map(tuple, row.spans))
                for spans, row in zip(predictions, held_out)
            ]
        )
        >= 0.95
    )


def test_no_false_positives_on_clean_text(tagger):
    texts = [
        generate_text("clean", 20_000),
        generate_text(1).title(),
        generate_text(2).upper(),
        "Word " * 500,
        "Version 2.0 of 2024-03-01",
    ]
    assert tagger.spans(texts) == [([], [])] * 5


def test_redaction_masks_patterns_and_tagged_spans(spark, tagger):
    cases = {
        "🚀 write to jo@mail.example, or 10.0.0.1@host.example": "🚀 write to [EMAIL], or [EMAIL]",
        "pay 4111-1111-1111-1111 not 4111-1111-1111-1112": "pay [CARD] not 4111-1111-1111-1112",
        'set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" now': 'set token = "[SECRET]" now',
        "ask Dr. Ada Quill on (555) 010-4477\nat 12 Elm Road.": "ask Dr. [NAME] on [PHONE]\nat [ADDRESS].",
        "": "",
        None: None,
    }
    assert collect_rows(
        redact_pii(documents(spark, list(enumerate(cases))), tagger)
    ) == list(enumerate(cases.values()))


def test_tagger_trains_on_custom_entity_types(spark):
    rows = [
        (f"see {word} AB/{number} today", [("case", 5 + len(word), 12 + len(word))])
        for number, word in enumerate(["file", "our", "the"] * 10, 1000)
    ]
    rows += [(None, None), ("plain words 1234", [None, (None, 0, 5)])]
    custom_tagger = fit_pii_tagger(
        spark.createDataFrame(rows, f"text STRING, spans {SPANS_SCHEMA}")
    )
    assert custom_tagger.tag(["about XY/9876 again", "nothing here"]) == [
        [("case", 6, 13)],
        [],
    ]


def test_report_contains_pattern_counts_and_digest(spark, data_root):
    texts = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .to_pandas()
        .set_index("doc_id")["text"]
    )
    report = personal_data(spark, str(data_root / "sf0.01")).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = sorted(
            reference_spans(texts[row.doc_id]),
            key=lambda span: (span[1], PATTERN_KINDS.index(span[0])),
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        reported_spans = set(filter(None, row.spans.split(",")))
        assert reported_spans >= set(serialized_spans)
        assert bool(reported_spans - set(serialized_spans)) == bool(
            re.search("(?i)[0-9a-f]{40}", texts[row.doc_id])
        )
