"""PII detection and redaction using validated regex patterns and a conditional random field (CRF) over word shapes.

The CRF labels each word in a line from its own shape and those of its neighbours. It detects PII with no fixed format,
such as secrets, local phone numbers, names after a title and street addresses.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.batches import (
    binary_array,
    code_points,
    map_texts,
    sizes_to_offsets,
    runs,
    to_char_shapes,
)
from tallystar.llm.crf import LinearChainCrf, PackedSequences, fit_crf
from tallystar.llm.pii_examples import (
    SPANS_ARROW_TYPE,
    SPANS_SCHEMA,
    generate_synthetic_examples,
)
from tallystar.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from tallystar.llm.tables import read_documents, sanitize_text

# Keywords that often appear next to PII, grouped by category.
CONTEXT_KEYWORDS = {
    "title": ("mr", "mrs", "ms", "dr", "prof"),
    "secret": (
        "token",
        "key",
        "api_key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "bearer",
    ),
    "phone": ("tel", "phone", "mobile", "fax"),
    "street": ("street", "road", "avenue", "lane", "drive", "boulevard"),
}
_KEYWORD_GROUP_IDS = {
    f"{variant}{suffix}".encode(): group_id
    for group_id, keywords in enumerate(CONTEXT_KEYWORDS.values(), 1)
    for keyword in keywords
    for variant in (keyword, keyword.capitalize(), keyword.upper())
    for suffix in ("", ".", ",", ":", "!")
}
# The longest line in a chunk determines the number of Viterbi steps, so larger chunks need fewer steps overall.
_CHUNK_BYTES = 1 << 21
_PUNCTUATION = "".join(
    character for character in map(chr, range(33, 127)) if not character.isalnum()
)


def shape_features(shape: str) -> list[str]:
    """Extract CRF features from a word shape, in which letters and digits are replaced by ``a``, ``A`` and ``0``."""
    stripped = shape.strip(_PUNCTUATION)
    short_shape = re.sub(r"(.)\1++", r"\1", stripped)
    char_classes = "".join(char_class for char_class in "aA0" if char_class in stripped)
    return [
        "any",
        f"outline {short_shape if len(short_shape) <= 9 else 'long'}",
        f"exact {stripped if len(stripped) <= 20 and char_classes == '0' else 'other'}",
        f"size {char_classes} {min(len(stripped).bit_length(), 6)}",
        f"changes {min(len(short_shape).bit_length(), 5)}",
        f"opens {shape[0]}",
        f"closes {shape[-1]}",
        *(f"holds {symbol}" for symbol in sorted(set(stripped) - set(char_classes))),
    ]


class _TokenizedTexts:
    """A batch of texts split into words on whitespace and equals signs, with one sequence per line."""

    def __init__(self, texts: list[str]):
        codepoints = code_points("\n".join(texts) + "\n")
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        self.shape = to_char_shapes(codepoints)
        in_word = (self.shape > ord(" ")) & (self.shape != ord("="))
        self.starts, self.ends = runs(in_word)
        self.line_ends = np.unique(
            np.searchsorted(self.starts, np.flatnonzero(self.shape == ord("\n")))
        )

        word_lengths = self.ends - self.starts
        encoded_shapes = binary_array(
            self.shape[in_word], word_lengths
        ).dictionary_encode()
        word_bytes = binary_array(
            np.minimum(codepoints, 255).astype(np.uint8)[in_word], word_lengths
        )
        keyword_group_ids = np.array([*_KEYWORD_GROUP_IDS.values(), 0])[
            pc.index_in(word_bytes, pa.array(_KEYWORD_GROUP_IDS.keys()))
            .fill_null(-1)
            .to_numpy()
        ]
        encoded_types = pa.array(
            encoded_shapes.indices.to_numpy() * (len(CONTEXT_KEYWORDS) + 1)
            + keyword_group_ids
        ).dictionary_encode()
        features_by_shape = [
            shape_features(shape.decode())
            for shape in encoded_shapes.dictionary.to_pylist()
        ]
        word_types = (
            divmod(type_key, len(CONTEXT_KEYWORDS) + 1)
            for type_key in encoded_types.dictionary.to_pylist()
        )
        features = [
            [*features_by_shape[shape_id], f"cue {group_id}"]
            for shape_id, group_id in word_types
        ]
        line_lengths = np.diff(self.line_ends, prepend=0)
        self.sequences = PackedSequences(
            features, encoded_types.indices.to_numpy(), line_lengths[line_lengths > 0]
        )

    def trimmed(self, first_word: int, last_word: int) -> tuple[int, int, int]:
        """Return the text index, start and end of a range of words, excluding surrounding punctuation."""
        start = int(self.starts[first_word])
        end = int(self.ends[last_word])
        text_idx = int(np.searchsorted(self.offsets, start, "right")) - 1
        shape = (
            self.shape[start:end]
            .tobytes()
            .decode()
            .lstrip(_PUNCTUATION.replace("(", "").replace("+", ""))
        )
        start = end - len(shape) - int(self.offsets[text_idx])
        return text_idx, start, start + len(shape.rstrip(_PUNCTUATION))


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger in which label 0 is non-PII text and the remaining labels map to ``kinds``."""

    kinds: list[str]
    chain: LinearChainCrf

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's spans of consecutive words with the same PII label."""
        tokenized = _TokenizedTexts(texts)
        labels = self.chain.decode(tokenized.sequences)
        boundaries = np.union1d(
            np.flatnonzero(np.diff(labels, prepend=0)), tokenized.line_ends
        )
        is_pii = labels[boundaries[:-1]] > 0
        spans_by_text = [[] for _ in texts]
        for run_start, run_end in zip(boundaries[:-1][is_pii], boundaries[1:][is_pii]):
            text_idx, start, end = tokenized.trimmed(run_start, run_end - 1)
            if end > start:
                spans_by_text[text_idx].append(
                    (self.kinds[labels[run_start] - 1], start, end)
                )
        return spans_by_text

    def spans(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """Return ``(pattern spans, all spans)`` for each text. CRF spans that overlap a pattern span are dropped."""
        results = []
        for text, crf_spans in zip(texts, self.tag(texts)):
            regex_spans = sorted(pattern_spans(text), key=lambda span: span[1])
            is_covered = np.zeros(len(text) if crf_spans else 0, dtype=bool)
            for _, start, end in regex_spans:
                is_covered[start:end] = True
            extra_spans = [
                (kind, start, end)
                for kind, start, end in crf_spans
                if not is_covered[start:end].any()
            ]
            results.append(
                (
                    regex_spans,
                    sorted(regex_spans + extra_spans, key=lambda span: span[1]),
                )
            )
        return results


def fit_pii_tagger(examples: DataFrame, max_examples: int = 5000) -> PiiTagger:
    """Train a tagger on short ``text`` rows labelled with ``spans`` (``kind``, ``start`` and ``end`` in code points).

    At most ``max_examples`` rows, sampled by hash, are collected to the driver. Null text is treated as empty, and
    spans with a null field are ignored. With no examples the CRF tags nothing, so only the patterns apply.
    """
    examples = examples.select(sanitize_text("text").alias("text"), "spans")
    rows = (
        examples.orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
        .to_pylist()
    )
    spans = [
        (
            row_idx,
            span["kind"],
            max(span["start"], 0),
            min(span["end"], len(row["text"])),
        )
        for row_idx, row in enumerate(rows)
        for span in row["spans"] or ()
        if span and None not in span.values()
    ]
    kinds = sorted({kind for _, kind, _, _ in spans})
    tokenized = _TokenizedTexts([row["text"] for row in rows])
    labels = np.zeros(len(tokenized.starts), dtype=np.int64)
    for row_idx, kind, start, end in spans:
        first_word = np.searchsorted(
            tokenized.ends, tokenized.offsets[row_idx] + start, "right"
        )
        labels[
            first_word : np.searchsorted(
                tokenized.starts, tokenized.offsets[row_idx] + end
            )
        ] = (kinds.index(kind) + 1)
    return PiiTagger(kinds, fit_crf(tokenized.sequences, labels, len(kinds) + 1))


def find_pii(
    docs: DataFrame, tagger: PiiTagger, text_column: str = "text"
) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``spans`` (regex and CRF matches) without a shuffle.

    Spans have a ``kind``, a ``start`` and an exclusive ``end`` in code points. They are sorted by start, then in
    ``PATTERN_KINDS`` order. Null or empty text has no spans. Existing columns with those two names are replaced; all
    rows and other columns are kept.
    """
    arrow_type = pa.struct(
        {"pattern_spans": SPANS_ARROW_TYPE, "spans": SPANS_ARROW_TYPE}
    )
    schema = f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    detected = map_texts(
        lambda texts: pa.array(tagger.spans(texts), arrow_type),
        schema,
        text_column,
        _CHUNK_BYTES,
    )
    return docs.withColumns(
        {"pattern_spans": detected["pattern_spans"], "spans": detected["spans"]}
    )


def redact_pii(
    docs: DataFrame, tagger: PiiTagger, text_column: str = "text"
) -> DataFrame:
    """Replace each ``find_pii`` span with its kind, such as ``[EMAIL]``. Overlapping spans merge into the first.

    Null text stays null. All rows and other columns are kept.
    """

    def redact_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text, spans)
                for text, (_, spans) in zip(texts, tagger.spans(texts))
            ]
        )

    return docs.withColumn(
        text_column,
        F.when(
            F.isnotnull(text_column),
            map_texts(redact_batch, "string", text_column, _CHUNK_BYTES),
        ),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _format_spans(spans_column: str) -> Column:
    formatted = F.transform(
        spans_column,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")


def _count_pattern_spans(kind: str) -> Column:
    return (
        F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of those matches, and all spans including the CRF's."""
    docs = read_documents(spark, sf_dir)
    return find_pii(docs, fit_pii_tagger(generate_synthetic_examples(docs))).select(
        "doc_id",
        *map(_count_pattern_spans, PATTERN_KINDS),
        F.sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )
