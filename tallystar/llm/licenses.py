"""Licence detection using a positional inverted index of rare words.

A template is the standard text of a notice, with its required key phrases in brackets. Each key phrase is indexed
by its words with the lowest document frequency in the corpus. Each occurrence of an indexed word votes for a candidate
start position of the phrase. Candidates that match all of the phrase's indexed words are verified word by word.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.batches import (
    binary_array,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    runs,
    chunk_texts,
)
from tallystar.llm.tables import read_documents, sanitize_text

# (label, template) pairs for notices that name a licence family.
FAMILY_NOTICES = (
    ("gpl", "licensed under the [GNU General Public License]"),
    ("apache", "licensed under the [Apache License]"),
    ("cc-by", "licensed under [CC BY]"),
    ("mit", "released under the [MIT License]"),
)
# (label, template) pairs for the published notices and grants of specific licences.
SPECIFIC_NOTICES = (
    (
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published [version 2] of the License",
    ),
    (
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published [version 3] of the License",
    ),
    ("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    ("agpl", "under the terms of the [GNU Affero General Public License]"),
    ("gfdl", "under the terms of the [GNU Free Documentation License]"),
    (
        "apache-2.0",
        "Licensed under the [Apache License], [Version 2.0]; you may not use this file except",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the [Mozilla Public License]",
    ),
    ("epl", "made available under the terms of the [Eclipse Public License]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] of this software",
    ),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted]",
    ),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]",
    ),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    (
        "cc-by",
        "This work is licensed under a [Creative Commons Attribution] 4.0 International License",
    ),
    ("cc-by-sa", "licensed under [CC BY-SA] 4.0"),
    ("cc-by-nc", "licensed under [CC BY-NC] 4.0"),
    ("cc-by-nd", "licensed under [CC BY-ND] 4.0"),
    ("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    ("all-rights-reserved", "Copyright. [All rights reserved]"),
)
NOTICES = FAMILY_NOTICES + SPECIFIC_NOTICES

INDEXED_WORDS = 2
# Maximum distance, in words, between a key phrase and its expected position in the template.
SLACK = 6

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "notice": pa.int32(),
        "word": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_SCHEMA = "n_words BIGINT, matches ARRAY<STRUCT<label STRING, notice INT, word BIGINT, coverage DOUBLE>>"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_words(text: str) -> list[bytes]:
    """Tokenise text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A to Z."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _lookup_word_ids(
    texts: list[str], vocabulary: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index (-1 if out of vocabulary) and the word offset of each text."""
    encoded = [text.encode() for text in texts]
    normalized = np.frombuffer(
        b" ".join(encoded).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = normalized != ord(" ")
    starts, ends = runs(in_word)
    word_ids = pc.index_in(
        binary_array(normalized[in_word], ends - starts),
        pa.array(vocabulary, pa.binary()),
    )
    return word_ids.fill_null(-1).to_numpy(), np.searchsorted(
        starts, sizes_to_offsets([len(text_bytes) + 1 for text_bytes in encoded])
    )


@dataclass(frozen=True)
class Template:
    """A notice encoded as word ids. ``key_phrases`` holds the (start, end) span of each required phrase."""

    label: str
    words: np.ndarray
    key_phrases: list[tuple[int, int]]

    @classmethod
    def parse(
        cls, label: str, notice_text: str, word_to_id: dict[bytes, int]
    ) -> "Template":
        offsets = sizes_to_offsets(
            [len(split_words(part)) for part in re.split(r"[\[\]]", notice_text)]
        ).tolist()
        key_phrases = [
            (start, end)
            for start, end in zip(offsets[1::2], offsets[2::2])
            if end > start
        ]
        if not key_phrases:
            raise ValueError(f"A notice of {label} has no key phrase in brackets.")
        return cls(
            label,
            np.array([word_to_id[word] for word in split_words(notice_text)]),
            key_phrases,
        )


class LicenseIndex:
    """An inverted index mapping the rarest words of each key phrase to that phrase and their position in it."""

    def __init__(
        self,
        notices: Sequence[tuple[str, str]],
        vocabulary: list[bytes],
        idf: np.ndarray,
    ):
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        self.vocabulary, self.idf = vocabulary, idf
        self.templates = [
            Template.parse(label, notice_text, word_to_id)
            for label, notice_text in notices
        ]
        self.phrases = sorted(
            {
                tuple(template.words[slice(*span)])
                for template in self.templates
                for span in template.key_phrases
            }
        )
        postings = sorted(
            (phrase[position], phrase_id, position)
            for phrase_id, phrase in enumerate(self.phrases)
            for position in np.argsort(-idf[list(phrase)], kind="stable")[
                :INDEXED_WORDS
            ]
        )
        word_ids, self.posted_phrase, self.posted_position = (
            np.array(postings, dtype=np.int64).reshape(-1, 3).T
        )
        # The extra trailing entry handles lookups of -1, the out-of-vocabulary id.
        self.posting_counts = np.bincount(word_ids, minlength=len(vocabulary) + 1)
        self.votes_needed = np.bincount(self.posted_phrase)

    def scan(self, texts: list[str]) -> pa.Array:
        word_ids, offsets = _lookup_word_ids(texts, self.vocabulary)
        phrase_hits = self._phrase_places(word_ids, offsets)
        matches = [[] for _ in texts]
        for notice_id, template in enumerate(self.templates):
            (anchor_offset, anchor_hits), *other_phrases = [
                (start, phrase_hits[tuple(template.words[start:end])])
                for start, end in template.key_phrases
            ]
            weights = self.idf[template.words]
            for doc_index, position in anchor_hits:
                candidate_starts = range(
                    position - anchor_offset - SLACK,
                    position - anchor_offset + SLACK + 1,
                )
                if all(
                    any(
                        (doc_index, start + offset) in hits
                        for start in candidate_starts
                    )
                    for offset, hits in other_phrases
                ):
                    doc_words = word_ids[offsets[doc_index] : offsets[doc_index + 1]]
                    window = doc_words[
                        max(candidate_starts[0], 0) : candidate_starts[-1]
                        + len(weights)
                    ]
                    is_present = (template.words[:, None] == window).any(axis=1)
                    matches[doc_index].append(
                        (
                            template.label,
                            notice_id,
                            position,
                            weights[is_present].sum() / weights.sum(),
                        )
                    )
        sorted_matches = pa.array(
            [
                sorted(doc_matches, key=lambda match: match[2])
                for doc_matches in matches
            ],
            pa.list_(_MATCH_TYPE),
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), sorted_matches], ["n_words", "matches"]
        )

    def _phrase_places(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, set[tuple[int, int]]]:
        """Map each key phrase to the (document index, word position) pairs at which it starts."""
        hits = np.flatnonzero(self.posting_counts[word_ids])
        counts = self.posting_counts[word_ids[hits]]
        postings = concat_ranges(
            sizes_to_offsets(self.posting_counts)[word_ids[hits]], counts
        )
        starts = np.repeat(hits, counts) - self.posted_position[postings]
        candidate_keys, votes = np.unique(
            starts * len(self.phrases) + self.posted_phrase[postings],
            return_counts=True,
        )
        starts, phrase_ids = np.divmod(candidate_keys, len(self.phrases))
        is_candidate = (votes == self.votes_needed[phrase_ids]) & (starts >= 0)
        starts = starts[is_candidate]
        phrase_ids = phrase_ids[is_candidate]

        phrase_hits = defaultdict(set)
        for start, phrase_id, doc_index in zip(
            starts, phrase_ids, np.searchsorted(offsets, starts, "right") - 1
        ):
            phrase = self.phrases[phrase_id]
            if (
                tuple(
                    word_ids[start : min(start + len(phrase), offsets[doc_index + 1])]
                )
                == phrase
            ):
                phrase_hits[phrase].add(
                    (int(doc_index), int(start - offsets[doc_index]))
                )
        return phrase_hits


def build_license_index(
    docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, text: str = "text"
) -> LicenseIndex:
    """Build an index of (label, template) notices, using inverse document frequencies computed over ``docs``."""
    vocabulary = sorted(
        {word for _, notice_text in notices for word in split_words(notice_text)}
    )

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra trailing entry holds the total document count.
        totals = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for texts in (
            chunk for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            word_ids, offsets = _lookup_word_ids(texts, vocabulary)
            hits = np.flatnonzero(word_ids >= 0)
            doc_word_keys = np.unique(
                np.searchsorted(offsets, hits, "right") * len(totals) + word_ids[hits]
            )
            totals += np.bincount(doc_word_keys % len(totals), minlength=len(totals))
            totals[-1] += len(texts)
        yield pa.record_batch({"word": np.arange(len(totals)), "documents": totals})

    partition_counts = docs.select(sanitize_text(text).alias("text")).mapInArrow(
        count_doc_frequencies, "word BIGINT, documents BIGINT"
    )
    totals = dict(partition_counts.groupBy("word").sum("documents").collect())
    doc_counts = np.array(
        [totals.get(word_id, 0) for word_id in range(len(vocabulary) + 1)]
    )
    return LicenseIndex(
        notices, vocabulary, np.log((doc_counts[-1] + 2) / (doc_counts[:-1] + 1))
    )


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``matches``, the positions where all key phrases of a notice occur, without a shuffle.

    Each match has the notice's ``label`` and index (``notice``), the position of its first key phrase (``word``),
    and its ``coverage``: the IDF-weighted fraction of the notice's words found nearby. Matches may overlap and are
    sorted by position, then notice. Null or empty text has no words and no matches. All rows are kept. Existing
    columns with these two names are overwritten, and other columns pass through.
    """
    scan_result = map_texts(index.scan, _SCAN_SCHEMA, text)
    return docs.withColumns(
        {"n_words": scan_result["n_words"], "matches": scan_result["matches"]}
    )


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licence family matches (the base columns), all matched labels and maximum coverage."""
    docs = read_documents(spark, sf_dir)
    family_matches = F.filter(
        "matches", lambda match: match["notice"] < len(FAMILY_NOTICES)
    )
    return scan_licenses(docs, build_license_index(docs)).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["word"]).alias("first_word"),
        F.array_max(family_matches["word"]).alias("last_word"),
        _format_labels(family_matches).alias("base_labels"),
        _format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )
