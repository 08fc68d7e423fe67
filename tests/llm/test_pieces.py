"""Test SentencePiece encoding and decoding against the sentencepiece library and a brute-force reference."""

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.pieces import (
    MODEL_FILE,
    decode,
    decode_token_ids,
    encode_texts,
    load_piece_model,
    piece_tokens,
)
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS

FRAGMENTS = [
    *" a=\n\té🚀确\0▁",
    "   ",
    "aaa",
    "the",
    "ing",
    "re",
    "--",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_matches_sentencepiece_and_round_trips(model, library, texts):
    encoded = encode_texts(texts, model)
    assert encoded.to_pylist() == [library.encode(text) for text in texts]
    assert decode_token_ids(encoded, model).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_long_texts_and_words_are_encoded_without_truncation(model, library):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [" " * 1001, "ab" * 700]
    assert encode_texts(texts, model).to_pylist() == library.encode(texts)


def test_corpus_round_trips_and_is_encoded_once(spark, typical_data, library):
    docs = pq.read_table(f"{typical_data}/documents.parquet").to_pylist()
    expected = sorted(
        (doc["doc_id"], ids := library.encode(doc["text"]), len(ids), True)
        for doc in docs
    )
    tokens_df = piece_tokens(spark, typical_data)
    assert collect_rows(tokens_df) == expected
    assert (
        get_physical_plan(tokens_df).split("== Initial Plan ==")[0].count("in_chunks(")
        == 1
    )


def test_unigram_model_selects_highest_scoring_segmentation(
    model_file, library, tmp_path
):
    # Reuse the same pieces and scores, appending a protobuf field that sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(259, len(library))
    }

    @cache
    def compute_best_score(text):
        splits = [(text[:i], text[i:]) for i in range(1, len(text) + 1)]
        return max(
            (
                scores[prefix] + compute_best_score(suffix)
                for prefix, suffix in splits
                if prefix in scores
            ),
            default=0,
        )

    texts = [
        "internationalization",
        "the quick brown fox",
        "unbelievably rethinking  tokenizers",
    ]
    for text, ids in zip(
        texts,
        encode_texts(
            texts, load_piece_model(str(tmp_path / "unigram.model"))
        ).to_pylist(),
    ):
        assert library.decode(ids) == text
        assert sum(map(library.get_score, ids)) == compute_best_score(
            f" {text}".replace(" ", "▁")
        )


def test_rejects_model_with_text_normalization(model_file, tmp_path):
    # Append a protobuf field that enables removal of extra whitespace.
    (tmp_path / "lossy.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="no normalisation"):
        load_piece_model(str(tmp_path / "lossy.model"))


def test_decode_handles_control_out_of_range_and_null_ids(spark, model, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("Hi"), 2],
        [*library.encode("Hi"), None, -5, 10**6],
        [3 + 0xC3],
    ]
    df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    assert [text for (text,) in df.select(decode("ids", model)).collect()] == [
        "",
        "",
        "Hi",
        "Hi ⁇  ⁇  ⁇ ",
        "�",
    ]
