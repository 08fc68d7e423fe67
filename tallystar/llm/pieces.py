"""SentencePiece encoding (batched Viterbi) and decoding.

Texts are split into words at boundaries that no piece can span. Distinct words of the same length are then processed
as a batch, one character at a time: the hashes of all substrings ending at that position are looked up in the sorted
piece keys, and the best candidate sets the backpointer. A unigram model takes the highest-scoring path. For a BPE
model, transitions between pieces that cannot be adjacent are masked out, so the path matches standard BPE merging.
"""

import os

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
    chunk_ranges,
)
from tallystar.llm.piece_model import HASH_MULTIPLIER, NO_PIECE, PieceModel
from tallystar.llm.tables import read_documents

MODEL_FILE = "piece_bpe_32k.model"
# Each distinct word is encoded once per chunk, so larger chunks save work.
_CHUNK_BYTES = 1 << 21


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, defaulting to ``MODEL_FILE`` in the ``TOKENIZER_DIR`` directory."""
    return PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode(text_column: Column | str, model: PieceModel) -> Column:
    """Encode text as token ids. Null or empty text gives an empty array; unknown characters fall back to UTF-8 bytes."""
    return map_texts(
        lambda texts: encode_texts(texts, model),
        "array<int>",
        text_column,
        _CHUNK_BYTES,
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text, dropping control tokens. A null array decodes to an empty string.

    Null or out-of-vocabulary ids decode as the unknown token. Every encoded text round-trips, except that
    SentencePiece treats U+2581 as a space.
    """

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = chunk_ranges(
            id_lists.value_lengths().to_numpy() + 1, _CHUNK_BYTES // 8
        )
        return pa.concat_arrays(
            [decode_token_ids(id_lists[start:end], model) for start, end in chunks]
        )

    return decode_batch(F.coalesce(token_ids, F.array()))


def tokenize(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text) without a shuffle.

    Null text is treated as empty. Existing columns with those names are replaced; all rows and other columns are kept.
    """
    output_columns = ["token_ids", "n_tokens", "round_trip"]

    def encode_and_verify(texts: list[str]) -> pa.Array:
        token_ids = encode_texts(texts, model)
        round_trip = pc.equal(decode_token_ids(token_ids, model), pa.array(texts))
        return pa.StructArray.from_arrays(
            [token_ids, token_ids.value_lengths().cast(pa.int64()), round_trip],
            output_columns,
        )

    encoded = map_texts(
        encode_and_verify,
        "token_ids ARRAY<INT>, n_tokens BIGINT, round_trip BOOLEAN",
        text_column,
        _CHUNK_BYTES,
    )
    return docs.withColumns({name: encoded[name] for name in output_columns})


def encode_texts(texts: list[str], model: PieceModel) -> pa.Array:
    """Encode each text as a list of token ids."""
    prefixed = [text and model.prefix + text for text in texts]
    offsets = sizes_to_offsets([len(text) for text in prefixed])
    codepoints = code_points("".join(prefixed).replace("▁", " "))
    is_boundary = np.ones(len(codepoints) + 1, dtype=bool)
    is_boundary[1:-1] = ~model.may_join(codepoints)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    words = binary_array(
        codepoints.view(np.uint8), 4 * np.diff(boundaries)
    ).dictionary_encode()
    word_lengths = pc.binary_length(words.dictionary).to_numpy() // 4
    dictionary_codepoints = np.frombuffer(
        words.dictionary.buffers()[2], np.uint32, word_lengths.sum()
    )
    word_tokens = _encode_words(dictionary_codepoints, word_lengths, model).take(
        words.indices
    )
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(np.searchsorted(boundaries, offsets)),
        word_tokens.values,
    )


def decode_token_ids(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids = id_lists.flatten().fill_null(model.unknown).to_numpy()
    piece_bytes = pa.array(model.surfaces).take(
        np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(
            sizes_to_offsets(id_lists.value_lengths().to_numpy()), piece_bytes
        ),
        b"",
    )
    return pa.array(
        [
            text_bytes.decode(errors="replace").removeprefix(model.prefix)
            for text_bytes in joined.to_pylist()
        ]
    )


def _encode_words(
    codepoints: np.ndarray, word_lengths: np.ndarray, model: PieceModel
) -> pa.Array:
    """Return each word's token ids, given the words' concatenated code points and their lengths."""
    offsets = sizes_to_offsets(word_lengths)
    piece_by_end = np.empty(len(codepoints), dtype=np.int32)
    for length in np.unique(word_lengths):
        positions = offsets[:-1][word_lengths == length] + np.arange(length)[:, None]
        piece_by_end[positions] = _viterbi(codepoints[positions], model)

    is_unknown = piece_by_end == model.unknown
    token_counts = (piece_by_end != NO_PIECE).astype(np.int64)
    token_counts[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], codepoints[is_unknown], "right"
    )
    token_ids = np.repeat(piece_by_end, token_counts)
    fallback_bytes = codepoints[is_unknown].tobytes().decode("utf-32-le").encode()
    token_ids[token_ids == model.unknown] = model.byte_ids[
        np.frombuffer(fallback_bytes, np.uint8)
    ]
    return pa.ListArray.from_arrays(sizes_to_offsets(token_counts)[offsets], token_ids)


def _viterbi(words: np.ndarray, model: PieceModel) -> np.ndarray:
    """Segment equal-length words, one per column. Return the best-path piece ending at each character, or NO_PIECE."""
    word_length, num_words = words.shape
    word_idx = np.arange(num_words)
    best_scores = np.zeros((word_length + 1, num_words))
    last_pieces, backpointers = np.zeros(
        (2, word_length + 1, num_words), dtype=np.int64
    )
    hashes = np.zeros((word_length, num_words), dtype=np.uint64)
    for end in range(1, word_length + 1):
        # One row of candidates for each possible start position of a piece that ends here.
        starts = slice(max(end - model.longest, 0), end)
        hashes[starts] = hashes[starts] * HASH_MULTIPLIER + (words[end - 1] + 1)
        pieces = model.find(hashes[starts].ravel())
        pieces[-num_words:][pieces[-num_words:] == NO_PIECE] = model.unknown
        path_scores = best_scores[starts].ravel() + model.scores[pieces]
        if model.merges:
            transition_idx = np.flatnonzero(pieces != NO_PIECE)
            transition_idx = (
                transition_idx
                if starts.start
                else transition_idx[transition_idx >= num_words]
            )
            is_valid = model.merges.stay_apart(
                model,
                last_pieces[starts].ravel()[transition_idx],
                pieces[transition_idx],
            )
            path_scores[transition_idx[~is_valid]] = -np.inf
        best_idx = path_scores.reshape(-1, num_words).argmax(axis=0)
        best_scores[end], last_pieces[end] = (
            path_scores[best_idx * num_words + word_idx],
            pieces[best_idx * num_words + word_idx],
        )
        backpointers[end] = starts.start + best_idx

    piece_by_end = np.full((word_length, num_words), NO_PIECE)
    ends = np.full(num_words, word_length)
    while len(word_idx):
        piece_by_end[ends - 1, word_idx] = last_pieces[ends, word_idx]
        ends = backpointers[ends, word_idx]
        ends, word_idx = ends[ends > 0], word_idx[ends > 0]
    return piece_by_end


def piece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    tokenized_df = tokenize(read_documents(spark, sf_dir), load_piece_model())
    return tokenized_df.select("doc_id", "token_ids", "n_tokens", "round_trip")
