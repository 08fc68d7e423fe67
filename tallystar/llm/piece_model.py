"""Load a SentencePiece model file into arrays: sorted piece hashes, scores and, for BPE, each piece's merges."""

import struct
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np

from tallystar.llm.batches import sizes_to_offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NO_PIECE = -1

# Enum values from the SentencePiece protobuf schema.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_FILTER_BITS = 20
_MEMO_BITS = 21


class PieceModel:
    """A unigram or BPE vocabulary with byte fallback and no normalisation, so that decoding can restore the text."""

    def __init__(self, path: str):
        model_proto = _parse_protobuf_fields(Path(path).read_bytes())
        trainer_spec = _parse_protobuf_fields(b"".join(model_proto[2]))
        normalizer_spec = _parse_protobuf_fields(b"".join(model_proto[3]))
        entries = [_parse_protobuf_fields(entry) for entry in model_proto[1]]
        pieces = [entry[1][-1].decode().replace("▁", " ") for entry in entries]
        piece_types = [_last_or_default(entry[3], _NORMAL) for entry in entries]
        model_type = _last_or_default(trainer_spec[3], _UNIGRAM)
        modifies_text = (
            _last_or_default(normalizer_spec[2], b"")
            or _last_or_default(normalizer_spec[4], True)
            or _last_or_default(trainer_spec[24], False)
        )
        is_supported_vocab = piece_types.count(_BYTE) == 256 and set(piece_types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }
        if (
            model_type not in (_UNIGRAM, _BPE)
            or modifies_text
            or not is_supported_vocab
        ):
            raise ValueError(
                f"{path} must be unigram or BPE with byte fallback, no normalisation and no user symbols."
            )

        self.prefix = " " if _last_or_default(normalizer_spec[3], True) else ""
        self.unknown = piece_types.index(_UNKNOWN)
        self.byte_ids = np.array(
            [pieces.index(f"<0x{byte:02X}>") for byte in range(256)], dtype=np.int32
        )
        self.surfaces = [
            _piece_to_bytes(piece, piece_type)
            for piece, piece_type in zip(pieces, piece_types)
        ]
        # Append a sentinel so that indexing with NO_PIECE (-1) gives a score of -inf.
        self.scores = np.array(
            [
                struct.unpack("<f", _last_or_default(entry[2], bytes(4)))[0]
                for entry in entries
            ]
            + [-np.inf]
        )
        self.hashes = np.array([_hash(piece) for piece in pieces], dtype=np.uint64)
        self.lengths = np.array([len(piece) for piece in pieces])

        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        self.merges = (
            _BpePairValidator(pieces, ids, self.scores.tolist())
            if model_type == _BPE
            else None
        )
        reachable_ids = np.array(
            [
                piece_id
                for piece_id in ids.values()
                if not self.merges or self.merges.builds[piece_id]
            ]
        )
        self.key_ids = reachable_ids[np.argsort(self.hashes[reachable_ids])]
        self.keys, self.longest = self.hashes[self.key_ids], int(
            self.lengths[reachable_ids].max()
        )
        bigram_hashes = np.array(
            [
                _hash(pair)
                for pair in {pair for piece in ids for pair in pairwise(piece)}
            ],
            dtype=np.uint64,
        )
        self.key_filter, self.pair_filter = np.zeros((2, 1 << _FILTER_BITS), dtype=bool)
        self.key_filter[_hash_to_slot(self.keys, _FILTER_BITS)] = self.pair_filter[
            _hash_to_slot(bigram_hashes, _FILTER_BITS)
        ] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or NO_PIECE. A Bloom filter skips the binary search for most misses."""
        piece_ids = np.full(len(hashes), NO_PIECE)
        candidate_idx = np.flatnonzero(
            self.key_filter[_hash_to_slot(hashes, _FILTER_BITS)]
        )
        key_idx = np.minimum(
            np.searchsorted(self.keys, hashes[candidate_idx]), len(self.keys) - 1
        )
        piece_ids[candidate_idx] = np.where(
            self.keys[key_idx] == hashes[candidate_idx], self.key_ids[key_idx], NO_PIECE
        )
        return piece_ids

    def may_join(self, codepoints: np.ndarray) -> np.ndarray:
        """Check whether each pair of adjacent characters may occur within a piece. False positives are possible."""
        return self.pair_filter[
            _hash_to_slot(
                (codepoints[:-1] + 1) * HASH_MULTIPLIER + (codepoints[1:] + 1),
                _FILTER_BITS,
            )
        ]


class _BpePairValidator:
    """Checks which pieces can be adjacent in a BPE encoding.

    A sequence of pieces is the encoding of its text if and only if each adjacent pair is the encoding of its own text
    (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The validator stores each piece's merge trace:
    the leftmost symbol, the rightmost symbol and the score of the next merge at every step.
    """

    def __init__(self, pieces: list[str], ids: dict[str, int], scores: list[float]):
        traces = [
            _trace_merges(piece if piece in ids else "", ids, scores)
            for piece in pieces
        ]
        self.builds = [
            trace[-1][0] == piece_id for piece_id, trace in enumerate(traces)
        ]
        self.first_state = sizes_to_offsets([len(trace) for trace in traces])
        leftmost, rightmost, next_scores = zip(
            *(state for trace in traces for state in trace)
        )
        self.leftmost = np.int32(leftmost)
        self.rightmost = np.int32(rightmost)
        self.upcoming = np.float32(next_scores)
        self.memo = None

    def stay_apart(
        self, model: PieceModel, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of pieces is the BPE encoding of its own text. Recent results are cached per task."""
        if self.memo is None:
            self.memo = np.full(1 << _MEMO_BITS, -1)
        pair_keys = left * len(self.builds) + right
        slots = _hash_to_slot(pair_keys.view(np.uint64), _MEMO_BITS)
        entries = self.memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            self.memo[slots[misses]] = entries[misses] = pair_keys[
                misses
            ] << 1 | self._replay(model, left[misses], right[misses])
        return entries & 1 == 1

    def _replay(
        self, model: PieceModel, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Replay both pieces' merges by descending score, leftmost first, and check that none crosses the boundary."""
        is_valid = np.ones(len(left), dtype=bool)
        pending = np.arange(len(left))
        left = self.first_state[left]
        right = self.first_state[right]
        while len(pending):
            tail = self.rightmost[left]
            head = self.leftmost[right]
            merged_hashes = (
                model.hashes[tail]
                * HASH_MULTIPLIER ** model.lengths[head].astype(np.uint64)
                + model.hashes[head]
            )
            boundary_scores = np.where(
                (tail == NO_PIECE) | (head == NO_PIECE),
                -np.inf,
                model.scores[model.find(merged_hashes)],
            )
            left_scores = self.upcoming[left]
            right_scores = self.upcoming[right]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left = (left + (left_scores >= right_scores))[is_active]
            right = (right + (left_scores < right_scores))[is_active]
            pending = pending[is_active]
        return is_valid


def _trace_merges(
    piece: str, ids: dict[str, int], scores: list[float]
) -> list[tuple[int, int, float]]:
    symbols, states = list(piece) or [""], []
    while True:
        merge_scores = [
            scores[ids.get(left + right, NO_PIECE)] for left, right in pairwise(symbols)
        ]
        best_score = max(merge_scores, default=-np.inf)
        states.append(
            (ids.get(symbols[0], NO_PIECE), ids.get(symbols[-1], NO_PIECE), best_score)
        )
        if best_score == -np.inf:
            return states
        merge_idx = merge_scores.index(best_score)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]


def _hash(characters: str | tuple[str, ...]) -> int:
    value, multiplier = 0, int(HASH_MULTIPLIER)
    for character in characters:
        value = (value * multiplier + ord(character) + 1) % 2**64
    return value


def _hash_to_slot(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes * HASH_MULTIPLIER >> (64 - bits)).view(np.int64)


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes.fromhex(piece[3:5])
    return {_NORMAL: piece, _UNKNOWN: " ⁇ ", _CONTROL: ""}[piece_type].encode()


def _last_or_default(values: list, default: object):
    return values[-1] if values else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, raw bytes otherwise."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
