"""Load a SentencePiece model into the lookup tables for word splitting, lattice search and decoding.

Pieces and words are represented as UTF-8 bytes, with a plain space replacing the whitespace marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from boardpulse.llm.batches import SPACE, RaggedArray, split_texts, lengths_to_offsets

SPACE_MARK = "▁"
# A byte sequence with no word boundary is split into chunks of roughly this size.
MAX_WORD_BYTES = 512
# Unigram penalty for an unknown character, added to the cost of the model's rarest piece.
UNKNOWN_PENALTY = 10.0

# A merge priority packs rank, position and a tie-breaker into 20 bits each, from high to low.
POSITION_STEP = 1 << 20
RANK_STEP = 1 << 40
# Piece ids use the same layout, with a rank that sorts after every merge.
ID_ENTRY = 1 << 60

_PieceType = ModelProto.SentencePiece


def read_model(path: str) -> ModelProto:
    """Read a plain unigram or BPE model, rejecting models with user-defined or unused pieces."""
    model = ModelProto.FromString(Path(path).read_bytes())
    if (
        model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or model.trainer_spec.treat_whitespace_as_suffix
        or any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError(f"{path} is not a plain unigram or BPE model")
    return model


def _iter_normal_pieces(model: ModelProto) -> Iterator[tuple[int, str, float]]:
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == _PieceType.NORMAL:
            yield piece_id, piece.piece.replace(SPACE_MARK, " "), piece.score


def _get_byte_ids(model: ModelProto) -> dict[int, int]:
    pieces = enumerate(model.pieces)
    return {
        int(piece.piece[1:-1], 16): piece_id
        for piece_id, piece in pieces
        if piece.type == _PieceType.BYTE
    }


def _compute_merge_priorities(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the priorities of the BPE merges that build ``piece``, or None if it is unreachable.

    The bytes of a multi-byte character are merged first. A merge that depends on a lower-priority
    merge runs immediately after it, so it inherits that merge's rank and position.
    """
    symbols = list(piece)
    offsets = [0, *accumulate(len(symbol.encode()) for symbol in symbols)]
    priorities = [
        start * POSITION_STEP for start, end in pairwise(offsets) if end - start > 1
    ]
    max_merge_key = 0
    while len(symbols) > 1:
        pairs = enumerate(map("".join, pairwise(symbols)))
        rank, idx = min(
            ((ranks[pair], idx) for idx, pair in pairs if pair in ranks), default=(0, 0)
        )
        if not rank:
            return None
        merge_key = rank * RANK_STEP + offsets[idx] * POSITION_STEP
        priorities.append(
            max_merge_key + rank
            if merge_key < max_merge_key
            else merge_key + POSITION_STEP - 1
        )
        max_merge_key = max(max_merge_key, merge_key)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        del offsets[idx + 1]
    return priorities


def build_piece_table(model: ModelProto) -> pa.Table:
    """Build the ``(piece, id, cost)`` table, including a row for every single byte.

    For a unigram model, the cost is the negated score. For a BPE model, it is a list of the piece's
    merge priorities followed by its encoded id.
    """
    pieces = list(_iter_normal_pieces(model))
    scores = sorted({score for _, _, score in pieces}, reverse=True)
    if model.trainer_spec.model_type == TrainerSpec.BPE:
        rank_by_score = {score: rank for rank, score in enumerate(scores, start=1)}
        ranks = {text: rank_by_score[score] for _, text, score in pieces}
        costs = [_compute_merge_priorities(text, ranks) for _, text, _ in pieces]
        byte_costs, cost_type = [[]] * 256, pa.list_(pa.int64())
    else:
        costs = [-score for _, _, score in pieces]
        # Penalize an unknown character only once, on its leading byte.
        byte_costs = [
            (byte >> 6 != 2) * (UNKNOWN_PENALTY - scores[-1]) for byte in range(256)
        ]
        cost_type = pa.float32()
    byte_ids = _get_byte_ids(model)
    unk_id = model.trainer_spec.unk_id
    rows = {
        bytes([byte]): (byte_ids.get(byte, unk_id), byte_costs[byte])
        for byte in range(256)
    }
    for (piece_id, text, _), cost in zip(pieces, costs):
        if cost is not None:
            rows[text.encode()] = (piece_id, cost)
    ids, costs = zip(*rows.values())
    if pa.types.is_list(cost_type):
        costs = [[*merges, ID_ENTRY + piece_id] for piece_id, merges in rows.values()]
    return pa.table(
        {
            "piece": list(rows),
            "id": pa.array(ids, pa.int32()),
            "cost": pa.array(costs, cost_type),
        }
    )


def _build_processor_without_normalization(model: ModelProto) -> SentencePieceProcessor:
    model_copy = ModelProto(pieces=model.pieces, trainer_spec=model.trainer_spec)
    model_copy.normalizer_spec.add_dummy_prefix = (
        model_copy.normalizer_spec.remove_extra_whitespaces
    ) = False
    return SentencePieceProcessor(model_proto=model_copy.SerializeToString())


@dataclass(frozen=True, eq=False)
class WordSplitter:
    """Normalizes texts and splits them between any two bytes that are never adjacent in a piece.

    No lattice edge crosses such a boundary, so the resulting words can be encoded independently.

    The Viterbi aggregation is quadratic in word length, so the rare word longer than
    ``MAX_WORD_BYTES`` is split further at piece boundaries, which preserves its best path. Those
    boundaries can depend on the entire word, so they are computed with the sentencepiece library.
    """

    separate: np.ndarray
    space_prefix: bool
    normalizer: SentencePieceProcessor | None
    model_file: bytes

    @classmethod
    def of(cls, model: ModelProto) -> WordSplitter:
        byte_pairs = {
            pair
            for _, text, _ in _iter_normal_pieces(model)
            for pair in pairwise(text.encode())
        }
        is_separable = np.ones(1 << 16, bool)
        is_separable[[first << 8 | second for first, second in byte_pairs]] = False
        spec, normalizer = model.normalizer_spec, None
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            normalizer = SentencePieceProcessor(model_proto=model.SerializeToString())
        space_prefix = spec.add_dummy_prefix and normalizer is None
        return cls(is_separable, space_prefix, normalizer, model.SerializeToString())

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return _build_processor_without_normalization(
            ModelProto.FromString(self.model_file)
        )

    def _inner_cuts(self, word_bytes: np.ndarray) -> np.ndarray:
        """Return the first piece offset in each ``MAX_WORD_BYTES`` chunk, skipping the first chunk."""
        # A word can start or end in the middle of an out-of-vocabulary character.
        first_char_offset = np.argmax(word_bytes >> 6 != 2)
        processor = self._segmenter
        text = word_bytes.tobytes().decode(errors="ignore")
        lengths = [
            (
                1
                if processor.is_byte(processor[piece])
                else len(piece.replace(SPACE_MARK, " ").encode())
            )
            for piece in processor.encode(text, out_type=str)
        ]
        starts = first_char_offset + lengths_to_offsets(np.array(lengths))[:-1]
        return starts[1:][np.diff(starts // MAX_WORD_BYTES) > 0]

    def _normalize(self, texts: pa.Array) -> RaggedArray:
        if self.normalizer is not None:
            texts = pa.array(
                map(self.normalizer.normalize, texts.to_pylist()), pa.string()
            )
        text_bytes = RaggedArray.of_bytes(texts)
        if SPACE_MARK.encode() in text_bytes.values.tobytes():
            text_bytes = RaggedArray.of_bytes(
                pc.replace_substring(texts, SPACE_MARK, " ")
            )
        if not self.space_prefix:
            return text_bytes
        starts = text_bytes.offsets[:-1][text_bytes.lengths > 0]
        offsets = text_bytes.offsets + np.searchsorted(starts, text_bytes.offsets)
        return RaggedArray(np.insert(text_bytes.values, starts, SPACE), offsets)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the words in all texts, and each text's offsets into it."""
        normalized = self._normalize(texts)
        data = normalized.values
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self.separate.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        words, text_offsets = split_texts(normalized, is_boundary)
        long_word_indices = np.flatnonzero(words.lengths > MAX_WORD_BYTES)
        for start, end in zip(
            words.offsets[long_word_indices], words.offsets[long_word_indices + 1]
        ):
            is_boundary[start + self._inner_cuts(data[start:end])] = True
        if len(long_word_indices):
            words, text_offsets = split_texts(normalized, is_boundary)
        return words.to_binary(), text_offsets


@dataclass(frozen=True, eq=False)
class PieceDecoder:
    """Decodes piece ids into text."""

    spellings: RaggedArray
    unknown: int

    @classmethod
    def of(cls, model: ModelProto) -> PieceDecoder:
        """Build a decoder that stores all mid-text surface forms, then all start-of-text forms."""
        surfaces = [b""] * len(model.pieces)
        surfaces[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()
        for byte, piece_id in _get_byte_ids(model).items():
            surfaces[piece_id] = bytes([byte])
        initial_surfaces = list(surfaces)
        spec = model.normalizer_spec
        prefix = " " if spec.add_dummy_prefix or spec.remove_extra_whitespaces else ""
        for piece_id, text, _ in _iter_normal_pieces(model):
            surfaces[piece_id], initial_surfaces[piece_id] = (
                text.encode(),
                text.removeprefix(prefix).encode(),
            )
        return cls(
            RaggedArray.of_bytes(pa.array(surfaces + initial_surfaces)),
            model.trainer_spec.unk_id,
        )

    def spell(self, sequences: pa.ListArray) -> list[str]:
        ids = RaggedArray.of_lists(sequences, self.unknown)
        vocab_size = len(self.spellings) // 2
        row_indices = np.where(
            (ids.values >= 0) & (ids.values < vocab_size), ids.values, self.unknown
        )
        nonempty_positions = np.append(
            np.flatnonzero((self.spellings.lengths > 0)[row_indices]), len(row_indices)
        )
        first_positions = nonempty_positions[
            np.searchsorted(nonempty_positions, ids.offsets[:-1])
        ]
        row_indices[first_positions[first_positions < ids.offsets[1:]]] += vocab_size
        texts = self.spellings.take(row_indices).merge(ids.offsets).to_binary()
        return [text.decode(errors="replace") for text in texts.to_pylist()]
