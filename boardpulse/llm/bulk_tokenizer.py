"""Batch tokenization with a ``tokenizers`` vocabulary, caching the ids of each distinct word."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from boardpulse.llm.batches import SPACE, RaggedArray, split_texts, lengths_to_offsets
from boardpulse.llm.frequent import lookup_indices

# The cache is cleared once its words exceed this many bytes.
MEMORY_BYTES = 16 << 20
# The library is fastest on strings of about this many words.
WORDS_PER_CALL = 128
# The highest Unicode whitespace code point.
_LAST_SPACE = 0x3000


def _can_split_at_spaces(config: dict) -> bool:
    """Check for a lossless byte-level BPE in which no token spans a word and the next space."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


class BulkTokenizer:
    """Batch equivalent of ``Tokenizer.encode`` without added special tokens, padding or truncation.

    Falls back to encoding whole texts if splitting at spaces is unsafe for the vocabulary.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _can_split_at_spaces(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._ends_in_space = np.zeros((256, 256), bool)
        for space in filter(str.isspace, map(chr, range(_LAST_SPACE + 1))):
            *prefix, last_byte = space.encode()
            self._ends_in_space[prefix[-1] if prefix else slice(None), last_byte] = True
        self._forget()

    @property
    def id_count(self) -> int:
        return len(self._token_bytes)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text produces an empty row."""
        text_bytes = RaggedArray.of_bytes(texts)
        if not self._by_word:
            return self._call_library(text_bytes)
        if self._words.nbytes > MEMORY_BYTES:
            self._forget()
        words, text_offsets = split_texts(
            text_bytes, self._word_starts(text_bytes.values)
        )
        encoded = words.to_binary().dictionary_encode()
        cache_indices = lookup_indices(encoded.dictionary, self._words)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(encoded.dictionary.take(cache_misses))
        return self._ids.take(cache_indices[encoded.indices.to_numpy()]).merge(
            text_offsets
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = RaggedArray(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that follow a non-whitespace character."""
        mask = data == SPACE
        space_indices = np.flatnonzero(mask)
        prev_bytes = [
            data.take(space_indices - distance, mode="clip") for distance in (2, 1)
        ]
        mask[space_indices[self._ends_in_space[prev_bytes[0], prev_bytes[1]]]] = False
        return mask

    def _learn(self, new_words: pa.Array) -> None:
        """Encode concatenated words, split the ids per word by byte offset, and cache them."""
        words = RaggedArray.of_bytes(new_words)
        can_concat = self._word_starts(words.values)[words.offsets[:-1]]
        can_concat[::WORDS_PER_CALL] = False
        strings = words.merge(np.append(np.flatnonzero(~can_concat), len(words)))
        ids = self._call_library(strings).values
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.offsets
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = self._ids.append(RaggedArray(ids, id_offsets))

    def _call_library(self, texts: RaggedArray) -> RaggedArray:
        ids = [
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids
            for text in texts.to_binary().to_pylist()
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(lengths),
        )
