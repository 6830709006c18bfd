"""Whole-document encoding with the ``tokenizers`` library, for the token store and for packing."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linestate.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from linestate.llm.texts import ASCII_WHITESPACE
from linestate.llm.token_ids import TOKEN_ID_DTYPE

_VISIBLE, _LETTER, _NEVER = 1, 2, 3

_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 4096

# Mixes words, punctuation, digits and whitespace to cover the boundaries tokenizers split on.
_PROBE_TEXT = "It's x1, e.g. a-b.\nWe'll see:\n\n\t(Über)  naïve 12 345 of the  end!\r\nhttp://a.b/c_d "


def _build_end_class_table() -> np.ndarray:
    """Classify each byte pair by the character it definitely ends: letter, visible or neither."""
    table = np.zeros((256, 256), np.uint8)
    # These bytes can end a multi-byte character, but never a whitespace character.
    table[:, np.setdiff1d(np.arange(0x8B, 0xC0), [0x9F, 0xA0, 0xA8, 0xA9, 0xAF])] = (
        _VISIBLE
    )
    table[:, ord("!") : ord("~") + 1] = _VISIBLE
    for char in map(chr, range(0x800)):
        if char.lower().isalpha():
            table[(..., *char.encode())] = _LETTER
    return table.T.ravel()


def _required_end_class(char: str) -> int:
    """Return the minimum class the preceding character needs for a word boundary at this byte."""
    if char in ASCII_WHITESPACE:
        return _VISIBLE
    return _LETTER if char.isascii() and not char.isalpha() else _NEVER


_END_CLASS_TABLE = _build_end_class_table()
_REQUIRED_END_CLASS = bytes(_required_end_class(chr(byte)) for byte in range(256))


def _find_word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    padded = b"".join([b"  ", data, b" "])
    end_classes = _END_CLASS_TABLE.take(
        np.ndarray(len(data) + 1, "<u2", padded, strides=1)
    )
    is_boundary = end_classes >= np.frombuffer(
        padded.translate(_REQUIRED_END_CLASS), np.uint8, offset=2
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordwiseTokenizer:
    """Tokenizer that caches token ids per word, avoiding most encoding work on natural language.

    This is exact for tokenizers that split between a letter and a non-letter ASCII character and
    at the start of whitespace, as the GPT-2 and CLIP families do. Falls back to encoding whole
    texts if word-by-word encoding changes the result for a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._by_word = True
        ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._by_word = (
            ids.tobytes() == self._packed_ids(pa.array([_PROBE_TEXT]))[0].as_py()
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        ids_per_word = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(ids_per_word), TOKEN_ID_DTYPE)
        return to_binary_array(
            ids, lengths_to_offsets([len(word_ids) for word_ids in ids_per_word])
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, encoding and storing any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_idx = pc.index_in(self._words, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx.drop_null()] = pc.indices_nonzero(input_idx.is_valid())
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        chunks = [
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._ids = pa.concat_arrays([self._ids, *map(self._packed_ids, chunks)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_idx)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, offsets = flatten_bytes(texts)
        word_offsets = _find_word_offsets(data, offsets) if self._by_word else offsets
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        packed, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            packed.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> WordwiseTokenizer:
    # Each task has one core, but by default the library starts a thread for every core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordwiseTokenizer(definition)


class DocumentEncoder:
    """Encodes documents with a broadcast tokenizer file and appends an end-of-document token.

    No other special tokens are added, and special token strings in the input are treated as
    ordinary text.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int = 0):
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text("utf-8")
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all documents and the offset of each document."""
        ids, offsets = _get_worker_tokenizer(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )
