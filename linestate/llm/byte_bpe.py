"""Byte-level BPE with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linestate.llm.runtime import map_column
from linestate.llm.texts import sanitize_text
from linestate.llm.token_ids import TOKEN_ID_DTYPE

# Pre-tokenization pattern for the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MATCH_ALL_PATTERN = r"(?s).+"

# Unicode White_Space characters, equivalent to \s in the split pattern.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_END = re.compile(f"[^{_WHITESPACE}](?=[{_WHITESPACE}])")
_LONG_WHITESPACE_RUN = re.compile(
    f"(?<![{_WHITESPACE}])([{_WHITESPACE}]{{1000,}})(?![^{_WHITESPACE}])"
)


@lru_cache(maxsize=2)
def _build_encoding(rank_lines: bytes, pattern: str) -> tiktoken.Encoding:
    fields = rank_lines.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[tuple[str, str]]:
    """Split a long text into ``(chunk, pattern)`` pairs without changing its tokenization.

    No match crosses from non-whitespace into whitespace, so it is safe to split there. A very long
    whitespace run becomes its own chunk and bypasses the split pattern, whose lookahead would
    overflow the stack of tiktoken's regex engine.
    """
    parts = _LONG_WHITESPACE_RUN.split(text) if len(text) > chunk_chars else [text]
    for index, part in enumerate(parts):
        start = 0
        while word_end := _WORD_END.search(part, start + chunk_chars):
            yield part[start : word_end.end()], SPLIT_PATTERN
            start = word_end.end()
        yield part[start:], _MATCH_ALL_PATTERN if index % 2 else SPLIT_PATTERN


class ByteBpe:
    """Column functions that encode and decode text using a ``.tiktoken`` rank file.

    The file is read on the driver and broadcast, so executors do not need a local copy. Texts
    longer than ``chunk_chars`` characters are encoded in chunks, with identical results. Rows are
    processed independently, so duplicate rows, null ids and extra columns have no effect.
    """

    def __init__(self, spark: SparkSession, rank_file: str, chunk_chars: int = 65_536):
        self._spark = spark
        self._ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
        self._chunk_chars = chunk_chars

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed token ids. Null or empty text produces no tokens.

        There are no special tokens: ``<|endoftext|>`` is encoded as ordinary text.
        """
        ranks = self._ranks
        chunk_chars = self._chunk_chars

        def encode_text(text: str) -> bytes:
            return b"".join(
                np.array(
                    _build_encoding(ranks.value, pattern).encode_ordinary(chunk),
                    TOKEN_ID_DTYPE,
                ).tobytes()
                for chunk, pattern in split_into_chunks(text, chunk_chars)
            )

        def encode_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [encode_text(text) for text in texts.to_pylist()], pa.binary()
            )

        return map_column(self._spark, sanitize_text(text), encode_batch, "binary")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode packed token ids to raw bytes.

        Null input produces empty bytes, and an unknown id raises an error. The result is binary
        because a slice of a token sequence can start or end inside a multi-byte character.
        """
        ranks = self._ranks

        def decode_batch(rows: pa.Array) -> pa.Array:
            decode = _build_encoding(ranks.value, SPLIT_PATTERN).decode_bytes
            decoded = [
                decode(np.frombuffer(row, TOKEN_ID_DTYPE).tolist())
                for row in rows.to_pylist()
            ]
            return pa.array(decoded, pa.binary())

        return map_column(
            self._spark, F.coalesce(token_ids, F.lit(b"")), decode_batch, "binary"
        )
