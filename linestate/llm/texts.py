"""Text sanitization, document deduplication and word splitting shared by the corpus operators."""

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.llm.arrays import changes
from linestate.llm.runtime import store

ASCII_WHITESPACE = " \t\n\v\f\r"


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with "" and invalid bytes with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Column | None = None
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``order_by`` value for each id.

    By default, rows are compared column by column. Only the ids are shuffled unless there are
    duplicates.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    max_row = F.max_by(F.struct("*"), F.struct("*") if order_by is None else order_by)
    deduplicated = df.groupBy(id_column).agg(max_row.alias("chosen"))
    return store(deduplicated.select("chosen.*"), "unique-rows")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep the full row with the lexicographically greatest text for each ``doc_id``.

    Ties are broken by the row's string representation.
    """
    order_by = F.struct(
        sanitize_text().alias("text"), F.struct("*").cast("string").alias("printed")
    )
    return deduplicate_by_id(docs, "doc_id", order_by)


def select_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``, then apply ``deduplicate_documents``."""
    return deduplicate_documents(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )


def build_byte_classes(separators: str, apart: str = "") -> bytes:
    """Build a byte class lookup table for ``find_words``.

    ASCII characters in ``separators`` delimit words; runs of those in ``apart`` are separate words.
    """
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in apart else 1
        for byte in range(256)
    )


SPLIT_ON_WHITESPACE = build_byte_classes(ASCII_WHITESPACE)
DROP_PUNCTUATION = build_byte_classes(ASCII_WHITESPACE + string.punctuation)
ISOLATE_PUNCTUATION = build_byte_classes(ASCII_WHITESPACE, apart=string.punctuation)


class WordSpans(NamedTuple):
    """Byte spans of all words in a batch of texts; ``offsets`` delimits the words of each text."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, byte_classes: bytes) -> WordSpans:
    """Find the maximal runs of same-class bytes within each text, excluding separators."""
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes) + b"\0", np.uint8)
    is_boundary = changes(class_ids)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(class_ids[boundaries] != 0)
    starts = boundaries[word_idx]
    return WordSpans(
        starts, boundaries[word_idx + 1] - starts, np.searchsorted(starts, offsets)
    )
