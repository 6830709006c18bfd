"""Column-wise suffix array construction for a collection of short strings.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (2012). Round j inserts the length-j suffix of every string into the
Burrows-Wheeler transform (BWT) of the collection and updates the longest common prefix (LCP)
lengths of adjacent suffixes. Suffixes are never compared directly.

Each round reads the previous round's file and writes its own sequentially. Apart from a few values
per string, it holds only one bucket in memory: the suffixes whose first symbol is in a given range.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from linestate.llm.arrays import lengths_to_offsets

# Sentinel placed before and after every string. This byte never occurs in UTF-8, and each
# occurrence is treated as a distinct symbol.
END = 255

_PILE_SYMBOLS = 1 << 18


class SuffixArray(NamedTuple):
    """All suffixes in sorted order, with empty suffixes first.

    ``starts`` holds offsets into the terminated text, ``bwt`` the symbol preceding each suffix, and
    ``lcp`` the length of the prefix shared with the previous suffix.
    """

    starts: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray


@dataclass
class _Column:
    """Suffixes inserted in one round, sorted by row, with their LCP to the rows above and below."""

    starts: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def __getitem__(self, index: slice | np.ndarray) -> "_Column":
        return _Column(*(values[index] for values in vars(self).values()))


def add_terminators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert ``END`` around each string, so that string i starts at ``offsets[i] + i + 1``."""
    if END in data:
        raise ValueError(f"the byte {END} is reserved")
    return np.insert(data, offsets, END)


def _merge_bucket(
    source: pa.NativeFile, is_new: np.ndarray, inserted: _Column, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Read a bucket's BWT and LCP and insert the new rows. The LCP gets one trailing pad entry."""
    size, is_old = len(is_new), ~is_new
    bwt = np.empty(size, np.uint8)
    lcp = np.zeros(size + 1, inserted.above.dtype)
    for column in (bwt, lcp[:-1]):
        buffer = source.read_buffer((size - len(symbols)) * column.itemsize)
        column[is_old] = np.frombuffer(buffer, column.dtype)
    bwt[inserted.rows] = symbols
    lcp[inserted.rows + 1] = inserted.below
    lcp[inserted.rows] = inserted.above
    return bwt, lcp


def _extend_in_bucket(
    bwt: np.ndarray,
    lcp: np.ndarray,
    is_new: np.ndarray,
    inserted: _Column,
    counts: np.ndarray,
) -> _Column:
    """Extend each new suffix to the left by its BWT symbol, using only this bucket's rows.

    The extended suffix sorts between the extensions of the nearest rows with the same symbol.
    In the result, ``rows`` is its rank among the bucket's rows with that symbol. ``above`` and
    ``below`` are the LCP with those two rows, or 0 if the bucket has no such row.
    """
    inserted = inserted[np.argsort(bwt[inserted.rows], kind="stable")]
    symbols = bwt[inserted.rows]
    order = np.argsort(bwt, kind="stable")
    slots = np.flatnonzero(is_new.take(order))
    ranks = slots - lengths_to_offsets(counts)[symbols]
    has_above = ranks > 0
    has_below = ranks + 1 < counts[symbols]
    bounds = np.column_stack(
        [order[slots - has_above], inserted.rows, order[slots + has_below]]
    )
    min_lcp = np.minimum.reduceat(lcp[1:], bounds.ravel())
    return _Column(
        inserted.starts - 1, ranks, min_lcp[0::3] * has_above, min_lcp[1::3] * has_below
    )


def _insert_column(
    text: np.ndarray,
    column: _Column,
    symbol_to_bucket: np.ndarray,
    counts: np.ndarray,
    source: pa.NativeFile,
    sink: pa.NativeFile,
) -> _Column:
    """Run one round and return the next column, updating ``counts[bucket, symbol]`` in place."""
    buckets = symbol_to_bucket[text[column.starts]]
    symbols = text[column.starts - 1]
    counts += np.bincount(buckets * 256 + symbols, minlength=counts.size).reshape(
        counts.shape
    )
    bucket_offsets = lengths_to_offsets(counts.sum(axis=1))
    bounds = np.searchsorted(column.rows, bucket_offsets)
    cumulative_counts = np.zeros(256, np.int64)
    parts = []
    for bucket, bucket_counts in enumerate(counts):
        bucket_slice = slice(bounds[bucket], bounds[bucket + 1])
        inserted = column[bucket_slice]
        inserted.rows = inserted.rows - bucket_offsets[bucket]
        is_new = np.zeros(bucket_offsets[bucket + 1] - bucket_offsets[bucket], bool)
        is_new[inserted.rows] = True
        bwt, lcp = _merge_bucket(source, is_new, inserted, symbols[bucket_slice])
        sink.write(bwt)
        sink.write(lcp[:-1])
        part = _extend_in_bucket(bwt, lcp, is_new, inserted, bucket_counts)
        part.rows += cumulative_counts[text[part.starts]]
        cumulative_counts += bucket_counts
        parts.append(vars(part).values())

    next_column = _Column(*map(np.concatenate, zip(*parts)))
    first_symbols = text[next_column.starts]
    next_column.above += next_column.rows > 0
    next_column.below += next_column.rows + 1 < cumulative_counts[first_symbols]
    next_column.rows += (
        bucket_offsets[1] + lengths_to_offsets(cumulative_counts)[first_symbols]
    )
    return next_column[
        np.argsort(first_symbols, kind="stable")[
            : np.count_nonzero(first_symbols != END)
        ]
    ]


def _map_symbols_to_buckets(text: np.ndarray) -> np.ndarray:
    """Return the bucket index for each first symbol. Bucket 0 is reserved for empty suffixes."""
    raw_ids = (
        lengths_to_offsets(np.bincount(text, minlength=256)[: END - 1]) // _PILE_SYMBOLS
    )
    return np.append(np.unique(raw_ids, return_inverse=True)[1] + 1, 0)


def _recover_suffix_starts(bwt: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover suffix offsets by traversing each string backwards via last-to-first (LF) mapping."""
    lf_mapping, starts = np.empty((2, len(bwt)), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        len(ends), len(ends) + len(bwt)
    )
    rows, positions = np.arange(len(ends)), ends
    while len(rows):
        starts[rows] = positions
        is_active = bwt[rows] != END
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
    return starts


def build_suffix_array(text: np.ndarray, file_system: FileSystem) -> SuffixArray:
    """Build the suffix array of one or more strings prepared by ``add_terminators``.

    Intermediate files are written to ``file_system``. The running time is proportional to the
    total length times the length of the longest string.
    """
    boundaries = np.flatnonzero(text == END)
    ends = boundaries[1:]
    num_rounds = int(np.diff(boundaries).max())
    initial_lcp = np.zeros(len(ends), np.min_scalar_type(num_rounds))
    column = _Column(ends, np.arange(len(ends)), initial_lcp, initial_lcp)
    symbol_to_bucket = _map_symbols_to_buckets(text)
    counts = np.zeros((symbol_to_bucket.max() + 1, 256), np.int64)

    file_system.open_output_stream("round-0").close()
    for round_index in range(num_rounds):
        with (
            file_system.open_input_stream(f"round-{round_index}") as source,
            file_system.open_output_stream(f"round-{round_index + 1}") as sink,
        ):
            column = _insert_column(
                text, column, symbol_to_bucket, counts, source, sink
            )
        file_system.delete_file(f"round-{round_index}")

    bwt, lcp = [], []
    with file_system.open_input_stream(f"round-{num_rounds}") as source:
        for size in counts.sum(axis=1):
            bwt.append(np.frombuffer(source.read(size), np.uint8))
            lcp.append(
                np.frombuffer(
                    source.read(size * initial_lcp.itemsize), initial_lcp.dtype
                )
            )
    file_system.delete_file(f"round-{num_rounds}")
    bwt = np.concatenate(bwt)
    return SuffixArray(_recover_suffix_starts(bwt, ends), bwt, np.concatenate(lcp))
