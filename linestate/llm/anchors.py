"""Anchor hashes (minimizers) that route identical windows of a corpus to the same task.

A window is a fixed-length byte string, and one starts at every offset. Its anchor is the minimum
hash of the n-grams it contains (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical
windows have the same anchor, and adjacent windows usually do too, so a text splits into segments
of windows that share one anchor. Hash collisions add work but never affect the result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestate.llm import arrays
from linestate.llm.runtime import map_batches

_POSITION_MASK = np.uint64(0xFFFF)
_WINDOW_BATCH_SIZE = 1 << 14
_SEGMENTS_PER_BUCKET = 1 << 19

_RUN_DTYPE = np.dtype([("first", "<i4"), ("windows", "<i4")])
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("first", "<i4"),
        ("windows", "<u2"),
        ("recurs", "?"),
    ]
)


class Segments(NamedTuple):
    """Runs of consecutive windows that share an ``anchor``.

    Each run starts at byte offset ``first`` of text ``row``, and ``windows`` is its window count.
    ``recurs`` is true if the anchor occurs at multiple nearby positions, as in periodic text.
    """

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _hash_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    count = len(data) - size + 1
    block_hashes = arrays.mix64(
        arrays.keep_first_bytes(arrays.sliding_uint64(data), size)
    )
    hashes = block_hashes[max(size - 8, 0) :][:count].copy()
    for offset in range(0, size - 8, 8):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += block_hashes[offset : offset + count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _iter_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the window offsets where the anchor position changes, with that position and hash."""
    for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_ngrams(
            data[offset : offset + _WINDOW_BATCH_SIZE + window - 1], anchor_bytes
        )
        keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(keys, window - anchor_bytes + 1)
        starts = np.flatnonzero(arrays.changes(min_keys))
        positions = (min_keys[starts] & _POSITION_MASK).view(np.int64)
        yield np.stack(
            [offset + starts, offset + positions, hashes[positions].view(np.int64)]
        )


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Group all windows of the texts into segments shorter than ``2 * window`` bytes."""
    empty = np.empty((3, 0), np.int64)
    starts, positions, anchors = np.hstack(
        [empty, *_iter_anchor_changes(data, window, anchor_bytes)]
    )
    runs = arrays.run_offsets(anchors)
    is_repeated = positions[runs[:-1]] != positions[runs[1:] - 1]
    starts = starts[runs[:-1]]
    anchors = anchors[runs[:-1]]

    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([starts, offsets, window_ends]), kind="stable")
    boundaries = boundaries[arrays.changes(boundaries)]
    row = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    run = np.searchsorted(starts, boundaries[:-1], side="right") - 1

    max_windows = window - anchor_bytes + 1
    segment_counts = -(-np.diff(boundaries) // max_windows) * (
        boundaries[:-1] < window_ends[row]
    )
    boundary_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    seg_starts = boundaries[boundary_idx] + max_windows * arrays.concat_ranges(
        0, segment_counts
    )
    n_windows = np.minimum(boundaries[boundary_idx + 1] - seg_starts, max_windows)
    row, run = row[boundary_idx], run[boundary_idx]
    return Segments(
        row, seg_starts - offsets[row], n_windows, anchors[run], is_repeated[run]
    )


def slice_chunks(
    chunks: pa.RecordBatch, row: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Slice the selected chunks at byte offsets ``starts`` and return the slices as columns."""
    data, offsets = arrays.flatten_bytes(chunks["content"])
    buffer = data.tobytes()
    buffer_starts = offsets[row] + starts
    spans = map(slice, buffer_starts.tolist(), (buffer_starts + lengths).tolist())
    return {
        "doc_id": chunks["doc_id"].to_numpy()[row],
        "start": chunks["start"].to_numpy()[row] + starts,
        "content": pa.array(map(buffer.__getitem__, spans), pa.binary(), size=len(row)),
    }


def _compare_adjacent(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted values: equal to the previous value, and equal to the next."""
    equals_prev = ~arrays.changes(values)
    return equals_prev, np.roll(equals_prev, -1)


def _bucket_anchor_occurrences(
    chunks: pa.RecordBatch, window: int, anchor_bytes: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack each segment's anchor and position into one row per anchor bucket.

    If an anchor repeats within the batch, only one occurrence has to go to its hash bucket. The
    rest are already flagged as repeated and are distributed evenly to avoid skew from hot anchors.
    """
    segments = find_segments(
        *arrays.flatten_bytes(chunks["content"]), window, anchor_bytes
    )
    anchor_order = np.argsort(segments.anchor)
    equals_prev, equals_next = _compare_adjacent(segments.anchor[anchor_order])
    segments.recurs[anchor_order[equals_prev | equals_next]] = True
    bucket = (segments.anchor % n_buckets).astype(np.int32)
    bucket[anchor_order[equals_prev]] = anchor_order[equals_prev] // 64 % n_buckets

    chunk_keys = [chunks[name].to_numpy()[segments.row] for name in ("doc_id", "start")]
    columns = [
        segments.anchor,
        *chunk_keys,
        segments.first,
        segments.windows,
        segments.recurs,
    ]
    order = np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
    occurrences = np.rec.fromarrays(
        [column[order] for column in columns], _OCCURRENCE_DTYPE
    )
    runs = arrays.run_offsets(bucket[order])
    packed = arrays.to_binary_array(occurrences, runs)
    return pa.record_batch({"bucket": bucket[order[runs[:-1]]], "sightings": packed})


def _filter_repeated_anchors(bucket: pa.Table) -> pa.Table:
    """Return the bucket's segments whose anchor occurs more than once, packed by chunk."""
    records = np.frombuffer(
        b"".join(bucket["sightings"].to_pylist()), _OCCURRENCE_DTYPE
    )
    order = np.argsort(records["anchor"])
    is_repeated = records["recurs"].copy()
    is_repeated[order[np.logical_or(*_compare_adjacent(records["anchor"][order]))]] = (
        True
    )
    doc_id = records["doc_id"][is_repeated]
    start = records["start"][is_repeated].astype(np.int64)
    runs = np.rec.fromarrays(
        [records["first"][is_repeated], records["windows"][is_repeated]], _RUN_DTYPE
    )
    group_starts = np.flatnonzero(arrays.changes(doc_id) | arrays.changes(start))
    packed = arrays.to_binary_array(runs, np.append(group_starts, len(runs)))
    return pa.table(
        {"doc_id": doc_id[group_starts], "start": start[group_starts], "runs": packed}
    )


def _extract_regions(chunks: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract the bytes covered by the listed runs of windows, merging adjacent runs."""
    data, offsets = arrays.flatten_bytes(chunks["runs"].flatten())
    row = np.repeat(
        chunks["runs"].value_parent_indices(), np.diff(offsets) // _RUN_DTYPE.itemsize
    )
    runs = data.view(_RUN_DTYPE)
    starts = row << 32 | runs["first"]
    starts, ends = np.sort(starts), np.sort(starts + runs["windows"])
    is_region_start = starts != np.roll(ends, 1)
    starts = starts[is_region_start]
    ends = ends[np.roll(is_region_start, -1)]
    lengths = ends - starts + window - 1
    return pa.record_batch(
        slice_chunks(chunks, starts >> 32, starts & 0xFFFFFFFF, lengths)
    )


def suspect_regions(chunks_df: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Find candidate duplicate regions: windows whose anchor is not unique across all chunks.

    A chunk is a row of ``doc_id``, ``start`` and binary ``content``. Every window that has a
    duplicate anywhere appears in exactly one of the returned chunks.
    """
    n_windows = F.greatest(F.octet_length("content") - window + 1, F.lit(0))
    n_segments = (
        2
        * (chunks_df.agg(F.sum(n_windows)).first()[0] or 0)
        // (window - anchor_bytes + 2)
    )
    # Assign the same number of buckets to each partition. Hash partitioning so few keys would give
    # some tasks three times as many.
    n_partitions = int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (1 + n_segments // (n_partitions * _SEGMENTS_PER_BUCKET))
    occurrences_df = map_batches(
        chunks_df,
        lambda batch: _bucket_anchor_occurrences(
            batch, window, anchor_bytes, n_buckets
        ),
        "bucket int, sightings binary",
    )
    runs_df = (
        occurrences_df.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_repeated_anchors, "doc_id long, start long, runs binary")
        .groupBy("doc_id", "start")
        .agg(F.collect_list("runs").alias("runs"))
    )
    return map_batches(
        chunks_df.join(runs_df, ["doc_id", "start"]),
        lambda batch: _extract_regions(batch, window),
        "doc_id long, start long, content binary",
    )


def split_into_segments(
    chunks_df: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split chunks into overlapping segments, one per row, with ``anchor`` and ``recurs``."""

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        segments = find_segments(
            *arrays.flatten_bytes(batch["content"]), window, anchor_bytes
        )
        columns = slice_chunks(
            batch, segments.row, segments.first, segments.windows + window - 1
        )
        return pa.record_batch(
            {"anchor": segments.anchor, "recurs": segments.recurs, **columns}
        )

    schema = "anchor long, recurs boolean, doc_id long, start long, content binary"
    return map_batches(chunks_df, split_batch, schema)


def trim_segments(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Trim segments to the runs of windows whose hash is not unique.

    The batch must contain all segments for each of its anchors. As a corpus grows, more segments
    share a short phrase without sharing a full window. Every window that has a duplicate appears
    in exactly one of the returned segments, and input order is preserved.
    """
    data, offsets = arrays.flatten_bytes(segments["content"])
    n_windows = np.diff(offsets) - window + 1
    row, starts = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(n_windows)
    ), arrays.concat_ranges(0, n_windows)
    hashes = _hash_ngrams(data, window)[offsets[row] + starts]
    hash_order = np.argsort(hashes)
    is_repeated = np.empty(len(hashes), bool)
    is_repeated[hash_order] = np.logical_or(*_compare_adjacent(hashes[hash_order]))

    row, starts = row[is_repeated], starts[is_repeated]
    runs = arrays.run_offsets((row << 32 | starts) - np.arange(len(row)))
    row, starts = row[runs[:-1]], starts[runs[:-1]]
    anchor_cols = {name: segments[name].take(row) for name in ("anchor", "recurs")}
    return pa.record_batch(
        anchor_cols | slice_chunks(segments, row, starts, np.diff(runs) + window - 1)
    )
