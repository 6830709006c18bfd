"""Exact substring deduplication of a corpus using suffix arrays.

A suffix array of the whole corpus would not fit in one task, and building it column by column would
take one round per byte of the longest document. The corpus is therefore split into short segments
(``stretches``) so that identical windows fall in segments with the same anchor (see ``anchors``).
Each task builds a suffix array over the segments of a subset of anchors (see ``collection_bwt``).
Identical windows appear as adjacent suffixes whose longest common prefix is at least one window
long, and every occurrence after the first is a duplicate.
"""

import tempfile
from collections.abc import Callable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.llm import arrays
from linestate.llm.anchors import split_into_segments, suspect_regions, trim_segments
from linestate.llm.collection_bwt import build_suffix_array, add_terminators
from linestate.llm.files import work_folder
from linestate.llm.runtime import (
    Batches,
    map_batches,
    map_column,
    map_partitions,
    hint_shuffle_hash,
    store,
    stores_only_result,
)
from linestate.llm.texts import (
    deduplicate_documents,
    select_deduplicated_texts,
    sanitize_text,
)
from linestate.operators.grouping import hash_salt

MAX_WINDOW_BYTES = 4096

_SALTS = 64
_SPANS = "array<struct<start: long, end: long>>"


def _find_repeats_in_block(
    stretches: pa.RecordBatch, window: int, fs: FileSystem
) -> pa.RecordBatch:
    """Return the runs of windows that duplicate an earlier window in these segments."""
    stretches = stretches.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = arrays.flatten_bytes(stretches["content"])
    suffixes = build_suffix_array(add_terminators(data, offsets), fs)

    group_offsets = np.append(np.flatnonzero(suffixes.lcp < window), len(suffixes.lcp))
    earliest = np.repeat(
        np.minimum.reduceat(suffixes.starts, group_offsets[:-1]), np.diff(group_offsets)
    )
    repeats = np.sort(suffixes.starts[suffixes.starts != earliest])

    run_offsets = arrays.run_offsets(repeats - np.arange(len(repeats)))
    run_starts = repeats[run_offsets[:-1]]
    segment_starts = offsets + np.arange(len(offsets)) + 1
    row_idx = np.searchsorted(segment_starts, run_starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": stretches["doc_id"].to_numpy()[row_idx],
            "start": stretches["start"].to_numpy()[row_idx]
            + run_starts
            - segment_starts[row_idx],
            "windows": np.diff(run_offsets),
        }
    )


def _filter_shared_anchors(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Drop segments whose anchor occurs only once, since they cannot contain duplicate windows."""
    group_sizes = np.diff(arrays.run_offsets(stretches["anchor"].to_numpy()))
    recurs = stretches["recurs"].to_numpy(zero_copy_only=False)
    return stretches.filter(np.repeat(group_sizes > 1, group_sizes) | recurs)


def _is_duplicate_segment(stretches: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the segments whose content is identical to an earlier segment's."""
    content_ids = stretches["content"].dictionary_encode().indices.to_numpy()
    order = np.lexsort(
        [stretches["start"].to_numpy(), stretches["doc_id"].to_numpy(), content_ids]
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~arrays.changes(content_ids[order])
    return is_duplicate


def _search_block(stretches: pa.RecordBatch, window: int) -> Batches:
    """Yield the runs of repeated windows in a block of complete anchor groups.

    Suffix array construction rewrites its symbols in every round, so segments are trimmed and
    then deduplicated first. The per-round files are private to this task, so they are written to
    the executor's local disk instead of shared storage.
    """
    trimmed = trim_segments(stretches, window)
    is_duplicate = _is_duplicate_segment(trimmed)
    if duplicates := trimmed.filter(is_duplicate):
        window_counts = (
            np.diff(arrays.flatten_bytes(duplicates["content"])[1]) - window + 1
        )
        yield duplicates.select(["doc_id", "start"]).append_column(
            "windows", pa.array(window_counts)
        )
    if candidates := _filter_shared_anchors(trimmed.filter(~is_duplicate)):
        with work_folder(Path(tempfile.gettempdir()).as_uri()) as fs:
            repeats = _find_repeats_in_block(candidates, window, fs)
        yield repeats


def _search_with_suffix_arrays(
    stretches: DataFrame, window: int, block_stretches: int
) -> DataFrame:
    def search_blocks(batches: Batches) -> Batches:
        candidates = map(
            _filter_shared_anchors,
            arrays.rebatch_by_key(batches, "anchor", block_stretches),
        )
        for block in arrays.rebatch_by_key(candidates, "anchor", block_stretches):
            yield from _search_block(block, window)

    by_anchor = stretches.repartition("anchor").sortWithinPartitions("anchor")
    return map_partitions(
        by_anchor, search_blocks, "doc_id long, start long, windows long"
    )


def _to_window_runs(segments: DataFrame, window: int, sign: int) -> DataFrame:
    window_count = (F.octet_length("content") - window + 1).cast("long")
    return segments.select("doc_id", "start", (sign * window_count).alias("windows"))


def _find_repeated_windows(
    segments: DataFrame, window: int, anchor_bytes: int, block_stretches: int
) -> DataFrame:
    """Return signed runs that sum to the repeated windows; a negative count subtracts its run.

    Identical segments are deduplicated to their first occurrence before suffix array construction,
    so any number of copies is combined map-side. An anchor that still has more segments than fit
    in a block is a skewed key, caused by a short phrase that appears in many contexts. Its segments
    are reprocessed with whole windows as anchors, which distinct windows share only by collision.
    """
    candidates = store(
        suspect_regions(segments, window, anchor_bytes), "suspect-regions"
    )
    distinct_segments = store(
        split_into_segments(candidates, window, anchor_bytes)
        .groupBy("anchor", "content")
        .agg(F.min(F.struct("doc_id", "start", "recurs")).alias("earliest"))
        .select("anchor", "earliest.*", "content"),
        "distinct-stretches",
    )
    runs = [
        _to_window_runs(candidates, window, +1),
        _to_window_runs(distinct_segments, window, -1),
    ]

    skewed_anchors = (
        distinct_segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > block_stretches)
    )
    salted_anchors = store(
        skewed_anchors.withColumn("salt", F.explode(F.lit(list(range(_SALTS))))),
        "crowded",
    )
    if anchor_bytes < window and not salted_anchors.isEmpty():
        salt = F.pmod(hash_salt("doc_id") + hash_salt("start"), F.lit(_SALTS))
        joined = distinct_segments.withColumn("salt", salt).join(
            salted_anchors, ["anchor", "salt"], "left"
        )
        skewed_segments = store(
            joined.filter("count IS NOT NULL").select(segments.columns),
            "crowded-stretches",
        )
        runs.append(
            _find_repeated_windows(skewed_segments, window, window, block_stretches)
        )
        distinct_segments = joined.filter("count IS NULL").select(
            distinct_segments.columns
        )
    return reduce(
        DataFrame.union,
        runs,
        _search_with_suffix_arrays(distinct_segments, window, block_stretches),
    )


def _merge_runs_into_spans(documents: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Sum each document's signed runs and merge the remaining windows into byte spans."""
    runs = documents["runs"].flatten()
    row_idx = documents["runs"].value_parent_indices().to_numpy()
    window_counts = runs.field("windows")
    starts = row_idx << 32 | runs.field("start").to_numpy()
    boundaries = np.concatenate([starts, starts + np.abs(window_counts)])
    order = np.argsort(boundaries)
    coverage = np.cumsum(
        np.concatenate([np.sign(window_counts), -np.sign(window_counts)])[order]
    )
    boundaries = boundaries[order]
    repeated_idx = np.flatnonzero(
        (coverage[:-1] > 0) & (boundaries[:-1] < boundaries[1:])
    )
    starts = boundaries[repeated_idx]
    ends = boundaries[repeated_idx + 1] + window - 1

    is_span_start = starts > np.append(-1, ends[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    offsets = np.searchsorted(starts >> 32, np.arange(len(documents) + 1))
    return documents.select(["doc_id"]).append_column(
        "spans", arrays.to_list_array(spans, offsets)
    )


@stores_only_result
def find_repeated_spans(
    docs: DataFrame, window: int = 100, block_stretches: int = 8192
) -> DataFrame:
    """Return the ``doc_id`` and the UTF-8 byte ``spans`` to remove for each document with repeats.

    A byte is removed if it is part of a ``window``-byte substring that also starts earlier, either
    in a document with a smaller id or in the same document (overlaps included). Substrings are
    matched against the original input and never cross document boundaries. Spans are maximal,
    sorted ascending, and have an exclusive ``end``. ``block_stretches`` limits task memory and
    does not affect the result.

    Null and short texts have no spans. Rows with a null id are dropped, and duplicate ids resolve
    to the lexicographically greatest text. Other columns are ignored. A long text is distributed
    across tasks like many short ones. Empty input returns no rows.
    """
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"a window has from 1 to {MAX_WINDOW_BYTES} bytes")
    segments = select_deduplicated_texts(docs).selectExpr(
        "doc_id", "0L AS start", "binary(text) AS content"
    )
    runs = _find_repeated_windows(
        segments, window, max(1, window * 32 // 100), block_stretches
    )
    runs_by_doc = runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs")
    )
    spans = map_batches(
        runs_by_doc,
        lambda batch: _merge_runs_into_spans(batch, window),
        f"doc_id long, spans {_SPANS}",
    )
    return spans.filter(F.size("spans") > 0)


def _iter_remaining_parts(documents: pa.StructArray) -> Iterator[list[bytes]]:
    for document in documents.to_pylist():
        content = document["content"]
        bounds = [
            0,
            *(bound for span in document["spans"] for bound in span.values()),
            len(content),
        ]
        yield [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _concat_remaining_bytes(documents: pa.StructArray) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _iter_remaining_parts(documents)], pa.binary()
    )


def _decode_remaining_text(documents: pa.StructArray) -> pa.Array:
    """Decode each part separately so that two partial characters cannot merge into a new one."""
    texts = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_remaining_parts(documents)
    ]
    return pa.array(texts, pa.string())


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 100,
    block_stretches: int = 8192,
    details: bool = True,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document's ``text``.

    If a span starts or ends inside a character, the whole character is dropped to keep the text
    valid UTF-8. Null text stays null. With ``details``, the ``removed_spans`` and byte-exact
    ``kept_bytes`` columns are added or replaced; all other columns pass through. Rows are
    deduplicated by id, keeping the lexicographically greatest text, and null ids are dropped.
    """
    repeated_spans = find_repeated_spans(docs, window, block_stretches)
    unique_docs = deduplicate_documents(docs).select(
        "doc_id", F.struct("*").alias("row")
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")
    text = sanitize_text("row.text")
    has_spans = F.col("spans").isNotNull()
    udf_input = F.struct(
        F.when(has_spans, text).otherwise("").cast("binary").alias("content"), spans
    )

    def remove_spans(
        transform: Callable[[pa.StructArray], pa.Array], result_type: str
    ) -> Column:
        """Apply ``transform``, sending text to Python only if it has spans to remove."""
        remaining = map_column(docs.sparkSession, udf_input, transform, result_type)
        return F.when(has_spans, remaining).otherwise(text.cast(result_type))

    updates = {
        "text": F.when(
            F.col("row.text").isNotNull(),
            remove_spans(_decode_remaining_text, "string"),
        )
    }
    if details:
        updates["removed_spans"] = spans
        updates["kept_bytes"] = remove_spans(_concat_remaining_bytes, "binary")
    columns = {name: F.col("row")[name] for name in docs.columns} | updates
    joined = unique_docs.join(hint_shuffle_hash(repeated_spans), "doc_id", "left")
    return joined.select([value.alias(name) for name, value in columns.items()])
