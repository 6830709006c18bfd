"""Pack tokenized documents into training sequences, splitting only those that exceed capacity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestate.llm.arrays import to_binary_array, concat_ranges
from linestate.llm.packing_plan import Placement, plan_layouts
from linestate.llm.runtime import map_batches, store
from linestate.llm.texts import select_deduplicated_texts
from linestate.llm.tokenizing import DocumentEncoder
from linestate.operators.numbering import number_rows

SEQUENCE_TOKENS = 2048


def tokenize_and_chunk(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each ``text`` and split it into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length`` and packed ``token_ids``. Null or empty text produces one
    chunk containing only the end token. Rows with a null ID are dropped, and duplicate IDs keep
    the lexicographically greatest text. Other columns are ignored. Empty input returns no rows.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder.encode(batch["text"])
        chunk_counts = -(-np.diff(offsets) // capacity)
        chunk_idx = concat_ranges(0, chunk_counts)
        bounds = np.append(
            np.repeat(offsets[:-1], chunk_counts) + chunk_idx * capacity, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": np.diff(bounds),
                "token_ids": to_binary_array(token_ids, bounds),
            }
        )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(select_deduplicated_texts(docs), chunk_batch, schema)


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )
    return counts


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    num_groups: int = 256,
    small_chunk_ratio: float = 1 / 3,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from ``tokenize_and_chunk``.

    A single plan for the whole corpus is built from the length histogram, which has at most
    ``capacity`` rows. Large chunk lengths are rounded up within ``num_groups`` equal-count groups
    and packed by linear programming; small chunks fill the remaining space by best fit. Chunks
    are mapped to slots by rank, which avoids task skew when one length is very common.

    Sequences are numbered from 0 and have no gaps. Length ties are broken by ``doc_id`` and
    ``piece``, so the result is independent of partitioning. Existing ``sequence_id`` and
    ``offset`` columns are replaced; other columns pass through. Empty input returns no rows.
    """
    chunks = store(chunks.drop("sequence_id", "offset"), "pieces")
    layouts = plan_layouts(
        _compute_length_histogram(chunks, capacity), num_groups, small_chunk_ratio
    )
    placement_bc = chunks.sparkSession.sparkContext.broadcast(Placement(layouts))

    def assign_slots(batch: pa.RecordBatch) -> pa.RecordBatch:
        sequence_ids, offsets = placement_bc.value.locate(batch["rank"].to_numpy() - 1)
        columns = [batch["doc_id"], batch["piece"], sequence_ids, offsets]
        return pa.record_batch(
            columns, names=["doc_id", "piece", "sequence_id", "offset"]
        )

    sort_cols = ["length", "doc_id", "piece"]
    ranked = number_rows(chunks.select(sort_cols), "rank", sort_cols)
    assignments = map_batches(
        ranked, assign_slots, "doc_id long, piece int, sequence_id long, offset long"
    )
    return chunks.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return the concatenated ``token_ids`` and chunk metadata (``pieces``) per ``sequence_id``."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "token_ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.transform("parts", lambda chunk: chunk.dropFields("token_ids")).alias(
            "pieces"
        ),
    )
