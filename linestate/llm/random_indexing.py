"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Each word has a fixed sparse index vector with +1 or -1 entries derived from its hash. Its context
vector is the sum of its neighbours' index vectors across the corpus. Words are hashed into a fixed
number of slots, so the size of the embedding table is independent of the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linestate.llm import arrays
from linestate.llm.runtime import Batches, map_partitions
from linestate.llm.texts import ISOLATE_PUNCTUATION, find_words, sanitize_text

_INDEX_NONZEROS = 4
_WORD_BATCH_SIZE = 4096


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words, preserving case and treating punctuation runs as words; both signal quality."""
    data, offsets = arrays.flatten_bytes(texts)
    words = find_words(data, offsets, ISOLATE_PUNCTUATION)
    return arrays.hash_spans(data, words.starts, words.lengths), words.offsets


def _slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return ((hashes >> 32) * num_slots >> 32).view(np.int64)


def _accumulate_context_vectors(sums: np.ndarray, texts: pa.Array) -> None:
    """Add the previous and next words' index vectors to each word's row of ``sums``, in place."""
    num_slots, num_dims = sums.shape
    hashes, offsets = _hash_words(texts)
    row_offsets = _slots(hashes, num_slots) * num_dims
    flat_sums = sums.reshape(-1)
    adjacency_mask = np.ones(len(hashes) + 1, np.int64)
    adjacency_mask[offsets] = 0
    for byte_idx in range(_INDEX_NONZEROS):
        hash_byte = (hashes >> 8 * byte_idx).astype(np.uint8)
        dim = (hash_byte >> 1) % num_dims
        sign = 1 - 2 * (hash_byte & 1).view(np.int8)
        np.add.at(
            flat_sums, row_offsets[:-1] + dim[1:], adjacency_mask[1:-1] * sign[1:]
        )
        np.add.at(
            flat_sums, row_offsets[1:] + dim[:-1], adjacency_mask[1:-1] * sign[:-1]
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=-1, keepdims=True), 1e-6)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit vector per hash slot, or zeros if unused in the corpus."""

    table: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, num_slots: int = 1 << 15, num_dims: int = 32
    ) -> "WordVectors":
        """Fit word vectors by summing context vectors over every ``text``.

        The sums are integers, so the result is independent of partitioning. Each task
        pre-aggregates before the shuffle and emits one table, regardless of input size.
        """
        sum_cols = [f"sum_{dim}" for dim in range(num_dims)]

        def sum_contexts(batches: Batches) -> Batches:
            sums = np.zeros((num_slots, num_dims), np.int64)
            for batch in batches:
                _accumulate_context_vectors(sums, batch["text"])
            used_slots = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch(
                [used_slots, *sums[used_slots].T], names=["slot", *sum_cols]
            )

        schema = ", ".join(f"{name} long" for name in ("slot", *sum_cols))
        partial_sums = map_partitions(
            docs.select(sanitize_text().alias("text")), sum_contexts, schema
        )
        used_slots, *sums = map(
            np.asarray, partial_sums.groupBy("slot").sum(*sum_cols).toArrow().columns
        )
        contexts = np.zeros((num_slots, num_dims))
        contexts[used_slots] = np.transpose(sums)
        # Project out the mean direction: frequent words co-occur with everything and add no signal.
        mean_direction = _normalize_rows(contexts.sum(axis=0))
        contexts -= np.outer((contexts * mean_direction).sum(axis=1), mean_direction)
        return cls(_normalize_rows(contexts).astype(np.float32))

    @property
    def pooled_size(self) -> int:
        return 2 * self.table.shape[1] + 3

    def _pool_text(self, slots: np.ndarray) -> np.ndarray:
        num_dims = self.table.shape[1]
        vector_sum = np.zeros(num_dims)
        square_sum = np.zeros(num_dims)
        cosine_sums = np.zeros(2)
        for start in range(0, len(slots), _WORD_BATCH_SIZE):
            with_lookahead = self.table.take(
                slots[start : start + _WORD_BATCH_SIZE + 2], axis=0
            )
            vectors = with_lookahead[:_WORD_BATCH_SIZE]
            vector_sum += np.einsum("ij->j", vectors)
            square_sum += np.einsum("ij,ij->j", vectors, vectors)
            for lag in (1, 2):
                shifted = with_lookahead[lag : lag + _WORD_BATCH_SIZE]
                cosine_sums[lag - 1] += np.einsum(
                    "ij,ij", vectors[: len(shifted)], shifted
                )
        pooled = np.concatenate(
            [vector_sum, square_sum, cosine_sums, [np.linalg.norm(vector_sum)]]
        )
        return pooled / max(len(slots), 1)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into one feature row, or zeros if it has no words.

        The features are the element-wise mean and mean square, the mean cosine similarity at lags
        1 and 2, and the norm of the mean vector, which increases as lexical diversity decreases.
        """
        hashes, offsets = _hash_words(texts)
        slots = _slots(hashes, len(self.table))
        rows = [
            self._pool_text(slots[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return np.reshape(rows, (len(texts), self.pooled_size))
