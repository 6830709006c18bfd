"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

A vector is a row of ``vec_id``, distinct ``terms`` and their ``weights``, all integers. Weights may
be negative. Sparse vectors such as impact-weighted terms can be used directly; ``quantize``
converts dense embeddings to this format, with one term per dimension.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linestate.llm.arrays import run_offsets
from linestate.llm.runtime import prepare_workers, store
from linestate.llm.texts import deduplicate_by_id
from linestate.operators.grouping import hash_salt

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)

# The top 1 / _SEED_DIVISOR of a query's terms are traversed to seed the pruning threshold.
_SEED_DIVISOR = 3


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each component x of ``embedding`` to the weight ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    return embeddings.where(
        F.forall(components, lambda x: F.abs(x) < float("inf"))
    ).select(
        "vec_id",
        F.transform(components, lambda _, index: index).alias("terms"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("weights"),
    )


class ShardIndex:
    """Inverted index over one shard, with the minimum and maximum weight of each posting list.

    Vectors are assigned ordinals in id order. A posting list that contains every vector, as with
    dense embeddings, is indexed directly by ordinal without a binary search.
    """

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("vec_id")
        self._ids = vectors["vec_id"].to_numpy()
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        term_order = np.argsort(terms, kind="stable")
        self._members = pc.list_parent_indices(vectors["terms"]).to_numpy()[term_order]
        self._weights = pc.list_flatten(vectors["weights"]).to_numpy()[term_order]
        self._offsets = run_offsets(terms[term_order])
        starts = self._offsets[:-1]
        self._terms = terms[term_order[starts]]
        self._extremes = np.stack(
            [
                ufunc.reduceat(self._weights, starts)
                for ufunc in (np.minimum, np.maximum)
            ]
        )
        self.postings_read = 0

    def _traverse(self, postings: slice, weight: int, scores: np.ndarray) -> None:
        """Add a term's contribution to the score of every vector in its posting list."""
        ordinals = self._members[postings]
        self.postings_read += len(ordinals)
        scores[... if len(ordinals) == len(scores) else ordinals] += (
            weight * self._weights[postings]
        )

    def _probe(self, postings: slice, candidates: np.ndarray) -> np.ndarray:
        """Look up a term's weight for each candidate, returning 0 where it is absent."""
        ordinals = self._members[postings]
        weights = self._weights[postings]
        self.postings_read += len(candidates)
        if len(ordinals) == len(self._ids):
            return weights[candidates]
        positions = np.minimum(np.searchsorted(ordinals, candidates), len(ordinals) - 1)
        return np.where(ordinals[positions] == candidates, weights[positions], 0)

    def _plan(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list[tuple[slice, int]], list[int]]:
        """Return (postings, weight) pairs by descending score bound and the bounds' suffix sums."""
        term_idx = np.searchsorted(self._terms, terms)
        is_active = (np.searchsorted(self._terms, terms, side="right") > term_idx) & (
            weights != 0
        )
        term_idx = term_idx[is_active]
        weights = weights[is_active]
        if (
            np.abs(self._extremes[:, term_idx] * weights.astype(float))
            .max(axis=0)
            .sum()
            >= 2**63
        ):
            raise OverflowError("the weights are too large for 64-bit scores")
        upper_bounds = (self._extremes[:, term_idx] * weights).max(axis=0, initial=0)
        order = np.argsort(-upper_bounds, kind="stable")
        spans = map(
            slice, self._offsets[term_idx[order]], self._offsets[term_idx[order] + 1]
        )
        remaining_bounds = np.cumsum(upper_bounds[order][::-1])[::-1]
        return list(zip(spans, weights[order].tolist())), [
            *remaining_bounds.tolist(),
            0,
        ]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, breaking ties by smallest id.

        The top vectors on the highest-bound terms are fully scored, and their minimum score becomes
        the threshold. The lowest-bound terms, whose bounds sum to less than it, are non-essential:
        their posting lists are only probed, and only for vectors that can still reach the threshold.
        """
        query, remaining_bounds = self._plan(terms, weights)
        k = min(k, len(self._ids))
        scores = np.zeros(len(self._ids), np.int64)
        cursor = -(-len(query) // _SEED_DIVISOR)
        for postings, weight in query[:cursor]:
            self._traverse(postings, weight, scores)

        seeds = np.argpartition(scores, -k)[-k:]
        residual = sum(
            weight * self._probe(postings, seeds) for postings, weight in query[cursor:]
        )
        threshold = int((scores[seeds] + residual).min())
        while cursor < len(query) and remaining_bounds[cursor] >= threshold:
            self._traverse(*query[cursor], scores)
            cursor += 1

        candidates = np.flatnonzero(scores >= threshold - remaining_bounds[cursor])
        scores = scores[candidates]
        for (postings, weight), bound in zip(
            query[cursor:], remaining_bounds[cursor + 1 :]
        ):
            scores += weight * self._probe(postings, candidates)
            competitive = (scores >= threshold - bound).nonzero()
            candidates = candidates[competitive]
            scores = scores[competitive]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self._ids[candidates[top_k]], scores[top_k]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("terms").cast("array<long>"),
        F.col("weights").cast("array<long>"),
    )
    num_terms = F.array_size("terms")
    is_valid = (
        (F.array_size("weights") == num_terms)
        & (F.array_size(F.array_compact("weights")) == num_terms)
        & (F.array_size(F.array_distinct(F.array_compact("terms"))) == num_terms)
    )
    return deduplicate_by_id(store(typed_vectors, "vectors").where(is_valid), "vec_id")


def _compute_num_partitions(
    vectors: DataFrame, target_postings: int, row_overhead: int
) -> int:
    total_postings = (
        vectors.agg(F.sum(F.array_size("terms") + row_overhead)).first()[0] or 1
    )
    return -(-total_postings // target_postings)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1).cast("long"))
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    exclude_self: bool = True,
    shard_postings: int = 1 << 20,
    block_postings: int = 1 << 17,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors are hash-partitioned by id into shards of about ``shard_postings`` weights, and queries
    into blocks of about ``block_postings``. Each (shard, block) tile is searched in a single task,
    and the per-shard results are merged. Neither side is broadcast, and duplicate vectors do not
    cause skew.

    Ties are broken by smallest ``vec_id``. Vectors that share no term with the query score 0 and
    are still ranked; if there are fewer than ``k`` vectors, all are returned. ``exclude_self``
    skips the vector with the query's own id. Rows with any null, duplicate terms or mismatched
    array lengths are dropped; duplicate ids resolve to the greatest row. Other columns are ignored,
    and the result is empty if either input is empty. Scores that overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard):
            return _HITS_SCHEMA.empty_table()
        index = ShardIndex(shard)
        hits = [np.empty((3, 0), np.int64)]
        query_ids = block["vec_id"].to_numpy()
        for query_id, terms, weights in zip(
            query_ids, block["terms"], block["weights"]
        ):
            query = terms.values.to_numpy(), weights.values.to_numpy()
            result = index.search(*query, k + exclude_self)
            hits.append(np.stack([np.full_like(result[0], query_id), *result]))
        return pa.table(list(np.hstack(hits)), schema=_HITS_SCHEMA)

    prepare_workers(vectors.sparkSession)
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    num_shards = _compute_num_partitions(vectors, shard_postings, 1)
    num_blocks = _compute_num_partitions(queries, block_postings, k)
    tiled_inputs = [
        vectors.withColumns(
            {
                "shard": hash_salt("vec_id", num_shards),
                "block": _explode_partition_ids(num_blocks),
            }
        ),
        queries.withColumns(
            {
                "shard": _explode_partition_ids(num_shards),
                "block": hash_salt("vec_id", num_blocks),
            }
        ),
    ]
    # Tiles are small but compute-heavy, so the task count must not be derived from data size.
    num_tasks = min(
        num_shards * num_blocks,
        64 * vectors.sparkSession.sparkContext.defaultParallelism,
    )
    vector_groups, query_groups = (
        df.repartition(num_tasks, "shard", "block").groupBy("shard", "block")
        for df in tiled_inputs
    )
    hits = vector_groups.cogroup(query_groups).applyInArrow(
        search_shard, from_arrow_schema(_HITS_SCHEMA)
    )
    if exclude_self:
        hits = hits.where(F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
