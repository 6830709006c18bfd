import math
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linestate.llm.maxscore import ShardIndex, quantize, top_k_search
from linestate.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.support import collect_sorted_rows, run_duckdb_query

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPARSE_VECTOR_STRATEGY = st.dictionaries(st.integers(0, 7), st.integers(-4, 4))


def build_shard_index(vectors):
    list_type = pa.list_(pa.int64())
    terms = pa.array([list(vector) for vector in vectors], list_type)
    weights = pa.array([list(vector.values()) for vector in vectors], list_type)
    return ShardIndex(
        pa.table({"vec_id": range(len(vectors)), "terms": terms, "weights": weights})
    )


def search(index, query, k):
    result = index.search(
        np.array(list(query), int), np.array(list(query.values()), int), k
    )
    return list(zip(*(values.tolist() for values in result)))


def brute_force_top_k(vectors, query, k):
    scores = [
        (vec_id, sum(weight * vector.get(term, 0) for term, weight in query.items()))
        for vec_id, vector in vectors
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SPARSE_VECTOR_STRATEGY, min_size=1, max_size=30),
    SPARSE_VECTOR_STRATEGY,
    st.integers(1, 8),
)
def test_pruning_is_exact_with_ties_negative_weights_and_missing_terms(
    vectors, query, k
):
    assert search(build_shard_index(vectors), query, k) == brute_force_top_k(
        enumerate(vectors), query, k
    )


def test_search_skips_most_postings_of_low_weight_terms():
    vectors = [
        {0: 1 + n % 3, 1: 1} | ({} if n % 100 else {2: 50 + n % 7}) for n in range(5000)
    ]
    index = build_shard_index(vectors)
    query = {0: 1, 1: 1, 2: 1}
    assert search(index, query, 5) == brute_force_top_k(enumerate(vectors), query, 5)
    assert index.postings_read < 200


def test_merged_shards_and_blocks_match_brute_force_on_dirty_input(
    spark, many_partitions
):
    rng = random.Random(0)
    valid_vectors = [[rng.uniform(-0.05, 0.05) for _ in range(4)] for _ in range(60)]
    valid_vectors += [valid_vectors[0]] * 30 + [[], [0.5], [0.0] * 4]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (None, [9.0]),
        (0, valid_vectors[0]),
        (1, [-9.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    vectors_df = quantize(embeddings_df.selectExpr("*", "1 AS terms")).selectExpr(
        "*", "1 AS shard"
    )
    result_df = top_k_search(
        vectors_df, vectors_df, k=7, shard_postings=150, block_postings=400
    )

    quantized_vectors = [
        {i: math.floor(64 * x) for i, x in enumerate(vector)}
        for vector in valid_vectors
    ]
    expected = []
    for query_id, query in enumerate(quantized_vectors):
        hits = brute_force_top_k(
            [pair for pair in enumerate(quantized_vectors) if pair[0] != query_id],
            query,
            7,
        )
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(hits, start=1)]
    assert collect_sorted_rows(result_df) == expected


def test_empty_or_single_vector_input_returns_no_rows(spark):
    for rows in ([], [(0, [1.0])]):
        vectors_df = quantize(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
        assert top_k_search(vectors_df, vectors_df).collect() == []


def test_nearest_embeddings_matches_reference_sql(spark, small_dir):
    columns, expected = run_duckdb_query(small_dir, NEAREST_EMBEDDINGS_SQL)
    result_df = nearest_embeddings(spark, small_dir)
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        columns,
        sorted(expected),
    )
