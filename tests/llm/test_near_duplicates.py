import random

import numpy as np
import pyarrow as pa
import pytest

from linestate.llm import near_duplicates
from linestate.llm.minhash import MinHash, build_shingle_sets
from linestate.llm.near_duplicates import near_duplicate_groups
from linestate.llm.runtime import prepare_workers
from linestate.sources.folders import Folder
from linestate.sources.scratch import create_scratch_folder
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    make_dirty_docs,
)


def make_numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def apply_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 4, 5])
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(size):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["A b", "a\tB", "b a", "É", "é", "a b c d e a b c d e"]
    texts += ["x" * 40, "x" * 39 + "y", "a\0"]
    hashed_sets = build_shingle_sets(pa.array(texts), size)
    reference_sets = [brute_force.build_shingles(text, size) for text in texts]
    overlaps = [
        len(np.intersect1d(left, right))
        for left in hashed_sets
        for right in hashed_sets
    ]
    assert overlaps == [
        len(left & right) for left in reference_sets for right in reference_sets
    ]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize(
    ("shift", "similarity"), [(0, 1), (10, 0.8), (30, 0.5), (90, 0)]
)
def test_estimates_are_corrected_for_chance_collisions(bits, shift, similarity):
    minhash = MinHash(bits=bits)
    texts = [
        make_numbered_words(start, start + 90, f"p{pair}w")
        for pair in range(100)
        for start in (0, shift)
    ]
    signatures = minhash.signatures(
        minhash.minima(build_shingle_sets(pa.array(texts), 1))
    )
    estimates = minhash.estimate(signatures[0::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(similarity, abs=0.02)
    assert estimates.min() >= minhash.least_estimate(similarity)


def assert_matches_brute_force(groups_df, texts, shingle_size):
    expected = brute_force.find_near_duplicates(texts, shingle_size)
    assert {doc_id: tuple(row) for doc_id, row in collect_by_id(groups_df).items()} == {
        doc_id: (doc_id, n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id) in enumerate(expected)
    }


def test_groups_match_brute_force_on_dirty_input(spark):
    long_text = generate_prose(0, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        long_text,
        apply_edits(long_text, 200, 0),
        *(
            make_numbered_words(start, start + 93, "chain")
            for start in (40, 0, 20, 10, 30, 51)
        ),
        make_numbered_words(0, 7),
        make_numbered_words(0, 8),
    ]
    assert_matches_brute_force(
        near_duplicate_groups(make_dirty_docs(spark, texts), shingle_words=4), texts, 4
    )


def test_groups_near_similarity_threshold_are_exact_with_small_tiles(
    spark, many_partitions
):
    texts = [
        apply_edits(generate_prose(1, 110), 1 + seed % 3, seed)
        for seed in range(150, 0, -1)
    ]
    assert_matches_brute_force(
        near_duplicate_groups(documents(spark, texts), tile_shingles=8000), texts, 5
    )


def test_edge_count_is_linear_in_group_size(spark, monkeypatch):
    row_counts = {}
    original_store = near_duplicates.store

    def counting_store(df, purpose):
        stored_df = original_store(df, purpose)
        row_counts[purpose] = row_counts.get(purpose, 0) + stored_df.count()
        return stored_df

    monkeypatch.setattr(near_duplicates, "store", counting_store)
    texts = [f"{generate_prose(2, 200)} copy{number}" for number in range(1000)] + [
        generate_prose(3, 50)
    ] * 1000
    deduplicated_df = near_duplicate_groups(documents(spark, texts)).filter("kept")
    assert sorted(collect_by_id(deduplicated_df)) == [0, 1000]
    assert row_counts["screened"] < 5000 and row_counts["links"] < 5000


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_files(spark):
    prepare_workers(spark)
    scratch_root = Folder(
        spark, create_scratch_folder(spark, "test").rpartition("/")[0]
    )
    initial_entries = set(scratch_root.children())
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    assert not [
        name
        for name in set(scratch_root.children()) - initial_entries
        if "sketches" in name
    ]
