import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linestate.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from linestate.llm.packing_plan import Placement, optimise_configurations, plan_layouts
from linestate.llm.tokenizing import DocumentEncoder
from tests.llm.brute_force import tokenize_documents, packed
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_dirty_docs,
)
from tests.support import collect_sorted_rows


def count_packed_sequences(lengths, capacity, groups=256, small_share=1 / 3):
    """Return the number of packed sequences, asserting that none has gaps or overlaps."""
    lengths = np.sort(lengths).astype(int)
    layouts = plan_layouts(
        np.bincount(lengths, minlength=capacity + 1), groups, small_share
    )
    sequence_lengths = {}
    placements = Placement(layouts).locate(np.arange(len(lengths)))
    for sequence_id, offset, length in sorted(zip(*placements, lengths)):
        assert offset == sequence_lengths.get(sequence_id, 0) <= capacity - length
        sequence_lengths[sequence_id] = offset + length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=200), st.integers(1, 12), st.floats(0, 1))
def test_plan_assigns_each_chunk_exactly_once(lengths, groups, small_share):
    assert (
        sum(lengths) / 40
        <= count_packed_sequences(lengths, 40, groups, small_share)
        <= len(lengths)
    )


def test_configurations_reach_the_optimum_that_greedy_packing_misses():
    # On this input, best-fit decreasing uses 11 sequences for every 9 in the optimal packing.
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert count_packed_sequences(lengths, 100, groups=5, small_share=1) == 1100
    assert count_packed_sequences(lengths, 100, groups=5, small_share=0.2) == 900


def test_configurations_satisfy_capacity_and_demand():
    sizes = np.array([70, 45, 36, 31, 14])
    demand = np.array([5, 97, 610, 395, 211])
    configurations, usage_counts = optimise_configurations(sizes, demand, 100)
    assert (configurations @ sizes <= 100).all()
    assert usage_counts @ configurations == pytest.approx(demand)


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    counts = np.bincount(lengths, minlength=2049) * 100_003
    layouts = plan_layouts(counts, 256, 1 / 3)
    total_tokens = sum(layout.sequences * layout.used() for layout in layouts)
    assert total_tokens == counts @ np.arange(2049) and len(layouts) < 5000
    assert sum(layout.sequences for layout in layouts) < 1.002 * total_tokens / 2048


def test_sequences_contain_all_chunks_of_dirty_input(
    spark, many_partitions, tokenizer_dir
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(0, 9000),
        *[generate_prose(1, 9)] * 40,
    ]
    texts += [generate_prose(seed, seed) for seed in range(40)]
    tokenizer_file = tokenizer_dir / "word_bpe_49k.json"
    chunks_df = tokenize_and_chunk(
        make_dirty_docs(spark, texts),
        DocumentEncoder(spark, tokenizer_file),
        capacity=64,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "-1 AS offset", "'extra' AS rank"), capacity=64
    )

    expected = {
        (doc_id, start // 64): (start, len(chunk), packed(chunk))
        for doc_id, ids in enumerate(tokenize_documents(tokenizer_file, texts))
        for start in range(0, len(ids), 64)
        for chunk in [ids[start : start + 64]]
    }
    assert collect_sorted_rows(packed_df, *chunks_df.columns) == [
        (*key, *chunk) for key, chunk in expected.items()
    ]
    sequences = assemble_sequences(packed_df).collect()
    assert (
        len(sequences) <= 1.02 * sum(length for _, length, _ in expected.values()) / 64
    )
    for sequence in sequences:
        content = b""
        for offset, doc_id, chunk_index in sequence.pieces:
            assert 4 * offset == len(content)
            content += expected.pop((doc_id, chunk_index))[2]
        assert sequence.token_ids == content and len(content) <= 4 * 64
    assert not expected


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    encoder = DocumentEncoder(spark, tokenizer_dir / "word_bpe_49k.json")
    assert (
        pack_chunks(tokenize_and_chunk(documents(spark, []), encoder)).collect() == []
    )


def test_invalid_chunk_length_raises(spark):
    chunks_df = spark.range(3).selectExpr(
        "id AS doc_id", "0 AS piece", "nullif(id * 9, 0) AS length"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, capacity=10)
