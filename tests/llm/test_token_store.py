from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark import TaskContext

from linestate.llm import addressable_codes
from linestate.llm.addressable_codes import AddressableCodes
from linestate.llm.token_store import read_token_store, lookup_tokens, write_token_store
from linestate.llm.tokenizing import DocumentEncoder
from tests.llm.brute_force import tokenize_documents, packed
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_dirty_docs,
)
from tests.support import collect_sorted_rows


@example_settings(deadline=None)
@given(st.integers(0, 3000), st.integers(1, 32), st.integers(0, 99))
def test_values_round_trip_with_full_decode_and_random_access(count, bits, seed):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(2**bits, size=count) >> rng.integers(bits, size=count)
    ).astype(np.uint32)
    codes = AddressableCodes(addressable_codes.encode(values))
    positions = rng.permutation(count)
    assert codes.all().tolist() == values.tolist()
    assert codes.at(positions).tolist() == values[positions].tolist()


def test_mostly_small_values_compress_using_multiple_levels():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 100_000), 50_000).astype(
        np.uint32
    )
    assert len(addressable_codes.find_optimal_widths(values)) > 2
    assert 8 * len(addressable_codes.encode(values)) < 8.5 * len(values)


def test_out_of_range_position_and_truncated_file_raise():
    encoded = addressable_codes.encode(np.arange(1000, dtype=np.uint32))
    for position in (-1, 1000):
        with pytest.raises(IndexError):
            AddressableCodes(encoded).at([position])
    with pytest.raises(ValueError, match="cut off"):
        AddressableCodes(encoded[:-8])


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


def test_dirty_corpus_round_trips_with_task_retries(
    spark, many_partitions, tokenizer_file, tmp_path, settings
):
    class FlakyEncoder(DocumentEncoder):
        batches = 0

        def encode(self, texts):
            self.batches += 1
            if self.batches > 1 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            return super().encode(texts)

    settings("spark.sql.shuffle.partitions", "2")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(seed, 9 * seed) for seed in range(30)),
    ]
    path = str(tmp_path / "a store")
    encoder = FlakyEncoder(spark, tokenizer_file)
    write_token_store(make_dirty_docs(spark, texts), path, encoder, shard_tokens=500)

    token_ids = tokenize_documents(tokenizer_file, texts)
    offsets = list(accumulate(map(len, token_ids), initial=0))
    expected = list(zip(range(len(texts)), offsets, map(packed, token_ids)))
    assert collect_sorted_rows(read_token_store(spark, path)) == expected
    shards = sorted(
        (file.name,) for file in (tmp_path / "a store" / "shards").iterdir()
    )
    assert (
        shards == collect_sorted_rows(spark.read.parquet(f"{path}/manifest"), "shard")
        and len(shards) > 5
    )

    stream = [
        (doc_id, token) for doc_id, tokens in enumerate(token_ids) for token in tokens
    ]
    valid_positions = [0, 0, *range(1, len(stream), 331), len(stream) - 1]
    positions_df = spark.createDataFrame(
        [(p,) for p in (*valid_positions, None, -1, len(stream))], "position long"
    )
    assert collect_sorted_rows(lookup_tokens(positions_df, path)) == [
        (position, *stream[position]) for position in valid_positions
    ]


def test_empty_store_can_be_read_but_not_overwritten(spark, tokenizer_file, tmp_path):
    empty_df = documents(spark, [])
    encoder = DocumentEncoder(spark, tokenizer_file)
    write_token_store(empty_df, str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(empty_df, str(tmp_path), encoder)
