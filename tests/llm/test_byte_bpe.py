import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from linestate.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, split_into_chunks
from tests.llm.brute_force import packed, load_tiktoken_encoding
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    generate_prose,
    make_dirty_docs,
)


@pytest.fixture(scope="module")
def plain(tokenizer_dir):
    return load_tiktoken_encoding(tokenizer_dir / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe(spark, tokenizer_dir):
    return ByteBpe(spark, tokenizer_dir / "byte_bpe_50k.tiktoken", chunk_chars=50)


@settings(deadline=None, max_examples=500)
@given(text=EDGE_CASE_TEXT_STRATEGY, size=st.integers(0, 6))
@example(text="a\n\n\nb \n\n c\x1c\n\nd", size=0)
def test_chunked_encoding_matches_full_text_encoding(plain, text, size):
    chunks = list(split_into_chunks(text, size))
    assert {pattern for _, pattern in chunks} == {SPLIT_PATTERN}
    ids = [token for chunk, _ in chunks for token in plain.encode_ordinary(chunk)]
    assert ids == plain.encode_ordinary(text)


def test_encoding_matches_tiktoken_and_round_trips(spark, plain, bpe):
    whitespace_texts = [
        "a" + "\n" * 1001 + "b",
        "\n" * 3000,
        "x" + " \n" * 900 + " y" + "\n" * 1000 + ".",
    ]
    docs = make_dirty_docs(
        spark,
        [*EDGE_CASE_TEXTS, *whitespace_texts, generate_prose(0, 50_000), "z" * 100_000],
    )
    encoded_df = docs.withColumn("token_ids", bpe.encode("text"))
    rows = encoded_df.select("text", "token_ids", bpe.decode("token_ids")).collect()
    assert len(rows) == docs.count()
    for text, ids, decoded in rows:
        assert ids == packed(plain.encode_ordinary(text or ""))
        assert decoded == (text or "").encode()


def test_whitespace_run_exceeding_regex_limit_round_trips(spark, bpe):
    text = "a" + " " * 1_500_000 + "b"
    decoded_df = documents(spark, [text]).select(bpe.decode(bpe.encode("text")))
    assert decoded_df.first()[0] == text.encode()


def test_partial_utf8_character_decodes_to_raw_bytes(spark, plain, bpe):
    truncated_ids = plain.encode_ordinary("😀")[:1]
    df = spark.createDataFrame([(packed(truncated_ids),), (None,)], "ids binary")
    assert df.select(bpe.decode("ids")).collect() == [("😀".encode()[:3],), (b"",)]


def test_empty_input_returns_no_rows(spark, bpe):
    assert documents(spark, []).select(bpe.encode("text")).collect() == []
