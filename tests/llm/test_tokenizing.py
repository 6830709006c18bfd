import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from linestate.llm.tokenizing import WordwiseTokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, EDGE_CASE_TEXT_STRATEGY


def split(token_ids, offsets):
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text("utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = True
    return WordwiseTokenizer(tokenizer_json), reference


_WHITESPACE_CHARS = [char for char in map(chr, range(0x3001)) if char.isspace()]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=6))
@example(texts=[text or "" for text in EDGE_CASE_TEXTS] + ["a" * 5000])
@example(
    texts=[f"a{space}{space} \n\nb{space}{space}\n\n\n." for space in _WHITESPACE_CHARS]
)
@example(texts=[f"a{char}.{char}'s{char}1 {char}\n" for char in map(chr, range(0x800))])
def test_wordwise_encoding_matches_reference_tokenizer(both, texts):
    wordwise, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert split(*wordwise.encode(pa.array(texts, pa.string()))) == expected


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoded = WordwiseTokenizer(reference.to_str()).encode(pa.array(["one,two"]))
    assert split(*encoded) == [reference.encode("one,two").ids]
