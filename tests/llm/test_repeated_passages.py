import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linestate.llm import anchors, arrays, collection_bwt, repeated_passages
from linestate.llm.files import work_folder
from linestate.llm.repeated_passages import remove_repeated_passages
from tests.llm.brute_force import without_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    make_dirty_docs,
)


@pytest.mark.parametrize("pile_symbols", [4, 1 << 18])
@pytest.mark.parametrize("longest", [1, 12, 300])
def test_builds_suffix_array_lcp_and_bwt(tmp_path, monkeypatch, pile_symbols, longest):
    monkeypatch.setattr(collection_bwt, "_PILE_SYMBOLS", pile_symbols)
    rng = random.Random(longest)
    strings = [
        bytes(rng.choices(b"\x00ab\xfe", k=rng.randint(0, longest))) for _ in range(9)
    ]
    strings += [b"a" * longest] * 2
    text = collection_bwt.add_terminators(*arrays.flatten_bytes(pa.array(strings)))
    with work_folder(tmp_path.as_uri()) as files:
        suffix_array = collection_bwt.build_suffix_array(text, files)

    suffixes = [
        text[start:].tobytes().partition(b"\xff")[0] for start in suffix_array.starts
    ]
    assert suffixes == sorted(
        string[i:] for string in strings for i in range(len(string) + 1)
    )
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert suffix_array.lcp.tolist() == [0, *prefix_lengths]
    assert suffix_array.bwt.tolist() == text[suffix_array.starts - 1].tolist()
    assert not list(tmp_path.iterdir())


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 20),
    st.integers(0, 9),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_size, extra
):
    window_size = anchor_size + extra
    segments = anchors.find_segments(
        *arrays.flatten_bytes(pa.array(texts, pa.string())), window_size, anchor_size
    )
    positions, anchor_by_window = [], {}
    for row, first, count, key, recurs in zip(*segments):
        windows = [
            texts[row][start : start + window_size]
            for start in range(first, first + count)
        ]
        positions += [(row, start) for start in range(first, first + count)]
        assert all(anchor_by_window.setdefault(text, key) == key for text in windows)
        assert recurs or len(set(windows)) == len(windows)
    assert positions == [
        (i, j)
        for i, text in enumerate(texts)
        for j in range(len(text) - window_size + 1)
    ]


def assert_matches_brute_force(cleaned_df, texts, window_size):
    rows_by_id = collect_by_id(cleaned_df)
    assert sorted(rows_by_id) == list(range(len(texts)))
    for doc_id, (expected_spans, expected_bytes) in enumerate(
        without_repeats(texts, window_size)
    ):
        assert [
            tuple(span) for span in rows_by_id[doc_id].removed_spans
        ] == expected_spans
        assert rows_by_id[doc_id].kept_bytes == expected_bytes
    return rows_by_id


def test_removal_matches_brute_force_on_dirty_corpus(spark):
    passage = generate_prose(1, 80)
    long_text = generate_prose(2, 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"é{passage}é",
        f"ũ{passage}è",
        "<" + passage[:99] + ">",
        "[" + passage[:100] + "]",
        "#" + passage[:60],
        passage[60:130] + "#",
        "a" * 1000,
        "ab " * 200,
        long_text + long_text[5000:25000],
        *(
            generate_prose(seed, 30) + passage + generate_prose(-seed, 30)
            for seed in range(3, 20)
        ),
        passage,
    ]
    docs_df = make_dirty_docs(spark, texts)
    cleaned_df = remove_repeated_passages(docs_df)
    rows_by_id = assert_matches_brute_force(cleaned_df, texts, 100)
    assert cleaned_df.columns == [*docs_df.columns, "removed_spans", "kept_bytes"]
    assert (
        rows_by_id[0].text is None
        and rows_by_id[0]["with.dot"] == rows_by_id[0].spans == "extra"
    )
    partial_utf8_row = rows_by_id[len(EDGE_CASE_TEXTS) + 1]
    assert (partial_utf8_row.kept_bytes, partial_utf8_row.text) == (b"\xc5\xa8", "")


def test_skewed_anchor_split_across_blocks_matches_brute_force(spark, many_partitions):
    rng = random.Random(0)
    texts = ["".join(rng.choices(["a", "b", "a phrase"], k=30)) for _ in range(60)]
    cleaned_df = remove_repeated_passages(
        documents(spark, texts), 16, block_stretches=8
    )
    assert_matches_brute_force(cleaned_df, texts, 16)


def test_suffix_array_is_built_only_from_candidate_duplicates(monkeypatch):
    phrase = b"a phrase"
    passage = bytes(range(65, 95))
    indexed_texts = []
    contents = [b"%06d%s%06d" % (number, phrase, number) for number in range(500)]
    contents += [
        b"<" + passage + b">",
        b"[" + passage[:25] + b"]",
        b"(" + passage + b")",
    ]
    count = len(contents)
    segments = pa.record_batch(
        {
            "anchor": [1] * 500 + [2] * 3,
            "recurs": [False] * count,
            "doc_id": range(count),
            "start": [0] * count,
            "content": contents,
        }
    )

    def spy_build_suffix_array(text, files):
        indexed_texts.extend(text.tobytes().strip(b"\xff").split(b"\xff"))
        return collection_bwt.build_suffix_array(text, files)

    monkeypatch.setattr(repeated_passages, "build_suffix_array", spy_build_suffix_array)
    runs = pa.Table.from_batches(
        repeated_passages._search_block(segments, 20)
    ).to_pylist()
    assert sorted(tuple(run.values()) for run in runs) == [(501, 1, 6), (502, 1, 11)]
    assert indexed_texts == [passage, passage[:25]]
    assert not list(repeated_passages._search_block(segments[:500], 20))


def test_near_duplicates_and_common_phrase_match_brute_force(spark):
    rng = random.Random(0)
    words = generate_prose(1, 150).split(" ")
    texts = [
        " ".join("x" if rng.random() < 0.03 else word for word in words)
        for _ in range(30)
    ]
    texts += [
        generate_prose(seed, 20)
        + generate_prose(0, 20)[:70]
        + generate_prose(-seed, 20)
        for seed in range(2, 60)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, texts)), texts, 100
    )


def test_passage_in_every_document_does_not_skew_buckets():
    contents = [generate_prose(0, 60).encode()] * 3000
    chunks = pa.record_batch(
        {"doc_id": range(3000), "start": [0] * 3000, "content": contents}
    )
    sizes = [
        len(row)
        for row in anchors._bucket_anchor_occurrences(chunks, 100, 32, 50)[
            "sightings"
        ].to_pylist()
    ]
    assert len(sizes) == 50 and max(sizes) < 1.5 * min(sizes)


def test_anchor_occurrences_are_shuffled_once(spark):
    chunks_df = spark.range(9).selectExpr(
        "id AS doc_id", "0L AS start", "binary('text') AS content"
    )
    plan = (
        anchors.suspect_regions(chunks_df, 3, 1)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(re.findall(r"Exchange .*bucket#", plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
