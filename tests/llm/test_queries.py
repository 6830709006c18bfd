"""Test the built-in queries on the test datasets against brute-force results and held-out labels."""

import base64
import zlib
from hashlib import sha1, sha256
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from linestate.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import packed
from tests.llm.samples import collect_by_id
from tests.support import collect_sorted_rows


def table(data_dir, name):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pydict()


def assert_result(result_df, schema, ids, expected):
    assert ", ".join(map(" ".join, result_df.dtypes)) == schema
    assert collect_sorted_rows(result_df) == [
        (row_id, *row) for row_id, row in zip(ids, expected, strict=True)
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def docs(small_dir):
    return table(small_dir, "documents")


def test_bpe_round_trip(spark, small_dir, tokenizer_dir, docs):
    reference_encoding = brute_force.load_tiktoken_encoding(
        tokenizer_dir / "byte_bpe_50k.tiktoken"
    )
    expected = [
        (len(ids), sha256(packed(ids)).hexdigest(), sha256(text.encode()).hexdigest())
        for text, ids in zip(
            docs["text"], map(reference_encoding.encode_ordinary, docs["text"])
        )
    ]
    result_df = queries.bpe_round_trip(spark, small_dir)
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_result(result_df, schema, docs["doc_id"], expected)


def test_token_store_round_trip(spark, small_dir, tokenizer_dir, docs):
    encoded = brute_force.tokenize_documents(
        tokenizer_dir / "byte_bpe_50k.json", docs["text"]
    )
    start_offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (start, len(ids), zlib.crc32(packed(ids)))
        for start, ids in zip(start_offsets, encoded)
    ]
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    result_df = queries.token_store_round_trip(spark, small_dir)
    assert_result(result_df, schema, docs["doc_id"], expected)


def test_packed_pieces(spark, small_dir, tokenizer_dir, docs):
    encoded = brute_force.tokenize_documents(
        tokenizer_dir / "word_bpe_49k.json", docs["text"]
    )
    expected = [
        (doc_id, start // 2048, start, len(chunk), zlib.crc32(packed(chunk)))
        for doc_id, ids in zip(docs["doc_id"], encoded)
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    rows = collect_sorted_rows(queries.packed_pieces(spark, small_dir))
    assert [row[:5] for row in rows] == expected
    assert len({row[5] for row in rows}) <= sum(map(len, encoded)) / 2048 + 2


def test_rule_verdicts(spark, medium_dir):
    docs = table(medium_dir, "documents")
    labels = table(medium_dir, "labels")
    rows_by_id = collect_by_id(queries.rule_verdicts(spark, medium_dir))
    counts = [rows_by_id[doc_id][1:6] for doc_id in docs["doc_id"]]
    assert counts == list(map(brute_force.text_counts, docs["text"]))
    labelled_rows = [
        (rows_by_id[doc_id], label)
        for doc_id, label in zip(labels["doc_id"], labels["quality"])
    ]
    matches = [row.kept == label for row, label in labelled_rows if not row.base_failed]
    assert sum(matches) > 0.98 * len(matches)


def test_warc_round_trip(spark, small_dir):
    pages, expected = table(small_dir, "pages"), []
    last_id_by_html = dict(zip(pages["html"], pages["page_id"]))
    for page_id, html in zip(pages["page_id"], pages["html"]):
        record_fields = (
            ("response", None)
            if last_id_by_html[html] == page_id
            else ("revisit", last_id_by_html[html])
        )
        digest = base64.b32encode(sha1(html.encode()).digest()).decode()
        expected.append((len(html.encode()), digest, *record_fields))
    schema = (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint"
    )
    assert_result(
        queries.warc_round_trip(spark, small_dir), schema, pages["page_id"], expected
    )


def test_passage_removals(spark, small_dir, docs):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for text, (spans, remaining_bytes) in zip(
            docs["text"], brute_force.without_repeats(docs["text"], 100)
        )
    ]
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert_result(
        queries.passage_removals(spark, small_dir), schema, docs["doc_id"], expected
    )


def test_near_duplicate_components(spark, small_dir, docs):
    ids = docs["doc_id"]
    groups = brute_force.find_near_duplicates(docs["text"], 4)
    expected = [
        (n_shingles, ids[root_index], root_index == index)
        for index, (n_shingles, root_index) in enumerate(groups)
    ]
    schema = "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    assert_result(
        queries.near_duplicate_components(spark, small_dir), schema, ids, expected
    )


def test_quality_scores(spark, medium_dir):
    rows_by_id = collect_by_id(queries.quality_scores(spark, medium_dir))
    labels = table(medium_dir, "labels")
    assert sorted(rows_by_id) == table(medium_dir, "documents")["doc_id"]
    for doc_id, held_out, score, predicted in rows_by_id.values():
        assert (held_out, predicted) == (is_held_out(doc_id), score >= 0.7)
    doc_labels = zip(labels["doc_id"], labels["quality"])
    matches = [
        rows_by_id[doc_id].predicted == label
        for doc_id, label in doc_labels
        if is_held_out(doc_id)
    ]
    assert sum(matches) > 0.95 * len(matches)


def test_toxicity_scores(spark, medium_dir):
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, medium_dir))
    labels = table(medium_dir, "labels")
    predictions_by_label = {0: [], 1: []}
    for doc_id, label in zip(labels["doc_id"], labels["toxic"]):
        if is_held_out(doc_id):
            predictions_by_label[label].append(rows_by_id[doc_id].is_toxic)
    assert sum(predictions_by_label[0]) <= 0.02 * len(predictions_by_label[0]) and sum(
        predictions_by_label[1]
    ) >= 0.9 * len(predictions_by_label[1])
