import pytest

import corpus_pipeline
from linestate.llm.runtime import store
from tests.llm.brute_force import tokenize_documents, packed
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_toxic_text,
    collect_by_id,
    generate_junk_text,
    generate_prose,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, docs, labels):
    extra_columns = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")


def test_each_stage_removes_expected_content(spark, tokenizer_dir, tmp_path):
    texts = {n: generate_prose(n, 60 + n) for n in range(150)}
    texts |= {n: generate_junk_text(n, 160) for n in range(150, 210)}
    texts |= {n: generate_toxic_text(n, 100, 2 + n % 4) for n in range(210, 250)}
    labels = [(n, int(not 150 <= n < 210), int(n >= 210)) for n in texts if n % 5]
    passage = generate_prose(300, 60)
    texts |= {250: texts[7], 251: texts[149] + " indeed"}
    texts |= {
        n: f"{generate_prose(n, 90)}{n % 2}{passage}{n % 2}{generate_prose(n + 9, 90)}"
        for n in (252, 253)
    }
    rows = [(n, text, None, "web", len(text)) for n, text in texts.items()]
    edge_case_rows = [
        (-n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    write_tables(
        spark, tmp_path, [*rows, rows[0], (None, *rows[1][1:]), *edge_case_rows], labels
    )

    results = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], str(tmp_path)), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    ids_by_stage = [
        {row[0] for row in collect_sorted_rows(result.filter("doc_id >= 0"), "doc_id")}
        for result in results
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [
        set(range(210, 250)),
        set(range(150, 210)),
        {250, 251},
        set(),
        set(),
    ]

    cleaned_by_id = collect_by_id(results[4].filter("doc_id >= 0"))
    texts[253] = texts[253].replace(passage, "")
    assert all(
        (row.text, row.n_chars) == (texts[n], len(texts[n]))
        for n, row in cleaned_by_id.items()
    )
    (expected,) = tokenize_documents(tokenizer_dir / "word_bpe_49k.json", [texts[253]])
    assert results[5].filter("doc_id = 253").first().token_ids == packed(expected)


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
