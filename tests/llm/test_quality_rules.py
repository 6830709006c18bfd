import random
from collections import Counter

import pytest

from linestate.llm.quality_rules import (
    BAD,
    GOOD,
    fit_label_model,
    apply_quality_rules,
    text_statistics,
)
from tests.llm.brute_force import text_counts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_junk_text,
    generate_prose,
    make_dirty_docs,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_and_base_rules_match_brute_force_on_dirty_input(spark):
    rng, parts = random.Random(0), [
        "a",
        "b",
        "ab",
        "#",
        "😀",
        "\xa0",
        " ",
        " ",
        "\n",
        "\r",
        "\v",
    ]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "a b a b", "x\n \n \nx\nx\r"]
    texts += [generate_prose(0, 49), generate_prose(0, 50)]
    texts += [" ".join(map(str, range(30))) + " r" * repeats for repeats in (30, 31)]
    texts += ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(100)]
    docs = make_dirty_docs(spark, [generate_prose(1, 60_000), "la " * 60_000, *texts])

    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        counts = text_counts(text)
        expected.append((doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0]))
    result_df = apply_quality_rules(docs)
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed").collect(), expected
    )
    assert result_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.5]
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.02)


def test_rejects_junk_but_tolerates_single_negative_vote(spark):
    text_with_symbols = (
        generate_prose(0, 200).replace(" the ", " <<the>> ").replace(" of ", " <of> ")
    )
    good_texts = [
        text_with_symbols,
        *(generate_prose(seed, 60 + seed) for seed in range(300)),
    ]
    rows_by_id = collect_by_id(
        apply_quality_rules(
            documents(
                spark,
                good_texts + [generate_junk_text(seed, 160) for seed in range(60)],
            )
        )
    )
    assert [doc_id for doc_id in sorted(rows_by_id) if rows_by_id[doc_id].kept] == list(
        range(len(good_texts))
    )
    assert rows_by_id[0].votes.symbols == BAD


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    plan = text_statistics(docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
