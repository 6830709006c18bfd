"""Toxicity model tests on synthetic text, with the stems "grawl" and "zmurk" as placeholder insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linestate.llm.ordinal_regression import SparseMatrix, fit_ordinal
from linestate.llm.toxicity import ToxicityModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_toxic_text,
    documents,
    generate_prose,
    make_dirty_docs,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 1.0, 0.0])
    thresholds = [0.5, 1.5, 3.0]
    dense = (rng.random((6000, 3)) < 0.4).astype(float)
    latent = dense @ weights + rng.logistic(size=len(dense))
    grades = np.array([0, 1, 2, 5])[np.digitize(latent, thresholds)]
    features = SparseMatrix(*dense.nonzero(), dense[dense > 0], dense.shape)
    model = fit_ordinal(features, grades, ridge=0.01)
    assert model.weights == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    probabilities = model.grade_probabilities(features)
    assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities @ model.grades).mean() == pytest.approx(
        grades.mean(), abs=0.03
    )


def test_detects_unlabelled_toxicity_and_scores_all_dirty_rows(spark):
    texts = [
        (
            generate_prose(n, 50 + n)
            if n % 4
            else generate_toxic_text(n, 50 + n, 2 + n % 9)
        )
        for n in range(500)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (9999, 1),
    ]
    toxic_suffix_text = (
        f"{generate_prose(0, 30_000)} {generate_toxic_text(0, 500, 200)}"
    )
    docs_df = make_dirty_docs(
        spark, [*texts, generate_prose(0, 30_000), toxic_suffix_text, *EDGE_CASE_TEXTS]
    )
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    rows = model.score(docs_df).collect()
    assert len(rows) == docs_df.count() and model.ordinal.grades.tolist() == [
        0,
        1,
        2,
        3,
    ]
    assert {row.text for row in rows if row.is_toxic} == {
        *texts[::4],
        toxic_suffix_text,
    }

    severity = {row.text: row.severity for row in rows}
    assert 0 < severity[None] == severity[""] == min(severity.values())
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns and non_toxic_df.count() == sum(
        not row.is_toxic for row in rows
    )


def test_learns_rare_toxic_term_from_three_examples(spark):
    common = [
        generate_prose(n, 100) if n % 4 else generate_toxic_text(n, 100, 5)
        for n in range(100)
    ]
    rare = [
        generate_toxic_text(n, 100, 5).replace("Grawl", "Zmurk")
        for n in range(100, 110)
    ]
    labels = [(n, int(n % 4 == 0 or n >= 100)) for n in range(103)]
    docs_df = documents(
        spark, [*common, *rare, *(generate_prose(n, 100) for n in range(110, 160))]
    )
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    toxic_df = model.score(docs_df).filter("is_toxic")
    assert {row.text for row in toxic_df.collect()} == {*common[::4], *rare}


def test_expected_severity_approximates_graded_labels(spark):
    insult_counts = [0, 2, 8, 25]
    grades = random.Random(0).choices(range(4), k=400)
    texts = [
        generate_toxic_text(n, 150, insult_counts[grade])
        for n, grade in enumerate(grades)
    ]
    labels_df = spark.createDataFrame(list(enumerate(grades[:300])), LABELS_SCHEMA)
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    severity = model.assess(pa.array(texts[300:])).field("expected").to_numpy()
    assert np.abs(severity - grades[300:]).mean() < 0.15


@pytest.mark.parametrize(("texts", "labels"), [([], []), (["a", None], [(0, 0)])])
def test_flags_no_documents_without_positive_labels(spark, texts, labels):
    docs_df = documents(spark, texts)
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert collect_sorted_rows(model.score(docs_df), "severity", "is_toxic") == [
        (0.0, False)
    ] * len(texts)
