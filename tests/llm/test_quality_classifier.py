import numpy as np
import pyarrow as pa
import pytest

from linestate.llm.network import Network, fit_temperature, sigmoid
from linestate.llm.quality_classifier import QualityClassifier
from linestate.llm.random_indexing import WordVectors
from linestate.llm.training import training_sample
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_junk_text,
    generate_prose,
    make_dirty_docs,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    texts = [
        "feed a cat well",
        "feed a dog well",
        "drive some car home",
        generate_prose(0, 500),
    ]
    docs = documents(spark, texts)
    vectors = WordVectors.learn(docs)
    cat, dog, car = vectors.pool(pa.array(["cat", "dog", "car"]))[:, :32]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and abs(cat @ car) < 0.5
    assert (WordVectors.learn(docs.coalesce(1)).table == vectors.table).all()


def test_pooling_weights_start_and_end_of_long_text_equally():
    vectors = WordVectors(
        np.random.default_rng(0).normal(size=(999, 4)).astype(np.float32)
    )
    prose = generate_prose(0, 20_000)
    junk = generate_junk_text(0, 20_000)
    prose_first, junk_first = vectors.pool(
        pa.array([f"{prose} {junk}", f"{junk} {prose}"])
    )
    assert prose_first == pytest.approx(junk_first, abs=1e-3)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = Network.fit(features[:1000], labels[:1000])
    assert (
        (network.probabilities(features[1000:]) > 0.5) == labels[1000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_classifies_unlabelled_documents_and_scores_all_dirty_rows(spark):
    texts = [
        generate_prose(n, 40 + n) if n % 3 else generate_junk_text(n, 60 + n)
        for n in range(450)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    docs = make_dirty_docs(spark, [*texts, generate_prose(0, 50_000), *EDGE_CASE_TEXTS])
    scored_df = QualityClassifier.fit(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).score(docs)
    rows = scored_df.select("text", "score").collect()
    assert scored_df.columns == docs.columns and len(rows) == docs.count()
    assert all(0 <= score <= 1 for _, score in rows)

    scores_by_text = dict(rows)
    assert (
        np.mean(
            [(scores_by_text[texts[n]] >= 0.7) == (n % 3 > 0) for n in range(300, 450)]
        )
        > 0.97
    )
    assert (
        scores_by_text[None] == scores_by_text[""]
        and scores_by_text[generate_prose(0, 50_000)] > 0.7
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, ["text"] * 50)
    labels = spark.range(100).selectExpr("id AS doc_id", "1 AS quality")
    sample = collect_sorted_rows(training_sample(docs, labels, "quality", 9))
    assert len(sample) == 9
    assert (
        collect_sorted_rows(training_sample(docs.coalesce(1), labels, "quality", 9))
        == sample
    )


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_without_labels_every_score_is_one_half_and_nothing_is_dropped(spark, texts):
    docs = documents(spark, texts)
    model = QualityClassifier.fit(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_sorted_rows(model.score(docs), "score") == [(0.5,)] * len(texts)
    assert model.keep_good(docs).count() == len(texts)
