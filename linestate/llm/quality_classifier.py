"""Document quality scoring with pooled random-indexing vectors and a small calibrated network."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from linestate.llm.arrays import matrix_to_list_array
from linestate.llm.network import Network
from linestate.llm.random_indexing import WordVectors
from linestate.llm.runtime import map_column
from linestate.llm.texts import sanitize_text
from linestate.llm.training import MAX_TRAINING_ROWS, training_sample
from linestate.sources.scratch import scratch_scope

MIN_GOOD_SCORE = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Binary quality classifier with about 4 MB of parameters, regardless of corpus size."""

    vectors: WordVectors
    network: Network
    training_rows: int

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityClassifier":
        """Fit word vectors on every ``text`` and train the network on labelled documents.

        ``labels`` maps a subset of ``doc_id`` values to a ``label_col`` of 0 (bad) or higher
        (good). At most ``max_training_rows`` are used; see ``training_sample`` for sampling and
        the handling of null and duplicate labels. With no labels, every document scores 0.5.
        """
        vectors = WordVectors.learn(docs)
        vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
        sample = training_sample(docs, labels, label_col, max_training_rows)
        pooled = map_column(
            docs.sparkSession,
            sample["text"],
            lambda texts: matrix_to_list_array(vectors_bc.value.pool(texts)),
            "array<double>",
        )
        rows = (
            sample.select("doc_id", "label", pooled.alias("pooled"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            pc.list_flatten(rows["pooled"]).to_numpy().reshape(-1, vectors.pooled_size)
        )
        return cls(
            vectors,
            Network.fit(features, rows["label"].to_numpy().clip(max=1)),
            len(rows),
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.probabilities(self.vectors.pool(texts)))

    def _score(self, docs: DataFrame) -> Column:
        spark, text = docs.sparkSession, sanitize_text()
        model_bc = spark.sparkContext.broadcast(self)
        return map_column(
            spark, text, lambda texts: model_bc.value.probabilities(texts), "double"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full ``text`` is good quality.

        The score depends only on the text. Null and empty texts are scored as having no words.
        All rows are scored, including duplicates and null IDs. Other columns pass through.
        """
        return docs.withColumn("score", self._score(docs))

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_GOOD_SCORE
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, leaving their columns unchanged.

        A model fitted without labels has no basis for filtering, so it keeps all rows.
        """
        return (
            docs.filter(self._score(docs) >= min_score) if self.training_rows else docs
        )
