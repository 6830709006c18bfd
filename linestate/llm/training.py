"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.llm.runtime import store
from linestate.llm.texts import select_deduplicated_texts

MAX_TRAINING_ROWS = 20_000


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids as the holdout set for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and integer ``label`` for up to ``max_rows`` labelled documents.

    The ids with the lowest hashes are selected, so the sample is independent of partitioning.
    ``max_rows`` limits the data broadcast here and collected later. Null and negative labels are
    ignored, as are labels with no matching document. If an id has several labels, the maximum is
    used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter("label >= 0")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return store(
        select_deduplicated_texts(docs).join(F.broadcast(sampled_labels), "doc_id"),
        "training-sample",
    )
