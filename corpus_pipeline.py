"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the columns of ``docs``. ``sf_dir`` contains the ``documents``
and ``labels`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.llm.near_duplicates import drop_near_duplicates
from linestate.llm.packing import tokenize_and_chunk, pack_chunks
from linestate.llm.quality_classifier import QualityClassifier
from linestate.llm.queries import read_documents, get_vocabulary_path
from linestate.llm.repeated_passages import remove_repeated_passages
from linestate.llm.runtime import store
from linestate.llm.tokenizing import DocumentEncoder
from linestate.llm.toxicity import ToxicityModel
from linestate.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return model.drop_toxic(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the remaining documents and drop those scoring below 0.7."""
    model = QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return model.keep_good(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per group. Texts with no words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte substrings and recompute ``n_chars``. No rows are dropped."""
    cleaned_df = remove_repeated_passages(docs, window=100, details=False)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and its position in a 2,048-token sequence."""
    encoder = DocumentEncoder(spark, get_vocabulary_path("word_bpe_49k.json"))
    return pack_chunks(tokenize_and_chunk(docs, encoder))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage.

    The two filters evaluate each row independently. From the third stage on, rows with a null id
    are dropped and the rest are deduplicated by id. Extra columns pass through, and empty input
    produces empty output.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
