"""Predefined queries that run each corpus operator on a full table in a data directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``NAME.parquet``.
Queries return digests instead of large outputs so that runs are easy to compare. Vocabulary files
are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.llm import maxscore, packing, quality_rules, token_store, warc
from linestate.llm.byte_bpe import ByteBpe
from linestate.llm.near_duplicates import near_duplicate_groups
from linestate.llm.quality_classifier import MIN_GOOD_SCORE, QualityClassifier
from linestate.llm.repeated_passages import remove_repeated_passages
from linestate.llm.token_ids import token_count
from linestate.llm.tokenizing import DocumentEncoder
from linestate.llm.toxicity import ToxicityModel
from linestate.llm.training import is_held_out
from linestate.sources.scratch import create_scratch_folder
from linestate.sources.tables import read_table


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all documents, repartitioning single-file input since it may have only one row group."""
    docs = read_table(spark, sf_dir, "documents")
    is_single_file = len(docs.inputFiles()) == 1
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_single_file
        else docs
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of both forms."""
    bpe = ByteBpe(spark, get_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    docs = read_documents(spark, sf_dir)
    return docs.select("doc_id", bpe.encode("text").alias("token_ids")).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier, excluding held-out labels, and score every document."""
    docs = read_documents(spark, sf_dir)
    model = QualityClassifier.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def token_store_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write and read back a token store; return each document's offset, length and checksum."""
    encoder = DocumentEncoder(
        spark, get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    )
    path = create_scratch_folder(spark, "token-store")
    token_store.write_token_store(read_documents(spark, sf_dir), path, encoder)
    return token_store.read_token_store(spark, path).select(
        "doc_id",
        "start",
        token_count("token_ids").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences; return each chunk's checksum and position."""
    encoder = DocumentEncoder(
        spark, get_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    )
    chunks = packing.tokenize_and_chunk(read_documents(spark, sf_dir), encoder)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "piece", "start", "length", checksum)
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose ID is divisible by 20."""
    vectors = maxscore.quantize(read_table(spark, sf_dir, "embeddings"))
    return maxscore.top_k_search(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = quality_rules.apply_quality_rules(read_documents(spark, sf_dir))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back with the fault-tolerant reader."""
    scratch_dir = create_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, sf_dir, "pages"), f"{scratch_dir}/archives")
    scan = warc.scan_archives(spark, f"{scratch_dir}/archives").drop("payload")
    records = warc.quarantine_gaps(scan, f"{scratch_dir}/gaps")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings; return per-document counts and a text digest."""
    cleaned = remove_repeated_passages(read_documents(spark, sf_dir), window=100)
    num_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        (F.octet_length("kept_bytes") + num_removed).alias("n_bytes"),
        num_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the toxicity model, excluding held-out labels, and score every document."""
    docs = read_documents(spark, sf_dir)
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return model.score(docs).select(
        "doc_id", "severity", "toxic_probability", "is_toxic"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a similarity of at least 0.8."""
    docs = read_documents(spark, sf_dir)
    return near_duplicate_groups(docs, shingle_words=4, threshold=0.8)
