"""Sharded binary storage for a tokenized corpus, with random access to every token.

A store is a directory. ``shards/*.dac`` contain the documents in ascending ``doc_id`` order, and
the Parquet table ``manifest`` lists each ``shard`` with its ``first_doc_id``, ``n_tokens`` and
global token offset ``start``. The manifest is written last and marks the store as complete.

Shard layout: the eight ``MAGIC`` bytes; the document count, document ids and token offsets as
little-endian 64-bit integers; then the tokens as directly addressable codes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.llm import addressable_codes
from linestate.llm.addressable_codes import AddressableCodes
from linestate.llm.arrays import to_binary_array, lengths_to_offsets
from linestate.llm.files import repartition_files, create_output_dir, open_file, publish
from linestate.llm.runtime import Batches, map_batches, map_partitions, store
from linestate.llm.texts import select_deduplicated_texts
from linestate.llm.token_ids import TOKEN_ID_DTYPE
from linestate.llm.tokenizing import DocumentEncoder
from linestate.operators.grouping import hash_salt, salted_left_join
from linestate.operators.numbering import with_rank_and_running_total
from linestate.sources.folders import Folder

MAGIC = b"TOKDAC01"

# Positions are matched to shards with an equi-join on pages of this many tokens.
_PAGE_TOKENS = 1 << 20


class Shard(NamedTuple):
    """A single token store file. Data loaders can open it without Spark."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: AddressableCodes

    @classmethod
    def open(cls, uri: str) -> "Shard":
        with open_file(uri) as source:
            if source.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{uri} is not a token shard")
            payload = np.frombuffer(source.read_buffer(), "<i8")
        doc_ids, offsets, codes = np.split(
            payload[1:], [payload[0], 2 * payload[0] + 1]
        )
        return cls(doc_ids, offsets, AddressableCodes(codes))


def _iter_shards(
    batches: Batches, encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, token counts and tokens of each shard.

    A shard ends after the document that brings it to at least ``shard_tokens`` tokens.
    """
    doc_ids = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    tokens = np.empty(0, TOKEN_ID_DTYPE)
    for batch in batches:
        token_ids, offsets = encoder.encode(batch["text"])
        doc_ids = np.concatenate([doc_ids, batch["doc_id"].to_numpy()])
        counts = np.concatenate([counts, np.diff(offsets)])
        tokens = np.concatenate([tokens, token_ids])
        while len(tokens) >= shard_tokens:
            doc_offsets = lengths_to_offsets(counts)
            n_docs = np.searchsorted(doc_offsets, shard_tokens)
            yield doc_ids[:n_docs], counts[:n_docs], tokens[: doc_offsets[n_docs]]
            doc_ids = doc_ids[n_docs:]
            counts = counts[n_docs:]
            tokens = tokens[doc_offsets[n_docs] :]
    if len(doc_ids):
        yield doc_ids, counts, tokens


def write_token_store(
    docs: DataFrame, path: str, encoder: DocumentEncoder, shard_tokens: int = 1 << 22
) -> None:
    """Tokenize ``text`` and write it in ``doc_id`` order to ``path``, which must be new or empty.

    A null or empty text is stored as just the end-of-document token, and documents are never split
    across shards. Rows with a null id are dropped, and duplicate ids resolve to the
    lexicographically greatest text. Other columns are ignored. Empty input produces a store with
    no shards.
    """
    store_uri = create_output_dir(docs.sparkSession, path)
    Folder(docs.sparkSession, f"{path}/shards").create()

    def write_shards(batches: Batches) -> Batches:
        for doc_ids, counts, tokens in _iter_shards(batches, encoder, shard_tokens):
            shard_name = f"docs-{doc_ids[0]:019d}-{doc_ids[-1]:019d}.dac"
            header = np.concatenate(
                [[len(doc_ids)], doc_ids, lengths_to_offsets(counts)]
            ).astype("<i8")
            with publish(f"{store_uri}/shards/{shard_name}") as sink:
                sink.write(MAGIC + header.tobytes())
                sink.write(addressable_codes.encode(tokens))
            entry = {
                "shard": [shard_name],
                "first_doc_id": doc_ids[:1],
                "n_tokens": [len(tokens)],
            }
            yield pa.record_batch(entry)

    sorted_docs = (
        select_deduplicated_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = map_partitions(
        sorted_docs, write_shards, "shard string, first_doc_id long, n_tokens long"
    )
    totals = with_rank_and_running_total(
        store(shards, "shards"), ["first_doc_id"], "n_tokens"
    )
    start = (F.col("running_total") - F.col("n_tokens")).alias("start")
    totals.select(*shards.columns, start).write.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start`` and packed ``token_ids``."""
    store_uri = Folder(spark, path).uri()

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.open(f"{store_uri}/shards/{entry['shard']}")
            tokens = shard.tokens.all().astype(TOKEN_ID_DTYPE, copy=False)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": entry["start"] + shard.offsets[:-1],
                    "token_ids": to_binary_array(tokens, shard.offsets),
                }
            )

    manifest = repartition_files(spark.read.parquet(f"{path}/manifest"))
    return map_partitions(
        manifest, read_shards, "doc_id long, start long, token_ids binary"
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``doc_id`` and ``token_id`` at each ``position`` without decoding other tokens.

    Null and out-of-range positions are dropped. Duplicate positions produce duplicate rows.
    """
    spark = positions.sparkSession
    store_uri = Folder(spark, path).uri()

    def lookup_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, token_ids = np.empty((2, len(batch)), np.int64)
        shard_names = batch["shard"].dictionary_encode()
        for shard_idx, shard_name in enumerate(shard_names.dictionary.to_pylist()):
            shard = Shard.open(f"{store_uri}/shards/{shard_name}")
            in_shard = shard_names.indices.to_numpy() == shard_idx
            local_offsets = batch["place"].to_numpy()[in_shard]
            doc_ids[in_shard] = shard.doc_ids[
                np.searchsorted(shard.offsets, local_offsets, "right") - 1
            ]
            token_ids[in_shard] = shard.tokens.at(local_offsets)
        columns = {
            "position": batch["position"],
            "doc_id": doc_ids,
            "token_id": token_ids,
        }
        return pa.record_batch(columns)

    pages = F.expr(
        f"sequence(start div {_PAGE_TOKENS}, (start + n_tokens - 1) div {_PAGE_TOKENS})"
    )
    shards = spark.read.parquet(f"{path}/manifest").withColumn("page", F.explode(pages))
    requests = positions.select(F.col("position").cast("long"))
    requests = requests.withColumn("page", F.expr(f"position div {_PAGE_TOKENS}"))
    shard_positions = (
        salted_left_join(requests, shards, "page", salt=hash_salt("position", 16))
        .withColumn("place", F.col("position") - F.col("start"))
        .filter("place >= 0 AND place < n_tokens")
        .select("position", "shard", "place")
        .sortWithinPartitions("shard")
    )
    return map_batches(
        shard_positions, lookup_batch, "position long, doc_id long, token_id long"
    )
