"""Streaming sinks with exactly-once semantics."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linestate.sources.folders import Folder
from linestate.sources.scratch import materialize, scratch_scope
from linestate.sources.snapshots import SnapshotTable


def build_foreach_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each batch and its number.

    The last batch may be replayed after a restart.
    """
    return stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )


def get_unique_batch_id(spark: SparkSession, checkpoint: str, batch_no: int) -> str:
    """Return a batch ID that is stable across replays and unique across streams."""
    query_id = json.loads(Folder(spark, checkpoint).read_note("metadata"))["id"]
    return f"{query_id}-{batch_no}"


def append_to_folder(
    stream: DataFrame, folder: str, checkpoint: str
) -> DataStreamWriter:
    """Append to a Parquet file sink, whose commit log hides files from uncommitted batches."""
    return stream.writeStream.format("parquet").options(
        path=folder, checkpointLocation=checkpoint
    )


def publish_complete_output(
    agg_df: DataFrame, table: SnapshotTable, checkpoint: str
) -> DataStreamWriter:
    """Publish the full result of a low-cardinality streaming aggregation after each batch."""
    return build_foreach_batch_writer(agg_df, table.publish, checkpoint).outputMode(
        "complete"
    )


def upsert_changes(
    agg_df: DataFrame, table: SnapshotTable, key: str, checkpoint: str
) -> DataStreamWriter:
    """Upsert the changed groups of an update-mode streaming aggregation into a table by ``key``."""

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no:
            batch_df = materialize(batch_df, "changed-groups")
            batch_df = (
                table.read(batch_no - 1)
                .join(batch_df, key, "left_anti")
                .unionByName(batch_df)
            )
        table.publish(batch_df, batch_no)

    return build_foreach_batch_writer(agg_df, upsert_batch, checkpoint).outputMode(
        "update"
    )


def write_batch(rows: DataFrame, folder: str, batch_no: int) -> None:
    """Write a batch to its own partition, which is overwritten if the batch is replayed."""
    rows.write.parquet(f"{folder}/batch={batch_no}", mode="overwrite")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows written to a folder by ``write_batch``."""
    return spark.read.parquet(folder).drop("batch")
