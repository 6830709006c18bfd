"""Stream Parquet files from a landing folder, and replay tables through one."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from linestate.sources.folders import Folder
from linestate.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    split_into_batches,
)

# Called with the streaming DataFrame and its ``checkpoint`` folder as a keyword argument.
Job = Callable[..., DataStreamWriter | Sequence[DataStreamWriter]]


def read_inbox(spark: SparkSession, inbox: str, schema: StructType | str) -> DataFrame:
    """Stream Parquet files from a folder recursively, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.parquet(inbox, recursiveFileLookup=True)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Resume streams from their checkpoints, process all available data, and stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def assign_balanced_batches(
    rows: DataFrame, order_col: Column, num_batches: int
) -> Column:
    """Return a batch number that increases with ``order_col`` and gives similarly sized batches."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        rows.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((order_col > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


@scratch_scope()
def replay(rows: DataFrame, batch_no: Column, job: Job) -> None:
    """Replay a table through a streaming job one batch at a time, as in a backfill.

    The job is rebuilt and resumed from its checkpoint for every batch, exactly as when a
    scheduler starts it after each delivery.
    """
    spark = rows.sparkSession
    inbox = Folder(spark, create_scratch_folder(spark, "inbox"))
    checkpoint = create_scratch_folder(spark, "checkpoint")

    def process_new_files() -> None:
        writers = job(read_inbox(spark, inbox.path, rows.schema), checkpoint=checkpoint)
        run_available_now(*(writers if isinstance(writers, Sequence) else [writers]))

    batch_folders = split_into_batches(rows, batch_no)
    for number, folder in batch_folders.items():
        folder.move_to(inbox / number)
        process_new_files()
    if not batch_folders:
        # An empty file still triggers a batch, so the job creates its outputs.
        rows.write.parquet((inbox / "empty").path)
        process_new_files()
