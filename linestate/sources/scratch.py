"""Scratch space under the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from linestate.sources.folders import Folder, OwnFolder

_BATCH_COL = "arrival"

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_shared_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return Folder(spark, root)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder(spark, f"file://{tempfile.gettempdir()}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch folders on exit. Only for jobs that return no DataFrame."""
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _create_folder(spark: SparkSession, label: str) -> OwnFolder:
    return OwnFolder.make(
        _get_shared_root(spark), f"linestate-{label}-{uuid.uuid4().hex}"
    )


def create_application_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = _create_folder(spark, label)
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted on scope exit or, if unscoped, on application exit."""
    if (folders := _scoped_folders.get()) is None:
        return create_application_folder(spark, label).path
    folders.append(_create_folder(spark, label))
    return folders[-1].path


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. Filtering on the ``partition_by`` column prunes partitions.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_into_batches(df: DataFrame, batch_no: Column) -> dict[int, Folder]:
    """Write one scratch folder per batch in one pass, and return them by ascending batch number."""
    spark = df.sparkSession
    root = Folder(spark, create_scratch_folder(spark, "batches")) / "rows"
    df.withColumn(_BATCH_COL, batch_no).write.parquet(root.path, partitionBy=_BATCH_COL)
    partition_names = [name for name in root.children() if name.startswith(_BATCH_COL)]
    folders = {int(name.partition("=")[2]): root / name for name in partition_names}
    return {number: folders[number] for number in sorted(folders)}
