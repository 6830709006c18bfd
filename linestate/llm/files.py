"""Direct binary file I/O from tasks, for formats that Spark has no writer for.

Locations are URIs on a file system that PyArrow can open and that all executors share.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from linestate.sources.folders import Folder

_FILES_PER_TASK = 8


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create the directory and return its URI. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.children():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri()


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    Readers never see partial output from a failed task, and a retry overwrites its own file.
    """
    file_system, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            yield sink
    except BaseException:
        if file_system.get_file_info(temp_path).is_file:
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped, so pages are read on demand."""
    file_system, path = _resolve_filesystem(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


@contextmanager
def work_folder(parent_uri: str) -> Iterator[fs.FileSystem]:
    """Yield a temporary directory for one task attempt as a file system, and delete it on exit."""
    file_system, parent = _resolve_filesystem(parent_uri)
    path = posixpath.join(parent, uuid.uuid4().hex)
    file_system.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, file_system)
    finally:
        file_system.delete_dir(path)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with one row per file, based on the file count.

    The rows are small, so size-based partitioning would create too few tasks.
    """
    num_files = files_df.count()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        max(1, min(num_files, parallelism), num_files // _FILES_PER_TASK)
    )
