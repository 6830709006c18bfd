"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Use the disk-backed RocksDB state store for streaming state that would exceed executor memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A task needs a few hundred MB to sort or group this many events.
ROWS_PER_TASK = 500_000

_scoped_row_count: ContextVar[int | None] = ContextVar("rows_in_scope", default=None)


def build_session(
    app_name: str = "linestate", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``.

    Results do not depend on session configuration, including the time zone, so any session with
    adaptive query execution enabled (the default) also works.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions to ``ROWS_PER_TASK``, given a total row count.

    Spark sizes tasks by compressed bytes, but an event takes fifty times its stored size while it
    is sorted or grouped. The configuration is unchanged if one task per core is enough. Parquet
    row groups are never split.
    """
    num_tasks = -(-rows // ROWS_PER_TASK)
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    exceeds_parallelism = num_tasks > spark.sparkContext.defaultParallelism
    previous_settings = {
        key: spark.conf.get(key, None) for key in settings if exceeds_parallelism
    }
    token = _scoped_row_count.set(rows)
    try:
        for key in previous_settings:
            spark.conf.set(key, settings[key])
        yield
    finally:
        _scoped_row_count.reset(token)
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows_in_scope() -> int | None:
    """Return the row count of the enclosing ``bounded_tasks`` context, or None outside one."""
    return _scoped_row_count.get()
