"""How the corpus operators run Python on executors and keep intermediate tables."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.session import default_settings
from linestate.sources.scratch import (
    create_application_folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = create_application_folder(spark, "code")
    name = f"linestate-{uuid.uuid4().hex}.zip"
    folder.write_note(name, content.getvalue())
    spark.sparkContext.addPyFile((folder / name).uri())


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors and bound the batches that they get.

    Spark's default of 10,000 rows a batch suits short rows. Documents take several times their
    size while they are worked on, so a session that has not chosen a limit gets one of 4 MB.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")
    if spark.sparkContext not in _initialized_contexts and _PACKAGE_DIR.is_dir():
        _ship_package(spark)
        _initialized_contexts.add(spark.sparkContext)


def map_partitions(
    rows: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Pass the Arrow batches of each partition through ``transform``."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(transform, schema)


def map_batches(
    rows: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``transform`` to every Arrow batch on its own."""
    return map_partitions(rows, lambda batches: map(transform, batches), schema)


def map_column(
    spark: SparkSession,
    column: Column,
    transform: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``transform`` to a column batch by batch, once however often the result is used."""
    prepare_workers(spark)

    @F.arrow_udf(result_type)
    def apply(values: pa.Array) -> pa.Array:
        return transform(values)

    return apply.asNondeterministic()(column)


def hint_shuffle_hash(findings: DataFrame) -> DataFrame:
    """Mark short rows, one per document, for a join with the documents themselves.

    They grow with the corpus, so they are never broadcast. Hashing them spares the texts a sort.
    """
    return findings.hint("shuffle_hash")


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared scratch folder and free the shuffle files that led to them."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, purpose)


def stores_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what an operator on documents returns, and remove its intermediate tables."""

    @wraps(operator)
    def run(docs: DataFrame, *arguments, **options) -> DataFrame:
        spark = docs.sparkSession
        path = f"{create_scratch_folder(spark, operator.__name__)}/rows"
        with scratch_scope():
            result = operator(docs, *arguments, **options)
            with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
                result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
