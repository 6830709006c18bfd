"""Readers for the input tables in a data folder, each stored as ``NAME.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.schema import FACT_TABLE, LINE_TABLE, STATUS_TABLE


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table: no nulls, second precision, at most one event per line and second."""
    return read_table(spark, folder, FACT_TABLE)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINE_TABLE)


def read_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATUS_TABLE)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw status feed as unvalidated text."""
    return read_table(spark, folder, "raw_status_events")


def read_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Read rows with the fact schema, imported from a source that enforces no constraints."""
    return read_table(spark, folder, "import_process_events")


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of uploaded CSV files, one file per row."""
    return read_table(spark, folder, "csv_exports")


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the cost of starting Python workers."""
    structs = [
        F.struct(
            *[
                F.lit(None if value is None else str(value)).cast("string")
                for value in row
            ]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
    )
