"""Date-partitioned Parquet exports, so that individual days can be read or overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.schema import (
    FACT_COLUMNS,
    FACT_TABLE,
    LINE_ID_COL,
    TABLE_SCHEMAS,
    EVENT_TIME_COL,
)

DATE = "event_date"


def export_by_date(facts: DataFrame, folder: str) -> None:
    """Write facts sorted by line and event time, overwriting only the date partitions they cover.

    Range partitioning on date and line produces few files for low-volume dates and spreads
    high-volume dates across many tasks.
    """
    (
        facts.select(*FACT_COLUMNS, F.col(EVENT_TIME_COL).cast("date").alias(DATE))
        .repartitionByRange(DATE, LINE_ID_COL)
        .sortWithinPartitions(DATE, LINE_ID_COL, EVENT_TIME_COL)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(folder, mode="overwrite", partitionBy=DATE)
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported facts with their ``event_date``; filtering on it prunes partitions."""
    return spark.read.schema(f"{TABLE_SCHEMAS[FACT_TABLE]}, {DATE} DATE").parquet(
        folder
    )
