"""Queries that parse and validate CSV files uploaded by production lines."""

from pyspark.sql import DataFrame, SparkSession

from linestate.plans.upload_gate import validate_and_stage_uploads
from linestate.sources.csv_files import (
    check_headers,
    parse_uploads,
    read_uploads,
    write_uploads,
)
from linestate.sources.scratch import create_scratch_folder
from linestate.sources.tables import read_exports


def unpack_exports(spark: SparkSession, sf_dir: str) -> str:
    """Write each export to its own file in a scratch directory and return the directory path."""
    uploads_dir = create_scratch_folder(spark, "uploads")
    write_uploads(read_exports(spark, sf_dir), uploads_dir)
    return uploads_dir


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse CSV exports with differing headers and dialects into a single raw table."""
    return parse_uploads(read_uploads(spark, unpack_exports(spark, sf_dir)))


def csv_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each export's header size and first missing required column."""
    return check_headers(read_exports(spark, sf_dir).select("file_id", "csv_text"))


def strict_load_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the clean records of accepted exports and return each export's validation result."""
    return validate_and_stage_uploads(
        read_exports(spark, sf_dir), create_scratch_folder(spark, "staging")
    )
