"""Check uploads against warehouse constraints, accepting or rejecting whole files without repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestate.errors import DUPLICATE_KEY, LINE_TOO_LONG
from linestate.functions.lines import is_line_id_too_long
from linestate.functions.measures import sum_where, zero_if_null
from linestate.operators.cleaning import clean_rows, is_clean, validate
from linestate.operators.grouping import hash_salt, salted_left_join
from linestate.plans.strict_load import ACCEPTED
from linestate.schema import LINE_ID_COL, EVENT_TIME_COL
from linestate.sources.csv_files import check_headers, parse_uploads
from linestate.sources.scratch import materialize


def _build_file_verdicts(header_checks: DataFrame, validated: DataFrame) -> DataFrame:
    is_clean_row = F.col("clean")
    key_counts = validated.groupBy(
        "file_id", LINE_ID_COL, EVENT_TIME_COL, is_clean().alias("clean")
    ).count()
    file_stats = key_counts.groupBy("file_id").agg(
        F.bool_or(is_clean_row & is_line_id_too_long()).alias(LINE_TOO_LONG),
        F.bool_or(is_clean_row & (F.col("count") > 1)).alias(DUPLICATE_KEY),
        sum_where(is_clean_row, "count").alias("clean_rows"),
        sum_where(~is_clean_row, "count").alias("quarantined_rows"),
    )
    verdict = (
        F.when(F.col("first_missing").isNotNull(), "missing_column")
        .when(F.col(LINE_TOO_LONG), LINE_TOO_LONG)
        .when(F.col(DUPLICATE_KEY), DUPLICATE_KEY)
        .otherwise(ACCEPTED)
    )
    return header_checks.join(file_stats, "file_id", "left").select(
        "file_id",
        verdict.alias("verdict"),
        zero_if_null("clean_rows").alias("clean_rows"),
        zero_if_null("quarantined_rows").alias("quarantined_rows"),
    )


def filter_accepted_records(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the records of accepted files. The join is salted to avoid skew from large files."""
    salt = hash_salt(F.struct(LINE_ID_COL, EVENT_TIME_COL), 64)
    joined = salted_left_join(
        records, verdicts.select("file_id", "verdict"), "file_id", salt=salt
    )
    return joined.filter(F.col("verdict") == ACCEPTED).select(records.columns)


def validate_and_stage_uploads(uploads: DataFrame, staging_path: str) -> DataFrame:
    """Validate each file separately, stage accepted files' clean records, and return the verdicts.

    A file is rejected for a missing column, an over-long line id or a duplicate (line, second) key.
    Invalid records are only counted and do not cause rejection.
    """
    validated = materialize(validate(parse_uploads(uploads)), "records")
    verdicts = materialize(
        _build_file_verdicts(check_headers(uploads), validated), "verdicts"
    )
    filter_accepted_records(clean_rows(validated), verdicts).write.parquet(
        staging_path, mode="append"
    )
    return verdicts
