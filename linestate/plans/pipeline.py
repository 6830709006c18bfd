"""End-to-end pipeline: set up the warehouse, load a feed and write the report."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.operators.cleaning import require_columns
from linestate.plans.fact_changes import recover_interrupted_change
from linestate.plans.load import (
    LoadCounts,
    LoadRules,
    load_feed,
    load_into_database,
    validate_feed,
)
from linestate.plans.report import KpiResults, compute_kpis, write_report
from linestate.plans.warehouse import Warehouse
from linestate.schema import FEED_COLUMNS
from linestate.sources.csv_files import (
    REQUIRED_HEADERS,
    read_feed_csv,
    read_uploads,
    parse_uploads_with_header_check,
    list_upload_names,
    write_csv,
)
from linestate.sources.database import Database
from linestate.sources.scratch import materialize


@dataclass(frozen=True)
class RunResult:
    """Load counts and KPI results of a pipeline run. ``counts`` is None if there was no feed."""

    counts: LoadCounts | None
    answers: KpiResults


def extract_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV files with a common header as a feed, materialized so it is parsed only once.

    ``record_id`` is cast to a number for ordering duplicates; non-numeric values become null.
    """
    feed = read_feed_csv(spark, path, multiline)
    if "record_id" in feed.columns:
        feed = feed.withColumn("record_id", F.col("record_id").try_cast("bigint"))
    return materialize(feed, "feed")


def extract_uploads(spark: SparkSession, uploads_path: str, output: str) -> DataFrame:
    """Read a folder of CSV uploads as one feed, materialized so it is parsed only once.

    Files missing a required column, including empty files, are skipped and listed in
    ``<output>/refused_files``.
    """
    uploads = read_uploads(spark, uploads_path)
    parsed = materialize(parse_uploads_with_header_check(uploads), "feed")
    header_checks = parsed.select("file_name", "first_missing").distinct()
    empty_files = list_upload_names(uploads).join(
        header_checks, "file_name", "left_anti"
    )
    rejected_files = header_checks.dropna().union(
        empty_files.withColumn("first_missing", F.lit(REQUIRED_HEADERS[0]))
    )
    write_csv(rejected_files, f"{output}/refused_files")
    return parsed.filter("is_record").drop("file_name", "first_missing", "is_record")


def run_pipeline(
    warehouse: Warehouse | Database,
    feed: DataFrame | None,
    output: str,
    *,
    line_id: str,
    top_n: int = 1,
    create_database: bool = True,
    reset_tables: bool = False,
    define_views: bool = True,
    load_data: bool = True,
    rules: LoadRules = LoadRules(),
    run_time: datetime | None = None,
) -> RunResult:
    """Run the setup, load and report stages. A failed stage raises, and no new report is written.

    Args:
        warehouse: Parquet tables in Spark's catalog, or a relational database. The latter must
            already exist, and gets tables but no views.
        feed: Raw events. May be None if ``load_data`` is False.
        output: Output folder. Its ``quarantine`` and ``report`` subfolders are overwritten.
        line_id: The line whose cycles the report lists.
        top_n: The number of lines to report, ranked by most downtime.
        create_database: Create the database if it does not exist.
        reset_tables: Drop and recreate the tables, deleting all their rows.
        define_views: Create or replace the four analytical views.
        load_data: Load the feed. If False, only validate it and quarantine its invalid rows.
    """
    if feed is not None:
        # Check the columns first, so unusable input fails before a reset deletes the stored rows.
        require_columns(feed, FEED_COLUMNS)
        require_columns(
            feed, [rules.precedence] if load_data and rules.precedence else []
        )
    elif load_data:
        raise ValueError("there is no feed to load")

    if isinstance(warehouse, Database):
        warehouse.create_tables(reset=reset_tables)
        load_fn = load_into_database
    else:
        warehouse.set_up(create_database, reset_tables, define_views)
        recover_interrupted_change(warehouse)
        load_fn = partial(load_feed, run_time=run_time)

    quarantine = f"{output}/quarantine"
    if load_data:
        counts = load_fn(warehouse, feed, quarantine, rules)
    else:
        counts = None if feed is None else validate_feed(feed, quarantine)

    kpis = compute_kpis(warehouse.facts(), line_id, top_n)
    write_report(kpis, f"{output}/report", load_data, run_time)
    return RunResult(counts, kpis)
