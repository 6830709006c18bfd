"""Command-line entry point for the end-to-end pipeline."""

import argparse
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from linestate.plans.fact_changes import undo_last_load
from linestate.plans.load import LoadRules
from linestate.plans.pipeline import extract_csv, extract_uploads, run_pipeline
from linestate.plans.warehouse import BY_DAY, BY_MONTH, Warehouse
from linestate.session import build_session
from linestate.sources.database import Database

_PARTITIONINGS = {"day": BY_DAY, "month": BY_MONTH}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linestate",
        description="Set up the warehouse, load a feed and write the report.",
    )
    add = parser.add_argument
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--warehouse", help="folder that holds the warehouse's tables")
    target.add_argument(
        "--jdbc-url", help="a relational database that holds them instead"
    )
    add(
        "--database",
        default="production_floor",
        help="the warehouse's name in Spark's catalog",
    )
    add(
        "--partition-by",
        choices=_PARTITIONINGS,
        default="day",
        help="layout of a new fact table",
    )
    add("--output", required=True, help="folder for the report and the quarantine")
    add("--input", help="file or folder with the feed")
    add(
        "--format",
        choices=("csv", "multiline-csv", "uploads", "parquet"),
        default="csv",
        help="'uploads' is a folder of CSV files that each have their own header",
    )
    add("--line", required=True, help="the line whose cycles the report lists")
    add(
        "--top",
        type=int,
        default=1,
        help="how many lines with the most downtime it names",
    )

    bool_flag = argparse.BooleanOptionalAction
    add(
        "--create-database",
        action=bool_flag,
        default=True,
        help="create the database if absent",
    )
    add("--reset-tables", action="store_true", help="drop all stored rows first")
    add(
        "--define-views",
        action=bool_flag,
        default=True,
        help="define or replace the four views",
    )
    add(
        "--load-data",
        action=bool_flag,
        default=True,
        help="if off, only validate the input",
    )
    add(
        "--undo-last-load",
        action="store_true",
        help="first take the latest load back out",
    )

    add(
        "--strict",
        action="store_true",
        help="refuse a feed with repeated keys or over-long ids",
    )
    add(
        "--check-sequence",
        action="store_true",
        help="record events that are out of order",
    )
    add(
        "--record-rejects",
        action="store_true",
        help="also keep invalid rows in the reject table",
    )
    return parser


def _read_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.input is None:
        return None
    if args.format == "parquet":
        return spark.read.parquet(args.input)
    if args.format == "uploads":
        return extract_uploads(spark, args.input, args.output)
    return extract_csv(spark, args.input, multiline=args.format == "multiline-csv")


def _get_precedence_column(df: DataFrame | None) -> str | None:
    """Return the name of the feed's integer record or file sequence column, if it has one."""
    int_cols = (
        [name for name, dtype in df.dtypes if dtype in ("int", "bigint")] if df else []
    )
    return next((name for name in ("record_id", "file_id") if name in int_cols), None)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.load_data and args.input is None:
        parser.error("give --input, or --no-load-data to report on what is stored")
    if args.undo_last_load and args.jdbc_url:
        parser.error("--undo-last-load needs the journal of a --warehouse")

    spark = build_session()
    feed_df = _read_input(spark, args)
    if args.jdbc_url:
        warehouse = Database(spark, args.jdbc_url)
    else:
        partitioning = _PARTITIONINGS[args.partition_by]
        warehouse = Warehouse(spark, args.database, args.warehouse, partitioning)
    if args.undo_last_load:
        warehouse.set_up(args.create_database, define_views=False)
        undo_last_load(warehouse)
    result = run_pipeline(
        warehouse,
        feed_df,
        args.output,
        line_id=args.line,
        top_n=args.top,
        create_database=args.create_database,
        reset_tables=args.reset_tables,
        define_views=args.define_views,
        load_data=args.load_data,
        rules=LoadRules(
            precedence=_get_precedence_column(feed_df),
            strict=args.strict,
            check_sequence=args.check_sequence,
            record_rejects=args.record_rejects,
        ),
    )
    if result.counts:
        print(
            ", ".join(
                f"{name}={count}" for name, count in asdict(result.counts).items()
            )
        )
    print(f"report written to {args.output}/report")
