"""Helpers for building small test inputs and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from linestate.schema import STATUS_IDS
from tests.awkward_tables import SCHEMAS

BASE_TIME = datetime(2021, 3, 1, 8)


def at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def make_table_df(spark, table_name, rows):
    """Build a DataFrame from tuples using the named input table's schema."""
    schema = SCHEMAS[table_name]
    records = [dict(zip(schema.names, row)) for row in rows]
    ntz_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ntz_schema)


def _parse_timelines(timelines):
    for line, timeline in timelines.items():
        for event in timeline.split():
            status, seconds = event.split("@")
            yield line, status, at(float(seconds))


def make_facts(spark, **timelines):
    """Build a fact DataFrame from ``line="START@0 STOP@60"``, in seconds after ``BASE_TIME``."""
    rows = [
        (key, line, STATUS_IDS[status], time)
        for key, (line, status, time) in enumerate(_parse_timelines(timelines), start=1)
    ]
    return make_table_df(spark, "fact_process_events", rows)


def make_raw_feed(spark, rows, delivery_no=1):
    """Build a raw feed from (line, status, timestamp string) tuples, with sequential record IDs."""
    records = [
        (record_id, delivery_no, BASE_TIME, *row)
        for record_id, row in enumerate(rows, start=1)
    ]
    return make_table_df(spark, "raw_status_events", records)


def make_feed(spark, **timelines):
    """Build a raw feed using the same timeline notation as ``make_facts``."""
    rows = [
        (line, status, time.isoformat())
        for line, status, time in _parse_timelines(timelines)
    ]
    return make_raw_feed(spark, rows)


def in_order(rows):
    def sort_key(row):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return [(value is None, str(value)) for value in non_float_values]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples. The sort order must not depend on null values."""
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a tolerance for floating-point columns."""
    actual = in_order(actual)
    expected = in_order(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            a == b
            or (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=1e-12)
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over a directory of Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_text(output_dir):
    """Read and concatenate text part files in filename order."""
    return "".join(
        part.read_text("utf-8") for part in sorted(Path(output_dir).glob("part-*"))
    )
