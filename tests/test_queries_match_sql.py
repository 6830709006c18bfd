"""Test that queries match their reference SQL on typical, edge-case and empty datasets."""

from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

import pytest

from linestate import queries
from linestate.queries import loads, streams, timeline, warehouse
from tests.support import assert_same_rows, run_duckdb_query


def _get_query_sql_pairs():
    """Yield (query, SQL) pairs, using the <QUERY_NAME>_SQL constant unless mapped explicitly."""
    yield warehouse.analytics_views_sql, warehouse.LINE_SUMMARY_SQL
    yield streams.stream_cycle_durations, timeline.CYCLE_DURATIONS_SQL
    for module_info in iter_modules(queries.__path__):
        module = import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__module__ == module.__name__:
                yield query, sql


QUERY_CASES = [
    pytest.param(query, sql, id=query.__name__) for query, sql in _get_query_sql_pairs()
]
_SCHEMA_LINES = (
    Path(__file__).with_name("result_schemas.txt").read_text("utf-8").splitlines()
)
EXPECTED_SCHEMAS = dict(line.split(": ") for line in _SCHEMA_LINES)
DATASET_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
@pytest.mark.parametrize(("query", "sql"), QUERY_CASES)
def test_query_matches_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    expected_columns, expected_rows = run_duckdb_query(data_dir, sql)
    result_df = query(spark, data_dir)
    assert result_df.columns == expected_columns
    assert (
        ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query.__name__]
    )
    assert_same_rows(result_df.collect(), expected_rows)


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_reject_table_contains_invalid_rows_with_sequential_keys(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = loads.reject_table_load(spark, data_dir).orderBy("reject_key").collect()
    assert_same_rows(
        [row[1:] for row in rows],
        run_duckdb_query(data_dir, loads.REJECTED_ROWS_SQL)[1],
    )
    assert [row.reject_key for row in rows] == list(range(1, len(rows) + 1))
    rejection_times = [row.rejection_timestamp for row in rows]
    assert rejection_times == sorted(rejection_times)
