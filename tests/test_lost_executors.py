"""Test that write, row-numbering and iterative jobs return the same rows after shuffle output loss."""

from linestate.queries import feed, integrity, loads
from tests.lost_executors import losing_shuffles
from tests.support import assert_same_rows, run_duckdb_query


def test_loads_key_rebuild_and_audit_recover_from_shuffle_loss(
    spark, small_dir, many_partitions
):
    reference_sql_by_query = {
        loads.initial_load: loads.INITIAL_LOAD_SQL,
        loads.incremental_load: loads.INCREMENTAL_LOAD_SQL,
        integrity.surrogate_key_rebuild: integrity.SURROGATE_KEY_REBUILD_SQL,
        feed.late_event_audit: feed.LATE_EVENT_AUDIT_SQL,
    }
    with losing_shuffles(spark):
        for query, sql in reference_sql_by_query.items():
            assert_same_rows(
                query(spark, small_dir).collect(), run_duckdb_query(small_dir, sql)[1]
            )
