"""Raw feed validation tests. All corrupt values are synthetic."""

from calendar import timegm
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from linestate.errors import MissingColumnError
from linestate.operators import cleaning
from linestate.schema import FEED_COLUMNS
from tests.awkward_tables import INVALID_STATUSES, INVALID_TIMESTAMPS
from tests.support import at, make_feed, make_raw_feed, collect_sorted_rows

VALID_TIMESTAMPS = {
    "2021-03-01": datetime(2021, 3, 1),
    "2021-03-01 08:01": datetime(2021, 3, 1, 8, 1),
    "2021-03-01T08:02:00.499999999": datetime(2021, 3, 1, 8, 2),
    "2021-03-01T08:02:59.5": datetime(2021, 3, 1, 8, 3),
    "2021-12-31T23:59:59.500": datetime(2022, 1, 1),
    "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
    "2024-02-29T00:00:00": datetime(2024, 2, 29),
    "1969-12-31T23:59:58.6": datetime(1969, 12, 31, 23, 59, 59),
    "1582-10-10": datetime(1582, 10, 10),
    "0001-01-01": datetime(1, 1, 1),
}


def test_timestamps_are_parsed_to_nearest_second(spark):
    validated_df = cleaning.validate(
        make_raw_feed(spark, [("a", "ON", text) for text in VALID_TIMESTAMPS])
    )
    assert (
        dict(collect_sorted_rows(validated_df, "raw_timestamp", "event_time"))
        == VALID_TIMESTAMPS
    )


def test_reports_all_validation_errors(spark):
    expected = {
        **{("a", "ON", text): "invalid_timestamp" for text in INVALID_TIMESTAMPS},
        **{
            ("a", status, "2021-03-01"): "invalid_status" for status in INVALID_STATUSES
        },
        ("", "ON", "2021-03-01"): "missing_line_id",
        (None, "IDLE", "soon"): "missing_line_id;invalid_status;invalid_timestamp",
        (" ", "ON", "2021-03-01"): None,
        ("longer than ten", "ON", "2021-03-01"): None,
    }
    validated_df = cleaning.validate(make_raw_feed(spark, list(expected)))
    error_reasons = [
        reason
        for _, reason in collect_sorted_rows(validated_df, "record_id", "error_reason")
    ]
    assert error_reasons == list(expected.values())
    assert cleaning.clean_rows(validated_df).count() == 2
    assert cleaning.get_invalid_rows(validated_df).count() == len(expected) - 2


@pytest.mark.parametrize("column", FEED_COLUMNS)
def test_missing_required_column_raises(spark, column):
    with pytest.raises(MissingColumnError, match=f"'{column}'"):
        cleaning.validate(
            make_feed(spark, a="ON@0").withColumnRenamed(column, column.upper())
        )


@pytest.mark.parametrize(
    ("precedence", "winner"), [("record_id", 3), ("delivery_no", 1), (None, 1)]
)
def test_deduplicates_by_precedence_then_status(spark, precedence, winner):
    clean_df = cleaning.clean_events(make_feed(spark, a="STOP@0.4 START@0 ON@-0.5"))
    assert collect_sorted_rows(cleaning.deduplicate_events(clean_df, precedence)) == [
        ("a", at(0), winner)
    ]


def test_null_precedence_ranks_last_but_is_kept_when_unique(spark):
    clean_df = cleaning.clean_events(make_feed(spark, a="START@0 STOP@0 ON@1"))
    numbered_df = clean_df.withColumn(
        "number", F.when(F.col("status_name") == "STOP", 5)
    )
    deduplicated_rows = collect_sorted_rows(
        cleaning.deduplicate_events(numbered_df, "number")
    )
    assert deduplicated_rows == [("a", at(0), 3), ("a", at(1), 2)]


def test_high_water_mark_uses_rounded_time_regardless_of_format(spark):
    late = [
        "2021-02-28T23:59:59.5",
        "2021-03-01",
        "2021-03-01 00:00",
        "2021-03-01T00:00:00.4",
    ]
    new = ["2021-03-01 00:00:00.5", "2021-03-01T23:59:59.9", "2021-03-02"]
    validated_df = cleaning.validate(
        make_raw_feed(spark, [("a", "ON", text) for text in late + new])
    )
    high_water_mark = timegm(datetime(2021, 3, 1).timetuple())
    split_dfs = validated_df.filter(
        ~cleaning.is_after_high_water_mark(high_water_mark)
    ), cleaning.get_incremental_events(validated_df, high_water_mark)
    record_ids = [
        [record_id for (record_id,) in collect_sorted_rows(df, "record_id")]
        for df in split_dfs
    ]
    assert record_ids == [[1, 2, 3, 4], [5, 6, 7]]


def test_repair_leaves_unrecoverable_rows_unchanged(spark):
    rows = [
        ("a", " stop ", " 2021-03-01 08:00 "),
        ("a", " ſtop", " 2021-03-01"),
        ("", "on", "x "),
    ]
    invalid_df = cleaning.get_invalid_rows(
        cleaning.validate(make_raw_feed(spark, rows))
    )
    recovered_df, still_invalid_df = cleaning.repair_invalid_rows(invalid_df)
    assert collect_sorted_rows(recovered_df, "status_name", "event_time") == [
        ("STOP", at(0))
    ]
    assert collect_sorted_rows(still_invalid_df) == collect_sorted_rows(invalid_df)[1:]
