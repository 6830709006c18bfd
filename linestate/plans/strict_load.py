"""All-or-nothing loading: a rejected batch is corrected and retried until it is accepted."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestate.errors import DUPLICATE_KEY, LINE_TOO_LONG, ConstraintError
from linestate.functions.lines import is_line_id_too_long
from linestate.functions.status import status_id
from linestate.functions.times import parse_event_time
from linestate.operators.cleaning import (
    is_after_high_water_mark,
    is_clean,
    require_columns,
    validate,
)
from linestate.plans.load import LoadRules, load_feed
from linestate.plans.warehouse import Warehouse
from linestate.schema import FEED_COLUMNS, LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
from linestate.session import bounded_tasks
from linestate.sources.scratch import materialize

ACCEPTED = "accepted"


def _validate_with_raw_rows(feed: DataFrame) -> DataFrame:
    return validate(feed.withColumn("_raw", F.struct("*")))


def drop_overlong_line_ids(feed: DataFrame) -> DataFrame:
    """Drop otherwise clean rows whose line id is too long for the warehouse.

    Only rows with such an id are parsed, so filtering on every read is cheaper than materializing.
    """
    require_columns(feed, FEED_COLUMNS)
    parsed_columns = {
        STATUS_ID_COL: status_id("status"),
        EVENT_TIME_COL: parse_event_time("raw_timestamp"),
    }
    parsed = feed.withColumns({"_raw": F.struct("*"), **parsed_columns})
    return parsed.filter(~(is_line_id_too_long() & is_clean())).select("_raw.*")


def deduplicate_feed(
    feed: DataFrame, high_water_mark: int | None, precedence: str
) -> DataFrame:
    """Deduplicate clean rows after the high-water mark by line and second.

    The row with the lowest ``precedence`` value is kept. Invalid and late rows pass through.
    """
    validated = _validate_with_raw_rows(feed)
    is_new = is_clean() & is_after_high_water_mark(high_water_mark)
    new_rows = validated.filter(is_new).select(
        "_raw.*", F.col(EVENT_TIME_COL).alias("_time")
    )
    sort_keys = F.asc_nulls_last(precedence), status_id("status")
    row_number = F.row_number().over(
        Window.partitionBy(LINE_ID_COL, "_time").orderBy(*sort_keys)
    )
    # Spark also applies this limit before the shuffle, so each task drops its own duplicates first.
    deduplicated = (
        new_rows.withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_copy", "_time")
    )
    return validated.filter(~is_new).select("_raw.*").unionByName(deduplicated)


def load_until_accepted(
    warehouse: Warehouse,
    feed: DataFrame,
    quarantine: str,
    precedence: str = "record_id",
) -> Iterator[tuple[str, int]]:
    """Run a strict load, dropping the violating rows and retrying after each rejection.

    After each attempt, yields the violated constraint, or ``accepted``, and the number of violating
    rows. Only the accepted attempt modifies a table, but every attempt writes the quarantine.
    """
    rules = LoadRules(precedence, strict=True, fail_fast=True)
    while True:
        try:
            load_feed(warehouse, feed, quarantine, rules)
        except ConstraintError as error:
            constraint, violation_count = next(iter(error.violations.items()))
            yield constraint, violation_count
            if constraint == LINE_TOO_LONG:
                feed = drop_overlong_line_ids(feed)
            elif constraint == DUPLICATE_KEY:
                deduplicated = deduplicate_feed(feed, error.mark, precedence)
                with bounded_tasks(feed.sparkSession, error.raw_rows):
                    feed = materialize(deduplicated, "corrected-feed")
            else:
                raise
        else:
            yield ACCEPTED, 0
            return
