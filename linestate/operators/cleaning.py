"""Parse and validate the raw feed, then filter and deduplicate events for loading."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.errors import MissingColumnError
from linestate.functions.lines import is_line_id_too_long
from linestate.functions.status import status_id
from linestate.functions.text import join_error_reasons
from linestate.functions.times import (
    epoch_seconds_to_date,
    epoch_seconds,
    from_epoch_seconds,
    parse_event_time,
)
from linestate.schema import (
    FEED_COLUMNS,
    LINE_ID_COL,
    STATUS_ID_COL,
    STATUS_IDS,
    EVENT_TIME_COL,
)

ERROR_REASON_COLUMN = "error_reason"

_NULLS_LAST_RANK = 2**63 - 1


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``MissingColumnError`` for the first missing column. Matching is case-sensitive."""
    for name in required:
        if name not in df.columns:
            raise MissingColumnError(
                f"the input has no column '{name}', only {df.columns}"
            )


def validation_checks() -> dict[str, Column]:
    """Return the failure conditions used by ``validate``, keyed by error reason."""
    return {
        "missing_line_id": F.col(LINE_ID_COL).isNull() | (F.col(LINE_ID_COL) == ""),
        "invalid_status": F.col(STATUS_ID_COL).isNull(),
        "invalid_timestamp": F.col(EVENT_TIME_COL).isNull(),
    }


def is_clean() -> Column:
    """Return whether a row from ``validate`` passes all validation checks."""
    return ~F.greatest(*validation_checks().values())


def validate(feed: DataFrame) -> DataFrame:
    """Parse raw rows and flag validation errors. Supports batch and streaming DataFrames.

    Renames ``status`` to ``status_name`` and adds ``status_id``, ``event_time`` and
    ``error_reason``, which is null for a valid row. Values are case-sensitive and not trimmed.
    """
    require_columns(feed, FEED_COLUMNS)
    # Filters cannot be pushed below a generator, so this one-element explode keeps the optimizer
    # from inlining the parse expression into every downstream filter on event time.
    parsed_time = F.explode(F.array(parse_event_time("raw_timestamp")))
    return (
        feed.withColumnRenamed("status", "status_name")
        .withColumn(STATUS_ID_COL, status_id("status_name"))
        .withColumn(EVENT_TIME_COL, parsed_time)
        .withColumn(ERROR_REASON_COLUMN, join_error_reasons(validation_checks()))
    )


def clean_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows as typed events, preserving any extra feed columns."""
    return validated.filter(is_clean()).drop("raw_timestamp", ERROR_REASON_COLUMN)


def get_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values and error reasons."""
    return validated.filter(~is_clean()).drop(STATUS_ID_COL, EVENT_TIME_COL)


def clean_events(feed: DataFrame) -> DataFrame:
    """Return the valid rows of a raw feed as typed events, without deduplicating."""
    return clean_rows(validate(feed))


def get_min_epoch_seconds(events: DataFrame) -> int | None:
    """Return the earliest event time in epoch seconds, or None if there are no events."""
    return events.agg(epoch_seconds(F.min(EVENT_TIME_COL))).first()[0]


def get_max_epoch_seconds(df: DataFrame, time_col: str = EVENT_TIME_COL) -> int | None:
    """Return the latest time in epoch seconds (the high-water mark format), or None if empty.

    A ``datetime`` could overflow: the last second of the year 9999 can round up beyond its range.
    """
    return df.agg(epoch_seconds(F.max(time_col))).first()[0]


def is_after_high_water_mark(high_water_mark: int | None) -> Column:
    """Return whether an event is strictly after the high-water mark; always true if it is None."""
    return (
        F.lit(True)
        if high_water_mark is None
        else F.col(EVENT_TIME_COL) > from_epoch_seconds(high_water_mark)
    )


def filter_valid_id_length(clean: DataFrame) -> DataFrame:
    """Keep the rows whose line id is within the warehouse length limit."""
    return clean.filter(~is_line_id_too_long())


def get_incremental_events(
    validated: DataFrame, high_water_mark: int | None
) -> DataFrame:
    """Return valid events after the high-water mark whose line id is within the length limit.

    ISO timestamps sort lexicographically. Comparing the raw string with the high-water mark's date
    first avoids parsing most older rows and enables data skipping via Parquet statistics.
    """
    min_date_str = (
        ""
        if high_water_mark is None
        else epoch_seconds_to_date(high_water_mark).isoformat()
    )
    new_rows = validated.filter(
        (F.col("raw_timestamp") >= min_date_str)
        & is_after_high_water_mark(high_water_mark)
    )
    return filter_valid_id_length(clean_rows(new_rows))


def deduplicate_events(
    clean: DataFrame, precedence_col: str | None = "record_id"
) -> DataFrame:
    """Deduplicate to one event per line and second, dropping line ids over the length limit.

    Keeps the row with the lowest ``precedence_col`` value (nulls last), breaking ties by lowest
    status id. Partial aggregation reduces heavily duplicated events before the shuffle.
    """
    require_columns(clean, [precedence_col] if precedence_col else [])
    rank = (
        F.coalesce(precedence_col, F.lit(_NULLS_LAST_RANK))
        if precedence_col
        else F.lit(0)
    )
    # A minimum per status keeps this a hash aggregation; the minimum of a struct would need a sort.
    min_ranks = {
        code: F.min(F.when(F.col(STATUS_ID_COL) == code, rank))
        for code in STATUS_IDS.values()
    }
    candidates = [
        F.when(min_rank == F.least(*min_ranks.values()), code)
        for code, min_rank in min_ranks.items()
    ]
    status = F.coalesce(*candidates).cast("tinyint")
    return (
        filter_valid_id_length(clean)
        .groupBy(LINE_ID_COL, EVENT_TIME_COL)
        .agg(status.alias(STATUS_ID_COL))
    )


def drop_existing_events(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Drop events whose line id and event time already exist in ``facts``.

    A feed overlaps the stored history by days at most, and only that overlap is anti-joined.
    ``events`` is read several times.
    """
    if (min_event_time := get_min_epoch_seconds(events)) is None:
        return events
    recent_facts = facts.filter(is_after_high_water_mark(min_event_time - 1))
    is_new = is_after_high_water_mark(get_max_epoch_seconds(recent_facts))
    unmatched_events = events.filter(~is_new).join(
        recent_facts, [LINE_ID_COL, EVENT_TIME_COL], "left_anti"
    )
    return events.filter(is_new).unionByName(unmatched_events)


def repair_invalid_rows(invalid_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quarantined rows into recovered events and unchanged rows that are still invalid.

    Repairs are limited to those that cannot change a row's meaning: trimming spaces from the
    status and timestamp, and uppercasing ASCII letters in the status.
    """
    normalized = invalid_rows.withColumns(
        {
            "_original": F.struct("*"),
            "status": F.translate(
                F.trim("status_name"), ascii_lowercase, ascii_uppercase
            ),
            "raw_timestamp": F.trim("raw_timestamp"),
        }
    )
    revalidated = validate(normalized.drop("status_name"))
    return clean_rows(revalidated).drop("_original"), get_invalid_rows(
        revalidated
    ).select("_original.*")
