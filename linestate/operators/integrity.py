"""Queries that check the star schema's constraints, since Parquet tables do not enforce them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.functions.lines import is_line_id_too_long
from linestate.functions.measures import sum_where
from linestate.functions.status import is_stop
from linestate.functions.text import join_error_reasons
from linestate.functions.times import round_to_second, truncate_to_second
from linestate.operators.grouping import hash_salt, salted_left_join
from linestate.schema import (
    FACT_COLUMNS,
    EVENT_KEY_COL,
    LINE_ID_COL,
    MAX_STATUS_LENGTH,
    STATUS_ID_COL,
    EVENT_TIME_COL,
)


def column_checks() -> dict[str, Column]:
    """Return the not-null and length violation conditions for an event, keyed by name."""
    return {
        "null_line_id": F.col(LINE_ID_COL).isNull(),
        "line_id_too_long": is_line_id_too_long(),
        "null_status_id": F.col(STATUS_ID_COL).isNull(),
        "null_event_time": F.col(EVENT_TIME_COL).isNull(),
    }


def has_fractional_seconds() -> Column:
    """Return whether the event time exceeds the fact table's whole-second precision."""
    return F.col(EVENT_TIME_COL) != truncate_to_second(EVENT_TIME_COL)


def find_column_violations(df: DataFrame) -> DataFrame:
    """Return fact rows that violate a not-null or length constraint, listing all violations."""
    checks = {"null_event_key": F.col(EVENT_KEY_COL).isNull(), **column_checks()}
    flagged = df.select(*FACT_COLUMNS, join_error_reasons(checks).alias("violations"))
    return flagged.filter(F.col("violations").isNotNull())


def find_duplicate_timestamps(clean: DataFrame) -> DataFrame:
    """Find duplicate (line, event time) pairs. A ``status_count`` above 1 indicates a conflict."""
    status_bitmask = F.bit_or(F.expr(f"shiftleft(1, {STATUS_ID_COL})"))
    counts = clean.groupBy(LINE_ID_COL, EVENT_TIME_COL).agg(
        F.count("*").alias("row_count"),
        F.bit_count(status_bitmask).cast("long").alias("status_count"),
        F.min("record_id").alias("kept_record_id"),
    )
    return counts.filter(F.col("row_count") > 1)


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Find duplicate surrogate keys. A ``version_count`` above 1 means the key was reused."""
    versions = (
        df.filter(F.col(EVENT_KEY_COL).isNotNull()).groupBy(*FACT_COLUMNS).count()
    )
    key_counts = versions.groupBy(EVENT_KEY_COL).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    )
    return key_counts.filter(F.col("row_count") > 1)


def flag_orphans(df: DataFrame, lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``unknown_line`` and ``unknown_status`` flags. As in SQL, null foreign keys are allowed.

    The line join is salted, so hot keys stay spread across tasks for any downstream operation.
    Status ids are broadcast because the fact table's column allows at most 256 values. Dimension
    keys are deduplicated before joining.
    """
    known_lines = lines.select(LINE_ID_COL, F.lit(True).alias("_line_found")).distinct()
    status_ids = statuses.select(
        F.col(STATUS_ID_COL).try_cast("tinyint").alias(STATUS_ID_COL)
    ).distinct()
    salt = hash_salt(F.struct(*df.columns), 256)
    joined = salted_left_join(df, known_lines, LINE_ID_COL, salt=salt).join(
        F.broadcast(status_ids.withColumn("_status_found", F.lit(True))),
        STATUS_ID_COL,
        "left",
    )
    return joined.select(
        *df.columns,
        (F.col(LINE_ID_COL).isNotNull() & F.col("_line_found").isNull()).alias(
            "unknown_line"
        ),
        (F.col(STATUS_ID_COL).isNotNull() & F.col("_status_found").isNull()).alias(
            "unknown_status"
        ),
    )


def find_orphans(df: DataFrame, lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return fact rows that reference a line or status missing from the dimension tables."""
    flagged = flag_orphans(df.select(*FACT_COLUMNS), lines, statuses)
    return flagged.filter(F.col("unknown_line") | F.col("unknown_status"))


def audit_constraints(
    facts: DataFrame, lines: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return one row per star schema constraint, with the number of rows that violate it."""

    def count_duplicates(df: DataFrame, name: str, *key_cols: str) -> DataFrame:
        key_counts = df.dropna(subset=key_cols).groupBy(*key_cols).count()
        return key_counts.select(F.lit(name), sum_where(F.col("count") > 1, "count"))

    def count_violations(df: DataFrame, **checks: Column) -> DataFrame:
        counts = df.agg(
            *[F.count_if(condition).alias(name) for name, condition in checks.items()]
        )
        return counts.unpivot([], None, "violation", "row_count")

    violation_counts = [
        count_violations(
            flag_orphans(facts, lines, statuses),
            null_event_key=F.col(EVENT_KEY_COL).isNull(),
            **column_checks(),
            fractional_time=has_fractional_seconds(),
            unknown_line=F.col("unknown_line"),
            unknown_status=F.col("unknown_status"),
        ),
        count_violations(
            lines,
            null_dimension_line_id=F.col(LINE_ID_COL).isNull(),
            dimension_line_id_too_long=is_line_id_too_long(),
        ),
        count_violations(
            statuses,
            null_dimension_status_id=F.col(STATUS_ID_COL).isNull(),
            dimension_status_id_out_of_range=~F.col(STATUS_ID_COL).between(-128, 127),
            null_status_name=F.col("status_name").isNull(),
            status_name_too_long=F.length("status_name") > MAX_STATUS_LENGTH,
        ),
        count_duplicates(facts, "duplicate_event_key", EVENT_KEY_COL),
        count_duplicates(facts, "duplicate_line_and_time", LINE_ID_COL, EVENT_TIME_COL),
        count_duplicates(lines, "duplicate_line", LINE_ID_COL),
        count_duplicates(statuses, "duplicate_status_id", STATUS_ID_COL),
        count_duplicates(statuses, "duplicate_status_name", "status_name"),
    ]
    return reduce(DataFrame.union, violation_counts)


def control_totals_by_line(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute control totals for every line in ``lines``, to verify a load or compare stores."""
    totals = facts.groupBy(LINE_ID_COL).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(is_stop()).alias("stop_rows"),
        F.count_distinct(EVENT_KEY_COL).alias("distinct_keys"),
        F.min(EVENT_TIME_COL).alias("first_event_time"),
        F.max(EVENT_TIME_COL).alias("last_event_time"),
    )
    return lines.join(totals, LINE_ID_COL, "left").fillna(0)


def reconcile(facts: DataFrame, replica: DataFrame) -> DataFrame:
    """Count matching, differing and missing events between facts and a replica, per line and day.

    Events are matched by line and second. The inputs are unioned and aggregated rather than
    joined, so duplicates in the replica are combined before the shuffle.
    """
    stored_events = facts.select(
        LINE_ID_COL, EVENT_TIME_COL, F.col(STATUS_ID_COL).alias("stored")
    )
    # The sentinel is outside the TINYINT range, so a null status never matches a real one.
    replica_status = F.coalesce(F.col(STATUS_ID_COL).cast("int"), F.lit(-1000))
    replica_events = replica.dropna(subset=[LINE_ID_COL, EVENT_TIME_COL]).select(
        LINE_ID_COL,
        round_to_second(EVENT_TIME_COL).alias(EVENT_TIME_COL),
        replica_status.alias("copied"),
    )
    comparison = (
        stored_events.unionByName(replica_events, allowMissingColumns=True)
        .groupBy(LINE_ID_COL, EVENT_TIME_COL)
        .agg(
            F.max("stored").alias("stored"),
            F.min("copied").alias("lowest"),
            F.max("copied").alias("highest"),
        )
    )
    is_match = (F.col("lowest") == F.col("stored")) & (
        F.col("highest") == F.col("stored")
    )
    return comparison.groupBy(
        LINE_ID_COL, F.col(EVENT_TIME_COL).cast("date").alias("event_date")
    ).agg(
        F.count_if(is_match).alias("matching"),
        F.count_if(~is_match).alias("differing"),
        F.count_if(F.col("lowest").isNull()).alias("only_stored"),
        F.count_if(F.col("stored").isNull()).alias("only_imported"),
    )
