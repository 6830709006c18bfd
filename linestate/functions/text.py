"""Formatting helpers for error reasons and Markdown tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_COLUMN_WIDTH = 10


def join_error_reasons(checks: Mapping[str, Column]) -> Column:
    """Join the names of all true conditions with ';', in order. Return null if none is true."""
    reasons = [F.when(condition, name) for name, condition in checks.items()]
    return F.when(F.coalesce(*reasons).isNotNull(), F.concat_ws(";", *reasons))


def format_minutes(minutes_col: str) -> Column:
    """Format minutes without extra trailing zeros, e.g. ``30.0 minutes`` or ``55.28 minutes``."""
    number = F.regexp_replace(F.col(minutes_col).cast("string"), r"(\.\d+?)0+$", "$1")
    return F.coalesce(F.concat(number, F.lit(" minutes")), F.lit("null"))


def _column_width(header: str) -> int:
    return max(len(header), MIN_COLUMN_WIDTH)


def format_table_row(cells: Mapping[str, Column]) -> Column:
    """Format a table row from cells keyed by header. Cells are padded but never truncated."""
    padded = [
        F.rpad(cell, F.greatest(F.length(cell), F.lit(_column_width(header))), " ")
        for header, cell in cells.items()
    ]
    return F.concat(F.lit("| "), F.concat_ws(" | ", *padded), F.lit(" |"))


def format_table_header(headers: Sequence[str]) -> Column:
    """Return an array containing a table's header row and separator row."""
    separator = "".join(f"|:{'-' * _column_width(header)}" for header in headers) + "|"
    return F.array(
        format_table_row({name: F.lit(name) for name in headers}), F.lit(separator)
    )
