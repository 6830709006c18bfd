"""Column expressions for line ids in site-hall-number format, such as ``bb-bj-01``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linestate.schema import LINE_ID_COL, MAX_LINE_ID_LENGTH


def site() -> Column:
    return F.substring(LINE_ID_COL, 1, 2)


def hall() -> Column:
    return F.substring(LINE_ID_COL, 1, 5)


def is_line_id_too_long() -> Column:
    """Return whether the line id exceeds the warehouse's maximum length."""
    return F.length(LINE_ID_COL) > MAX_LINE_ID_LENGTH
