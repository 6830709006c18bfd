"""Status code mappings and line state predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linestate.schema import ON, START, STATUS_ID_COL, STATUS_IDS, STOP


def status_id(name_col: str) -> Column:
    """Map the status name in ``name_col`` to its code, or null if there is no exact match."""
    codes = [F.when(F.col(name_col) == name, code) for name, code in STATUS_IDS.items()]
    return F.coalesce(*codes).cast("tinyint")


def status_name(status: str = STATUS_ID_COL) -> Column:
    """Map the status code in the given column to START, ON or STOP."""
    return F.coalesce(
        *[F.when(F.col(status) == code, name) for name, code in STATUS_IDS.items()]
    )


def is_up(status: str = STATUS_ID_COL) -> Column:
    """Return whether the line is running after an event with this status."""
    return F.col(status).isin(START, ON)


def is_start(status: str = STATUS_ID_COL) -> Column:
    return F.col(status) == START


def is_heartbeat(status: str = STATUS_ID_COL) -> Column:
    return F.col(status) == ON


def is_stop(status: str = STATUS_ID_COL) -> Column:
    return F.col(status) == STOP


def is_boundary(status: str = STATUS_ID_COL) -> Column:
    """Return whether the event can start or end a production cycle."""
    return F.col(status).isin(START, STOP)
