"""Exceptions that reject a batch before any of its rows are written."""

from collections.abc import Mapping

# Constraints that rows can violate even after passing validation.
LINE_TOO_LONG = "line_too_long"
DUPLICATE_KEY = "duplicate_key"


class MissingColumnError(ValueError):
    """Raised when the input is missing a required column."""


class ConstraintError(ValueError):
    """Raised when rows violate fact table constraints.

    ``violations`` holds the row count per constraint. A load that rejects a feed also reports its
    row count (``raw_rows``) and the high-water ``mark`` it was checked against, so a correction
    does not have to read either again.
    """

    def __init__(
        self, violations: Mapping[str, int], raw_rows: int = 0, mark: int | None = None
    ):
        super().__init__(
            f"batch refused; rows per broken constraint: {dict(violations)}"
        )
        self.violations = dict(violations)
        self.raw_rows = raw_rows
        self.mark = mark


def raise_on_violations(
    violation_counts: Mapping[str, int], raw_rows: int = 0, mark: int | None = None
) -> None:
    """Raise ``ConstraintError`` if any violation count is nonzero."""
    if violations := {name: count for name, count in violation_counts.items() if count}:
        raise ConstraintError(violations, raw_rows, mark)
