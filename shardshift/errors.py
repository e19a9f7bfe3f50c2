"""Exceptions raised when a migration fails validation or verification."""

from __future__ import annotations

from collections.abc import Mapping

ROW_COUNT_MESSAGE = "Row count mismatch for %s: target has %s rows, %s has %s rows"


class MigrationError(Exception):
    """Base class for errors that abort a job. The message gives the reason."""


class PlanValidationError(MigrationError):
    """The request or the state of its tables is not safe to act on. Nothing was changed."""


class LayoutMismatchError(MigrationError):
    """A table is missing or does not have the requested storage layout."""


class RowCountMismatchError(MigrationError):
    """The source and target tables have different row counts."""

    def __init__(self, table: str, source: str, target_rows: int, source_rows: int):
        super().__init__(
            ROW_COUNT_MESSAGE % (table, f"{target_rows:,}", source, f"{source_rows:,}")
        )
        self.target_rows = target_rows
        self.source_rows = source_rows


class ContentMismatchError(MigrationError):
    """The source and target tables have the same row count but different values."""


class ConstraintViolationError(MigrationError):
    """A loaded table violates its constraints; ``violations`` maps constraint names to violation counts."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        summary = ", ".join(
            f"{name} ({count:,})" for name, count in sorted(violations.items())
        )
        super().__init__(f"Constraints of {table} are violated: {summary}")
        self.table = table
        self.violations = dict(violations)
