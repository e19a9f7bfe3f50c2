"""Validate a loaded replacement table before its backup is dropped."""

from __future__ import annotations

from collections.abc import Iterable
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, lit

from shardshift.errors import (
    ConstraintViolationError,
    ContentMismatchError,
    RowCountMismatchError,
)
from shardshift.functions.digests import checksum, digest
from shardshift.migration.plan import PlannedTable
from shardshift.migration.states import TableMove
from shardshift.session import run_concurrently


def verify_replacement(move: TableMove, table: PlannedTable) -> int:
    """Verify row count, layout, checksum and constraints, raising on the first failure. Return the row count."""
    conditions = table.definition.row_conditions()
    jobs = [
        compute_table_summaries(move, conditions.values()).collect,
        lambda: table.definition.key_violations(move.table),
    ]
    summaries, key_violations = run_concurrently(move.table.spark, call, jobs)
    backup_summary, copy_summary = sorted(summaries)

    if copy_summary.row_count != backup_summary.row_count:
        raise RowCountMismatchError(
            str(move.table),
            f"backup {move.backup.name}",
            copy_summary.row_count,
            backup_summary.row_count,
        )
    move.table.verify_layout(table.layout)
    if copy_summary.checksum != backup_summary.checksum:
        raise ContentMismatchError(
            f"{move.table} has as many rows as its backup {move.backup.name}, but other values"
        )
    violation_counts = [
        *zip(conditions, copy_summary.breaches),
        *key_violations.items(),
    ]
    if violations := {name: count for name, count in violation_counts if count}:
        raise ConstraintViolationError(str(move.table), violations)
    return copy_summary.row_count


def compute_table_summaries(move: TableMove, conditions: Iterable[str]) -> DataFrame:
    """Return ``(is_copy, row_count, checksum, breaches)`` for the backup and the replacement, scanning each once.

    Computed columns are excluded from the checksum because they are recomputed on every load.
    """
    computed_columns = move.table.describe().computed_columns
    checksum_expr = checksum(
        digest(
            field
            for field in move.backup.read().schema
            if field.name not in computed_columns
        )
    )

    def summarize(df: DataFrame, is_copy: bool, checks: Iterable[str]) -> DataFrame:
        violation_counts = array(*(count_if(~expr(check)) for check in checks)).cast(
            "array<long>"
        )
        return df.agg(lit(is_copy), F.count("*"), checksum_expr, violation_counts)

    summaries_df = summarize(move.backup.scan(), False, ()).union(
        summarize(move.table.scan(), True, conditions)
    )
    return summaries_df.toDF("is_copy", "row_count", "checksum", "breaches")
