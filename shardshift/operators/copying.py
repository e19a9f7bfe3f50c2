"""Copy rows into a table, choosing the write method by row count.

Each write is a single Spark job that commits atomically: a lost executor only triggers a retry, and
a bucket that fails repeatedly fails the job without leaving partial output.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shardshift.errors import PlanValidationError
from shardshift.functions.buckets import (
    DEFAULT_WORKERS,
    PARALLEL_COPY_ROWS,
    hash_bucket,
)
from shardshift.functions.sql import quote_identifiers
from shardshift.sources.warehouse import Table

BUCKET_ROWS_PROPERTY = "shardshift.rows_per_bucket"

_BUCKET = "__copy_bucket"
_TABLET = "__copy_tablet"
_DRAFT_SUFFIX = "_shardshift_draft"
_REPLACED_SUFFIX = "_shardshift_replaced"


@dataclass(frozen=True)
class CopyOptions:
    """Options for copying large tables.

    :param workers: the number of hash buckets. Spark splits each bucket across tasks based on its size.
    :param threshold: the minimum row count for a bucketed copy.
    :param buckets_per_commit: the maximum number of buckets per job. Limits shuffle space for very large
        tables at the cost of one scan per job; by default all buckets share a single scan.
    """

    workers: int = DEFAULT_WORKERS
    threshold: int = PARALLEL_COPY_ROWS
    buckets_per_commit: int | None = None

    def __post_init__(self) -> None:
        if self.workers < 1:
            raise PlanValidationError(
                f"A copy needs at least one worker, not {self.workers}"
            )
        if self.buckets_per_commit is not None and self.buckets_per_commit < 1:
            raise PlanValidationError(
                f"A commit needs at least one bucket, not {self.buckets_per_commit}"
            )

    def method(self, row_count: int) -> str:
        if row_count == 0:
            return "skip"
        return "copy" if row_count >= self.threshold else "insert"

    def buckets(self, row_count: int) -> int:
        return {"skip": 0, "insert": 1, "copy": self.workers}[self.method(row_count)]


def copy_rows(
    rows: DataFrame,
    target: Table,
    key: Sequence[str],
    row_count: int,
    options: CopyOptions = CopyOptions(),
    on_commit: Callable[[range], None] | None = None,
) -> str:
    """Copy ``row_count`` rows into a table with the same columns and return the method used."""
    method = options.method(row_count)
    if method == "insert":
        insert_by_position(rows, target)
    elif method == "copy":
        copy_in_buckets(rows, target, key, options, on_commit=on_commit)
    return method


def insert_by_position(rows: DataFrame, target: Table) -> None:
    """Append rows, matching columns by position. The target's computed columns may be omitted."""
    target_columns = target.read().columns
    if len(rows.columns) < len(target_columns):
        computed_columns = target.describe().computed_columns
        target_columns = [
            name for name in target_columns if name not in computed_columns
        ]
    if len(target_columns) != len(rows.columns):
        raise PlanValidationError(
            f"{target} takes {len(target_columns)} columns by position, not {len(rows.columns)}"
        )
    _append(rows.toDF(*target_columns), target)


def append_by_name(rows: DataFrame, target: Table) -> None:
    """Append rows, matching columns by name. Missing columns get their defaults; unknown columns are rejected."""
    _append(rows, target)


def append_and_list_files(rows: DataFrame, target: Table) -> set[str]:
    """Run ``append_by_name`` and return the names of the new files. Not safe with concurrent writers."""
    existing_files = target.file_names()
    append_by_name(rows, target)
    return target.file_names() - existing_files


def copy_in_buckets(
    rows: DataFrame,
    target: Table,
    key: Sequence[str],
    options: CopyOptions = CopyOptions(),
    bucket_column: str | None = None,
    on_commit: Callable[[range], None] | None = None,
) -> None:
    """Append rows by column name, hash-partitioned on ``key`` into disjoint buckets.

    Hashing the full primary key keeps the buckets balanced even if its first column is skewed.

    :param bucket_column: the target column that stores each row's bucket number.
    :param on_commit: callback invoked with each job's buckets after the job commits.
    """
    if not key:
        raise PlanValidationError(f"{target} has no key columns to split its rows by")
    bucketed = rows.withColumn(
        _BUCKET, hash_bucket(quote_identifiers(key), options.workers)
    )
    if bucket_column:
        bucketed = bucketed.withColumn(bucket_column, col(_BUCKET))
    batch_size = options.buckets_per_commit or options.workers
    for first_bucket in range(0, options.workers, batch_size):
        batch = range(options.workers)[first_bucket : first_bucket + batch_size]
        is_partial = len(batch) < options.workers
        _append(
            (
                bucketed.filter(col(_BUCKET).between(batch[0], batch[-1]))
                if is_partial
                else bucketed
            ),
            target,
        )
        if on_commit:
            on_commit(batch)


def record_bucket_row_counts(target: Table, bucket_column: str) -> dict[int, int]:
    """Count the target's rows per bucket and save the counts in its table properties."""
    counts = dict(sorted(target.read().groupBy(bucket_column).count().collect()))
    target.set_properties({BUCKET_ROWS_PROPERTY: json.dumps(counts)})
    return counts


def overwrite_table(parts: Sequence[DataFrame], target: Table) -> list[set[str]]:
    """Overwrite the target with ``parts``, which may read from it, and return the file names for each part.

    Rows are written once, to a managed staging table with the same definition, which is then renamed to the
    target. Readers therefore see the old data or the new data, never a partial write.
    """
    recover_overwrite(target)
    staging = target.create_like(target.sibling(target.name + _DRAFT_SUFFIX))
    files = [append_and_list_files(rows, staging) for rows in parts]
    target.rename_to(target.sibling(target.name + _REPLACED_SUFFIX))
    recover_overwrite(target)
    return files


def recover_overwrite(target: Table) -> None:
    """Complete an ``overwrite_table`` interrupted after its first rename, or roll back one interrupted earlier."""
    staging, backup = (
        target.sibling(target.name + suffix)
        for suffix in (_DRAFT_SUFFIX, _REPLACED_SUFFIX)
    )
    if backup.exists() and not target.exists():
        staging.rename_to(target)
    staging.drop()
    backup.drop()


def arranged_for(rows: DataFrame, target: Table) -> DataFrame:
    """Add the target's computed columns and rebalance by tablet. Targets without tablets need no shuffle."""
    description = target.describe()
    if unknown_columns := set(rows.columns) - {*target.read().columns, _BUCKET}:
        raise PlanValidationError(
            f"{target} has no column {', '.join(sorted(unknown_columns))}"
        )
    rows = rows.withColumns(
        {
            name: expr(expression)
            for name, expression in description.computed_columns.items()
        }
    )
    if description.layout:
        rows = rows.withColumn(_TABLET, description.layout.tablet_of_row())
        shuffle_keys = [
            name
            for name in (*description.partition_columns, _TABLET, _BUCKET)
            if name in rows.columns
        ]
        # Unlike repartition, rebalance splits skewed tablets across tasks and coalesces small ones.
        rows = rows.hint("rebalance", *quote_identifiers(shuffle_keys))
    return rows.drop(_TABLET, _BUCKET)


def _append(rows: DataFrame, target: Table) -> None:
    escaped_name = target.sql.replace("{", "{{").replace("}", "}}")
    target.spark.sql(
        f"INSERT INTO {escaped_name} BY NAME SELECT * FROM {{rows}}",
        rows=arranged_for(rows, target),
    )
