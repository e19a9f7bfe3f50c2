"""Expressions for choosing a copy method by table size and assigning rows to hash buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

# Minimum row count for a parallel bucketed copy, and its default number of workers.
PARALLEL_COPY_ROWS = 100_000
DEFAULT_WORKERS = 4


def choose_copy_method(
    row_count: Column, threshold: int = PARALLEL_COPY_ROWS
) -> Column:
    """Return ``skip`` for zero rows, ``insert`` below the threshold, otherwise ``copy``; null for a null count."""
    return (
        when(row_count == 0, "skip")
        .when(row_count < threshold, "insert")
        .when(row_count >= threshold, "copy")
    )


def hash_bucket(key_cols: Sequence[Column | str], num_buckets: int) -> Column:
    """Return a row's 0-based hash bucket. It depends only on the key, so buckets are disjoint."""
    return pmod(xxhash64(*key_cols), lit(num_buckets)).cast("int")


def portable_hash(key_cols: Sequence[Column | str]) -> Column:
    """Return the first 16 bits of the MD5 of the ``~``-joined key, which any SQL engine can reproduce."""
    return conv(substring(md5(concat_ws("~", *key_cols)), 1, 4), 16, 10).cast("int")


def estimate_bucket_rows(
    total_rows: Column, num_buckets: Column, bucket_no: Column
) -> Column:
    """Estimate a bucket's row count assuming an even distribution; return ``total_rows`` if there are no buckets."""
    remainder = pmod(total_rows, num_buckets)
    bucket_rows = call_function("div", total_rows - remainder, num_buckets) + (
        bucket_no < remainder
    ).cast("long")
    return when(num_buckets < 1, total_rows).otherwise(bucket_rows)
