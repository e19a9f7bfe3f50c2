"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shardshift.workspace import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Cast text to binary so that even invalid UTF-8 can be passed to Python. Null becomes empty bytes."""
    return text_or_empty(column).cast("binary")


def null_safe_id(id_col: str) -> Column:
    """Cast an id to bigint for joins and comparisons, replacing null with the maximum value."""
    return coalesce(col(id_col).cast("long"), lit(2**63 - 1))


def row_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the non-null key columns ``doc`` and ``variant``, a hash that distinguishes texts sharing an id."""
    return [
        null_safe_id(id_col).alias("doc"),
        xxhash64(text_or_empty(text_col)).alias("variant"),
    ]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job in this context finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggs: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but without sending a whole group to one task.

    Each aggregate is ``(F.sum, value)``, ``(F.min, value)`` or ``(F.max, value)``. Groups are salted on ``salt_by``
    into as many buckets as there are shuffle partitions. Only partial aggregates are merged across buckets, and
    the result is joined back on the keys and salt. ``rows`` is read twice; keys must not be null.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)))
    partials = salted.groupBy(*keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(merged, [*keys, "salt"]).drop("salt")


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Remove the rows that ``verdicts`` rejects from ``docs``, preserving all columns.

    ``verdicts`` contains ``row_key_columns`` and ``kept``; unmatched rows are retained. Rows whose key is both kept
    and rejected are deduplicated to one. Only the rejected keys are joined to the texts, and they are materialized
    first, which avoids shuffling the texts when Spark finds those keys small enough to broadcast.
    """
    join_keys = ["doc", "variant"]
    outcomes = verdicts.groupBy(*join_keys).agg(
        bool_or("kept").alias("some"), bool_and("kept").alias("all")
    )
    rejected_keys = materialize(outcomes.filter(~col("all")), "rejected")
    rows = docs.select(struct("*").alias("row"), *row_key_columns(id_col, text_col))
    retained = rows.join(rejected_keys, join_keys, "anti")
    duplicate_keys = rejected_keys.filter(col("some"))
    if not duplicate_keys.isEmpty():
        retained = retained.unionByName(
            rows.join(duplicate_keys, join_keys, "semi").dropDuplicates(join_keys)
        )
    return retained.select("row.*")
