"""Write hash-bucketed, sorted tables and inspect the physical layout of their data files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from shardshift.functions.buckets import estimate_bucket_rows, portable_hash
from shardshift.functions.sql import quote_identifier
from shardshift.operators.copying import append_by_name
from shardshift.sources.warehouse import Layout, Table

# Number of rows per window partition when checking a file's sort order.
CHUNK_ROWS = 100_000

# Spark names a bucket's files like part-00000-ID_00003.c000.parquet, where 3 is the bucket id.
_TABLET_ID_EXPR = (
    "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
)


def write_bucketed_table(df: DataFrame, target: Table, layout: Layout) -> None:
    """Create ``target`` with ``layout``, write ``df`` to it, and verify the layout recorded in the catalog."""
    append_by_name(df, target.create(df.schema, layout))
    target.verify_layout(layout)


def get_key_placement(
    table: Table, key: str, sort_column: str, stretch_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Report each ``key`` value's tablets and whether its rows are in ascending ``sort_column`` order per file.

    A hot key can fill entire files, so the sort order is checked within chunks of ``stretch_rows`` rows
    first, and then across consecutive chunks.
    """
    df = table.scan().select(
        col(quote_identifier(key)).alias("key"),
        col(quote_identifier(sort_column)).alias("value"),
        expr(f"{_TABLET_ID_EXPR} AS tablet_no"),
        expr("xxhash64(_metadata.file_path) AS file"),
        expr("_metadata.row_index AS row_no"),
        expr(f"_metadata.row_index div {stretch_rows} AS stretch"),
    )
    chunk_window = Window.partitionBy("key", "file", "stretch").orderBy("row_no")
    chunk_stats = (
        df.withColumn("descends", lag("value").over(chunk_window) > col("value"))
        .groupBy("key", "file", "stretch", "tablet_no")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS size",
                    "min(value) AS low",
                    "max(value) AS high",
                    "any(descends) AS descends",
                ),
            )
        )
    )
    file_window = Window.partitionBy("key", "file").orderBy("stretch")
    return (
        chunk_stats.repartition("key")
        .withColumn("overlaps", lag("high").over(file_window) > col("low"))
        .groupBy(col("key").alias(key))
        .agg(
            expr("min(tablet_no) AS tablet_no"),
            expr("int(count(DISTINCT tablet_no)) AS tablets_used"),
            expr("sum(size) AS row_count"),
            expr("min(low) AS least"),
            expr("max(high) AS greatest"),
            expr("any(descends OR overlaps) IS NOT TRUE AS in_order"),
        )
    )


def compute_bucket_sizes(
    df: DataFrame, key: Sequence[str], bucket_counts: Sequence[int]
) -> DataFrame:
    """Return the actual and estimated size of every bucket, including empty ones, for each of ``bucket_counts``.

    Estimates assume a uniform distribution. Rows are pre-aggregated by 16-bit hash code, so only one scan is needed.
    """
    num_buckets_expr = (
        f"explode(array({', '.join(map(str, bucket_counts))})) AS num_buckets"
    )
    partial_counts = (
        df.groupBy(portable_hash(key).alias("code"))
        .count()
        .selectExpr("*", num_buckets_expr)
        .selectExpr("num_buckets", "code % num_buckets AS bucket_no", "count")
    )
    all_buckets = df.sparkSession.sql(f"SELECT {num_buckets_expr}").selectExpr(
        "num_buckets", "explode(sequence(0, num_buckets - 1))", "0L"
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("num_buckets"))
    return (
        partial_counts.union(all_buckets)
        .groupBy("num_buckets", "bucket_no")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "estimated_rows",
            estimate_bucket_rows(total_rows, col("num_buckets"), col("bucket_no")),
        )
    )
