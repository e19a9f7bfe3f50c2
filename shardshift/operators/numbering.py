"""Assign row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from shardshift.workspace import materialize

# Maximum group size to sort in a single task.
WINDOW_ROWS = 1_000_000


def add_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    window_rows: int = WINDOW_ROWS,
    at_most: int | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the group's row count as ``total``.

    ``group_by`` must have no nulls and ``order_by`` no ties. Group sizes are computed first, so ``df``
    should be cheap to scan. If any group exceeds ``window_rows``, the data is range-partitioned, and each
    partition is numbered independently and offset by the group's row count in the preceding partitions.

    :param at_most: an upper bound on group size, if known. A bound within ``window_rows`` skips the size check.
    """
    max_group_size = at_most
    if max_group_size is None or max_group_size > window_rows:
        max_group_size = (
            df.groupBy(*group_by).count().agg(F.max("count")).first()[0] or 0
        )
    group_window = Window.partitionBy(*group_by)
    if max_group_size <= window_rows:
        position = row_number().over(group_window.orderBy(*order_by))
        total = count("*").over(group_window)
        return df.withColumns({"position": position, "total": total.cast("int")})

    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    offset = F.sum("count").over(group_window.orderBy("range_no")) - col("count")
    offsets = (
        partitioned.groupBy(*group_by, "range_no")
        .count()
        .select(
            *group_by,
            "range_no",
            offset.alias("offset"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    position = col("offset") + row_number().over(
        Window.partitionBy(*group_by, "range_no").orderBy(*order_by)
    )
    return partitioned.join(offsets, [*group_by, "range_no"]).select(
        *df.columns, position.cast("int").alias("position"), col("total").cast("int")
    )
