"""Assign each run's copy workers to database nodes and estimate the load per node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from shardshift.functions.buckets import choose_copy_method, estimate_bucket_rows
from shardshift.functions.text import strip
from shardshift.plans.statements import explode_bucket_numbers

_USABLE_SERVERS = """
    filter(servers, s -> coalesce(s.node_type, 'primary') = 'primary' AND s.host IS NOT NULL AND s.port IS NOT NULL)"""


def _with_nodes(runs: DataFrame) -> DataFrame:
    """Add ``nodes``: the run's sorted, deduplicated primary nodes, or its entry node if there are none."""
    trimmed_servers = transform(
        sort_array(expr(_USABLE_SERVERS)),
        lambda server: struct(
            strip(server.host).alias("host"), server.port.alias("port")
        ),
    )
    return runs.withColumn(
        "primaries", coalesce(array_distinct(trimmed_servers), array())
    ).selectExpr(
        "run_id",
        "copy_threads",
        "size(primaries) = 0 AS is_fallback",
        "IF(size(primaries) = 0, array(struct(host, port)), primaries) AS nodes",
    )


def build_node_inventory(runs: DataFrame) -> DataFrame:
    """Return one row per run and node available to its workers, with nodes numbered from 0."""
    nodes = _with_nodes(runs).select("run_id", "is_fallback", posexplode_outer("nodes"))
    return nodes.selectExpr("run_id", "pos AS node_no", "col.*", "is_fallback")


def assign_buckets_to_nodes(runs: DataFrame) -> DataFrame:
    """Assign each run's buckets to its nodes round-robin.

    Each bucket is read from one node and written to the next, so the two differ unless there is only one node.
    """
    src_node = "nodes[bucket_no % size(nodes)]"
    dst_node = "nodes[(bucket_no + 1) % size(nodes)]"
    return (
        _with_nodes(runs)
        .select("*", explode_bucket_numbers(col("copy_threads")))
        .selectExpr(
            "run_id",
            "copy_threads",
            "bucket_no",
            f"{src_node}.host AS src_host",
            f"{src_node}.port AS src_port",
            f"{dst_node}.host AS dst_host",
            f"{dst_node}.port AS dst_port",
        )
    )


def estimate_node_copy_load(runs: DataFrame, planned_tables: DataFrame) -> DataFrame:
    """Return the bucket count and estimated rows that each node reads and writes, excluding dry runs."""
    bucket_rows = estimate_bucket_rows(
        col("source_rows"), col("copy_threads"), col("bucket_no")
    )
    endpoints_expr = "stack(2, src_host, src_port, true, dst_host, dst_port, false) AS (host, port, is_reader)"
    return (
        planned_tables.filter(choose_copy_method(col("source_rows")) == "copy")
        .join(assign_buckets_to_nodes(runs.filter("do_execute")), "run_id")
        .select(bucket_rows.alias("share"), expr(endpoints_expr))
        .groupBy("host", "port")
        .agg(
            expr("count_if(is_reader) AS buckets_read"),
            expr("sum(IF(is_reader, share, 0)) AS rows_read"),
            expr("count_if(NOT is_reader) AS buckets_written"),
            expr("sum(IF(is_reader, 0, share)) AS rows_written"),
        )
    )
