"""Materialize intermediate results in the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from threading import Thread
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_EVENT_SECONDS = 20
# Paths of the tables written by this thread within the innermost ``materialize_step``.
_step_tables: ContextVar[list[str]] = ContextVar("step_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shardshift-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's directory in the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/shardshift-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def persistent_folder(spark: SparkSession, label: str, subject: str) -> str:
    """Return a path in the shared folder that is stable across sessions for ``subject`` (e.g. an input folder)."""
    return f"{shared_folder(spark)}/shardshift-{label}/{uuid.uuid5(uuid.NAMESPACE_URL, subject).hex[:12]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, as Spark's own readers and writers would resolve it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table at ``path`` and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet.

    Parquet is preferred to a checkpoint because later steps benefit from column pruning, and
    because Spark then picks join strategies from the table's actual size instead of an estimate.

    Aggregates that are joined back on a skewed key are also materialized first: Spark can split
    that key across tasks only if neither side of the join is already partitioned by it.
    """
    path = new_folder(rows.sparkSession, label)
    materialized_df = write_and_read_parquet(rows, path)
    _step_tables.get([]).append(path)
    return materialized_df


def materialize_step(step: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate tables it materialized.

    A pipeline therefore stores only one step's intermediate tables at a time. ``step`` must not retain them for
    later use. Tables written by other threads are not deleted, and nothing is deleted if the step fails.
    """
    intermediate_paths = []
    context_token = _step_tables.set(intermediate_paths)
    try:
        step_df = step()
    finally:
        _step_tables.reset(context_token)
    materialized_df = materialize(step_df, label)
    for path in intermediate_paths:
        file_system, hadoop_path = _resolve_hadoop_path(step_df.sparkSession, path)
        file_system.delete(hadoop_path, True)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, label: str, *agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aliased SQL aggregates during the write, avoiding a separate job."""
    observation = Observation()
    metric_columns = [expr(agg_expr) for agg_expr in agg_exprs]
    metrics = {}
    materialized_df = materialize(rows.observe(observation, *metric_columns), label)
    # Observed metrics arrive in a listener event, which a busy session may drop, so wait with a timeout.
    metrics_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(_EVENT_SECONDS)
    return (
        materialized_df,
        metrics or materialized_df.agg(*metric_columns).first().asDict(),
    )


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, "count(*) AS total"
    )
    return materialized_df, metrics["total"]


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to the default parallelism if it has fewer partitions. Larger scans are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
