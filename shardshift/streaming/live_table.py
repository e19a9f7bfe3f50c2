"""A persisted table with one row per task, updated incrementally by a stream."""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardshift.sources.files import read_text, remove_folder, write_text

_INDEX_FILE = "_current.json"

# Partition by start week and run_id hash bucket: concurrent tasks start within the same week or two.
_PARTITION_EXPR = (
    "concat(unix_date(date(started_at)) div 7, '-', pmod(xxhash64(run_id), {}))"
)

# Number of batches to retain a superseded version, for queries that are still reading it.
KEPT_BATCHES = 20


class LiveTable:
    """Upserts streaming task metrics into a table with one row per task.

    Metrics are aggregated with ``min`` or ``max``, which are order-independent and idempotent, so the
    table itself is the state: late data is never dropped, replaying a batch is a no-op, and executors
    hold no state that could grow or be lost. Each batch writes new versions of the affected partitions
    and commits them by atomically replacing a small index file, so readers never see a partial batch.

    :param metrics: maps each metric name to a SQL expression over a matched poll and its aggregate, ``min`` or ``max``.
    :param report_exprs: SQL expressions over the aggregated metrics; they define the output of ``read_live_table``.
    :param template_df: any DataFrame with the same schema as the batches.
    :param run_groups: returns the number of run buckets. Called only if the table does not exist yet,
        in which case an empty table is created.
    """

    def __init__(
        self,
        metrics: Mapping[str, tuple[str, str]],
        report_exprs: Sequence[str],
        path: str,
        template_df: DataFrame,
        run_groups: Callable[[], int],
    ):
        self._facts = metrics
        self._report = report_exprs
        self._path = path
        self._written: set[str] = set()
        self._replaced: deque[list[str]] = deque()
        index_json = read_text(template_df.sparkSession, f"{path}/{_INDEX_FILE}")
        self._run_groups = (
            json.loads(index_json)["run_groups"] if index_json else run_groups()
        )
        self._report_schema = (
            self._facts_of(template_df).selectExpr("task_id", *report_exprs).schema
        )
        if not index_json:
            self._publish(template_df.sparkSession, {})

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of polls, which must include ``task_id``, ``run_id`` and ``started_at``."""
        spark = batch_df.sparkSession
        current_dirs = _read_index(spark, self._path)["parts"]
        version = f"batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        updates_df = self._merged(self._facts_of(batch_df)).persist()
        try:
            partitions = [
                partition
                for (partition,) in updates_df.select("part").distinct().collect()
            ]
            replaced_dirs = [
                current_dirs[partition]
                for partition in partitions
                if partition in current_dirs
            ]
            existing_df = spark.read.schema(updates_df.schema).parquet(
                *(f"{self._path}/{subdir}" for subdir in replaced_dirs)
            )
            merged_df = self._merged(existing_df.union(updates_df)).selectExpr(
                "*", *self._report, "part AS folder"
            )
            merged_df.hint("rebalance", "folder").write.partitionBy("folder").parquet(
                f"{self._path}/{version}"
            )
        finally:
            updates_df.unpersist()
        new_dirs = {
            partition: f"{version}/folder={partition}" for partition in partitions
        }
        self._publish(spark, current_dirs | new_dirs)
        self._written.update(new_dirs.values())
        self._expire(spark, replaced_dirs)

    def _facts_of(self, polls: DataFrame) -> DataFrame:
        metric_exprs = (f"{expr} AS {name}" for name, (expr, _) in self._facts.items())
        return polls.selectExpr(
            "task_id",
            f"{_PARTITION_EXPR.format(self._run_groups)} AS part",
            *metric_exprs,
        )

    def _merged(self, metrics_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (_, agg_func) in self._facts.items()
        )
        return metrics_df.groupBy("task_id", "part").agg(*agg_exprs)

    def _publish(self, spark: SparkSession, parts: Mapping[str, str]) -> None:
        index = {
            "schema": self._report_schema.jsonValue(),
            "run_groups": self._run_groups,
            "parts": parts,
        }
        write_text(spark, f"{self._path}/{_INDEX_FILE}", json.dumps(index))

    def _expire(self, spark: SparkSession, replaced: Sequence[str]) -> None:
        """Delete superseded versions past the retention window, but only those written by this instance."""
        self._replaced.append(
            [subdir for subdir in replaced if subdir in self._written]
        )
        self._written.difference_update(replaced)
        if len(self._replaced) > KEPT_BATCHES:
            for subdir in self._replaced.popleft():
                remove_folder(spark, f"{self._path}/{subdir}")


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path`` as of its last committed batch."""
    index = _read_index(spark, path)
    partition_paths = (f"{path}/{subdir}" for subdir in index["parts"].values())
    return spark.read.schema(StructType.fromJson(index["schema"])).parquet(
        *partition_paths
    )


def _read_index(spark: SparkSession, path: str) -> dict:
    index_json = read_text(spark, f"{path}/{_INDEX_FILE}")
    if index_json is None:
        raise FileNotFoundError(f"No stream has written a table at {path}")
    return json.loads(index_json)
