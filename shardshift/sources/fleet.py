"""Read a database fleet export: catalog metadata, migration runs, and their scripts and logs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shardshift.workspace import materialize

SCHEMAS = {
    "cat_relations": """
        rel_oid bigint, db_id bigint, schema_name string, rel_name string, relkind string,
        is_colocated boolean, num_hash_key_columns int, live_rows bigint, rule_oid bigint""",
    "cat_attributes": """
        attrelid bigint, attnum int, attname string, type_name string, attnotnull boolean,
        attisdropped boolean, attgenerated string, stats struct<null_frac: double, avg_width: int>""",
    "cat_constraints": """
        con_oid bigint, conname string, contype string, conrelid bigint, confrelid bigint,
        conkey array<int>""",
    "cat_depends": """
        objid bigint, classid string, refobjid bigint, refclassid string, refobjsubid int, deptype string""",
    "cat_table_objects": "object_oid bigint, rel_oid bigint, kind string, object_name string",
    "migration_runs": """
        run_id bigint, db_id bigint, started_at timestamp_ntz, db_colocated boolean,
        table_args array<string>, do_execute boolean, copy_threads int, split_tablets int,
        capture_mode string, batch_size int, no_analyze boolean, no_rollback boolean, work_dir string,
        host string, port int, servers array<struct<host: string, port: int, node_type: string>>""",
    "schema_dumps": """
        dump_id bigint, run_id bigint, kind string, sql_text string,
        objects array<struct<schema_name: string, rel_name: string, live_name: string>>""",
    "work_files": "run_id bigint, file_path string, modified_at timestamp_ntz, body string",
    "run_tasks": """
        task_id bigint, run_id bigint, rel_oid bigint, kind string, object_name string, total_rows bigint,
        num_buckets int, bucket_no int, src_pid bigint, dst_pid bigint, started_at timestamp_ntz,
        ended_at timestamp_ntz, error_code string, error_text string""",
    "progress_polls": """
        run_id bigint, pid bigint, polled_at timestamp_ntz, command string, tuples_processed bigint,
        bytes_processed bigint, bytes_total bigint, status string, phase string, tuples_total bigint,
        tuples_done bigint, partitions_total int, partitions_done int""",
}

# Matches columns that must be copied, excluding system, dropped and computed columns.
IS_COPYABLE = "(attnum > 0 AND NOT attisdropped AND coalesce(attgenerated, '') = '')"

# Matches tasks that logged an error, with or without an error code.
HAS_ERROR = "(error_code IS NOT NULL OR error_text IS NOT NULL)"

# Matches dependency rows where a rewrite rule reads a relation.
_RULE_READS_RELATION = (
    "classid = 'pg_rewrite' AND refclassid = 'pg_class' AND deptype = 'n'"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name.parquet``, using the declared schema for fleet tables and inferring it for user tables."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


class Fleet:
    """The tables of a fleet export, lazily loaded by name."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = load

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Fleet:
        return cls(lambda name: read_table(spark, folder, name))

    @cached_property
    def relations(self) -> DataFrame:
        """All relations: tables, views, materialized views, indexes and so on."""
        return self._load("cat_relations")

    @cached_property
    def tables(self) -> DataFrame:
        """Ordinary tables, including backups."""
        return self.relations.filter("relkind = 'r'")

    @cached_property
    def views(self) -> DataFrame:
        """Non-materialized views."""
        return self.relations.filter("relkind = 'v'")

    @cached_property
    def attributes(self) -> DataFrame:
        """Table column metadata."""
        return self._load("cat_attributes")

    @cached_property
    def constraints(self) -> DataFrame:
        """Primary keys, foreign keys, unique and check constraints."""
        return self._load("cat_constraints")

    @cached_property
    def depends(self) -> DataFrame:
        """Dependencies of catalog objects on other objects or columns."""
        return self._load("cat_depends")

    @cached_property
    def reads(self) -> DataFrame:
        """View dependencies: one row per view and referenced relation, with the view name and ``columns_used``.

        Includes materialized views. Dependencies are aggregated per pair before the join,
        and the result is materialized.
        """
        views_df = self.relations.filter("relkind IN ('v', 'm')").selectExpr(
            "rule_oid AS objid",
            "rel_oid AS reader_oid",
            "relkind",
            "schema_name",
            "rel_name",
        )
        # collect_set avoids the second shuffle of a distinct count and is bounded by one relation's column count.
        columns_used_expr = "bigint(size(collect_set(IF(refobjsubid > 0, refobjsubid, NULL)))) AS columns_used"
        dependencies = self.depends.filter(_RULE_READS_RELATION).groupBy(
            "objid", expr("refobjid AS read_oid")
        )
        dependencies = dependencies.agg(expr(columns_used_expr)).join(views_df, "objid")
        return materialize(
            dependencies.filter("reader_oid != read_oid").drop("objid"), "reads"
        )

    @cached_property
    def table_objects(self) -> DataFrame:
        """Table triggers and row-level security policies."""
        return self._load("cat_table_objects")

    @cached_property
    def runs(self) -> DataFrame:
        """One row per requested migration, with its table arguments and options."""
        return self._load("migration_runs")

    @cached_property
    def dumps(self) -> DataFrame:
        """Raw schema dumps taken by the runs."""
        return self._load("schema_dumps")

    @cached_property
    def files(self) -> DataFrame:
        """Existing files on each run's host, such as those left by a previous attempt."""
        return self._load("work_files")

    @cached_property
    def tasks(self) -> DataFrame:
        """The task log of executed runs."""
        return self._load("run_tasks")

    @cached_property
    def polls(self) -> DataFrame:
        """Polled samples of the servers' progress counters."""
        return self._load("progress_polls")
