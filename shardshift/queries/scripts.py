"""Clean, split and rewrite the fleet's schema exports, both as individual steps and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from shardshift.functions import ddl, scripts
from shardshift.functions.text import remove_whitespace
from shardshift.plans import capture, script_files
from shardshift.sources.fleet import Fleet
from shardshift.workspace import new_folder, ensure_min_partitions

_IS_TABLE_DUMP = "kind != 'view'"


def _dumps(spark: SparkSession, data_dir: str, condition: str = "true") -> DataFrame:
    """Read the exports that match ``condition``, replacing null ``sql_text`` with an empty string."""
    return ensure_min_partitions(
        Fleet.read(spark, data_dir).dumps.filter(condition)
    ).fillna({"sql_text": ""})


def _read_dumps_with_options(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return capture.with_run_options(
        _dumps(spark, data_dir, condition), Fleet.read(spark, data_dir).runs
    )


def split_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw export into statements on semicolons outside string literals."""
    statements = _dumps(spark, data_dir).select(
        "dump_id", posexplode(scripts.statements(col("sql_text")))
    )
    return statements.selectExpr("dump_id", "pos + 1 AS stmt_no", "col AS stmt")


def strip_restore_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the DO blocks that access server settings from each export."""
    script = col("sql_text")
    return _dumps(spark, data_dir).select(
        "dump_id",
        scripts.remove_restore_blocks(script).alias("clean_sql"),
        scripts.count_do_blocks(script, restore=True).alias("blocks_removed"),
        scripts.count_do_blocks(script, restore=False).alias("blocks_kept"),
    )


def strip_dump_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove comments, client commands, server settings and privileged calls from each export."""
    script = col("sql_text")
    return _dumps(spark, data_dir).select(
        "dump_id",
        scripts.remove_noise(script).alias("clean_sql"),
        scripts.count_noise_lines(script).alias("lines_removed"),
    )


def strip_view_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove view definitions from each table export."""
    script = col("sql_text")
    return _dumps(spark, data_dir, _IS_TABLE_DUMP).select(
        "dump_id",
        scripts.remove_view_sections(script).alias("clean_sql"),
        scripts.count_view_sections(script).alias("sections_removed"),
    )


def executable_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the statements in each export that an unprivileged role can execute."""
    return capture.executable_statements(_dumps(spark, data_dir))


def statement_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the table that each statement in a table export belongs to."""
    return capture.resolve_statement_owners(_dumps(spark, data_dir, _IS_TABLE_DUMP))


def partition_table_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split multi-table exports into one cleaned script per table."""
    return capture.build_table_scripts(_dumps(spark, data_dir, _IS_TABLE_DUMP))


def index_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the statements that build each table's indexes after its load."""
    return capture.extract_index_statements(
        _dumps(spark, data_dir, _IS_TABLE_DUMP)
    ).drop("run_id")


def rewrite_storage_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each table definition to disable colocation."""
    definitions = posexplode(ddl.extract_table_definitions(col("sql_text")))
    rewritten_ddl = ddl.disable_colocation(col("col"), col("split_tablets"))
    return (
        _read_dumps_with_options(spark, data_dir)
        .select("dump_id", "split_tablets", definitions)
        .select("dump_id", expr("pos + 1 AS def_no"), rewritten_ddl.alias("ddl"))
        .withColumn("ddl_compact", remove_whitespace(col("ddl")))
    )


def primary_key_to_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the primary keys in each table export to be hash-sharded on their leading column."""
    script = col("sql_text")
    return _dumps(spark, data_dir, "kind = 'table'").select(
        "dump_id",
        ddl.with_hash_keys(script).alias("new_sql"),
        ddl.count_range_keys(script).alias("keys_changed"),
    )


def suffix_object_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a suffix to the constraint and index names in each table export to avoid collisions with the backup's."""
    script = col("sql_text")
    return _dumps(spark, data_dir, _IS_TABLE_DUMP).select(
        "dump_id",
        ddl.with_new_object_names(script).alias("new_sql"),
        ddl.count_unsuffixed_object_names(script).alias("names_changed"),
    )


def rename_backup_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each backup export to reference the live tables."""
    rewritten_sql = capture.rewrite_backup_references(col("sql_text"), col("objects"))
    dumps = _dumps(spark, data_dir, "kind = 'backup'").withColumn(
        "new_sql", rewritten_sql
    )
    return dumps.selectExpr("dump_id", "new_sql", "new_sql != sql_text AS changed")


def capture_table_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each table's create script for the new layout and its post-load script."""
    captured = capture.capture_tables(
        _read_dumps_with_options(spark, data_dir, "kind = 'table'")
    )
    compact_sql = remove_whitespace(col("create_sql")).alias("create_compact")
    return script_files.write_table_scripts(captured, new_folder(spark, "ddl")).select(
        "dump_id",
        "schema_name",
        "rel_name",
        "status",
        "create_sql",
        compact_sql,
        "post_sql",
    )


def capture_resume_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each resuming table's post-load script, rebuilt from the export of its backup."""
    captured = capture.capture_backups(
        _read_dumps_with_options(spark, data_dir, "kind = 'backup'")
    )
    return script_files.write_backup_scripts(captured, new_folder(spark, "ddl")).drop(
        "run_id", "object_no"
    )


def capture_view_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one DDL script per view."""
    captured = capture.capture_views(
        _read_dumps_with_options(spark, data_dir, "kind = 'view'")
    )
    return script_files.write_view_scripts(captured, new_folder(spark, "ddl")).drop(
        "run_id", "object_no"
    )


def view_recreate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the idempotent statements that recreate the view in each saved view file."""
    return capture.extract_saved_view_statements(
        ensure_min_partitions(Fleet.read(spark, data_dir).files)
    )
