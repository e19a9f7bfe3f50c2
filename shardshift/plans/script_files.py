"""Write captured scripts to the ``captured`` table and to human-readable ``scripts/DUMP_ID/NAME.sql`` files."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    struct,
    translate,
    when,
)

from shardshift.functions.names import quoted_name, script_file_name
from shardshift.sources.files import write_files
from shardshift.workspace import write_and_read_parquet

log = logging.getLogger(__name__)

CREATE_ENDING = "_create.sql"
POST_CREATE_ENDING = "_post_create.sql"
_CREATION_SKIPPED_TEMPLATE = (
    "-- The replacement for %s exists already, so its creation is skipped."
)


def write_table_scripts(captured: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``capture_tables``.

    Missing tables get no script files. They are written to ``errors`` because their runs must be aborted.
    """
    captured = write_and_read_parquet(captured, f"{output_dir}/captured")
    sql_by_suffix = {
        CREATE_ENDING: col("create_sql"),
        POST_CREATE_ENDING: col("post_sql"),
    }
    _write_scripts(
        captured.filter("status = 'ok'"),
        output_dir,
        "table",
        col("rel_name"),
        sql_by_suffix,
    )

    missing_tables = captured.filter("status = 'missing'").select(
        "run_id", "dump_id", "schema_name", "rel_name"
    )
    if count := write_and_read_parquet(missing_tables, f"{output_dir}/errors").count():
        log.error(
            "%d tables are missing from their exports; their runs are listed in %s/errors",
            count,
            output_dir,
        )
    return captured


def write_backup_scripts(captured: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``capture_backups`` under the live table names, with comment-only create scripts."""
    captured = write_and_read_parquet(captured, f"{output_dir}/captured")
    table_name = coalesce("live_name", "backup_name")
    single_line_name = translate(
        quoted_name(col("schema_name"), table_name), "\r\n", "  "
    )
    sql_by_suffix = {
        CREATE_ENDING: format_string(_CREATION_SKIPPED_TEMPLATE, single_line_name),
        POST_CREATE_ENDING: col("post_sql"),
    }
    _write_scripts(captured, output_dir, "table", table_name, sql_by_suffix)
    return captured


def write_view_scripts(captured: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``capture_views``, including views with an empty script."""
    captured = write_and_read_parquet(captured, f"{output_dir}/captured")
    _write_scripts(
        captured, output_dir, "view", col("view_name"), {".sql": col("view_sql")}
    )
    return captured


def _write_scripts(
    captured: DataFrame,
    output_dir: str,
    kind: str,
    name: Column,
    sql_by_suffix: Mapping[str, Column],
) -> None:
    """Write one file per row for each file suffix in ``sql_by_suffix``."""
    files = [
        struct(
            concat_ws(
                "/", "dump_id", script_file_name(kind, col("schema_name"), name, suffix)
            ).alias("path"),
            when(sql == "", sql).otherwise(concat(sql, lit("\n"))).alias("content"),
        )
        for suffix, sql in sql_by_suffix.items()
    ]
    write_files(captured.select(inline(array(*files))), f"{output_dir}/scripts")
