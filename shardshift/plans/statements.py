"""Generate the SQL statements that runs execute to copy rows and roll back migrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    format_string,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from shardshift.functions.buckets import choose_copy_method
from shardshift.functions.names import quoted, quoted_list, quoted_name
from shardshift.sources.fleet import IS_COPYABLE, Fleet
from shardshift.workspace import materialize

# Statement templates in the target database's SQL dialect.
_BUCKET_FILTER = "mod(yb_hash_code(%s), %d) = %d"
_COPY_OUT = "COPY (SELECT %s FROM %s WHERE %s) TO STDOUT"
_COPY_IN = "COPY %s (%s) FROM STDIN"
_DROP_TABLE = "DROP TABLE IF EXISTS %s"
_RENAME_TABLE = "ALTER TABLE %s RENAME TO %s"


def get_copyable_columns(tables: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each table's copyable columns in table order, as ``column_names`` and a quoted ``column_list``."""
    return _collect_column_names(
        tables, attributes.filter(IS_COPYABLE), "attnum", "column_names"
    ).select(
        "*",
        quoted_list(col("column_names")).alias("column_list"),
        expr("IF(size(column_names) > 0, 'ok', 'no_columns') AS status"),
    )


def get_hash_key_columns(
    tables: DataFrame, constraints: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return each table's ``key_columns``: its primary key's hash prefix, or the full key if no column is hashed."""
    primary_keys = (
        constraints.filter("contype = 'p'")
        .groupBy(col("conrelid").alias("rel_oid"))
        .agg(min_by("conkey", "con_oid").alias("conkey"))
    )
    hash_key_attnums = expr(
        "IF(num_hash_key_columns >= 1, slice(conkey, 1, num_hash_key_columns), conkey)"
    )
    key_columns = (
        tables.join(primary_keys, "rel_oid")
        .select(
            col("rel_oid").alias("attrelid"),
            posexplode(hash_key_attnums).alias("key_no", "attnum"),
        )
        .join(attributes.filter("NOT attisdropped"), ["attrelid", "attnum"])
    )
    return _collect_column_names(
        tables, key_columns, "key_no", "key_columns"
    ).withColumn("status", expr("IF(size(key_columns) > 0, 'ok', 'no_key')"))


def _collect_column_names(
    tables: DataFrame, attributes: DataFrame, order_col: str, output_col: str
) -> DataFrame:
    ordered_names = sort_array(collect_list(struct(order_col, "attname")))["attname"]
    names_by_table = attributes.groupBy(col("attrelid").alias("rel_oid")).agg(
        ordered_names.alias(output_col)
    )
    return tables.join(names_by_table, "rel_oid", "left").select(
        "rel_oid", coalesce(output_col, array()).alias(output_col)
    )


def explode_bucket_numbers(num_workers: Column) -> Column:
    """Generate one row per ``bucket_no`` from 0 to ``num_workers - 1``, or no rows if there are no workers."""
    return explode(when(num_workers >= 1, sequence(lit(0), num_workers - 1))).alias(
        "bucket_no"
    )


def build_copy_statements(fleet: Fleet, planned_tables: DataFrame) -> DataFrame:
    """Build the ``COPY TO`` and ``COPY FROM`` statements for each bucket of the tables copied in parallel."""
    schema = col("schema_name")
    num_workers = col("copy_threads")
    bucket_filter = format_string(
        _BUCKET_FILTER, quoted_list(col("key_columns")), num_workers, "bucket_no"
    )
    source = quoted_name(schema, col("source_name"))
    target = quoted_name(schema, col("rel_name"))
    copy_out = format_string(
        _COPY_OUT,
        "column_list",
        source,
        when(num_workers == 1, "TRUE").otherwise(bucket_filter),
    )
    copy_in = format_string(_COPY_IN, target, "column_list")
    is_ok = col("status") == "ok"
    return (
        planned_tables.join(fleet.runs.select("run_id", "copy_threads"), "run_id")
        .join(materialize(_get_large_tables(fleet), "large"), "source_oid")
        .select("*", explode_bucket_numbers(num_workers))
        .select(
            "run_id",
            "rel_oid",
            "bucket_no",
            when(is_ok, copy_out).alias("copy_out_sql"),
            when(is_ok, copy_in).alias("copy_in_sql"),
            "status",
        )
    )


def _get_large_tables(fleet: Fleet) -> DataFrame:
    """Return the column list, key columns and ``status`` of each table large enough for a parallel copy."""
    large_tables = fleet.tables.filter(choose_copy_method(col("live_rows")) == "copy")
    attributes = fleet.attributes.join(
        large_tables.selectExpr("rel_oid AS attrelid"), "attrelid", "semi"
    )
    hash_keys = get_hash_key_columns(
        large_tables, fleet.constraints, attributes
    ).withColumnRenamed("status", "key_status")
    status_expr = "IF(status = 'ok', key_status, status) AS status"
    return (
        get_copyable_columns(large_tables, attributes)
        .join(hash_keys, "rel_oid")
        .selectExpr("rel_oid AS source_oid", "column_list", "key_columns", status_expr)
    )


def build_rollback_statements(fleet: Fleet, requests: DataFrame) -> DataFrame:
    """Build rollback statements for partially migrated tables in runs that allow rollback.

    The statements drop the replacement table and rename the backup to its original name.
    """
    schema = col("schema_name")
    table = col("rel_name")
    backup = quoted_name(schema, col("backup_name"))
    return (
        requests.filter("action = 'resume'")
        .join(fleet.runs.filter("NOT no_rollback"), "run_id", "semi")
        .select(
            "run_id",
            "rel_oid",
            "backup_oid",
            format_string(_DROP_TABLE, quoted_name(schema, table)).alias("drop_sql"),
            format_string(_RENAME_TABLE, backup, quoted(table)).alias("rename_sql"),
            expr("live_rows AS rows_discarded"),
            expr("backup_rows AS rows_restored"),
        )
    )
