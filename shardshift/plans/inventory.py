"""Catalog-wide audits, independent of run requests: identifiers, migration backlog and leftover backups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from shardshift.functions import names
from shardshift.functions.buckets import choose_copy_method
from shardshift.sources.fleet import Fleet

_IS_BACKUP = f"endswith(rel_name, '{names.BACKUP_SUFFIX}')"


def get_backup_names(fleet: Fleet) -> DataFrame:
    """Return each table's backup name, flagging truncation and collisions with existing relations."""
    name = col("rel_name")
    existing_names = fleet.relations.filter(_IS_BACKUP).selectExpr(
        "db_id", "schema_name", "rel_name AS backup_name", "true AS taken"
    )
    return (
        fleet.tables.withColumn("backup_name", names.backup_name(name))
        .join(
            existing_names.distinct(), ["db_id", "schema_name", "backup_name"], "left"
        )
        .select(
            "rel_oid",
            octet_length(name).alias("name_bytes"),
            "backup_name",
            names.is_backup_name_truncated(name).alias("shortened"),
            expr("taken IS TRUE AS name_taken"),
        )
    )


def get_identifier_forms(fleet: Fleet) -> DataFrame:
    """Return the quoted SQL name, dump pattern and file stem of each table and view, flagging stem collisions."""
    schema = col("schema_name")
    name = col("rel_name")
    stems = fleet.relations.filter("relkind IN ('r', 'v')").withColumn(
        "file_stem", names.file_stem(schema, name)
    )
    stem_key = ["db_id", "relkind", "file_stem"]
    collisions = stems.groupBy(*stem_key).count().filter("count > 1")
    return stems.join(collisions, stem_key, "left").select(
        "rel_oid",
        names.quoted_name(schema, name).alias("quoted_name"),
        names.dump_pattern(schema, name).alias("dump_pattern"),
        "file_stem",
        expr("count IS NOT NULL AS stem_clash"),
    )


def summarize_migration_backlog(fleet: Fleet) -> DataFrame:
    """For each database, count tables by layout, colocated tables by copy method, and rows left to migrate."""
    return (
        fleet.tables.filter(f"NOT {_IS_BACKUP}")
        .withColumn("to_move", expr("IF(is_colocated, live_rows, NULL)"))
        .withColumn("method", choose_copy_method(col("to_move")))
        .groupBy("db_id")
        .agg(
            expr("count_if(is_colocated) AS colocated_tables"),
            expr("count_if(NOT is_colocated) AS migrated_tables"),
            expr("count_if(is_colocated IS NULL) AS unknown_tables"),
            expr("count_if(method = 'skip') AS skip_tables"),
            expr("count_if(method = 'insert') AS insert_tables"),
            expr("count_if(method = 'copy') AS copy_tables"),
            expr("coalesce(sum(to_move), 0) AS rows_to_move"),
            expr(
                "max_by(rel_oid, struct(to_move, ~rel_oid)) FILTER (WHERE to_move IS NOT NULL) AS largest_oid"
            ),
        )
    )


def find_leftover_backups(fleet: Fleet) -> DataFrame:
    """Return every backup table with its classification in ``finding``.

    A backup is ``orphaned`` if its live table is missing and ``resumable`` if that table is a non-colocated
    replacement. Otherwise it is a ``name_clash``: a restart would mistake the live table for a partial copy.
    """
    live_tables = fleet.tables.groupBy(
        "db_id", "schema_name", names.backup_name(col("rel_name")).alias("rel_name")
    ).agg(
        expr("min(rel_oid) AS table_oid"),
        expr("min_by(is_colocated, rel_oid) AS table_colocated"),
    )
    finding_expr = """
        CASE WHEN table_oid IS NULL THEN 'orphaned'
             WHEN NOT table_colocated THEN 'resumable'
             ELSE 'name_clash' END"""
    return (
        fleet.tables.filter(_IS_BACKUP)
        .join(live_tables, ["db_id", "schema_name", "rel_name"], "left")
        .selectExpr(
            "rel_oid AS backup_oid",
            "db_id",
            "table_oid",
            f"{finding_expr} AS finding",
            "live_rows AS backup_rows",
        )
    )
