"""Reconcile the ledger copy with its source and find rows that would violate constraints after a load."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from shardshift.operators import compare, constraints
from shardshift.session import union_all
from shardshift.sources.fleet import read_table

_ROW_ID_COLUMNS = {"ledger_entries": "entry_id", "ledger_accounts": "account_id"}

_UNIQUE_KEYS = {
    "accounts_handle": ("ledger_accounts", ["handle"]),
    "entries_external_ref": ("ledger_entries", ["external_ref"]),
    "partial_pkey": ("ledger_entries_partial", ["account_id", "entry_id"]),
    "lineitem_pkey": ("lineitem", ["l_orderkey", "l_linenumber"]),
}
_CHECK_CONSTRAINTS = {
    "ledger_entries": {
        "quantity_positive": "quantity > 0",
        "price_not_negative": "unit_price >= 0",
        "kind_known": "kind IN ('charge', 'payment', 'fee', 'refund', 'transfer')",
    },
    "ledger_accounts": {"limit_not_negative": "credit_limit >= 0"},
}
_REQUIRED_COLUMNS = {
    "ledger_entries": ["entry_id", "account_id", "posted_at", "kind", "quantity"],
    "ledger_accounts": ["account_id", "holder", "opened_on"],
}
# Values are (child table, foreign key column, parent table). Each key references the parent's row ID column.
_FOREIGN_KEYS = {
    "entries_account": ("ledger_entries", "account_id", "ledger_accounts"),
    "entries_reverses": ("ledger_entries", "reverses_id", "ledger_entries"),
    "accounts_parent": ("ledger_accounts", "parent_id", "ledger_accounts"),
}


def _read_source_and_copy(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ledger_entries"), read_table(
        spark, data_dir, "ledger_entries_partial"
    )


def verify_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count of the copied entries with that of their backup."""
    backup, target = _read_source_and_copy(spark, data_dir)
    return compare.compare_row_counts(target, backup, "ledger_entries")


def verify_key_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-account checksums of the entries in the source and the copy."""
    return compare.compare_checksums(
        *_read_source_and_copy(spark, data_dir), ["account_id"]
    )


def verify_content_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entries that are missing, extra, changed or duplicated in the copy."""
    return compare.diff_content(*_read_source_and_copy(spark, data_dir), ["entry_id"])


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate key values that would violate a unique index."""
    violations = (
        constraints.find_duplicate_keys(
            read_table(spark, data_dir, table), key_columns
        ).select(
            lit(name).alias("constraint_name"),
            concat_ws(",", *key_columns).alias("key_values"),
            "row_count",
        )
        for name, (table, key_columns) in _UNIQUE_KEYS.items()
    )
    return union_all(violations)


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows that would violate a CHECK constraint."""
    violations = (
        constraints.find_check_violations(
            read_table(spark, data_dir, table), checks
        ).select(
            "constraint_name",
            col(_ROW_ID_COLUMNS[table]).alias("row_id"),
            lit(table).alias("table_name"),
        )
        for table, checks in _CHECK_CONSTRAINTS.items()
    )
    return union_all(violations)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column that the new tables declare NOT NULL."""
    null_counts = (
        constraints.count_nulls(
            read_table(spark, data_dir, table), columns, _ROW_ID_COLUMNS[table]
        ).select(lit(table).alias("table_name"), "*")
        for table, columns in _REQUIRED_COLUMNS.items()
    )
    return union_all(null_counts).withColumn("passes", col("null_rows") == 0)


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orphan rows that would violate a foreign key."""
    get_table = cache(partial(read_table, spark, data_dir))
    violations = (
        constraints.find_orphans(
            get_table(child), [column], get_table(parent), [_ROW_ID_COLUMNS[parent]]
        ).select(
            lit(name).alias("constraint_name"),
            col(_ROW_ID_COLUMNS[child]).alias("row_id"),
            col(column).alias("missing_id"),
        )
        for name, (child, column, parent) in _FOREIGN_KEYS.items()
    )
    return union_all(violations)
