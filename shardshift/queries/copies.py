"""Jobs that copy and export user tables. Each writes to new tables in the shared folder and reads them back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, substring_index

from shardshift.operators import copying, layout
from shardshift.operators.copying import CopyOptions
from shardshift.session import run_concurrently, union_all
from shardshift.sources import copy_text
from shardshift.sources.fleet import read_table
from shardshift.sources.warehouse import Layout, Schema, computed_columns
from shardshift.workspace import new_folder

log = logging.getLogger(__name__)

ENTRIES_KEY = ("account_id", "entry_id")
_TABLES_TO_COPY = "region orders lineitem events documents embeddings ledger_accounts ledger_entries".split()
_PRICED_LINES_SCHEMA = """
    account_id bigint, unit_price decimal(12, 2), quantity int, entry_id bigint,
    priority int DEFAULT 10, amount decimal(23, 2)"""


def copy_by_size(
    spark: SparkSession, data_dir: str, options: CopyOptions = CopyOptions()
) -> DataFrame:
    """Copy eight tables, choosing each copy method by table size, and report source and target row counts."""
    targets = Schema.scratch(spark, "copies")

    def copy_table(name: str) -> DataFrame:
        source_df = read_table(spark, data_dir, name)
        key_columns = source_df.columns[:1]
        row_count = source_df.count()
        method = copying.copy_rows(
            source_df,
            targets[name].create(source_df.schema),
            key_columns,
            row_count,
            options,
        )
        return (
            targets[name]
            .read()
            .select(
                lit(name).alias("table_name"),
                lit(row_count).cast("long").alias("source_rows"),
                lit(method).alias("copy_method"),
                lit(options.buckets(row_count)).alias("buckets"),
                count("*").alias("target_rows"),
                count_distinct(*key_columns).alias("distinct_keys"),
            )
        )

    return union_all(run_concurrently(spark, copy_table, _TABLES_TO_COPY))


def parallel_bucket_copy(
    spark: SparkSession, data_dir: str, options: CopyOptions = CopyOptions()
) -> DataFrame:
    """Copy the ledger entries in evenly sized buckets hashed by key, and return each row with its bucket number."""
    entries = read_table(spark, data_dir, "ledger_entries")
    target = Schema.scratch(spark, "copies")["ledger_entries"].create(
        f"{entries.schema.toDDL()}, bucket_no int"
    )
    copying.copy_in_buckets(
        entries, target, ENTRIES_KEY, options, bucket_column="bucket_no"
    )
    log.info(
        "Rows per bucket of %s: %s",
        target,
        copying.record_bucket_row_counts(target, "bucket_no"),
    )
    return target.read()


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load entries, by position and then by name, into a table with a column default and a computed column."""
    target = Schema.scratch(spark, "copies")["priced_lines"]
    target.create(
        _PRICED_LINES_SCHEMA,
        properties=computed_columns({"amount": "quantity * unit_price"}),
    )
    partial, entries = (
        read_table(spark, data_dir, name)
        for name in ("ledger_entries_partial", "ledger_entries")
    )
    copying.insert_by_position(
        partial.selectExpr("account_id", "unit_price", "quantity", "entry_id", "NULL"),
        target,
    )
    copying.append_by_name(
        entries.select("entry_id", "account_id", "quantity", "unit_price"), target
    )
    return target.read()


def relayout_hash_sorted(
    spark: SparkSession, data_dir: str, tablets: int = 8
) -> DataFrame:
    """Write the entries hash-bucketed by account and sorted by key, and report each account's row placement."""
    target = Schema.scratch(spark, "copies")["ledger_entries"]
    entries = read_table(spark, data_dir, "ledger_entries")
    layout.write_bucketed_table(
        entries, target, Layout(tablets, ENTRIES_KEY[:1], ENTRIES_KEY)
    )
    placement = layout.get_key_placement(target, *ENTRIES_KEY)
    return placement.withColumnsRenamed(
        {"least": "first_entry", "greatest": "last_entry"}
    )


def bucket_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual and estimated size of each copy bucket of the entries, for 1, 4, 7 and 16 buckets."""
    return layout.compute_bucket_sizes(
        read_table(spark, data_dir, "ledger_entries"), ENTRIES_KEY, (1, 4, 7, 16)
    )


def copy_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounts as COPY text files and return the exported lines."""
    folder = new_folder(spark, "copy-text")
    copy_text.write_copy_text(read_table(spark, data_dir, "ledger_accounts"), folder)
    account_id = substring_index("copy_line", "\t", 1).cast("long").alias("account_id")
    return copy_text.read_copy_lines(spark, folder).select(account_id, "copy_line")
