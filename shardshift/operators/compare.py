"""Reconcile a target with its source using row counts, checksums or row-level diffs, and repair mismatches."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_number,
    format_string,
    lit,
    when,
)

from shardshift.errors import ROW_COUNT_MESSAGE, RowCountMismatchError
from shardshift.functions.digests import checksum, digest
from shardshift.functions.names import DEFAULT_SCHEMA, backup_name
from shardshift.functions.sql import quote_identifiers, literal
from shardshift.operators.copying import (
    append_and_list_files,
    recover_overwrite,
    overwrite_table,
)
from shardshift.session import create_local_dataframe, union_all
from shardshift.sources.warehouse import Table
from shardshift.workspace import materialize

log = logging.getLogger(__name__)

_DIGEST, _IN_TARGET = "__digest", "__in_target"
_FILE = "__file"
_FILE_ACTION = "__file_action"
_KEY_ACTION = "__key_action"


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the exact row count of each table, computed in a single query."""
    count_dfs = (
        df.selectExpr(f"{literal(name)} AS name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return dict(union_all(count_dfs).collect()) if tables else {}


def compare_row_counts(
    target_df: DataFrame,
    backup_df: DataFrame,
    table_name: str,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return one row with the target and backup row counts, and an error ``message`` if they differ."""
    target_count, backup_count = (
        format_number(column, 0) for column in ("target_rows", "backup_rows")
    )
    source_label = concat(lit("backup "), backup_name(lit(table_name)))
    message = format_string(
        ROW_COUNT_MESSAGE,
        lit(f"{schema}.{table_name}"),
        target_count,
        source_label,
        backup_count,
    )
    return (
        target_df.selectExpr("true AS in_target")
        .union(backup_df.selectExpr("false"))
        .selectExpr(
            f"{literal(table_name)} AS table_name",
            "count_if(in_target) AS target_rows",
            "count_if(NOT in_target) AS backup_rows",
        )
        .withColumn("counts_match", expr("target_rows = backup_rows"))
        .withColumn("message", when(~col("counts_match"), message))
    )


def verify_row_counts(target: Table, source_df: DataFrame, source_name: str) -> int:
    """Return the row count if the source and target counts match; otherwise raise ``RowCountMismatchError``."""
    counts = count_table_rows({"target": target.read(), "source": source_df})
    if counts["target"] != counts["source"]:
        raise RowCountMismatchError(
            str(target), source_name, counts["target"], counts["source"]
        )
    return counts["target"]


def compute_key_checksums(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``checksum`` per key. Only one side is read, so this can run where it is stored."""
    digests_df = df.select(
        *quote_identifiers(key_columns), digest(df.schema).alias(_DIGEST)
    )
    return digests_df.groupBy(*quote_identifiers(key_columns)).agg(
        count("*").alias("row_count"), checksum(col(_DIGEST)).alias("checksum")
    )


def compare_checksums(
    source_df: DataFrame, target_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Compare source and target checksums per key. ``key_columns`` must not contain nulls.

    Only a few bytes per key are shuffled, never the full rows.
    """
    source_checksums_df = compute_key_checksums(source_df, key_columns).toDF(
        *key_columns, "source_rows", "source_checksum"
    )
    target_checksums_df = compute_key_checksums(
        _align_to_source_schema(source_df, target_df), key_columns
    ).toDF(*key_columns, "target_rows", "target_checksum")
    return source_checksums_df.join(
        target_checksums_df, list(key_columns), "full"
    ).selectExpr(
        *quote_identifiers(key_columns),
        "coalesce(source_rows, 0) AS source_rows",
        "coalesce(target_rows, 0) AS target_rows",
        "source_checksum",
        "target_checksum",
        "source_checksum <=> target_checksum AS is_match",
    )


def find_key_mismatches(
    source_df: DataFrame, target_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return each mismatched key with its ``problem`` (missing, extra, changed or repeated) and ``target_copies``.

    Keys must be non-null and unique in the source; the target may have any number of duplicates.
    Only keys and row digests are shuffled, and no join is used, so duplicate keys cannot cause join skew.
    """
    mismatch_type_sql = f"""
        CASE WHEN NOT any({_IN_TARGET}) THEN 'missing'
             WHEN every({_IN_TARGET}) THEN 'extra'
             WHEN min({_DIGEST}) != max({_DIGEST}) THEN 'changed'
             WHEN count_if({_IN_TARGET}) > 1 THEN 'repeated' END"""
    return (
        _union_source_and_target(source_df, target_df)
        .select(
            *quote_identifiers(key_columns),
            _IN_TARGET,
            digest(source_df.schema).alias(_DIGEST),
        )
        .groupBy(*quote_identifiers(key_columns))
        .agg(
            expr(f"{mismatch_type_sql} AS problem"),
            count_if(_IN_TARGET).alias("target_copies"),
        )
        .filter("problem IS NOT NULL")
    )


def diff_content(
    source_df: DataFrame, target_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Extend ``find_key_mismatches`` with ``changed_columns`` per key, using a second scan filtered to changed keys."""
    mismatches_df = materialize(
        find_key_mismatches(source_df, target_df, key_columns), "problems"
    )
    fields = sorted(source_df.schema, key=lambda field: field.name)
    changed_columns_sql = ", ".join(
        f"IF(min({_DIGEST}{i}) != max({_DIGEST}{i}), {literal(field.name)}, NULL)"
        for i, field in enumerate(fields)
    )
    changed_df = (
        _union_source_and_target(source_df, target_df)
        .join(
            materialize(mismatches_df.filter("problem = 'changed'"), "changed"),
            list(key_columns),
            "semi",
        )
        .select(
            *quote_identifiers(key_columns),
            _IN_TARGET,
            *(digest([f]).alias(f"{_DIGEST}{i}") for i, f in enumerate(fields)),
        )
        .groupBy(*quote_identifiers(key_columns))
        .agg(
            lit("changed").alias("problem"),
            count_if(_IN_TARGET).alias("target_copies"),
            expr(f"array_compact(array({changed_columns_sql})) AS changed_columns"),
        )
    )
    return changed_df.union(
        mismatches_df.filter("problem != 'changed'").withColumn(
            "changed_columns", array()
        )
    )


@dataclass(frozen=True)
class RepairResult:
    """The result of ``repair``: the ``action`` applied to each affected key, and the number of keys per action.

    ``copied_files`` names the target files holding the inserted and replaced rows. They contain no other rows.
    """

    actions: DataFrame
    counts: dict[str, int]
    target: Table
    key: Sequence[str]
    copied_files: set[str]

    def read_back(self) -> DataFrame:
        """Return the target's rows, each labeled with its ``action``. Use the result before the next write to the target.

        A row's file name shows whether it was kept or copied, so only the keys of the less frequent copy action are
        joined. As long as those keys can be broadcast, no rows are shuffled, regardless of how many were copied.
        """
        minority_action, majority_action = sorted(
            ("inserted", "replaced"), key=self.counts.get
        )
        minority_keys_df = self.actions.filter(
            col("action") == minority_action
        ).withColumnRenamed("action", _KEY_ACTION)
        file_actions = [(file_name, majority_action) for file_name in self.copied_files]
        file_actions_df = create_local_dataframe(
            self.target.spark, file_actions, f"{_FILE} string, {_FILE_ACTION} string"
        )
        target_df = self.target.scan()
        return (
            target_df.withColumn(
                _FILE, target_df.metadataColumn("_metadata")["file_name"]
            )
            .join(broadcast(file_actions_df), _FILE, "left")
            .join(
                materialize(minority_keys_df, minority_action), list(self.key), "left"
            )
            .select(
                *quote_identifiers(target_df.columns),
                coalesce(_KEY_ACTION, _FILE_ACTION, lit("kept")).alias("action"),
            )
        )


def repair(
    source_df: DataFrame, target: Table, key_columns: Sequence[str]
) -> RepairResult:
    """Sync the target table with the source by inserting, replacing or deleting only the mismatched rows.

    If only inserts are needed, the rows are appended. Otherwise the table is rewritten to a staging location and
    swapped in, so readers never see it empty. To resume an interrupted repair, run it again.
    """
    recover_overwrite(target)
    action_sql = "CASE problem WHEN 'missing' THEN 'inserted' WHEN 'extra' THEN 'deleted' ELSE 'replaced' END AS action"
    actions_df = materialize(
        find_key_mismatches(source_df, target.scan(), key_columns).selectExpr(
            *quote_identifiers(key_columns), action_sql
        ),
        "repair",
    )
    counts = dict.fromkeys(("inserted", "replaced", "deleted"), 0) | dict(
        actions_df.groupBy("action").count().collect()
    )

    upserts_df = source_df.join(actions_df, list(key_columns), "semi")
    copied_files = set()
    if counts["replaced"] or counts["deleted"]:
        # Materialize these separately from the missing keys so Spark can broadcast a small set and not shuffle the target.
        delete_keys_df = materialize(
            actions_df.filter("action != 'inserted'").select(
                *quote_identifiers(key_columns)
            ),
            "wrong",
        )
        # Parquet files are immutable, so deleting rows requires rewriting the retained ones.
        retained_df = target.scan().join(delete_keys_df, list(key_columns), "anti")
        _, copied_files = overwrite_table([retained_df, upserts_df], target)
    elif counts["inserted"]:
        copied_files = append_and_list_files(upserts_df, target)

    counts["kept"] = (
        verify_row_counts(target, source_df, "its source")
        - counts["inserted"]
        - counts["replaced"]
    )
    log.info("Repaired %s: %s", target, counts)
    return RepairResult(actions_df, counts, target, key_columns, copied_files)


def _align_to_source_schema(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Reorder and cast the target's columns to match the source, since digests depend on column order and types."""
    return target_df.to(source_df.schema.toNullable())


def _union_source_and_target(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    tagged_target_df = _align_to_source_schema(source_df, target_df).withColumn(
        _IN_TARGET, lit(True)
    )
    return source_df.withColumn(_IN_TARGET, lit(False)).union(tagged_target_df)
