"""Validate unique, check, not-null and foreign key constraints on loaded data, following SQL null semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline

from shardshift.functions.sql import quote_identifier, quote_identifiers, literal


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their ``row_count``."""
    non_null_df = df.filter(_all_not_null_sql(key_columns))
    return (
        non_null_df.groupBy(*quote_identifiers(key_columns))
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_check_violations(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Return each row once per check constraint it violates, labeled with the ``constraint_name``."""
    failed_checks_sql = ", ".join(
        f"IF(NOT ({condition}), {literal(name)}, NULL)"
        for name, condition in checks.items()
    )
    # Filter first so that predicate pushdown can skip row groups with no violations.
    invalid_df = df.filter(
        " OR ".join(f"NOT ({condition})" for condition in checks.values())
    )
    labeled_df = invalid_df.selectExpr(
        f"explode(array({failed_checks_sql})) AS constraint_name", "*"
    )
    return labeled_df.filter("constraint_name IS NOT NULL")


def count_nulls(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Return ``(column_name, null_rows, first_row_id)`` for each column, computed in a single scan."""
    struct_exprs = (
        f"""struct({literal(name)} AS column_name, count_if({quote_identifier(name)} IS NULL) AS null_rows,
                   min(IF({quote_identifier(name)} IS NULL, {quote_identifier(id_column)}, NULL)) AS first_row_id)"""
        for name in columns
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS counts").select(
        inline("counts")
    )


def find_orphans(
    child_df: DataFrame,
    foreign_key: Sequence[str],
    parent_df: DataFrame,
    parent_key: Sequence[str],
) -> DataFrame:
    """Return the child rows whose ``foreign_key`` is non-null and has no matching parent.

    Parent keys are not deduplicated before the join, so that Spark can split partitions with a skewed child key.
    """
    return child_df.filter(_all_not_null_sql(foreign_key)).join(
        parent_df.select(*quote_identifiers(parent_key)).toDF(*foreign_key),
        list(foreign_key),
        "anti",
    )


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(
        f"{column} IS NOT NULL" for column in quote_identifiers(columns)
    )
