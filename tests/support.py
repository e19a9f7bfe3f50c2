"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardshift.sources.fleet import SCHEMAS, Fleet


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns omitted from a mapping are null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_fleet(spark: SparkSession, **tables: Iterable[tuple | Mapping]) -> Fleet:
    """Create a Fleet from the rows given for each table. Omitted tables are empty."""
    return Fleet(lambda name: create_df(spark, SCHEMAS[name], tables.get(name, ())))


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates. Doubles are compared to 12 significant digits."""
    actual, expected = (
        Counter(map(_normalize_value, rows))
        for rows in (collect_rows(df), expected_rows)
    )
    unexpected, missing = (
        sorted(rows, key=repr)[:3] for rows in (actual - expected, expected - actual)
    )
    assert actual == expected, f"unexpected: {unexpected}\nmissing:    {missing}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = duck(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    if isinstance(value, Mapping):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value
