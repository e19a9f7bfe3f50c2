"""Helpers to reference, describe, create, rename and drop Spark catalog tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import DataType, StructType

from shardshift.errors import LayoutMismatchError
from shardshift.functions.sql import quote_identifier, quote_identifiers, literal
from shardshift.workspace import qualify_path, new_folder

# Table property that stores the path to the table's exact column statistics.
PROFILE_PROPERTY = "shardshift.column_profile"
# Parquet tables cannot declare computed columns, so this table property stores their expressions.
COMPUTED_PROPERTY = "shardshift.computed_columns"

_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def computed_columns(expressions: Mapping[str, str]) -> dict[str, str]:
    """Return table properties that make every load compute these columns from the given SQL expressions."""
    return {COMPUTED_PROPERTY: json.dumps(dict(expressions))}


@dataclass(frozen=True)
class Layout:
    """A bucketing spec: ``tablets`` buckets hashed on ``hash_columns``, each file sorted by ``sort_columns``."""

    tablets: int
    hash_columns: tuple[str, ...]
    sort_columns: tuple[str, ...] = ()

    def tablet_of_row(self) -> Column:
        """Return an expression for the tablet (bucket ID) that Spark assigns to a row."""
        return pmod(F.hash(*quote_identifiers(self.hash_columns)), lit(self.tablets))

    def clause(self) -> str:
        sort_clause = (
            f"SORTED BY ({', '.join(quote_identifiers(self.sort_columns))})"
            if self.sort_columns
            else ""
        )
        return f"CLUSTERED BY ({', '.join(quote_identifiers(self.hash_columns))}) {sort_clause} INTO {self.tablets} BUCKETS"


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table or view."""

    details: Mapping[str, Any]

    @property
    def is_view(self) -> bool:
        return self.details["type"] == "VIEW"

    @property
    def properties(self) -> Mapping[str, str]:
        return self.details.get("table_properties", {})

    @property
    def computed_columns(self) -> dict[str, str]:
        return json.loads(self.properties.get(COMPUTED_PROPERTY, "{}"))

    @property
    def partition_columns(self) -> list[str]:
        return self.details.get("partition_columns", [])

    @property
    def layout(self) -> Layout | None:
        """The bucketing layout, or None if the table is not bucketed."""
        if "num_buckets" not in self.details:
            return None
        hash_columns = self.details["bucket_columns"]
        sort_columns = self.details.get("sort_columns", ())
        return Layout(
            self.details["num_buckets"], tuple(hash_columns), tuple(sort_columns)
        )


@dataclass(frozen=True)
class Table:
    """A reference to a table or view in the session catalog. The object does not have to exist."""

    spark: SparkSession
    schema: str
    name: str

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def sql(self) -> str:
        return f"{quote_identifier(self.schema)}.{quote_identifier(self.name)}"

    def sibling(self, name: str) -> Table:
        return Table(self.spark, self.schema, name)

    def describe(self) -> TableMetadata | None:
        """Return the catalog metadata, or None if the table or view does not exist."""
        if not self.exists():
            return None
        [(metadata_json,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.sql} AS JSON"
        ).collect()
        return TableMetadata(json.loads(metadata_json))

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql)

    def has_statistics(self) -> bool:
        """Return whether the table has been analyzed or profiled."""
        metadata = self.describe()
        # A catalog with only size statistics reports zero rows, so trust zero only if the table is empty.
        row_count = metadata.details.get("statistics", {}).get("num_rows")
        return (
            PROFILE_PROPERTY in metadata.properties
            or bool(row_count)
            or (row_count == 0 and self.read().isEmpty())
        )

    def declared_columns(self) -> StructType:
        """Return the declared schema, restoring ``char`` and ``varchar`` types that Spark reads as strings."""
        schema = self.read().schema
        for field in schema:
            if declared_type := field.metadata.get(_DECLARED_TYPE_KEY):
                field.dataType = DataType.fromDDL(declared_type)
        return schema

    def read(self) -> DataFrame:
        return self.spark.table(self.sql)

    def scan(self) -> DataFrame:
        """Read the table by file splits, bypassing bucketing for unpartitioned tables.

        Spark runs aggregations and joins on the bucket key with one task per bucket. That avoids
        a shuffle but sends a skewed bucket to a single task, so validation reads the files directly.
        """
        df, metadata = self.read(), self.describe()
        if metadata.layout is None or metadata.partition_columns:
            return df
        reader = self.spark.read.format(metadata.details["provider"]).schema(df.schema)
        return reader.load(metadata.details["location"])

    def file_names(self) -> set[str]:
        """Return the base names of the data files. Directories are omitted because a table rename changes them."""
        return {path.rpartition("/")[2] for path in self.read().inputFiles()}

    def create(
        self,
        columns: StructType | str,
        layout: Layout | None = None,
        properties: Mapping[str, str] | None = None,
        partition_columns: Iterable[str] = (),
        comment: str | None = None,
        location: str | None = None,
    ) -> Table:
        """Create an empty Parquet table, or an external table over the files at ``location``."""
        partition_sql = ", ".join(quote_identifiers(partition_columns))
        clauses = (
            f"CREATE TABLE {self.sql} ({columns if isinstance(columns, str) else columns.toDDL()}) USING parquet",
            partition_sql and f"PARTITIONED BY ({partition_sql})",
            layout and layout.clause(),
            comment and f"COMMENT {literal(comment)}",
            location and f"LOCATION {literal(location)}",
            properties and _properties_clause(properties),
        )
        self.spark.sql(" ".join(filter(None, clauses)))
        return self

    def create_like(
        self,
        target: Table,
        layout: Layout | None = None,
        extra_properties: Mapping[str, str] | None = None,
    ) -> Table:
        """Create an empty ``target`` with this table's structure, comment and properties, plus ``extra_properties``."""
        metadata = self.describe()
        properties = {**metadata.properties, **(extra_properties or {})}
        properties.pop(PROFILE_PROPERTY, None)
        partition_columns = metadata.partition_columns
        comment = metadata.details.get("comment")
        return target.create(
            self.declared_columns(),
            layout or metadata.layout,
            properties,
            partition_columns,
            comment,
        )

    def attach(self, path: str) -> Table:
        """Register existing Parquet files as an external table. Dropping the table leaves them in place."""
        return self.create(
            self.spark.read.parquet(path).schema,
            location=qualify_path(self.spark, path),
        )

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql} SET {_properties_clause(properties)}")

    def unset_property(self, key: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.sql} UNSET TBLPROPERTIES IF EXISTS ({literal(key)})"
        )

    def rename_to(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql} RENAME TO {target.sql}")

    def truncate(self) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.sql}")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql}")

    def verify_layout(self, expected: Layout) -> None:
        """Raise ``LayoutMismatchError`` unless the table exists and has the ``expected`` layout."""
        metadata = self.describe()
        if metadata is None:
            raise LayoutMismatchError(f"There is no table {self}")
        if metadata.layout != expected:
            raise LayoutMismatchError(
                f"{self} should be stored as {expected}, but its layout is {metadata.layout}"
            )


class Schema:
    """A schema in the session catalog; ``schema["name"]`` returns a ``Table`` in it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.name, name)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Schema:
        """Create a uniquely named scratch schema in the shared directory."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        location = qualify_path(spark, new_folder(spark, prefix))
        spark.sql(
            f"CREATE SCHEMA {quote_identifier(name)} LOCATION {literal(location)}"
        )
        return cls(spark, name)


def _properties_clause(properties: Mapping[str, str]) -> str:
    return f"TBLPROPERTIES ({', '.join(f'{literal(key)} = {literal(value)}' for key, value in properties.items())})"
