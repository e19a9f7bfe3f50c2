"""Table keys and constraints. Spark's catalog does not store them for Parquet, so they are passed to the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from shardshift.functions.sql import quote_identifier
from shardshift.operators import constraints
from shardshift.operators.compare import count_table_rows
from shardshift.sources.warehouse import Table


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` reference ``parent_columns`` of ``parent``: ``schema.table``, or a table in the same schema.

    A key that is not ``enforced`` affects the table load order but is not validated.
    """

    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]
    enforced: bool = True

    def parent_of(self, child: Table) -> Table:
        schema, _, name = self.parent.lower().rpartition(".")
        return Table(child.spark, schema or child.schema, name)


@dataclass(frozen=True)
class TableDefinition:
    """Constraints that a table must satisfy before its backup can be dropped.

    The primary key also determines the target layout: hash-partitioned on its first column, sorted by all of them.
    Without a primary key, the table's first column is used.

    :param unique: key columns by constraint name.
    :param checks: SQL conditions by constraint name.
    """

    primary_key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, ForeignKey] = field(default_factory=dict)

    @classmethod
    def from_json(cls, fields: Mapping[str, Any]) -> TableDefinition:
        foreign_keys = {
            name: ForeignKey(**key)
            for name, key in fields.get("foreign_keys", {}).items()
        }
        return cls(**{**fields, "foreign_keys": foreign_keys})

    def columns(self) -> set[str]:
        """Return this table's columns that are used in keys or NOT NULL constraints."""
        foreign_key_columns = (key.columns for key in self.foreign_keys.values())
        return set().union(
            self.primary_key, self.not_null, *self.unique.values(), *foreign_key_columns
        )

    def row_conditions(self) -> dict[str, str]:
        """Return the NOT NULL and CHECK constraints by name, as SQL predicates that must not be false for any row."""
        not_null_columns = (*self.primary_key, *self.not_null)
        return {
            f"{name} not null": f"{quote_identifier(name)} IS NOT NULL"
            for name in not_null_columns
        } | dict(self.checks)

    def key_violations(self, table: Table) -> dict[str, int]:
        """Count the duplicate key values or orphan rows in the stored table for each key constraint."""
        df = table.scan()
        unique_keys = {"primary key": self.primary_key, **self.unique}
        violations = {
            name: constraints.find_duplicate_keys(df, key)
            for name, key in unique_keys.items()
            if key
        }
        for name, key in self.foreign_keys.items():
            if key.enforced:
                parent_df = key.parent_of(table).scan()
                violations[name] = constraints.find_orphans(
                    df, key.columns, parent_df, key.parent_columns
                )
        return count_table_rows(violations)
