"""Expressions for resolving which object in a schema export a statement belongs to.

The number of objects in an export is bounded by the run's batch size. ``build_name_lookup`` formats their
names once, so each statement lookup needs only plain string comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from shardshift.functions.arrays import once
from shardshift.functions.names import display_name
from shardshift.functions.text import WORD_CHAR, word_start

_IDENTIFIER = rf'(?:"([^"]++)"|([A-Za-z_][{WORD_CHAR}$]*+))'
_QUALIFIED_NAME = rf"{_IDENTIFIER}\s*+\.\s*+{_IDENTIFIER}"
_ONLY = r"(?:ONLY\s++)?+"

# Keywords that precede a statement's table name, highest priority first.
_TABLE_RULES = {
    "create": rf"CREATE\s++TABLE\s++(?:IF\s++NOT\s++EXISTS\s++)?+{_ONLY}",
    "alter": rf"ALTER\s++TABLE\s++{_ONLY}",
    "on": rf"{word_start('ON')}\s++{_ONLY}",
}
_VIEW_RULE = r"CREATE\s++(?:OR\s++REPLACE\s++)?VIEW\s++"


def build_name_lookup(objects: Column) -> Column:
    """Build a struct of ``in_quotes`` and ``lowered`` names from an array of distinct ``(schema_name, rel_name)``."""

    def quote_name(obj: Column) -> Column:
        return concat(lit('"'), obj.schema_name, lit('"."'), obj.rel_name, lit('"'))

    lowercase_names = transform(
        objects, lambda obj: lower(display_name(obj.schema_name, obj.rel_name))
    )
    return struct(
        transform(objects, quote_name).alias("in_quotes"),
        lowercase_names.alias("lowered"),
    )


def table_owner(statement: Column, listed: Column) -> Column:
    """Return ``struct<matched_by, object_no>`` for the table that owns the statement, or null.

    ``object_no`` is the table's 1-based position in the name lookup ``listed``. If no keyword rule matches a
    listed table, fall back to the table the statement references, provided there is exactly one.
    """
    matches = [
        _build_owner_struct(rule, _find_object_after(prefix, statement, listed))
        for rule, prefix in _TABLE_RULES.items()
    ]
    return coalesce(
        *matches,
        _build_owner_struct("mention", _find_sole_referenced_object(statement, listed)),
    )


def view_owner(statement: Column, listed: Column) -> Column:
    """Return the same struct as ``table_owner`` for the view that the statement creates."""
    return _build_owner_struct(
        "create", _find_object_after(_VIEW_RULE, statement, listed)
    )


def _build_owner_struct(rule: str, object_no: Column) -> Column:
    def to_struct(position: Column) -> Column:
        return when(
            position > 0,
            struct(lit(rule).alias("matched_by"), position.alias("object_no")),
        )

    return once(object_no.cast("int"), to_struct)


def _find_object_after(prefix: str, statement: Column, listed: Column) -> Column:
    """Return the position of the object whose name directly follows the first match of ``prefix``."""
    name = regexp_extract(statement, rf"(?i){prefix}({_QUALIFIED_NAME})?", 1)
    quoted_name = regexp_replace(name, _QUALIFIED_NAME, '"$1$2"."$3$4"')
    return once(
        quoted_name, lambda key: when(key != "", array_position(listed.in_quotes, key))
    )


def _find_sole_referenced_object(statement: Column, listed: Column) -> Column:
    def flag_references(lowercase_statement: Column) -> Column:
        def is_referenced(quoted_name: Column, lowercase_name: Column) -> Column:
            return statement.contains(quoted_name) | lowercase_statement.contains(
                lowercase_name
            )

        return zip_with(listed.in_quotes, listed.lowered, is_referenced)

    def find_unique_match(flags: Column) -> Column:
        return when(
            size(flags) - size(array_remove(flags, True)) == 1,
            array_position(flags, True),
        )

    return when(
        statement.contains("."),
        once(once(lower(statement), flag_references), find_unique_match),
    )
