"""Expressions for extracting indexes, constraints, triggers and policies from DDL and deriving their catalog names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    translate,
    when,
)

from shardshift.functions.names import MAX_IDENTIFIER_BYTES
from shardshift.functions.text import WORD_END, replace, word_start


def _words(keywords: str) -> str:
    """Build a regex matching the keywords as whole words with any spacing, including trailing whitespace."""
    first, *rest = keywords.split()
    return r"\s++".join([word_start(first), *rest]) + rf"{WORD_END}\s*+"


_NAME = r'("(?:[^"]++|"")*+"|[\p{L}\p{N}_$]++)'
# Consume string literals so that their contents are never matched.
_OUTSIDE_STRINGS = r"(?i)'[^']*+'?|"

_CREATE_INDEX = rf"{_words('CREATE')}(?:{_words('UNIQUE')})?{_words('INDEX')}"
_CREATE_PATTERNS = {
    "index": rf"(?i)\A{_CREATE_INDEX}(?:{_words('CONCURRENTLY')})?(?:{_words('IF NOT EXISTS')})?{_NAME}",
    "trigger": rf"(?i)\A{_words('CREATE TRIGGER')}{_NAME}",
    "policy": rf"(?i)\A{_words('CREATE POLICY')}{_NAME}",
}
# Constraint types backed by an index of the same name.
_HAS_INDEX = rf"(?=\s*+(?:UNIQUE|PRIMARY\s++KEY|EXCLUDE){WORD_END})"


def defined_objects(statement: Column) -> Column:
    """Return ``(kind, name)`` for each object the statement defines, with names as stored in the catalog."""

    def to_structs(kind: str, names: Column) -> Column:
        return transform(
            names,
            lambda name: struct(
                lit(kind).alias("kind"), to_catalog_name(name).alias("name")
            ),
        )

    created = (
        to_structs(kind, _extract_matches(statement, pattern))
        for kind, pattern in _CREATE_PATTERNS.items()
    )
    return concat(
        to_structs("constraint", _extract_constraint_names(statement)), *created
    )


def extract_index_names(statement: Column) -> Column:
    """Extract the names, as written, of the indexes the statement creates, including those backing constraints."""
    return concat(
        _extract_matches(statement, _CREATE_PATTERNS["index"]),
        _extract_constraint_names(statement, _HAS_INDEX),
    )


def declares_primary_key(statement: Column) -> Column:
    return (
        size(
            _extract_matches(statement, f"{_OUTSIDE_STRINGS}({_words('PRIMARY KEY')})")
        )
        > 0
    )


def to_catalog_name(identifier: Column, suffix: Column | str = "") -> Column:
    """Return the catalog name: unquote or else lowercase, append the suffix, and truncate on a character boundary."""
    unquoted = replace(identifier.substr(lit(2), length(identifier) - 2), '""', '"')
    lowercased = translate(identifier, ascii_uppercase, ascii_lowercase)
    name = concat(
        when(identifier.startswith('"'), unquoted).otherwise(lowercased), lit(suffix)
    )
    # Of the characters that start within the first limit + 1 bytes, all but the last fit within the limit.
    prefix_chars = length(
        substring(name.cast("binary"), 1, MAX_IDENTIFIER_BYTES + 1).cast("string")
    )
    return when(
        octet_length(name) > MAX_IDENTIFIER_BYTES, left(name, prefix_chars - 1)
    ).otherwise(name)


def _extract_constraint_names(statement: Column, lookahead: str = "") -> Column:
    def extract_after(keywords: str) -> Column:
        return _extract_matches(
            statement, f"{_OUTSIDE_STRINGS}{_words(keywords)}{_NAME}{lookahead}"
        )

    return (
        when(
            statement.rlike(rf"(?i)\A{_words('CREATE TABLE')}"),
            extract_after("CONSTRAINT"),
        )
        .when(
            statement.rlike(rf"(?i)\A{_words('ALTER TABLE')}"),
            extract_after("ADD CONSTRAINT"),
        )
        .otherwise(array())
    )


def _extract_matches(statement: Column, pattern: str) -> Column:
    return array_remove(regexp_extract_all(statement, lit(pattern), 1), "")
