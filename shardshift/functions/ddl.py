"""Expressions for classifying DDL statements and rewriting them for non-colocated, hash-sharded storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    when,
)

from shardshift.functions.arrays import once
from shardshift.functions.text import (
    WHITE_SPACE,
    WORD_CHAR,
    WORD_END,
    escape_regex,
    word_start,
)

# Storage option for a table with dedicated tablets, and the tablet count used unless a run overrides it.
NON_COLOCATED_OPTION = "COLOCATION = false"
DEFAULT_SPLIT_TABLETS = 1

# Suffix for the replacement table's constraints and indexes, because the backup keeps the original names.
NEW_OBJECT_SUFFIX = "_n"

_TABLE_DEFINITION = r"(?imsd)^[^\S\n]*+CREATE\s++TABLE\s.*?(?:;(?=[^\S\n]*+$)|\z)"
_COLOCATION_ASSIGNMENT = rf"(?i)({word_start('colocation')})\s*+=\s*+"
_OPTION_LIST = rf"{word_start('WITH')}\s*+\("
_PARTITION_OF = rf"(?i){word_start('PARTITION')}\s++OF{WORD_END}"
_SPLIT_CLAUSE = rf"(?i){word_start('SPLIT')}\s++INTO\s++\d++\s++TABLETS{WORD_END}"
_COLOCATION_ID = rf"(?i)(?:,\s*+)?{word_start('colocation_id')}\s*+=[^,)]*+"
_STRAY_COMMA = r"(?<=[(,])\s*+,|,\s*+(?=[,\s]*+\))"

_ASCENDING = rf"\s++ASC{WORD_END}"
_KEY_COLUMN = rf'(?:"[^"]++"|[{WORD_CHAR}.]++)(?={_ASCENDING}|\s*+[,)])'
_KEY_GROUP = rf"\([^()]++\)(?={_ASCENDING})"
_RANGE_KEY = rf"(?i)({word_start('PRIMARY')}\s++KEY\s*+\(\s*+(?:{_KEY_COLUMN}|{_KEY_GROUP}))(?:{_ASCENDING})?"

_CREATE_INDEX = rf"{word_start('CREATE')}\s++(?:UNIQUE\s++)?INDEX"
_INDEX_MODIFIERS = r"(?:CONCURRENTLY\s++)?(?:IF\s++NOT\s++EXISTS\s++)?"
_INDEX_NAME = rf"""(?i)\A{_CREATE_INDEX}\s++{_INDEX_MODIFIERS}("[^"]++"|'[^']++'|[{WORD_CHAR}.]++)"""

# Capture the name without any existing suffix so that adding the suffix is idempotent.
_OBJECT_NAME = (
    rf'(?:(?<quoted>"(?:(?!{NEW_OBJECT_SUFFIX}"(?!"))(?:[^"]|""))*+)(?:{NEW_OBJECT_SUFFIX})?(?<close>")'
    rf"|(?={WORD_CHAR})(?<bare>{WORD_CHAR}*?)(?:{NEW_OBJECT_SUFFIX})?{WORD_END})"
)
_SUFFIXED_NAME = "${quoted}${bare}" + NEW_OBJECT_SUFFIX + "${close}"
_NAMED_CONSTRAINT = rf"(?i:{word_start('CONSTRAINT')})\s++{_OBJECT_NAME}"
_ADDED_CONSTRAINT = rf"(?i:{word_start('ADD')})\s++(?={_NAMED_CONSTRAINT})"
_NAMED_INDEX = rf"(?i:(?<head>{_CREATE_INDEX}\s++){_INDEX_MODIFIERS}){_OBJECT_NAME}"

# Pattern and replacement templates, formatted with schema and table name: quoted, unquoted, and quoted unqualified.
_TABLE_NAME_REPLACEMENTS = {
    r'"(?iu)%1$s"\."%2$s"': '"%1$s"."%2$s"',
    rf"(?iu)(?=%1$s\.)(?<!{WORD_CHAR})%1$s\.%2$s{WORD_END}": "%1$s.%2$s",
    r'"(?iu)%2$s"': '"%2$s"',
}


def creates_table(statement: Column) -> Column:
    return statement.rlike(r"(?i)\ACREATE\s++TABLE\s")


def creates_view(statement: Column) -> Column:
    return statement.rlike(rf"(?i)\ACREATE\s++(?:OR\s++REPLACE\s++)?VIEW{WORD_END}")


def creates_index(statement: Column) -> Column:
    return statement.rlike(rf"(?i)\A{_CREATE_INDEX}{WORD_END}")


def creates_unique_index(statement: Column) -> Column:
    return statement.rlike(rf"(?i)\ACREATE\s++UNIQUE\s++INDEX{WORD_END}")


def index_name(statement: Column) -> Column:
    """Extract the display name from a CREATE INDEX statement, defaulting to ``index``."""
    token = regexp_extract(statement, _INDEX_NAME, 1)
    name = regexp_replace(token, r"""\A["']|["']\z""", "")
    return coalesce(nullif(name, lit("")), lit("index"))


def replacing_view(statement: Column) -> Column:
    """Rewrite CREATE VIEW as CREATE OR REPLACE VIEW to make it idempotent."""
    return regexp_replace(
        statement, rf"(?i)\ACREATE\s++VIEW{WORD_END}", "CREATE OR REPLACE VIEW"
    )


def extract_table_definitions(script: Column) -> Column:
    """Extract each table definition from a raw script, from its CREATE TABLE line to the next line-ending semicolon."""
    return regexp_extract_all(script, lit(_TABLE_DEFINITION), 0)


def disable_colocation(definition: Column, num_tablets: Column) -> Column:
    """Rewrite a CREATE TABLE statement to disable colocation and split the table into ``num_tablets`` tablets.

    The result has the storage option, one top-level SPLIT clause and no colocation id. A partition
    only gets the option, in a separate WITH clause, since an existing ``WITH (`` may define its bounds.
    """
    non_colocated = regexp_replace(
        definition, rf"{_COLOCATION_ASSIGNMENT}true{WORD_END}", "$1 = false"
    )

    def rewrite(body: Column) -> Column:
        is_partition = body.rlike(_PARTITION_OF)
        prepended = regexp_replace(
            body, rf"(?is)\A(.*?){_OPTION_LIST}", f"$1WITH ({NON_COLOCATED_OPTION}, "
        )
        with_option = (
            when(body.rlike(f"{_COLOCATION_ASSIGNMENT}false"), body)
            .when(body.rlike(f"(?i){_OPTION_LIST}") & ~is_partition, prepended)
            .otherwise(concat(body, lit(f" WITH ({NON_COLOCATED_OPTION})")))
        )
        return when(is_partition, concat(with_option, lit(";"))).otherwise(
            _split(with_option, num_tablets)
        )

    return once(rtrim(_trim_trailing_whitespace(non_colocated), lit(";")), rewrite)


def _split(body: Column, num_tablets: Column) -> Column:
    count = coalesce(num_tablets, lit(DEFAULT_SPLIT_TABLETS))
    without_split = _trim_trailing_whitespace(regexp_replace(body, _SPLIT_CLAUSE, ""))
    with_split = concat(without_split, format_string(" SPLIT INTO %d TABLETS;", count))
    return regexp_replace(
        regexp_replace(with_split, _COLOCATION_ID, ""), _STRAY_COMMA, ""
    )


def _trim_trailing_whitespace(text: Column) -> Column:
    return rtrim(text, lit(WHITE_SPACE))


def with_hash_keys(sql: Column) -> Column:
    """Convert the leading column or column group of each ascending primary key to hash sharding."""
    return regexp_replace(sql, _RANGE_KEY, "$1 HASH")


def count_range_keys(sql: Column) -> Column:
    """Count the primary keys that ``with_hash_keys`` rewrites."""
    return regexp_count(sql, lit(_RANGE_KEY))


def with_new_object_names(sql: Column) -> Column:
    """Append the suffix to constraint and index names. This is idempotent.

    CONCURRENTLY and IF NOT EXISTS are dropped because the indexes are built on a new table inside a transaction.
    """
    return regexp_replace(
        _suffix_constraint_names(sql), _NAMED_INDEX, "${head}" + _SUFFIXED_NAME
    )


def _suffix_constraint_names(sql: Column) -> Column:
    renamed = regexp_replace(sql, _NAMED_CONSTRAINT, "CONSTRAINT " + _SUFFIXED_NAME)
    return regexp_replace(renamed, _ADDED_CONSTRAINT, "ADD ")


def count_unsuffixed_object_names(sql: Column) -> Column:
    """Count the names to which ``with_new_object_names`` appends the suffix."""
    matches = regexp_extract_all(sql, lit(_NAMED_CONSTRAINT), 0)
    matches = concat(matches, regexp_extract_all(sql, lit(_NAMED_INDEX), 0))
    return size(
        F.filter(matches, lambda match: ~match.rlike(rf'{NEW_OBJECT_SUFFIX}"?\z'))
    )


def replace_backup_references(
    sql: Column, schema: Column, backup_table: Column, live_table: Column
) -> Column:
    """Replace references to the backup table with the live table, matching case-insensitively.

    The SQL is unchanged if any name is null or the two table names are equal.
    """
    escaped_schema, escaped_old, escaped_new = (
        escape_regex(name) for name in (schema, backup_table, live_table)
    )
    renamed = sql
    for pattern, replacement in _TABLE_NAME_REPLACEMENTS.items():
        old = format_string(pattern, escaped_schema, escaped_old)
        new = format_string(replacement, escaped_schema, escaped_new)
        renamed = regexp_replace(renamed, old, new)
    return when(schema.isNotNull() & (backup_table != live_table), renamed).otherwise(
        sql
    )
