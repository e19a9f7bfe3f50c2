"""Expressions for parsing, quoting and deriving table and view names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from shardshift.functions.text import replace, strip

DEFAULT_SCHEMA = "public"

# Naming convention for backup tables. A resumed run relies solely on it to find its backup.
BACKUP_SUFFIX = "_colocated_bak"
BACKUP_DIGEST_DIGITS = 8
MAX_IDENTIFIER_BYTES = 63

_BARE_IDENTIFIER = r"\A[a-z_][a-z0-9_$]*\z"
_READABLE_STEM_LENGTH = 48


def quoted(name: Column) -> Column:
    """Quote the name as a SQL identifier."""
    return concat(lit('"'), replace(name, '"', '""'), lit('"'))


def quoted_name(schema: Column, name: Column) -> Column:
    """Return ``"schema"."name"``, escaped for use in a SQL statement."""
    return display_name(quoted(schema), quoted(name))


def quoted_list(names: Column) -> Column:
    """Format an array of names as a quoted column list: ``"a", "b"``."""
    return array_join(transform(names, quoted), ", ")


def display_name(schema: Column, name: Column) -> Column:
    """Return ``schema.name`` for display, or null if either part is null."""
    return concat(schema, lit("."), name)


def dump_pattern(schema: Column, name: Column) -> Column:
    """Format the name for the schema dump tool, quoting only where needed to prevent case folding."""

    def quote_if_needed(text: Column) -> Column:
        return when(text.rlike(_BARE_IDENTIFIER), text).otherwise(
            concat(lit('"'), text, lit('"'))
        )

    return display_name(quote_if_needed(schema), quote_if_needed(name))


def file_stem(schema: Column, name: Column) -> Column:
    """Replace dots in the name with underscores. Stems can collide: ``a.b_c`` and ``a_b.c`` both give ``a_b_c``."""
    return replace(display_name(schema, name), ".", "_")


def script_file_name(
    kind: str, schema: Column, name: Column, suffix: str = ".sql"
) -> Column:
    """Build a short, portable file name, unique per object, from a readable stem and a digest."""
    stem = regexp_replace(concat_ws("_", schema, name), r"[^A-Za-z0-9_]", "_")
    digest = sha2(to_json(array(schema, name)), 256)
    return format_string(
        f"{kind}_%.{_READABLE_STEM_LENGTH}s_%.16s{suffix}", stem, digest
    )


def is_backup_name_truncated(name: Column) -> Column:
    """Return whether the name must be truncated to fit the backup suffix."""
    return octet_length(name) > MAX_IDENTIFIER_BYTES - len(BACKUP_SUFFIX)


def backup_name(name: Column) -> Column:
    """Return the backup name (at most 63 bytes) used for a table while its replacement is loaded.

    Names that are too long are truncated and given a digest, so names with a common prefix do not collide.
    """
    full_name = concat(name, lit(BACKUP_SUFFIX))
    prefix = _truncate_utf8(
        name, MAX_IDENTIFIER_BYTES - len(BACKUP_SUFFIX) - BACKUP_DIGEST_DIGITS - 1
    )
    digest = substring(sha2(full_name, 256), 1, BACKUP_DIGEST_DIGITS)
    truncated_name = concat(prefix, lit("_"), digest, lit(BACKUP_SUFFIX))
    return when(is_backup_name_truncated(name), truncated_name).otherwise(full_name)


def _truncate_utf8(text: Column, max_bytes: int) -> Column:
    """Truncate to ``max_bytes`` UTF-8 bytes and drop a trailing multi-byte character, whether partial or complete."""
    hex_digits = F.hex(substring(text.cast("binary"), 1, max_bytes))
    trailing_multibyte_pattern = r"[C-F].(?:[89AB].)*\z"
    return unhex(regexp_replace(hex_digits, trailing_multibyte_pattern, "")).cast(
        "string"
    )


def table_list(arguments: Column, default_schema: str = DEFAULT_SCHEMA) -> Column:
    """Parse user-supplied table arguments into an array of distinct ``(schema_name, rel_name)``, preserving order.

    An argument may contain several names separated by commas or semicolons. Each name is split on its first
    dot, either part may be double-quoted, and unqualified names use the default schema.
    """
    tokens = F.filter(
        split(array_join(arguments, ","), "[,;]"), lambda token: token.rlike(r"\S")
    )
    qualified = transform(
        tokens,
        lambda token: when(token.contains("."), token).otherwise(
            display_name(lit(default_schema), token)
        ),
    )
    # Encode each pair as a string to get hash-based deduplication. This is safe because parts cannot contain commas.
    pairs = transform(
        qualified,
        lambda name: array_join(
            transform(transform(split(name, r"\.", 2), strip), _unquote_identifier), ","
        ),
    )
    return transform(
        array_distinct(pairs),
        lambda pair: struct(
            substring_index(pair, ",", 1).alias("schema_name"),
            substring_index(pair, ",", -1).alias("rel_name"),
        ),
    )


def _unquote_identifier(part: Column) -> Column:
    quoted_pattern = r'(?s)\A"(.*)"\z'
    unquoted = replace(regexp_extract(part, quoted_pattern, 1), '""', '"')
    return when(part.rlike(quoted_pattern), unquoted).otherwise(part)
