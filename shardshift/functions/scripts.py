"""Expressions for cleaning schema exports and splitting them into statements that an unprivileged role can run.

All patterns are possessive, so a script is scanned in linear time and constant stack depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    upper,
    when,
)

from shardshift.functions.arrays import once
from shardshift.functions.text import WORD_CHAR, WORD_END, any_of, strip, word_start

# Prefix of the server settings that only a superuser may change.
SERVER_SETTING_PREFIX = "yb_"

# Leading keywords of executable statements.
STATEMENT_VERBS = (
    "CREATE ALTER DROP COMMENT GRANT REVOKE SET SELECT INSERT UPDATE DELETE DO TRUNCATE ANALYZE VACUUM REFRESH"
).split()

# Name fragments of helpers that exist only during a server restore or upgrade.
RESTORE_HELPERS = (
    "binary_upgrade_",
    "pg_nextoid",
    "pg_restore_relation",
    "pg_restore_constraint",
    "yb_read_",
    "yb_restore_",
)

# Functions that an unprivileged role cannot call.
PRIVILEGED_FUNCTIONS = (
    "pg_stat_statements_reset",
    "pg_stat_statements_save",
    "pg_reload_conf",
    "pg_rotate_logfile",
    "pg_cancel_backend",
    "pg_terminate_backend",
)

# Checking the first letter before the alternation lets the scan skip most characters quickly.
_INITIALS = "".join(
    sorted({name[0] for name in RESTORE_HELPERS + PRIVILEGED_FUNCTIONS})
)
_INLINE_SPACE = r"[^\S\n]"


def _build_forbidden_pattern(space_pattern: str) -> str:
    return rf"(?=[{_INITIALS}])(?:{any_of(RESTORE_HELPERS)}|{any_of(PRIVILEGED_FUNCTIONS)}{space_pattern}*+\()"


_BLOCK_START = r"DO\s++\$\$"
_BLOCK_END = r"\$\$;"
_BLOCK_BODY = r"(?:[^$]++|\$(?!\$;))*+"
_SETTING = word_start(SERVER_SETTING_PREFIX) + WORD_CHAR
_SETTING_LOOKAHEAD = rf"(?=(?:(?!{_BLOCK_END}|{_SETTING}).)*+{_SETTING})"
# Group 1: a block that references a server setting. Group 2: any other block. Group 3: its terminator, if present.
_DO_BLOCK = (
    rf"(?is)(?=D)(?:({_BLOCK_START}{_SETTING_LOOKAHEAD}{_BLOCK_BODY}{_BLOCK_END})"
    rf"|({_BLOCK_START}{_BLOCK_BODY}({_BLOCK_END})?))"
)

_NOISE_PREFIXES = (
    r"--",
    r"\\",
    rf"SET{_INLINE_SPACE}++(?:(?:SESSION|LOCAL){_INLINE_SPACE}++)?{SERVER_SETTING_PREFIX}",
    rf"SELECT{_INLINE_SPACE}.*?set_config{_INLINE_SPACE}*+\({_INLINE_SPACE}*+'{SERVER_SETTING_PREFIX}",
)
_NOISE_LINE = rf"(?imd)^(?:{_INLINE_SPACE}*+{any_of(_NOISE_PREFIXES)}|.*?{_build_forbidden_pattern(_INLINE_SPACE)}).*+\n?"

_SECTION_START = r"(?md)^(?=(?:CREATE|ALTER)\s)"
_VIEW_SECTION = rf"(?i)\A\s*+(?:CREATE|ALTER)\s++(?:OR\s++REPLACE\s++)?VIEW{WORD_END}"

_STATEMENT = r"(?=\S)(?:[^';]++|'[^']*+'?)*+;?"
_VERB = rf"(?i)\A{any_of(STATEMENT_VERBS)}{WORD_END}"


def remove_restore_blocks(script: Column) -> Column:
    """Remove ``DO $$ ... $$;`` blocks that reference server settings."""
    return regexp_replace(script, _DO_BLOCK, "$2")


def count_do_blocks(script: Column, *, restore: bool) -> Column:
    """Count terminated ``DO`` blocks that reference server settings if ``restore`` is true, else those that do not."""
    matches = regexp_extract_all(script, lit(_DO_BLOCK), 1 if restore else 3)
    return size(array_remove(matches, ""))


def remove_noise(script: Column) -> Column:
    """Remove restore blocks, comment lines, client meta-commands and lines that require elevated privileges."""
    return regexp_replace(remove_restore_blocks(script), _NOISE_LINE, "")


def count_noise_lines(script: Column) -> Column:
    """Count the lines that ``remove_noise`` removes, excluding those in restore blocks."""
    return regexp_count(remove_restore_blocks(script), lit(_NOISE_LINE))


def remove_view_sections(script: Column) -> Column:
    """Remove view sections from the script. A section runs from one unindented CREATE or ALTER to the next."""
    non_views = F.filter(
        _split_sections(script),
        lambda section: section.rlike(r"\S") & ~section.rlike(_VIEW_SECTION),
    )
    return array_join(non_views, "")


def count_view_sections(script: Column) -> Column:
    """Count the view sections that ``remove_view_sections`` removes."""
    return size(
        F.filter(_split_sections(script), lambda section: section.rlike(_VIEW_SECTION))
    )


def _split_sections(script: Column) -> Column:
    return split(script, _SECTION_START)


def statements(script: Column) -> Column:
    """Split the script into trimmed statements on semicolons outside single quotes.

    Each statement ends with a semicolon. Comments and dollar quotes are treated as plain text, and an
    unterminated quote consumes the rest of the script.
    """
    terminated = once(
        strip(coalesce(script, lit(""))),
        lambda text: when((text == "") | text.endswith(";"), text).otherwise(
            concat(text, lit(";"))
        ),
    )
    return regexp_extract_all(terminated, lit(_STATEMENT), 0)


def is_executable(statement: Column) -> Column:
    """Return whether the statement starts with a known keyword and requires no elevated privileges."""
    return statement.rlike(_VERB) & ~statement.rlike(
        "(?i)" + _build_forbidden_pattern(r"\s")
    )


def extract_executable_statements(script: Column) -> Column:
    """Extract the executable statements from a raw script, in order. A null script yields an empty array."""
    return F.filter(statements(remove_noise(script)), is_executable)


def extract_verb(statement: Column) -> Column:
    """Extract the leading keyword of an executable statement, in uppercase."""
    return upper(regexp_extract(statement, _VERB, 0))


def join_statements(statement_array: Column) -> Column:
    """Join an array of statements into one script, separated by blank lines."""
    return array_join(statement_array, "\n\n")
