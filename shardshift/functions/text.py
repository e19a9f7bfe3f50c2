"""Regex and string helpers for SQL text. Whitespace always means ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, upper

WHITE_SPACE = " \t\n\v\f\r"

# Word boundaries are defined explicitly because the behavior of \b for non-ASCII letters varies by JDK version.
WORD_CHAR = r"[\p{L}\p{N}_]"
WORD_END = rf"(?!{WORD_CHAR})"


def word_start(text: str) -> str:
    """Build a regex matching ``text`` at the start of a word. For speed, the lookbehind runs only after a match."""
    return rf"{text}(?<!{WORD_CHAR}{text})"


def any_of(patterns: Iterable[str]) -> str:
    """Build a regex matching any of ``patterns``."""
    return f"(?:{'|'.join(patterns)})"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def remove_whitespace(text: Column) -> Column:
    """Remove all whitespace so that statements can be compared regardless of formatting."""
    return regexp_replace(text, r"\s+", "")


def caseless(text: Column) -> Column:
    """Case-fold ``text`` so that strings a case-insensitive regex treats as equal become identical."""
    return replace(upper(lower(text)), "\N{COMBINING DOT ABOVE}", "")


def replace(text: Column, old: str, new: str) -> Column:
    """Replace each occurrence of the literal string ``old`` with ``new``."""
    return F.replace(text, lit(old), lit(new))


def escape_regex(text: Column) -> Column:
    """Escape ``text`` for literal use in a regex pattern or replacement string."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
