"""Helpers for quoting and escaping Spark SQL identifiers and string literals."""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Return ``name`` as a backtick-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def literal(text: str) -> str:
    """Return ``text`` as an escaped string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
