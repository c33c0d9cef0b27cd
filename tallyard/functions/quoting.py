"""Quoting and escaping of SQL identifiers and string literals."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a table or column name, escaping any backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(map(identifier, names))


def quote_literal(value: str) -> str:
    """Quote a string literal. Dollar signs are escaped because Spark expands ``${...}`` in SQL."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
