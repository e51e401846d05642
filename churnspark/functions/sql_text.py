"""Helpers for formatting SQL identifiers and literals.

Expressions that repeat for every feature are assembled as SQL strings and parsed once, which is much faster than
building them one operator at a time through the Python Column API.
"""

from datetime import date


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a finite float as a SQL double literal that round-trips exactly, or ``None`` as a typed null."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def literal(value: str | int | float | date) -> str:
    """Format a key value as a SQL literal of the matching type."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return double_literal(value) if isinstance(value, float) else f"({value})"


def present(name: str) -> str:
    """Return a SQL expression that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"
