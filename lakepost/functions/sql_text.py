"""Helpers for building SQL expression strings.

Expressions that repeat for each field of a wide record are sent to Spark as one SQL string,
because building them column by column takes thousands of calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column or field name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a string literal, escaping ``$`` to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal, which may be empty."""
    return f"cast(array({', '.join(map(literal, values))}) AS array<string>)"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate on ``expr``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expr} IN ({in_list}))" if in_list else "false"


def hash_is_in(columns: Iterable[str], hashes: Iterable[int]) -> str:
    """Build an ``IN`` predicate on the columns' ``xxhash64``, or ``false`` given no hashes."""
    in_list = ", ".join(f"{hash_value}L" for hash_value in hashes)
    return (
        f"xxhash64({', '.join(map(identifier, columns))}) IN ({in_list})"
        if in_list
        else "false"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``, or return ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
