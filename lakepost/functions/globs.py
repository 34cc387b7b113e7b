"""Glob matching for file paths stored in a column."""

from __future__ import annotations

import re

from pyspark.sql import Column

from lakepost.errors import OptionError

_TOKEN = re.compile(r"\\.|\[[!^]?[^\]]+\]|.", re.DOTALL)
_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


def glob_to_regex(pattern: str) -> str:
    """Convert a glob to a regex. Supports ``*``, ``?``, ``[a-z]``, ``[!a-z]`` and ``{a,b}``.

    Wildcards never match a slash, and a backslash escapes the next character.
    """
    parts, depth = [], 0
    for token in _TOKEN.findall(pattern):
        if token == "{":
            depth += 1
            parts.append("(?:")
        elif depth and token in ",}":
            depth -= token == "}"
            parts.append("|" if token == "," else ")")
        elif token.startswith("["):
            parts.append(_translate_character_class(token))
        else:
            parts.append(_WILDCARDS.get(token) or re.escape(token[-1]))
    try:
        return re.compile("".join(parts)).pattern
    except re.error as error:
        raise OptionError(f"malformed file pattern {pattern!r}") from error


def matches_glob(path: Column, pattern: str) -> Column:
    """Return whether the full path matches. The literal prefix is pushed down to the scan."""
    literal_prefix = re.match(r"[^*?\[{\\]*", pattern).group()
    return path.startswith(literal_prefix) & path.rlike(
        rf"\A{glob_to_regex(pattern)}\z"
    )


def _translate_character_class(token: str) -> str:
    negated = token[1:2] in ("!", "^")
    members = token[1 + negated : -1]
    if not members:
        raise OptionError("a file pattern has an empty or unclosed character range")
    escaped = "".join(c if c == "-" else re.escape(c) for c in members)
    return f"(?!/)[{'^' * negated}{escaped}]"
