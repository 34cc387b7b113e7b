"""Validation errors raised before a job reads or writes anything."""

from collections.abc import Collection


class OptionError(ValueError):
    """A job was given invalid options."""


class SchemaError(ValueError):
    """A schema definition is unsupported, or data does not match the declared schema."""


def require_positive(**values: int | None) -> None:
    """Raise :class:`OptionError` if any value is None or less than 1."""
    for name, value in values.items():
        if value is None or value < 1:
            raise OptionError(f"{name} must be at least 1, not {value}")


def require_one_of(option: str, value: str | None, choices: Collection[str]) -> None:
    """Raise :class:`OptionError` unless ``value`` exactly matches one of ``choices``."""
    if value not in choices:
        raise OptionError(f"unknown {option} {value!r}; use one of {sorted(choices)}")
