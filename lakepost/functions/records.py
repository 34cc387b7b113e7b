"""Expressions that serialize, hash or validate a record from its schema's columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2, to_json, unhex

from lakepost.functions.sql_text import all_of, identifier, let, literal
from lakepost.schemas import RecordSchema


def record_text(schema: RecordSchema) -> Column:
    """Join all fields with ``|`` for display and comparison. Strings are quoted, nulls empty."""
    field_exprs = []
    for field in schema.fields:
        value = identifier(field.column)
        text = (
            f"""concat('"', {value}, '"')"""
            if field.is_string
            else f"cast({value} AS string)"
        )
        field_exprs.append(f"coalesce({text}, '')")
    # A lambda excludes this projection from whole-stage codegen. The generated method would be
    # too large for the JVM to JIT-compile and would run at less than half the speed.
    field_exprs[0] = let("_cell", field_exprs[0], "_cell")
    return expr(f"concat_ws('|', {', '.join(field_exprs)})")


def record_json(schema: RecordSchema) -> Column:
    """Serialize a record as canonical JSON: non-null fields in schema order."""
    struct_args = ", ".join(
        f"{literal(f.name)}, {identifier(f.column)}" for f in schema.fields
    )
    return to_json(expr(f"named_struct({struct_args})"), {"ignoreNullFields": "true"})


def record_digest(schema: RecordSchema) -> Column:
    """Hash the canonical JSON with SHA-256, so comparisons shuffle only 32 bytes per record."""
    return unhex(sha2(record_json(schema), 256))


def has_required_fields(schema: RecordSchema) -> Column:
    """Return whether all required fields are non-null."""
    return expr(all_of(f"{identifier(f.column)} IS NOT NULL" for f in schema.required))


def missing_required_fields(
    schema: RecordSchema, struct_column: str | None = None
) -> Column:
    """Return the comma-separated names of required fields that are null.

    If ``struct_column`` is given, the fields are read from that struct.
    """
    prefix = f"{identifier(struct_column)}." if struct_column else ""
    name_exprs = [
        f"if({prefix}{identifier(field.column)} IS NULL, {literal(field.name)}, NULL)"
        for field in schema.required
    ]
    return expr(f"concat_ws(',', {', '.join(name_exprs) or 'NULL'})")
