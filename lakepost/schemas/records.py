"""Record schemas defined by Avro schema documents.

Messages use field names exactly as declared in the schema (``HPAN``); lake tables use the
lowercase form (``hpan``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from functools import partial
from importlib import resources

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakepost.errors import OptionError, SchemaError

# Avro primitive types mapped to Spark types.
SPARK_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}

# Spark types keyed by Avro (logical type, underlying type). Decimals are handled separately.
LOGICAL_TYPES = {
    ("date", "int"): DateType(),
    ("timestamp-millis", "long"): TimestampType(),
    ("timestamp-micros", "long"): TimestampType(),
    ("local-timestamp-millis", "long"): TimestampNTZType(),
    ("local-timestamp-micros", "long"): TimestampNTZType(),
}

_MESSAGE_NAME_KEY = "message_name"


@dataclass(frozen=True)
class Field:
    """A record field, named as it appears in messages.

    ``avro_type`` names a primitive, logical or complex type. ``parts`` holds a record's fields, an
    array's element or a map's value. Multi-type unions and recursive records cannot be represented
    as columns, so they have no ``spark_type``.
    """

    name: str
    avro_type: str
    spark_type: DataType | None
    nullable: bool = False
    symbols: tuple[str, ...] = ()
    parts: tuple[Field, ...] = ()

    @property
    def column(self) -> str:
        return self.name.lower()

    @property
    def has_column(self) -> bool:
        return self.spark_type is not None

    @property
    def is_string(self) -> bool:
        return self.avro_type == "string"

    @property
    def is_integer(self) -> bool:
        return self.avro_type in ("int", "long")


@dataclass(frozen=True)
class RecordSchema:
    """A record's fields in declaration order, along with the source schema document.

    ``usually_sent`` lists the fields that producers typically write, in order. It is only a
    performance hint: matching messages decode faster, and results are unaffected.
    """

    fields: tuple[Field, ...]
    document: str
    usually_sent: tuple[Field, ...]

    @classmethod
    def parse(cls, document: str) -> RecordSchema:
        """Parse an Avro schema document that declares a record with fields of any type."""
        try:
            record = _parse_field("", json.loads(document), {}, "")
        except (ValueError, LookupError, TypeError, AttributeError) as error:
            raise SchemaError(f"not an Avro schema document: {error!r}") from error
        if record.avro_type != "record" or record.nullable:
            raise SchemaError("the schema document must declare a record")
        fields = record.parts
        if len({field.column for field in fields}) != len(fields):
            raise SchemaError("field names must differ in more than case")
        return cls(fields, document, usually_sent=fields)

    @classmethod
    def bundled(cls, name: str) -> RecordSchema:
        """Load a schema from an ``.avsc`` file bundled with this package."""
        return cls.parse(
            resources.files(__package__).joinpath(f"{name}.avsc").read_text()
        )

    def within(self, writer_schema: RecordSchema) -> RecordSchema:
        """Adapt this schema to messages whose writer schema is a superset of it."""
        writer_types = {field.name: field.avro_type for field in writer_schema.fields}
        incompatible_fields = [
            f.name for f in self.fields if writer_types.get(f.name) != f.avro_type
        ]
        if incompatible_fields:
            raise SchemaError(
                f"the wider schema lacks or retypes {incompatible_fields}"
            )
        return self.sent_like(writer_schema)

    def sent_like(self, writer_schema: RecordSchema) -> RecordSchema:
        """Return a copy that expects the writer's fields first, then those only in this schema."""
        fields_by_name = {
            field.name: field for field in (*writer_schema.fields, *self.fields)
        }
        return replace(self, usually_sent=tuple(fields_by_name.values()))

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields if field.has_column]

    @property
    def required(self) -> list[Field]:
        return [
            field for field in self.fields if field.has_column and not field.nullable
        ]

    @property
    def struct(self) -> StructType:
        """The Spark schema for a lake table of these records."""
        return StructType(
            [
                StructField(
                    f.column, f.spark_type, f.nullable, {_MESSAGE_NAME_KEY: f.name}
                )
                for f in self.fields
                if f.has_column
            ]
        )

    def field(self, name: str | None) -> Field:
        """Look up a field by its case-sensitive message field name."""
        for field in self.fields:
            if field.name == name:
                return field
        raise OptionError(f"the schema has no field {name!r}")


def _parse_field(
    name: str,
    type_def: str | list | dict,
    named_types: dict[str, Field],
    namespace: str,
) -> Field:
    """Parse an Avro type into a field, registering types in ``named_types`` for later references."""
    if isinstance(type_def, list):
        branches = [
            _parse_field(name, branch, named_types, namespace) for branch in type_def
        ]
        non_null_branches = [
            branch for branch in branches if branch.avro_type != "null"
        ]
        resolved_field = (
            non_null_branches[0]
            if len(non_null_branches) == 1
            else Field(name, "union", None)
        )
        return replace(resolved_field, nullable=len(non_null_branches) < len(branches))

    type_def = {"type": type_def} if isinstance(type_def, str) else type_def
    avro_type = type_def["type"]
    logical_type = type_def.get("logicalType")
    if avro_type in ("record", "enum", "fixed"):
        full_name = _full_name(type_def["name"], type_def.get("namespace", namespace))
        named_types[full_name] = Field(name, avro_type, None)
        named_types[full_name] = _parse_named_field(
            name, type_def, named_types, full_name.rpartition(".")[0]
        )
        return named_types[full_name]
    if avro_type in ("array", "map"):
        element = _parse_field(
            name,
            type_def["items" if avro_type == "array" else "values"],
            named_types,
            namespace,
        )
        container_type = (
            ArrayType if avro_type == "array" else partial(MapType, StringType())
        )
        spark_type = container_type(element.spark_type) if element.has_column else None
        return Field(name, avro_type, spark_type, parts=(element,))
    if (logical_type, avro_type) == ("decimal", "bytes"):
        return _parse_decimal_field(name, type_def)
    if (logical_type, avro_type) in LOGICAL_TYPES:
        return Field(name, logical_type, LOGICAL_TYPES[logical_type, avro_type])
    if avro_type in SPARK_TYPES or avro_type == "null":
        return Field(
            name, avro_type, SPARK_TYPES.get(avro_type), nullable=avro_type == "null"
        )
    return replace(
        named_types.get(_full_name(avro_type, namespace)) or named_types[avro_type],
        name=name,
    )


def _parse_named_field(
    name: str, type_def: dict, named_types: dict[str, Field], namespace: str
) -> Field:
    if type_def["type"] == "enum":
        return Field(name, "enum", StringType(), symbols=tuple(type_def["symbols"]))
    if type_def["type"] == "fixed":
        is_decimal = type_def.get("logicalType") == "decimal"
        return (
            _parse_decimal_field(name, type_def)
            if is_decimal
            else Field(name, "fixed", BinaryType())
        )
    fields = tuple(
        _parse_field(field["name"], field["type"], named_types, namespace)
        for field in type_def["fields"]
    )
    if not all(field.has_column for field in fields):
        return Field(name, "record", None, parts=fields)
    struct_type = StructType(
        [StructField(field.name, field.spark_type) for field in fields]
    )
    return Field(name, "record", struct_type, parts=fields)


def _parse_decimal_field(name: str, type_def: dict) -> Field:
    precision = type_def["precision"]
    scale = type_def.get("scale", 0)
    return Field(
        name, "decimal", DecimalType(precision, scale) if precision <= 38 else None
    )


def _full_name(name: str, namespace: str | None) -> str:
    return name if "." in name or not namespace else f"{namespace}.{name}"


def get_message_field_name(column: StructField) -> str:
    """Return the message field name from a column's metadata, falling back to the column name."""
    return column.metadata.get(_MESSAGE_NAME_KEY, column.name)
