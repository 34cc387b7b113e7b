"""Reading Avro schema documents."""

import pytest

from lakepost.errors import OptionError, SchemaError
from lakepost.schemas import CARD_NULLABLE, CARD_REQUIRED, SCORE, RecordSchema
from lakepost.sources.datasets import Dataset
from tests.builders import make_record_schema


def test_the_bundled_schemas_have_their_sizes():
    sizes = [
        (len(s.fields), len(s.required)) for s in (CARD_NULLABLE, CARD_REQUIRED, SCORE)
    ]
    assert sizes == [(88, 0), (56, 56), (1, 1)]


def test_a_union_with_null_is_a_nullable_column():
    struct = make_record_schema(
        ID="long", NOTE=["string", "null"], RAW=["null", "bytes"]
    ).struct
    assert struct.simpleString() == "struct<id:bigint,note:string,raw:binary>"
    assert [field.nullable for field in struct] == [False, True, True]


def test_a_hint_on_a_type_is_ignored():
    assert (
        make_record_schema(A={"type": "string", "avro.java.string": "String"})
        .field("A")
        .is_string
    )


@pytest.mark.parametrize("kind", ["decimal", {"type": "array"}, {"type": "enum"}, 7])
def test_a_malformed_type_is_refused(kind):
    with pytest.raises(SchemaError):
        make_record_schema(A=kind)


def test_logical_complex_and_named_types_have_columns():
    point = {
        "type": "record",
        "name": "geo.point",
        "fields": [{"name": "X", "type": "float"}],
    }
    schema = make_record_schema(
        AT={"type": "long", "logicalType": "timestamp-millis"},
        SUM={
            "type": "fixed",
            "name": "sum",
            "size": 8,
            "logicalType": "decimal",
            "precision": 9,
        },
        STATE={"type": "enum", "name": "state", "symbols": ["ON"]},
        PATH={"type": "array", "items": point},
        PLACES={"type": "map", "values": ["null", "geo.point"]},
        OTHER={"type": "int", "logicalType": "unknown"},
    )
    assert [field.dataType.simpleString() for field in schema.struct] == [
        *("timestamp", "decimal(9,0)", "string"),
        *("array<struct<X:float>>", "map<string,struct<X:float>>", "int"),
    ]


@pytest.mark.parametrize("kind", [["int", "string"], "null", ["null", "sample"]])
def test_a_field_that_no_column_can_hold_is_refused_only_when_it_is_used(kind):
    dataset = Dataset("anywhere", make_record_schema(A=kind, B="string").struct)
    assert dataset.only(["b"]).schema.names == ["b"]
    with pytest.raises(OptionError):
        dataset.only(["a"])


def test_only_a_record_with_distinct_columns_is_a_schema():
    with pytest.raises(SchemaError):
        RecordSchema.parse('"string"')
    with pytest.raises(SchemaError):
        make_record_schema(A="int", a="int")


def test_field_names_are_case_sensitive():
    assert CARD_NULLABLE.field("HPAN").column == "hpan"
    with pytest.raises(OptionError):
        CARD_NULLABLE.field("hpan")


def test_a_wider_schema_must_agree_on_the_types():
    with pytest.raises(SchemaError):
        make_record_schema(A="int").within(make_record_schema(A="long", B="int"))
