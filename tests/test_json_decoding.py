"""Tests for strict JSON decoding. Payloads are synthetic, and many are intentionally malformed."""

from random import Random

import pytest
from pyspark.sql.functions import avg, col

from lakepost.errors import SchemaError
from lakepost.functions.plain_json import is_plain
from lakepost.functions.records import record_json
from lakepost.operators import decoding, payload_profiles
from lakepost.operators.repair import decode_with_repairs
from lakepost.plans import tables
from lakepost.schemas import CARD_NULLABLE, CARD_TAP, RecordSchema
from tests import brute_force
from tests.builders import messages, collect_sorted_rows, make_record_schema

NULLABLE_SCHEMA = make_record_schema(
    A=["null", "int"], B=["null", "long"], C=["null", "string"]
)
REQUIRED_SCHEMA = make_record_schema(C="string", A="int")

EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \t\r\n",
        "\f",
        "{}",
        " { } ",
        "[]",
        '[{"A":1}]',
        "null",
        "7",
        '"x"',
        "{",
        "}",
    ),
    *(
        '{"A":1},{"A":2}',
        '{"A":1}{"B":2}',
        '{"A":1}"B":2}',
        '{"A":1}]',
        '{"A":1}\n',
        '{"A":1,}',
    ),
    *('{,"A":1}', "{'A':1}", "{A:1}", '{"A":1/**/}', '\ufeff{"A":1}', '{"A":1}\0'),
    *('{"A":1,"A":1}', '{"A":null,"A":1}', '{"x":1,"x":2}'),
    *(r'{"A":1,"\u0041":2}', r'{"\u0041":2}', r'{"C":"\ud83d\ude00"}'),
    *(
        '{"x":{"A":"1","A":2}}',
        '{"a":"1"}',
        '{"":0}',
        '{"x":NaN}',
        '{"x":1e999}',
        '{"x:":":"}',
    ),
    *(
        '{"A":"7"}',
        '{"A":7.0}',
        '{"A":7e0}',
        '{"A":true}',
        '{"A":{"int":7}}',
        '{"A":[7]}',
    ),
    *(
        '{"A":07}',
        '{"A":+7}',
        '{"A":-0}',
        '{"A":-}',
        '{"A":""}',
        '{"C":7,"B":"x","A":1.5}',
    ),
    *(
        f'{{"A":{n},"C":""}}'
        for n in (2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 999999999)
    ),
    *(
        f'{{"B":{n}}}'
        for n in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 10**18 - 1, 10**40)
    ),
    *(
        '{"C":7}',
        '{"C":null}',
        '{"C":"null"}',
        '{"C":{"string":"x"}}',
        '{"C":[]}',
        '{"C":" "}',
    ),
    *('{"C":"a\nb"}', r'{"C":"\q"}', r'{"C":"\u12"}', r'{"C":"\u0000\/\\\"😀"}'),
    *(
        '{"C":"ends:"}',
        '{"C":"ends: "}',
        r'{"C":":\""}',
        '{"C"\n:\t"\x7f "}',
        '{"C":"{}"}',
    ),
    '{"A":1,"C":"' + r"long\n" * 50_000 + '"}',
]


def generate_mutated_payloads(count: int) -> list[str]:
    """Mutate valid payloads by deleting, duplicating or inserting a few characters."""
    rng, payloads = Random(0), []
    originals = [
        '{"A":12,"B":-3,"C":"x:\\"y"}',
        '{"C": "", "A": 0, "x": {"A": [1, null]}}',
    ]
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text))
            end = start + rng.choice([0, 0, 1, 1, 7])
            replacement = rng.choice(["", text[start:end] * 2, *'{}[]":,\\ 0.-A'])
            text = text[:start] + replacement + text[end:]
        payloads.append(text)
    return payloads


PAYLOADS = [*EDGE_CASE_PAYLOADS, *generate_mutated_payloads(4000)]


@pytest.mark.parametrize(
    "schema",
    [NULLABLE_SCHEMA, REQUIRED_SCHEMA, REQUIRED_SCHEMA.within(NULLABLE_SCHEMA)],
)
def test_decoding_matches_strict_parser(spark, schema):
    for row in decoding.decode(messages(spark, PAYLOADS), schema).collect():
        actual = row.reason, row.bad_fields, None if row.reason else tuple(row.record)
        assert actual == brute_force.decode(row.payload, schema), row.payload


def test_non_null_field_names_match_strict_parser(spark):
    field_names_df = messages(spark, PAYLOADS).select(
        "payload", decoding.non_null_field_names(NULLABLE_SCHEMA)
    )
    for payload, names in field_names_df.collect():
        members = brute_force.parse_strict_json_object(payload)
        if members is None:
            assert names is None, payload
        else:
            assert names == [
                name for name, value in members.items() if value is not None
            ], payload


def test_unselected_fields_are_still_validated(spark):
    messages_df = messages(spark, [{"A": 1, "C": "x"}, {"A": "1", "C": "y"}])
    assert collect_sorted_rows(
        decoding.decode_valid_records(
            messages_df.select("payload"), NULLABLE_SCHEMA, ["C"]
        )
    ) == [("x",)]


def test_stored_records_round_trip_through_json(spark, data_dir):
    cards_df = tables.read(spark, data_dir, "card_transactions")
    payloads_df = cards_df.select(record_json(CARD_NULLABLE).alias("payload"))
    assert collect_sorted_rows(
        decoding.decode_valid_records(payloads_df, CARD_NULLABLE)
    ) == collect_sorted_rows(cards_df)


def test_most_sample_messages_use_fast_path(spark, data_dir):
    fast_path_ratio = avg(is_plain(col("payload"), CARD_NULLABLE).cast("int"))
    assert (
        tables.read(spark, data_dir, "queue_messages").agg(fast_path_ratio).first()[0]
        > 0.85
    )


def test_applies_one_repair_per_mistyped_field(spark):
    expected_repairs = {
        '{"A":"-007","B":{"long":5},"C":12}': (3, (-7, 5, "12")),
        '{"C":{ "string" : "a:\\"b" }}': (1, (None, None, 'a:"b')),
        '{"C":123456789012345678901234567890}': (
            1,
            (None, None, "123456789012345678901234567890"),
        ),
        '{"A":1}': (0, (1, None, None)),
        '{"C": -0}': (1, (None, None, "-0")),
        '{"C":0,"x":{"C":-0}}': (1, (None, None, "0")),
    }
    unrepairable = [
        *(
            '{"A":" 7"}',
            '{"A":"+7"}',
            '{"A":"7\\n"}',
            '{"A":"2147483648"}',
            '{"A":7.0}',
            "[]",
        ),
        *(
            '{"A":{"long":7}}',
            '{"A":{"int":"7"}}',
            '{"A":{"int":null}}',
            '{"A":{"int":1,"x":2}}',
        ),
        *('{"C":1.5}', '{"C":true}', '{"C":{"string":7}}', '{"A":"7","B":"x"}'),
    ]
    decoded_df = decode_with_repairs(
        messages(spark, [*expected_repairs, *unrepairable]), NULLABLE_SCHEMA
    )
    valid_rows = decoded_df.filter("reason IS NULL").collect()
    assert {
        row.payload: (row.n_repaired, tuple(row.record)) for row in valid_rows
    } == expected_repairs


def test_inferred_schema_accepts_all_valid_queue_messages(spark):
    messages_df = messages(spark, [{"A": 1, "C": ""}, {"A": 0}, "junk"])
    inferred = payload_profiles.infer_narrowest_schemas(
        messages_df, NULLABLE_SCHEMA
    ).first()
    schema = RecordSchema.parse(inferred.schema_document)
    assert [(field.name, field.nullable) for field in schema.fields] == [
        ("A", False),
        ("C", True),
    ]
    assert collect_sorted_rows(
        decoding.decode_valid_records(messages_df.select("payload"), schema)
    ) == [(0, None), (1, "")]


def test_rejects_unsupported_field_type(spark):
    with pytest.raises(SchemaError, match="RATE"):
        decoding.decode(messages(spark, []), make_record_schema(RATE="bytes"))


def test_float_boolean_and_complex_types_are_decoded_strictly(spark):
    valid = {
        '"REQAMT":7': 7.0,
        '"REQAMT":-1.5e-400': 0.0,
        f'"REQAMT":{10**30}': 1e30,
        '"TAPPED":false': False,
        r'"CHANNEL":"\u0061pp"': "app",
        '"RULES":[]': [],
        '"RULES":[ 1, -2147483648 ]': [1, -(2**31)],
        '"DEVICE":{"x":1,"x":["OS"],"OS":"a:\\"","os":2}': ('a:"',),
        '"DEVICE":null': None,
    }
    invalid = [
        *(
            f'"REQAMT":{value}'
            for value in ('"7"', "1e999", 10**400, "true", '"NaN"', '{"int":7}')
        ),
        *(f'"TAPPED":{value}' for value in ("1", '"true"', "[true]")),
        *(f'"CHANNEL":{value}' for value in ('"App"', '" app"', '""', "0", '["app"]')),
        *(
            f'"RULES":{value}'
            for value in ("1", '["1"]', "[1.0]", "[null]", f"[{2**31}]", '"[1]"')
        ),
        *(
            f'"DEVICE":{value}'
            for value in ("{}", '{"OS":null}', '{"OS":1}', '[{"OS":"a"}]')
        ),
        '"DEVICE":{"OS":"a","OS":"a"}',
    ]
    messages_df = messages(spark, [f"{{{member}}}" for member in (*valid, *invalid)])
    for row in decoding.decode(messages_df, CARD_TAP).collect():
        member, name = row.payload[1:-1], row.payload.split('"')[1]
        if member in valid:
            assert (row.reason, row.record[name.lower()]) == (
                None,
                valid[member],
            ), member
        else:
            assert (row.reason, row.bad_fields) == ("wrong_type", name), member


def test_distinguishes_strings_from_numbers_in_nested_types(spark):
    string_array_type = {"type": "array", "items": ["null", "string"]}
    schema = make_record_schema(TAGS={"type": "map", "values": string_array_type})
    payloads = [
        {"TAGS": {"a": ["1", None, ","]}},
        {"TAGS": {"a": [1]}},
        '{"TAGS":{"a":[],"a":[]}}',
    ]
    records = decoding.decode_valid_records(messages(spark, payloads), schema).collect()
    assert [row.tags for row in records] == [payloads[0]["TAGS"]]


def test_parser_enforces_documented_limits(spark):
    def make_boundary_payloads(excess: int) -> list[str]:
        n_digits, depth, name_length = (limit + excess for limit in (1000, 997, 50_000))
        nested = "[" * depth + "]" * depth
        return [
            f'{{"x":{"1" * n_digits}}}',
            f'{{"x":{nested}}}',
            f'{{"{"x" * name_length}":1}}',
        ]

    decoded_df = decoding.decode(
        messages(spark, make_boundary_payloads(0) + make_boundary_payloads(1)),
        NULLABLE_SCHEMA,
    )
    reasons = [
        reason for _, reason in collect_sorted_rows(decoded_df, "delivery_id", "reason")
    ]
    assert reasons == [None] * 3 + ["not_object"] * 3
