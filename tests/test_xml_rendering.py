"""Tests for XML serialization, escaping and unescaping."""

import pytest
from pyspark.sql.functions import col, lit

from lakepost.errors import OptionError
from lakepost.functions import xml
from lakepost.functions.protocol import BatchGrammar
from tests import brute_force
from tests.odd_tables import EDGE_CASE_TEXTS

ESCAPING_TEST_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"a{chr(code)}{chr(code)}b" for code in range(0x110)),
]


def render_xml_element(spark, sql: str, **options) -> str:
    df = spark.sql(f"SELECT {sql} AS f")
    return df.select(xml.element(df.schema["f"], **options)).first()[0]


def test_text_escaping_round_trips(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in ESCAPING_TEST_TEXTS], "f string"
    )
    elements_df = texts_df.withColumn("element", xml.element(texts_df.schema["f"]))
    unescaped_col = xml.unescape(BatchGrammar("r", "f").content(col("element")))
    for text, element, unescaped in elements_df.select("*", unescaped_col).collect():
        assert element == brute_force.element("f", text)
        assert unescaped == text


@pytest.mark.parametrize(
    ("value", "markup"),
    [
        ("-9223372036854775808L", "<f>-9223372036854775808</f>"),
        ("x'3C00FF'", "<f>&lt;&#x0;\xff</f>"),
        ("x''", "<f/>"),
        ("-0.050", "<f>-0.050</f>"),
        ("TIMESTAMP_NTZ '1969-12-31 23:59:59.999999'", "<f>-1</f>"),
        ("timestamp_micros(1714348800000001)", "<f>1714348800000001</f>"),
        ("DATE '1970-01-03'", "<f>2</f>"),
        ("array('a', NULL, '')", "<f>a</f><f>null</f><f/>"),
        ("cast(array() AS array<int>)", ""),
        (
            "named_struct('a', 1, 'b', array(array(2), array(3)))",
            "<f><a>1</a><b>2</b><b>3</b></f>",
        ),
    ],
)
def test_renders_each_data_type(spark, value, markup):
    assert render_xml_element(spark, value) == markup


def test_null_modes(spark):
    elements = [
        render_xml_element(spark, "int(NULL)", null_mode=mode)
        for mode in ("literal", "empty", "skip")
    ]
    assert elements == ["<f>null</f>", "<f/>", ""]


def test_tag_defaults_to_field_name(spark):
    elements = [render_xml_element(spark, "1", tag=tag) for tag in (None, "", "g")]
    assert elements == ["<f>1</f>", "<f>1</f>", "<g>1</g>"]


@pytest.mark.parametrize(
    ("rewrite", "text", "result"),
    [
        (xml.sanitize, "<f><bytes>a,b</bytes></f>", "<f>a;b</f>"),
        (xml.first_line, "a\x85\u2028b\rc\nd", "a\x85\u2028b"),
        (xml.on_one_line, "a\r\nb\n\rc", "a b  c"),
        (xml.unescape, "&amp;lt;&#x41;&#65;&#x100;&&", "&lt;A&#65;&#x100;&&"),
    ],
)
def test_text_transformations(spark, rewrite, text, result):
    assert spark.range(1).select(rewrite(lit(text))).first()[0] == result


@pytest.mark.parametrize("tag", [None, "", "1a", "a b", "a>", "a\n"])
def test_rejects_invalid_root_tag(spark, tag):
    with pytest.raises(OptionError):
        xml.record(spark.range(1).schema, tag)
