"""Tests for charset decoding, XML parsing and XSLT, using synthetic and often malformed bodies."""

import json
from random import Random

import pytest

from lakepost.errors import OptionError
from lakepost.jobs import importing
from lakepost.jobs.intake import ImportSpec
from lakepost.operators import xml_decoding
from lakepost.plans import decoding, imports
from tests.builders import (
    SMALL_CARD_SCHEMA,
    at,
    make_dataframe,
    read_rows,
    collect_sorted_rows,
    make_record_schema,
    write_tables,
)

CHARSETS = ("utf-8", "utf-16le", "utf-16be", "iso-8859-1", "windows-1251")


def make_message_rows(bodies):
    return [
        {
            "message_no": message_no,
            "received_ts": at(message_no),
            "charset_name": charset,
            "body": body,
        }
        for message_no, (charset, body) in enumerate(bodies)
    ]


def make_utf8_message_rows(texts):
    return make_message_rows((None, text.encode()) for text in texts)


def event(children: str) -> str:
    return f"<transaction>{children}</transaction>"


def decode_with_python(charset_name: str | None, body: bytes | None) -> tuple:
    charset = "utf-8" if charset_name is None else charset_name.lower()
    if body is None or charset not in CHARSETS:
        return "no_body" if body is None else "unknown_charset", None, None
    try:
        return "ok", body.decode(charset), len(body.decode(charset))
    except UnicodeDecodeError:
        return "malformed", None, None


def test_charset_decoding_matches_python(spark, tmp_path, data_dir):
    rng = Random(0)
    fragments = [
        b"a",
        b"\0",
        b"\n",
        b"\x98",
        b"\xd8",
        b"\xdc",
        b"\xfe\xff",
        b"\xff\xfe",
        b"\xc0\x80",
    ]
    fragments += [
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        *("\ufeffё😀".encode(c) for c in CHARSETS[:3]),
    ]
    bodies = [None, *(bytes([code]) for code in range(256))]
    bodies += [b"".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(500)]
    cases = [
        (charset, body)
        for charset in (*CHARSETS, None, "UTF-16LE", " utf-8")
        for body in bodies
    ]
    cases += [
        (row["charset_name"], row["body"])
        for row in read_rows(data_dir, "xml_messages")
    ]

    result = decoding.charset_decode(
        spark, write_tables(tmp_path, xml_messages=make_message_rows(cases))
    )
    for case, row in zip(cases, collect_sorted_rows(result), strict=True):
        assert row[1:] == decode_with_python(*case), case


def test_converts_xml_to_canonical_json(spark, tmp_path):
    expected = {
        "<transaction/>": "{}",
        '<transaction xmlns="urn:a"><b:c/><HPAN>1</HPAN></transaction>': '{"HPAN":"1"}',
        event("<UTRNNO>07</UTRNNO><HPAN> a </HPAN>"): '{"HPAN":" a ","UTRNNO":"07"}',
        event("<HPAN>1</HPAN><HPAN/>"): '{"HPAN":""}',
        event("<hpan>1</hpan><x><HPAN>2</HPAN></x>text"): "{}",
        event(
            '<HPAN a="1">&lt;&#x451;<![CDATA[<&]]><!-- c -->/</HPAN>'
        ): '{"HPAN":"<ё<&/"}',
        event('<HPAN>"\\\t&#13;\r\n </HPAN>'): '{"HPAN":"\\"\\\\\\t\\r\\n "}',
        event("<HPAN><![CDATA[<!DOCTYPE a>]]></HPAN>"): '{"HPAN":"<!DOCTYPE a>"}',
        '\ufeff<?xml version="1.0" encoding="koi8-r"?>'
        + event("<HPAN>ё</HPAN>"): '{"HPAN":"ё"}',
        '<!-- c --><!DOCTYPE transaction [<!ENTITY a "b">]><transaction/>': None,
        **dict.fromkeys(
            ["", "<other/>", "<transaction>", "<transaction/>x", event("&")]
        ),
        **dict.fromkeys(
            [event("\x01"), event("&#0;"), "\0".join("<transaction/>") + "\0"]
        ),
    }
    result = decoding.xml_to_json(
        spark, write_tables(tmp_path, xml_messages=make_utf8_message_rows(expected))
    )
    assert (
        dict(zip(expected, (payload for _, payload in collect_sorted_rows(result))))
        == expected
    )


def test_text_round_trips_in_every_charset(spark, tmp_path):
    texts = dict(zip(CHARSETS, ["ё😀", "ё😀", "ё😀", "é\x85", "ё№"]))
    bodies = [
        (charset, event(f"<HPAN>{text}</HPAN>").encode(charset))
        for charset, text in texts.items()
    ]
    result = decoding.xml_to_json(
        spark, write_tables(tmp_path, xml_messages=make_message_rows(bodies))
    )
    assert [
        json.loads(payload)["HPAN"] for _, payload in collect_sorted_rows(result)
    ] == list(texts.values())


def test_xml_import_casts_fields_to_schema_types(spark, tmp_path):
    valid_numbers = {
        "-007": -7,
        "": None,
        "0" * 5000 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_numbers = [" 7", "+7", "7.0", "٧", "-", "7\n", str(2**63), "9" * 5000]
    documents = [
        event(f"<HPAN>007</HPAN><UTRNNO>{text}</UTRNNO>")
        for text in [*valid_numbers, *invalid_numbers]
    ]
    folder = write_tables(tmp_path, xml_messages=make_utf8_message_rows(documents))
    stored_df = imports.import_xml_messages(spark, folder)
    assert collect_sorted_rows(stored_df, "received_ts", "hpan", "utrnno") == [
        (at(index), "007", number)
        for index, number in enumerate(valid_numbers.values())
    ]


def test_xml_import_quarantines_invalid_messages_with_raw_body(spark, store):
    documents = [
        "<cut",
        *map(event, ["<UTRNNO>x</UTRNNO>", "", "<HPAN/>", "<HPAN> </HPAN>"]),
    ]
    messages_df = make_dataframe(
        spark, "xml_messages", make_utf8_message_rows(documents)
    )
    stored_df = importing.import_xml(
        messages_df, ImportSpec(SMALL_CARD_SCHEMA), "transaction", store
    )
    assert collect_sorted_rows(stored_df, "message_no", "hpan") == [(4, " ")]
    assert collect_sorted_rows(
        store.read("quarantine"), "message_no", "reason", "bad_fields", "body"
    ) == [
        (0, "unreadable", None, documents[0].encode()),
        (1, "wrong_type", "UTRNNO", documents[1].encode()),
        (2, "null_key", None, documents[2].encode()),
    ]


def test_parses_xml_once_and_uses_native_casts_and_json_serialization(spark):
    schema = make_record_schema(SMALL=["null", "int"], LARGE=["null", "long"])
    pairs = [(2**31, -(2**31)), (-(2**63), 2**31), ("1e3", "+1")]
    documents = [
        event(f"<LARGE>{large}</LARGE><SMALL>{small}</SMALL>") for large, small in pairs
    ]
    messages_df = make_dataframe(
        spark, "xml_messages", make_utf8_message_rows(documents)
    )
    decoded_df = xml_decoding.decode(messages_df, schema, "transaction")
    assert collect_sorted_rows(
        decoded_df, "message_no", "reason", "bad_fields", "record"
    ) == [
        (0, None, None, (-(2**31), 2**31)),
        (1, "wrong_type", "SMALL", None),
        (2, "wrong_type", "SMALL,LARGE", None),
    ]
    json_df = xml_decoding.to_json(messages_df, schema, "transaction")
    for result, expression in ((decoded_df, "try_cast"), (json_df, "StructsToJson")):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert expression in plan and plan.count("ArrowEvalPython") == 1


def test_default_stylesheet_masks_card_number(spark, tmp_path):
    valid_xml = event("<HPAN>0000111122223333</HPAN><UTRNNO>5</UTRNNO>")
    bodies = [
        ("utf-16be", f"\ufeff{valid_xml}".encode("utf-16be")),
        (None, b"<other/>"),
        (None, b"<!DOCTYPE transaction><transaction/>"),
        (None, b"<cut"),
        (None, b"\xff"),
        (None, None),
    ]
    folder = write_tables(tmp_path, xml_messages=make_message_rows(bodies * 10))
    assert [
        row[1:]
        for row in collect_sorted_rows(decoding.stylesheet_transform(spark, folder))
    ] == [
        ("ok", "<notice><number>5</number><card>3333</card></notice>"),
        *[("refused", None)] * 3,
        ("malformed", None),
        ("no_body", None),
    ] * 10


def test_identity_stylesheet_preserves_documents(spark, tmp_path):
    identity_xslt = """
        <xsl:stylesheet version="1.0" xmlns:xsl="http://www.w3.org/1999/XSL/Transform">
          <xsl:output omit-xml-declaration="yes"/>
          <xsl:template match="/"><xsl:copy-of select="."/></xsl:template>
        </xsl:stylesheet>"""
    documents = [
        '<a b="1">ё &amp; <c/>\n</a>',
        event(f"<HPAN>{'long ' * 20_000}</HPAN>"),
    ]
    folder = write_tables(tmp_path, xml_messages=make_utf8_message_rows(documents))
    transformed_df = decoding.stylesheet_transform(spark, folder, identity_xslt)
    assert [row[2] for row in collect_sorted_rows(transformed_df)] == documents


def test_invalid_stylesheet_fails_fast(spark, tmp_path):
    with pytest.raises(OptionError):
        decoding.stylesheet_transform(spark, write_tables(tmp_path), "<xsl:stylesheet")
