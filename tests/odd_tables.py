"""Small edge-case tables with nulls, duplicates, ties, boundary values and skewed keys.

All test data here is synthetic, including the card numbers and the malformed messages.
"""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from random import Random

from lakepost.schemas import CARD_NULLABLE, CARD_REQUIRED
from tests.builders import at, delivery, make_avro_container, write_tables

EDGE_CASE_TEXTS = [
    *("", " ", "null", "none", "plain", "a,b", "007", "7"),
    *("a/b=c%20+", "__HIVE_DEFAULT_PARTITION__"),
    *("<a href='x'>\"&amp;\"</a>", "<bytes>x</bytes>", "\\", 'colon:"', "${env:HOME}"),
    *(
        "one\ntwo",
        "\r",
        "x\r\ny",
        "\t",
        "\0\x1f\x7f\x85\x9f",
        "\u2028\xa0",
        "ё😀",
        "long," * 1200,
    ),
]
EDGE_CASE_NUMBERS = [None, 7, 7, 7, 7, 0, -1, -17, 8, 9, 2**63 - 1, -(2**63)]
EDGE_CASE_DATES = [
    None,
    0,
    -5,
    20240231,
    20240401,
    20240401,
    20240421,
    20240422,
    20240428,
]
BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59)
QUEUE_NAMES = ["IN.A", "IN.A", "IN.A", "in.a", "", "none", "../x y"]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " \n",
        "text",
        "[]",
        "{}",
        "null",
        '{"HPAN":"1"',
        "{'HPAN':'1'}",
        '{"HPAN":"1"}x',
    ),
    *(
        '{"HPAN":"1","HPAN":"1"}',
        '{"HPAN":1,"UTRNNO":"007"}',
        '{"HPAN":"1","UTRNNO":1.0}',
    ),
    *('{"HPAN":{"string":"1"},"UTRNNO":{"long":5}}', '{"HPAN":"1","UTRNNO":{"int":5}}'),
    *('{"hpan":"1","x":[1],"y":null,"z":1e3}', '{"HPAN":"1","SWITCH_DATE":2147483648}'),
]
OUTBOUND_PAYLOADS = [
    *[
        "<scores><score>a</score></scores>",
        "<records_count>2</records_count>",
        "<final/>",
    ]
    * 8,
    *("<scores><score>a</score><score/></scores>", "<records_count>01</records_count>"),
    "<scores><score>&amp;amp;&#x1f;&#xE9;&#x100;&;\n</score><score/><score/></scores>",
    *(
        None,
        "<scores></scores>",
        "<scores><score>a</score><score>b",
        "<final/>\n",
        " <scores>",
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    transactions = [_make_card_transaction(rng) for _ in range(120)]
    return write_tables(
        output_dir,
        card_transactions=[{}, {}, *transactions[:80], *transactions[:10]],
        card_archive=[_make_card_transaction(rng, complete=True) for _ in range(20)],
        queue_messages=[
            _make_delivery(rng, n, transactions[50:]) for n in range(-40, 260)
        ],
        score_summaries=[_make_score_summary(rng, n) for n in range(-100, 300)],
        score_details=_make_score_details(),
        score_files=[
            {
                "file_id": -n,
                "file_path": f"scores/dt=1/part-{n}.avro",
                "file_bytes": content,
            }
            for n, content in enumerate(
                [
                    make_avro_container(
                        EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, EDGE_CASE_TEXTS
                    ),
                    make_avro_container(),
                    b"",
                ]
            )
        ],
        xml_messages=[
            {"message_no": -n, "received_ts": at(0), "body": body}
            for n, body in enumerate([None, b"", bytes(range(256)), b"<transaction/>"])
        ],
        outbound_messages=[_make_outbound_message(rng, n) for n in range(-20, 200)],
        job_options=_make_jobs(),
    )


def _make_card_transaction(rng: Random, complete: bool = False) -> dict:
    transaction = {
        "utrnno": rng.choice([*EDGE_CASE_NUMBERS, rng.randrange(100, 140)]),
        "utrnno_mq": rng.choice([None, 1, 2, 3, rng.randrange(4, 9)]),
        "reqamt": rng.choice(EDGE_CASE_NUMBERS),
        "plastic_id": rng.choice(EDGE_CASE_NUMBERS),
        "switch_date": rng.choice(EDGE_CASE_DATES),
        "switch_time": rng.choice([None, 0, 120000, 235959, 240000, 126100]),
        "seqno": rng.choice([None, -(2**31), 2**31 - 1, rng.randrange(20)]),
        "cd_capt_new": rng.choice([None, 0, 1]),
        "hpan": rng.choice([None, "", " ", *["1"] * 4, "2", "3"]),
        "atmid": rng.choice([None, "", "T0", "T0", "t0"]),
        "trans_class": rng.choice(["CARD", "CARD", "card", None]),
        "respcode": rng.choice([None, "", "00", "51"]),
        "inst_id": rng.choice([None, *EDGE_CASE_TEXTS]),
        "address_name": rng.choice([None, *EDGE_CASE_TEXTS]),
    }
    if complete or rng.random() < 0.2:
        for field in CARD_REQUIRED.fields:
            transaction[field.column] = transaction.get(field.column) or (
                "" if field.is_string else 0
            )
    return transaction


def _make_delivery(rng: Random, delivery_id: int, transactions: list[dict]) -> dict:
    transaction = rng.choice(transactions)
    fields = [
        (f.name, transaction[f.column])
        for f in CARD_NULLABLE.fields
        if f.column in transaction
    ]
    compact_json = json.dumps(dict(fields), separators=(",", ":"), ensure_ascii=False)
    indented_json = json.dumps(dict(reversed(fields)), indent=1)
    received_offset = rng.choice(
        [0, 0, 600, 599.999999, 1200, 900, rng.randrange(4000)]
    )
    lag = rng.choice([0, 0, 0.0005, 30, 900, -1000, 86400, 90000])
    return delivery(
        delivery_id,
        rng.choice(
            [
                compact_json,
                compact_json,
                compact_json,
                indented_json,
                rng.choice(MALFORMED_PAYLOADS),
            ]
        ),
        message_id=rng.choice(
            ["m0", f"m{delivery_id}", f"m{delivery_id}", f"m{delivery_id // 2}", ""]
        ),
        correlation_id=rng.choice(
            [None, "m0", "gone", f"m{delivery_id + rng.randint(-2, 1)}"]
        ),
        queue_name=rng.choice(QUEUE_NAMES),
        terminal_id=rng.choice([None, "", "T0", f"T{delivery_id}"]),
        received_ts=at(received_offset),
        sent_ts=rng.choice([None, BEFORE_EPOCH, *[at(received_offset - lag)] * 8]),
        redelivered=rng.random() < 0.2,
    )


def _make_score_summary(rng: Random, index: int) -> dict:
    return {
        "summary_id": index * 16 + rng.choice([0, rng.randrange(16)]),
        "utrnno": rng.choice(EDGE_CASE_NUMBERS),
        "product": rng.choice([None, "", "loan", "Loan"]),
        "scored_ts": rng.choice(
            [None, at(0), at(600), at(-1), at(rng.randrange(4000))]
        ),
        "transaction_scores": rng.choice([*EDGE_CASE_TEXTS, *["plain"] * 40]),
    }


def _make_score_details() -> list[dict]:
    offers = [
        None,
        {},
        {"product": "", "points": -1, "reasons": []},
        {"reasons": [None, *EDGE_CASE_TEXTS]},
    ]
    return [
        {"detail_id": 1},
        {"detail_id": 2, "scorer": {}, "offers": []},
        *[{"detail_id": 3, "utrnno": 7, "scorer": {"code": "<>"}, "offers": offers}]
        * 2,
    ]


def _make_outbound_message(rng: Random, outbound_id: int) -> dict:
    return {
        "outbound_id": outbound_id,
        "run_id": rng.choice([0, rng.randrange(30), rng.randrange(30)]),
        "queue_name": "OUT.A",
        "sent_ts": at(rng.randrange(6)),
        "payload": rng.choice(OUTBOUND_PAYLOADS),
    }


def _make_jobs() -> list[dict]:
    import_options = {
        "direction": "",
        "card_schema": "nullable",
        "target_field": "",
        "dataset": "../..",
    }
    jobs = [
        {},
        {"export_mode": ""},
        {"direction": "EXPORT", "export_mode": " export_data", "queue_name": "a/b"},
        {
            **import_options,
            "queue_name": "IN.A",
            "max_num_records": 7,
            "source_format": "avro",
        },
        {**import_options, "queue_name": "IN.A", "max_num_records": -1},
        {
            **import_options,
            "queue_name": "",
            "card_schema": "required",
            "target_field": "SEQNO",
        },
        {**import_options, "queue_name": None},
        {**import_options, "queue_name": "IN.A", "target_field": "hpan"},
    ]
    return [{"job_id": index - 3, **job} for index, job in enumerate(jobs)]
