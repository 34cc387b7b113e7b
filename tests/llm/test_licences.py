"""Licence detection tolerates formatting and spelling variants, but not wording changes."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from lakepost.llm import licence_texts, licences, plans
from lakepost.llm.licences import built_in_licences, read_licence_folder, scan_licences
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")

LICENCE_BY_NOTICE = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_detects_licence_notices_in_sample_corpus(spark, data_dir, sample_texts):
    assert collect_sorted_rows(
        plans.document_licences(spark, data_dir), "doc_id", "licences"
    ) == [
        (
            doc_id,
            ",".join(
                sorted(
                    {
                        LICENCE_BY_NOTICE[line]
                        for line in text.split("\n")
                        if line in LICENCE_BY_NOTICE
                    }
                )
            ),
        )
        for doc_id, text in sorted(sample_texts.items())
    ]


def test_matching_ignores_formatting_and_spelling_but_not_wording(spark):
    # The copyright holders are fictitious.
    british_mit = licence_texts.MIT.replace("sublicense", "sub-licence").replace(
        '"', "“"
    )
    commented_mit = textwrap.indent(
        textwrap.fill(british_mit.replace(" and ", " & "), 43), " * "
    )
    bsd = licence_texts.BSD_TEXT.format(third_clause="")
    licence_by_text = {
        f"MIT Licence\r\n\r\nCopyright © 1999-2024 Jane Doe\r\n{commented_mit.upper()}": "MIT",
        f"(c) 2001 Doe Ltd.\nAll rights reserved.\n{bsd.replace('1.', '*').replace('2.', '(b)')}": (
            "BSD-2-Clause"
        ),
        bsd.replace("HOLDER OR", "OWNER OR"): "BSD-2-Clause",
        licence_texts.MIT.replace("free of charge", "for a fee"): None,
        "It was not released under the MIT License.": None,
    }
    result_df = scan_licences(
        make_documents_df(spark, enumerate(licence_by_text)), built_in_licences(spark)
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "whole_text_licence", "licences"
    ) == [
        (doc_id, licence, [licence] if licence else [])
        for doc_id, licence in enumerate(licence_by_text.values())
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="this system has no licence texts"
)
def test_matches_long_licences_by_digest(spark):
    licence_by_filename = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "LGPL-3": "LGPL-3.0",
    }
    texts = [
        (SYSTEM_LICENCES_DIR / name).read_text().upper() for name in licence_by_filename
    ]
    result_df = scan_licences(
        make_documents_df(spark, enumerate(texts)), built_in_licences(spark)
    )
    assert collect_sorted_rows(result_df, "doc_id", "whole_text_licence") == list(
        enumerate(licence_by_filename.values())
    )


@pytest.mark.parametrize("max_broadcast", [licences.MAX_BROADCAST_DIGESTS, 0])
def test_handles_edge_case_rows_notices_in_long_texts_and_custom_licences(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(licences, "MAX_BROADCAST_DIGESTS", max_broadcast)
    (tmp_path / "Own-1.0.txt").write_text("Do as you like,\nbut be kind.")
    (tmp_path / "Blank.txt").write_text("...")
    licences_df = built_in_licences(spark).union(
        read_licence_folder(spark, str(tmp_path))
    )
    long_text = f"# SPDX-License-Identifier: ISC\n{generate_text(50_000, 0)}\n \nDO AS YOU\nLIKE but be kind"
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "do as you like but be kind"),
        (-1, long_text),
        (-1, long_text),
    ]
    rows = collect_sorted_rows(
        scan_licences(make_documents_df(spark, texts), licences_df)
    )
    assert [(row[0], *row[2:]) for row in rows] == [
        (None, "Own-1.0", ["Own-1.0"]),
        (-1, None, ["ISC", "Own-1.0"]),
        *((doc_id, None, []) for doc_id in range(len(EDGE_CASE_TEXTS))),
    ]
    assert rows[2][1] == hashlib.sha256().hexdigest()
    assert scan_licences(make_documents_df(spark, {}), licences_df).isEmpty()
