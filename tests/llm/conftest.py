"""Fixtures for the sample corpus."""

from __future__ import annotations

import pytest

from tests.builders import read_rows


@pytest.fixture(scope="session")
def sample_texts(data_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
