"""The three message types of an export run: data batch, record count and final marker."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    substr,
    substring_index,
    when,
)

from lakepost.functions import xml

# Control messages that downstream consumers expect.
COUNT_TAG = "records_count"
FINAL_MARKER = "<final/>"


def build_count_payload(n_records: Column) -> Column:
    """Build the payload of a record count message."""
    return xml.wrap_in_tag(n_records.cast("string"), COUNT_TAG)


def parse_declared_count(payload: Column) -> Column:
    """Return the record count from a count message, or null for any other payload."""
    pattern = rf"\A<{COUNT_TAG}>([0-9]{{1,18}})</{COUNT_TAG}>\z"
    digits = nullif(regexp_extract(payload, pattern, 1), lit(""))
    return when(payload.startswith(f"<{COUNT_TAG}>"), digits.cast("long"))


def is_final_marker(payload: Column) -> Column:
    """Return whether the payload is the final marker (false for null)."""
    return payload.eqNullSafe(FINAL_MARKER)


@dataclass(frozen=True)
class BatchGrammar:
    """Regex parser for data messages: flat ``record_tag`` elements under one ``root_tag``.

    All quantifiers are possessive, so documents of any length match without backtracking.
    """

    root_tag: str
    record_tag: str

    def is_closed(self, payload: Column) -> Column:
        """Return whether the payload is a closed root element of zero or more complete records."""
        root = re.escape(self.root_tag)
        return payload.rlike(rf"\A<{root}>(?:{self._record})*+</{root}>\z")

    def is_data(self, payload: Column) -> Column:
        """Return whether the payload is a complete batch of one or more records (false if null)."""
        has_records = payload != f"<{self.root_tag}></{self.root_tag}>"
        return payload.isNotNull() & has_records & self.is_closed(payload)

    def elements(self, payload: Column) -> Column:
        """Extract complete records after the opening root tag, stopping at any other content."""
        start = rf"\A<{re.escape(self.root_tag)}>"
        return regexp_extract_all(
            payload, lit(rf"\G(?:{start}|(?!\A))({self._record})"), 1
        )

    def n_records(self, payload: Column) -> Column:
        """Return the number of records in a data message, or 0 for any other payload."""
        return when(self.is_data(payload), size(self.elements(payload))).otherwise(0)

    def content(self, element: Column) -> Column:
        """Return the text content of a record element without unescaping it."""
        after_open_tag = substr(element, lit(len(self.record_tag) + 3))
        is_empty = element == f"<{self.record_tag}/>"
        return when(is_empty, "").otherwise(substring_index(after_open_tag, "<", 1))

    @property
    def _record(self) -> str:
        tag = re.escape(self.record_tag)
        return rf"<{tag}/>|<{tag}>[^<]*+</{tag}>"
