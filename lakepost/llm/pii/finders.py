"""Regex detectors that generate candidate PII spans, with their validators and context cues.

Every pattern handles long runs of digits or letters in linear time without growing the stack.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    conv,
    flatten,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from lakepost.llm.expressions import let, prefix_scan
from lakepost.llm.pii import gazetteers

CONTEXT_CHARS = 48


@dataclass(frozen=True)
class PiiDetector:
    """Detection rules for one format of a PII kind.

    ``pattern`` runs only on texts that match ``trigger``. ``check`` validates a match's format or
    checksum; a ``base`` detector reports every match that passes. ``listed`` and ``harmless`` are
    positive and negative gazetteer patterns applied to the lowercased match. ``cues`` are keywords
    that indicate PII when they precede the match.
    """

    kind: str
    pattern: str
    trigger: str | None = None
    check: Callable[[Column], Column] | None = None
    base: bool = False
    listed: str | None = None
    harmless: str | None = None
    cues: str | None = None


def regex_alternation(words: Iterable[str]) -> str:
    return "(?:" + "|".join(map(re.escape, words)) + ")"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(extract_digits(value)).between(min_digits, max_digits)


def _is_card_number(value: Column) -> Column:
    digits = split(reverse(extract_digits(value)), "").cast("array<int>")
    terms = transform(digits, lambda digit, i: digit * (i % 2 + 1))
    digit_sums = transform(terms, lambda term: when(term > 9, term - 9).otherwise(term))
    luhn_sum = aggregate(digit_sums, lit(0), lambda acc, x: acc + x)
    return when(_digit_count_between(12, 19)(value), luhn_sum % 10 == 0).otherwise(
        False
    )


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(value: Column) -> Column:
    n_groups = regexp_count(value, lit("[^:]+"))
    return when(value.contains("::"), n_groups.between(3, 7)).otherwise(n_groups == 8)


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))

    def update_mod97(remainder: Column, number: Column) -> Column:
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(numbers, lit(0), update_mod97) == 1


def _looks_random(value: Column) -> Column:
    return (length(value) >= 12) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def _always_true(_: Column) -> Column:
    return lit(True)


_MAIL_CUES = "e-?mail|courriel|correo|contact|write to"
_IP_CUES = "ip|ipv[46]|address|host|client|login"
_PHONE_CUES = "phone|tel|telefon|téléphone|teléfono|mobile|cell|fax|call"
_SECRET_WORDS = "password|passwd|pwd|secret|token|key"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+"
_TITLE = regex_alternation(title.capitalize() for title in gazetteers.TITLES)
_STREET_TYPE = regex_alternation(
    street.capitalize() for street in gazetteers.STREET_TYPES
)
_NAME_CUES = (
    f"{regex_alternation(gazetteers.TITLES)}|dear|name|signed|regards|sincerely"
)
_KNOWN_NAME = rf"(?:^| )(?:{regex_alternation(gazetteers.GIVEN_NAMES)} |{regex_alternation(gazetteers.SURNAMES)}$)"

# Prefilters: scanning for these is much cheaper than running the full patterns they guard.
DIGIT = "[0-9]"
AT_SIGN = "@"
BRACKET = r"[\[(]"
ASSIGNMENT = "[:=]"
TITLE_PREFIX = rf"(?=[A-Z]){_TITLE}\.? "

DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        AT_SIGN,
        _always_true,
        base=True,
        listed=rf"@{regex_alternation(gazetteers.MAIL_PROVIDERS)}[0-9]*\.|^{regex_alternation(gazetteers.GIVEN_NAMES)}\b",
        harmless=f"^{regex_alternation(gazetteers.ROLE_MAILBOXES)}@",
        cues=_MAIL_CUES,
    ),
    PiiDetector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        DIGIT,
        _is_ipv4,
        base=True,
        harmless=r"^(?:0|127|255)\.",
        cues=_IP_CUES,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        DIGIT,
        _is_card_number,
        base=True,
        # Issuer prefixes of the major card networks.
        listed=r"^(?:4[0-9]|5[1-5]|2[2-7]|3[47]|6[05])(?:[ -]?[0-9]){13,14}$",
        cues="card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        DIGIT,
        _digit_count_between(9, 15),
        base=True,
        # Country calling codes for North America, France, Spain, the UK and Germany.
        listed=r"^\+(?:1|33|34|44|49)",
        cues=_PHONE_CUES,
    ),
    PiiDetector(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}+){1,5}",
        BRACKET,
        _always_true,
        cues=_MAIL_CUES,
    ),
    PiiDetector(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+",
        ASSIGNMENT,
        _is_ipv6,
        cues=_IP_CUES,
    ),
    PiiDetector(
        "phone",
        r"[(0-9](?<![0-9]{2})[0-9]{1,4}+\)?(?:[ ./-][0-9]{2,8}+){1,4}+",
        DIGIT,
        lambda value: when(
            value.rlike(r"^(?:\(\d{3}\) |\d{3}[.-])\d{3}[.-]\d{4}$"), True
        ).when(~_digit_count_between(7, 12)(value), False),
        cues=_PHONE_CUES,
    ),
    PiiDetector(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        DIGIT,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="ssn|social security",
    ),
    PiiDetector(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}+\b)?",
        DIGIT,
        _is_iban,
        cues="iban|account|konto|compte|cuenta",
    ),
    PiiDetector(
        "birth_date",
        r"[0-9](?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})",
        DIGIT,
        cues="born|birth|birthday|dob|geboren|née? le|nacid[oa]",
    ),
    PiiDetector(
        "address",
        rf"[0-9]{{1,5}}+(?: {_CAPITALISED_WORD}){{1,3}} {_STREET_TYPE}\b",
        DIGIT,
        listed=f" {regex_alternation(gazetteers.STREET_TYPES)}$",
        cues="address|lives?|living|resides?|ship to",
    ),
    PiiDetector(
        "secret",
        rf"""(?<=[:="' ])(?=[^\s"']{{6}})(?<=[:=] ?["']?)"""
        rf"""(?<=(?i:{_SECRET_WORDS})["']? ?[:=] ?["']?)[\w+/~@#$%^&*!-]{{6,}}+""",
        ASSIGNMENT,
        _looks_random,
        listed=f"^{regex_alternation(gazetteers.KEY_PREFIXES)}",
        harmless=regex_alternation(gazetteers.PLACEHOLDERS),
        cues=rf"\w*(?:{_SECRET_WORDS})",
    ),
    PiiDetector(
        "secret",
        r"(?=[Agsx])(?:A[KS]IA[0-9A-Z]{16}"
        r"|(?:AIza|gh[po]_|glpat-|sk-|sk_live_|xox[bp]-)[\w-]{20,}+)",
        listed=f"^{regex_alternation(gazetteers.KEY_PREFIXES)}",
        harmless=regex_alternation(gazetteers.PLACEHOLDERS),
        cues=_SECRET_WORDS,
    ),
    PiiDetector(
        "name",
        rf"{_CAPITALISED_WORD}(?= \p{{Lu}})(?<!\b(?:{_TITLE}|Dear))(?: {_CAPITALISED_WORD}){{1,3}}+",
        listed=_KNOWN_NAME,
        harmless=rf"\b{regex_alternation(gazetteers.NON_PERSON_TERMS)}\b",
        cues=_NAME_CUES,
    ),
    PiiDetector(
        "name",
        rf"\p{{Lu}}(?<=\b{_TITLE}\.? .)\p{{Ll}}{{1,24}}+",
        TITLE_PREFIX,
        listed=_KNOWN_NAME,
        cues=_NAME_CUES,
    ),
)

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
BASE_PII_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)


def find_candidates(
    text: Column, build_candidate: Callable[[PiiDetector, Column], Column]
) -> Column:
    """Return an array of ``build_candidate(detector, match)`` for every match of every detector."""
    triggers = list(
        dict.fromkeys(detector.trigger for detector in DETECTORS if detector.trigger)
    )

    def run_detectors(full_text: Column) -> Column:
        def run_detector(detector: PiiDetector, trigger_flags: Column) -> Column:
            found = _find_matches(full_text, detector.pattern)
            if detector.trigger is None:
                return found
            return when(trigger_flags[triggers.index(detector.trigger)], found)

        return let(
            array(*(full_text.rlike(trigger) for trigger in triggers)),
            lambda trigger_flags: array(
                *(run_detector(detector, trigger_flags) for detector in DETECTORS)
            ),
        )

    def build_all_candidates(matches: Column) -> Column:
        builders = (partial(build_candidate, detector) for detector in DETECTORS)
        return array(
            *(transform(matches[i], builder) for i, builder in enumerate(builders))
        )

    matches_by_detector = transform(let(text, run_detectors), _locate_matches)
    return flatten(array_compact(let(matches_by_detector, build_all_candidates)))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping match ``values`` and surrounding ``gaps``; null if none."""

    def with_gaps(values: Column) -> Column:
        found = struct(values.alias("values"), split(text, pattern).alias("gaps"))
        return when(size(values) > 0, found)

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _locate_matches(found: Column) -> Column:
    """Return the ``start``, ``end``, ``value`` and surrounding context of each match."""
    values, gaps = found["values"], found["gaps"]
    offset_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
    matches = transform(
        prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
        lambda end, i: struct(
            (end - length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            substring(gaps[i + 1], 1, 2).alias("after"),
        ),
    )
    return when(found.isNotNull(), matches)
