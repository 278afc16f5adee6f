"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS
from tierhouse.llm.pii import BASE_KINDS, find_pii, redact_pii


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def test_parsers_match_reference_regexes_on_pii_dense_text(numbered):
    rng = random.Random(0)
    fragments = [
        *"@.. -+()aZ_é😀\n٣",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1111",
        "+1",
        "1.2",
        ".3",
        "a.b",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(rng.sample(fragments, 9), k=40)) for _ in range(6000)]
    seen_kinds = set()
    for row in find_pii(numbered(*texts)).collect():
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in PATTERNS.items()
            for match in re.finditer(pattern, row.text)
            if is_valid(match[0])
        ]
        assert [
            tuple(span) for span in row.pii_spans if span.kind in BASE_KINDS
        ] == expected, row.text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 AND more",
            [("account", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765431, an account of 12, accountant 1234567", []),
        (
            "IBAN DE63 0000 1111 2222 0000 26.",
            [("account", "DE63 0000 1111 2222 0000 26")],
        ),
        (
            "Pay GB82WEST12345698765432, not XGB82WEST12345698765432",
            [("account", "GB82WEST12345698765432")],
        ),
        (
            "IBAN QA46TEST000011112222333344445",
            [("account", "QA46TEST000011112222333344445")],
        ),
        ("My account no. is 12-345678.", [("account", "12-345678")]),
        (
            "SSN 000-12-3456; passport number X1234567.",
            [("identity", "000-12-3456"), ("identity", "X1234567")],
        ),
        (
            "Tel.: (030) 555 0100. The hotel 5550100",
            [("local_phone", "(030) 555 0100")],
        ),
        (
            "at 12 Old Mill Road, down the road, on Wall Street",
            [("address", "12 Old Mill Road")],
        ),
        (
            "ftp://ann:pw@host:21/x and https://example.org/a",
            [("url", "ftp://ann:pw@host:21/x")],
        ),
        (
            "See https://example.org/users/ann.",
            [("url", "https://example.org/users/ann")],
        ),
        (
            "ann [AT] example (dot) org, or meet (at) noon",
            [("spelled_email", "ann [AT] example (dot) org")],
        ),
        (
            "Ask @ann_lee.\n@property @cache(1) @example.org @100",
            [("handle", "@ann_lee")],
        ),
        (
            "from 2001:db8::ff00:42 at 12:30:45 in std::add",
            [("ipv6", "2001:db8::ff00:42")],
        ),
    ],
)
def test_detects_and_validates_pii_by_context_and_format(numbered, text, expected):
    assert [
        (kind, text[start:end])
        for kind, start, end in find_pii(numbered(text)).first().pii_spans
    ] == expected


def test_redaction_merges_overlaps_and_keeps_nulls(numbered):
    docs = numbered(
        "😀 ann@example.org, +1 555 010 0199.", "10.0.0.1@example.org!", None
    )
    assert [row.text for row in redact_pii(docs).collect()] == [
        "😀 [EMAIL], [PHONE].",
        "[EMAIL]!",
        None,
    ]


def test_scans_repeated_anchors_in_linear_time(numbered):
    anchors = (
        "1",
        "1.",
        "@",
        "a@",
        "+1",
        ":",
        "://",
        "tel ",
        "ssn-",
        "iban GB",
        "a[at]",
        "a://a/",
        "1 A Road ",
    )
    span_counts = (
        find_pii(numbered(*(anchor * 100_000 for anchor in anchors)))
        .selectExpr("size(pii_spans)")
        .collect()
    )
    assert [row[0] for row in span_counts] == [0, 25_000, *[0] * 10, 100_000]


def test_repeated_country_codes_are_not_flagged_as_accounts(numbered):
    assert [
        row.pii_spans
        for row in find_pii(numbered("DE1" * 100_000, "DE1 " * 100_000)).collect()
    ] == [[], []]


def test_handles_edge_case_rows(odd_docs):
    rows = find_pii(odd_docs).collect()
    assert [(row.doc_id, row.pii_spans, row.start) for row in rows] == [
        (doc_id, [], "mine") for doc_id, _ in EDGE_CASE_ROWS
    ]


def test_handles_empty_input(no_docs):
    assert find_pii(no_docs).collect() == []
