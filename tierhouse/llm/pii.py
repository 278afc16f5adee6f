"""Finding personal data by anchor expansion.

One Aho-Corasick pass finds every anchor: at-signs, digits, URL schemes, country codes and words that
announce an identifier. A small deterministic parser then widens each anchor to its natural boundaries and
validates what it got. Text without an anchor is not looked at again, and nothing is shuffled.
"""

from __future__ import annotations

import functools
import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tierhouse.llm.columns import valid_text, with_fields
from tierhouse.llm.runtime import sliced_udf

# The first kinds have one fixed form each. The others need a cue, a checksum or a closer look.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "spelled_email",
    "handle",
    "ipv6",
    "url",
    "address",
    "account",
    "identity",
    "local_phone",
)
SPANS = "array<struct<kind: string, start: int, end: int>>"
SPAN_LISTS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# Words that announce an identifier or end a street's name, in lower case.
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "routing")
IDENTITY_CUES = ("passport", "social security", "ssn", "tax id")
PHONE_CUES = ("fax", "mobile", "phone", "tel", "telephone")
STREET_CUES = ("avenue", "boulevard", "drive", "lane", "road", "street")
# How addresses are written to hide them from harvesters, and the parts of a URL that point to one person.
SPELLED_AT = ("[at]", "(at)")
SPELLED_DOT = ("[dot]", "(dot)")
PERSONAL_URL_PARTS = (
    "/@",
    "/~",
    "/people/",
    "/profile/",
    "/user/",
    "/users/",
    "email=",
    "user=",
    "userid=",
)
# The length of an IBAN by country, as ISO 13616 registers it. Those of other countries are found after a cue only.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
IBAN_LENGTHS = {
    country: length
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}
SHORTEST_IBAN, LONGEST_IBAN = 15, 34

DIGITS = string.digits
LABEL = string.ascii_letters + DIGITS + "-"
LOCAL_PART = LABEL + "._%+"
# The most characters in an IPv6 address, and before a street's last word.
LONGEST_IPV6, LONGEST_STREET = 39, 80


class Span(NamedTuple):
    """A finding, from code point ``start`` up to but not including ``end``."""

    kind: str
    start: int
    end: int


class Expansion(NamedTuple):
    """What a parser read around an anchor. Its kind's search goes on after ``end``, valid or not."""

    start: int
    end: int
    valid: bool


Parser = Callable[[str, int, int, int], Expansion | None]


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans``: each finding's ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are ordered by kind as listed here, then by start. Those of one kind never overlap.

    - ``email``, ``spelled_email``: a local part, an at-sign or "[at]", and a domain of two or more labels.
    - ``handle``: a user name after an at-sign that starts a word within a line.
    - ``ip``, ``ipv6``: four numbers up to 255 joined by dots; a valid IPv6 address of three or more groups.
    - ``card``: 13 to 19 digits, with single spaces or hyphens, that pass the Luhn check.
    - ``phone``, ``local_phone``: 9 to 15 digits after a plus sign; 7 to 15 after a cue such as "tel".
    - ``url``: a URL that holds a login or leads to one person's page.
    - ``address``: a house number and capitalised words that end in "Street" or the like.
    - ``account``, ``identity``: an IBAN with a right checksum, or a number after a cue such as "account" or "passport".

    A candidate that fails its check is dropped whole; no part of it is tried again. A null or empty
    text has no spans.
    """

    def search(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(_spans_of(texts), SPAN_LISTS)], ["pii_spans"]
        )

    return with_fields(
        docs,
        sliced_udf(docs.sparkSession, search, f"struct<pii_spans: {SPANS}>")(
            valid_text()
        ),
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Put ``[KIND]`` in place of each span of :func:`find_pii`. Overlapping spans go together; null stays null."""

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redacted, texts.to_pylist(), _spans_of(texts)), pa.string()
        )

    redacted = sliced_udf(docs.sparkSession, redact, "string")(valid_text())
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _redacted(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _spans_of(texts: pa.Array) -> list[list[Span]]:
    return list(
        map(_expand_anchors, texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
    )


def _expand_anchors(text: str, lowered: str) -> list[Span]:
    spans, done = [], dict.fromkeys(KINDS, 0)
    for last, (length, parsers) in _anchors().iter(lowered):
        start = last + 1 - length
        for kind, parser in parsers:
            if start >= done[kind] and (
                found := parser(text, start, last + 1, done[kind])
            ):
                done[kind] = found.end
                if found.valid:
                    spans.append(Span(kind, found.start, found.end))
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    """Maps each anchor to its length and parsers. Those get the text, the anchor's span and the leftmost start."""
    table: list[tuple[str, Parser, str | tuple[str, ...]]] = [
        ("email", _email, "@"),
        ("ip", _ipv4, tuple(f"{digit}." for digit in DIGITS)),
        ("card", _card, DIGITS),
        ("phone", _phone, tuple(f"+{digit}" for digit in DIGITS)),
        ("spelled_email", _spelled_email, SPELLED_AT),
        ("handle", _handle, "@"),
        ("ipv6", _ipv6, ":"),
        ("url", _url, ("://",)),
        ("address", _street, STREET_CUES),
        ("account", _account, ACCOUNT_CUES),
        (
            "account",
            _bare_iban,
            tuple(
                country.lower() + digit for country in IBAN_LENGTHS for digit in DIGITS
            ),
        ),
        (
            "identity",
            functools.partial(_cued_number, allowed=LABEL, fewest=6, most=12),
            IDENTITY_CUES,
        ),
        (
            "local_phone",
            functools.partial(
                _cued_number, allowed=DIGITS + " ()./-", fewest=7, most=15
            ),
            PHONE_CUES,
        ),
    ]
    parsers = defaultdict(list)
    for kind, parser, anchors in table:
        for anchor in anchors:
            parsers[anchor].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, own in parsers.items():
        automaton.add_word(anchor, (len(anchor), own))
    automaton.make_automaton()
    return automaton


@functools.cache
def _run_of(allowed: str) -> re.Pattern[str]:
    return re.compile(f"[{re.escape(allowed)}]*")


def _right(text: str, at: int, allowed: str) -> int:
    """Where the run of allowed characters from ``at`` ends."""
    return _run_of(allowed).match(text, at).end() if at < len(text) else at


def _left(text: str, at: int, allowed: str, floor: int) -> int:
    """Where the run of allowed characters before ``at`` starts."""
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _chain(
    text: str, at: int, allowed: str, joints: str, most: int | None = None
) -> tuple[int, int]:
    """Read runs of allowed characters with one joint between each two: where they end, and how many there are."""
    end, runs = at, 0
    while runs != most and (after := _right(text, at, allowed)) > at:
        end, runs, at = after, runs + 1, after + 1
        if end == len(text) or text[end] not in joints:
            break
    return end, runs


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character in DIGITS]


def _email(text: str, start: int, end: int, floor: int) -> Expansion | None:
    first = _left(text, start, LOCAL_PART, floor)
    end, labels = _chain(text, end, LABEL, ".")
    return Expansion(first, end, True) if first < start and labels > 1 else None


def _spelled_email(text: str, start: int, end: int, floor: int) -> Expansion | None:
    local_end = _left(text, start, " ", floor)
    first = _left(text, local_end, LOCAL_PART, floor)
    at = _right(text, end, " ")
    labels = 0
    while (domain := _chain(text, at, LABEL, "."))[1]:
        end = domain[0]
        labels = labels + domain[1]
        at = _right(text, domain[0], " ")
        if text[at : at + len("[dot]")].lower() not in SPELLED_DOT:
            break
        at = _right(text, at + len("[dot]"), " ")
    return Expansion(first, end, True) if first < local_end and labels > 1 else None


def _handle(text: str, start: int, end: int, floor: int) -> Expansion | None:
    if text[start - 1 : start] not in " (" or not start:
        return None
    end = _right(text, end, string.ascii_letters + DIGITS + "_")
    goes_on = text.startswith(("(", "/"), end) or (
        text.startswith(".", end) and text[end + 1 : end + 2].isalnum()
    )
    return Expansion(
        start,
        end,
        3 < end - start <= 31 and not text[start + 1].isdigit() and not goes_on,
    )


def _ipv4(text: str, start: int, end: int, floor: int) -> Expansion | None:
    start = _left(text, start, DIGITS, floor)
    end, parts = _chain(text, start, DIGITS, ".", most=4)
    if parts < 4:
        return None
    return Expansion(
        start,
        end,
        all(
            int(part.lstrip("0")[:4] or 0) <= 255 for part in text[start:end].split(".")
        ),
    )


def _card(text: str, start: int, end: int, floor: int) -> Expansion:
    end, _ = _chain(text, start, DIGITS, " -")
    digits = _digits(text[start:end])[::-1]
    luhn = sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return Expansion(start, end, 13 <= len(digits) <= 19 and luhn % 10 == 0)


def _phone(text: str, start: int, end: int, floor: int) -> Expansion:
    number = text[start : _right(text, end, DIGITS + " ().-")].rstrip(" ().-")
    return Expansion(start, start + len(number), 9 <= len(_digits(number)) <= 15)


def _ipv6(text: str, start: int, end: int, floor: int) -> Expansion:
    allowed = string.ascii_letters + DIGITS + ":"
    start = _left(text, start, allowed, floor)
    end = _right(text, end, allowed)
    if end - start > LONGEST_IPV6 or len(text[start:end].replace(":", " ").split()) < 3:
        return Expansion(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return Expansion(start, end, False)
    return Expansion(start, end, True)


def _url(text: str, start: int, end: int, floor: int) -> Expansion | None:
    first = _left(text, start, string.ascii_letters + "+", floor)
    sign = _right(text, end, LOCAL_PART + "~!$&*=:")
    has_login = sign > end and text.startswith("@", sign)
    host_end, labels = _chain(text, sign + 1 if has_login else end, LABEL, ".:")
    if first == start or not labels:
        return None
    path = text[host_end : _right(text, host_end, LOCAL_PART + "/?#=&~@")].rstrip(".?")
    return Expansion(
        first,
        host_end + len(path),
        has_login or any(part in path.lower() for part in PERSONAL_URL_PARTS),
    )


def _is_word(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _street(text: str, start: int, end: int, floor: int) -> Expansion | None:
    if not (
        _is_word(text, start, end)
        and text[start].isupper()
        and text[start - 1 : start] == " "
    ):
        return None
    for names, word in enumerate(
        reversed(text[max(floor, start - LONGEST_STREET) : start - 1].split(" "))
    ):
        start -= len(word) + 1
        number = len(word) - len(word.rstrip(DIGITS))
        if (
            names
            and 0 < number <= 5
            and _is_word(text, start + len(word) - number, start + len(word))
        ):
            return Expansion(start + len(word) - number, end, True)
        if names == 3 or not (word[:1].isupper() or word[:1].isdigit()):
            break
    return None


def _after_cue(text: str, start: int, end: int) -> int | None:
    """Where the value that a cue announces begins, past "no." or "number" and punctuation."""
    if not _is_word(text, start, end):
        return None
    at = _right(text, end, " .:#=")
    while text[at : (after := _right(text, at, string.ascii_letters))].lower() in (
        "is",
        "no",
        "nr",
        "number",
    ):
        if not _is_word(text, at, after):
            break
        at = _right(text, after, " .:#=")
    return at


def _cued_number(
    text: str, start: int, end: int, floor: int, allowed: str, fewest: int, most: int
) -> Expansion | None:
    if (at := _after_cue(text, start, end)) is None:
        return None
    value = text[at : _right(text, at, allowed)].rstrip(" (./-")
    return Expansion(at, at + len(value), fewest <= len(_digits(value)) <= most)


def _account(text: str, start: int, end: int, floor: int) -> Expansion | None:
    if (at := _after_cue(text, start, end)) is None:
        return None
    return _iban(text, at) or _cued_number(
        text, start, end, floor, DIGITS + " -", 6, 20
    )


def _bare_iban(text: str, start: int, end: int, floor: int) -> Expansion | None:
    return None if text[start - 1 : start].isalnum() else _iban(text, start)


def _iban(text: str, start: int) -> Expansion | None:
    """The most groups from ``start`` that make an IBAN. Its first groups alone may pass the checksum by chance."""
    if _right(text, start, string.ascii_uppercase) != start + 2:
        return None
    length = IBAN_LENGTHS.get(text[start : start + 2])
    fewest = length or SHORTEST_IBAN
    most = length or LONGEST_IBAN
    number, at, found = "", start, None
    while (
        len(number) < most
        and (end := _right(text, at, string.ascii_uppercase + DIGITS)) > at
    ):
        number += text[at:end]
        if (
            fewest <= len(number) <= most
            and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
        ):
            found = Expansion(start, end, True)
        if not text.startswith(" ", end):
            break
        at = end + 1
    return found
