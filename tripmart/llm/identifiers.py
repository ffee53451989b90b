"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers, and listed names."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import regex

# Java regex prefilter: matches any text with an IP address, card or phone number, but rarely ordinary prose.
NUMBER_PREFILTER_PATTERN = r"[0-9][\x20().0-9-]{6}"


class Span(NamedTuple):
    """The location of an identifier. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    """A detector for one identifier kind. ``identity`` returns a match's canonical form, or None if it is invalid."""

    kind: str
    pattern: regex.Pattern
    identity: Callable[[str], str | None]


def _normalise_digits(match: str, min_digits: int, max_digits: int) -> str | None:
    digits = "".join(filter(str.isdigit, match))
    return digits if min_digits <= len(digits) <= max_digits else None


def _normalise_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(match: str) -> str | None:
    digits = _normalise_digits(match, 14, 19) or ""
    luhn_sum = sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return digits if digits and luhn_sum % 10 == 0 else None


def _normalise_phone_number(match: str) -> str | None:
    return _normalise_digits(match, 10, 15)


# (*SKIP) does not change what matches. It only avoids retrying from each character of a run that already failed.
DETECTORS = (
    Detector(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        str.lower,
    ),
    Detector(
        "ip", regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _normalise_ip_address
    ),
    Detector("card", regex.compile(r"[0-9](?:[\x20-]?[0-9])+"), _normalise_card_number),
    Detector(
        "phone", regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _normalise_phone_number
    ),
)
IDENTIFIER_KINDS = tuple(detector.kind for detector in DETECTORS)


def build_name_detector(names: Sequence[str]) -> Detector:
    return Detector(
        "name",
        regex.compile(r"(?<!\w)\L<names>(?!\w)", regex.IGNORECASE, names=list(names)),
        str.lower,
    )


def find_identifiers(
    text: str, detectors: Sequence[Detector] = DETECTORS
) -> list[tuple[Span, str]]:
    """Return each detector's valid leftmost, non-overlapping matches as ``(span, canonical_value)`` pairs.

    Results are sorted by start offset, then by detector order.
    """
    matches = [
        (Span(kind, *match.span()), canonical_value)
        for kind, pattern, normalise in detectors
        for match in pattern.finditer(text)
        if (canonical_value := normalise(match[0]))
    ]
    return sorted(matches, key=lambda entry: entry[0].start)
