"""Regex patterns for standard PII formats, and validation rules for matched values."""

from __future__ import annotations

import ipaddress
import re
from contextlib import suppress

from riskpanel.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

# A match counts only if its capture group matched. The email and IP patterns also consume runs
# that do not lead to a match, because retrying from each character would take quadratic time.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9][0-9]*(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}
_LOOSE_EMAIL_PATTERN = re.compile(
    r"\w.{0,64}(@|\Wat\W).{1,200}(\.|\Wdot\W) ?[a-z]{2,24}", re.IGNORECASE
)
_LOOSE_CARD_PATTERN = re.compile(r"\d{4}([ ./-]?)\d{4,6}\1\d{4,5}(\1\d{1,4}){0,2}")
_LOOSE_PHONE_PATTERN = re.compile(r"[(+0-9][ ()./0-9-]+[0-9]")
# Phone number false positives: integers and decimals, numbers with thousands separators, dotted
# quads, ISBNs, and dates with any trailing text.
_NON_PII_NUMBER_PATTERN = re.compile(
    r"\d+(\.\d+)?|\d{1,3}([ .]\d{3})+|\d+(\.\d+){3}|97[89]-.*|\d{4}-\d\d-\d\d( .*)?"
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the last digit is a valid check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits := _extract_digits(value)) <= 19 and not luhn_remainder(
            digits
        )
    return kind == "email" or 9 <= len(_extract_digits(value)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if match[1] and _is_valid_match(kind, match[0])
    ]


def infer_pii_kind(value: str) -> str | None:
    """Return the PII kind of a loosely formatted value, or ``None`` if it is not valid PII.

    Applies the digit-count and checksum validation that the tagger cannot perform.
    """
    if _LOOSE_EMAIL_PATTERN.fullmatch(value):
        return "email"
    with suppress(ValueError):
        return "ip" if int(ipaddress.ip_address(value.replace("[.]", "."))) else None
    if _LOOSE_CARD_PATTERN.fullmatch(value):
        return "card" if _is_valid_match("card", value) else None
    is_phone = _LOOSE_PHONE_PATTERN.fullmatch(
        value
    ) and not _NON_PII_NUMBER_PATTERN.fullmatch(value)
    return "phone" if is_phone and _is_valid_match("phone", value) else None
