"""Regex detection of PII that is identifiable by format alone. Every pattern runs in linear time."""

import re
from typing import NamedTuple

FORMAT_KINDS = ("email", "ip", "card", "phone")

# The domain is optional only so that a long run without one is scanned once, rather than once per character.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A labelled text span with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def _is_ip(address: str) -> bool:
    octets = [part.lstrip("0") or "0" for part in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(number))]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 10 <= len(_DIGIT_PATTERN.findall(number)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Each kind is matched left to right without overlap, and matches that fail validation are dropped. Spans are
    sorted by start offset, then in ``FORMAT_KINDS`` order.
    """
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)
