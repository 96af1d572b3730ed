"""High-precision regexes for PII, and validators that filter out false positives."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Match emails from the "@" and IPv4 addresses from their first digit, so long character runs take linear time.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4 = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return regex matches as ``(kind, start, end)`` in code points, ordered by kind and then start.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is discarded entirely:
    IP octets must be at most 255, cards need 16 to 19 digits passing the Luhn check, and phones 8 to 15 digits.
    """
    return [
        *_find_emails(text),
        *(
            ("ip", *match.span())
            for match in _IPV4.finditer(text)
            if _is_ipv4(match[0])
        ),
        *(
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(match[0], shortest=16)
        ),
        *(
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a tagged value is plausible for its kind. Word shapes alone cannot verify checksums or ranges."""
    if kind == "card":
        return _is_card(value, shortest=13)
    if kind == "phone":
        return 7 <= len(_extract_digits(value)) <= 15
    if kind == "national_id":
        return len(_extract_digits(value)) >= 8
    if kind == "address":
        return bool(_extract_digits(value)) and any(map(str.isalpha, value))
    if kind == "email":
        return (
            re.search(r"(?i)\w\W*(@|\bat\b).*\w\W*(\.|\bdot\b)\W*\w", value) is not None
        )
    if kind == "ip":
        try:
            ipaddress.ip_address(value)
        except ValueError:
            return False
    return True


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _find_emails(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str, shortest: int) -> bool:
    digits = _extract_digits(value)
    return shortest <= len(digits) <= 19 and luhn_checksum(digits) == 0
