"""Regex-based PII detection and validation: email and IP addresses, card numbers and international phone numbers."""

import re
import string
from collections.abc import Iterator

# Kind, start and exclusive end, in code points.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Anchoring at the first digit of a run finds the same matches and keeps matching linear on long runs of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches. Invalid matches are dropped without trying shorter ones."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, since a forward search is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield "email", start, domain.end()


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + idx % 2), 10))
            for idx, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
