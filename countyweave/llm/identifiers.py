"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, payment cards and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Emails are matched outward from the @, and IP addresses only from the start of a digit run. This still finds
# the leftmost matches, but takes linear time on long runs of letters or digits.
EMAIL_LOCAL_CHAR_PATTERN = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT_PATTERN = re.compile(r"[0-9]")
CARD_DIGITS = range(14, 20)
PHONE_DIGITS = range(10, 16)


class Span(NamedTuple):
    """A detected identifier at code point offsets ``[start, end)``, with its normalized ``value``."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Span]:
    """Return all identifiers, sorted by start offset and then in ``IDENTIFIER_KINDS`` order.

    Only spans of different kinds can overlap. A match that fails validation is discarded entirely.
    """
    spans = list(_find_emails(text))
    if DIGIT_PATTERN.search(text):
        spans += [
            Span("ip", *match.span(), match[0])
            for match in IP_PATTERN.finditer(text)
            if _is_valid_ipv4(match[0])
        ]
        for kind, pattern, is_valid in (
            ("card", CARD_PATTERN, _is_valid_card),
            ("phone", PHONE_PATTERN, _is_valid_phone),
        ):
            candidates = (
                Span(kind, *match.span(), "".join(DIGIT_PATTERN.findall(match[0])))
                for match in pattern.finditer(text)
            )
            spans += [
                candidate for candidate in candidates if is_valid(candidate.value)
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    last_end = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > last_end and EMAIL_LOCAL_CHAR_PATTERN.match(text, start - 1):
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end, text[start:last_end].lower())


def _is_valid_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in address.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_valid_card(digits: str) -> bool:
    """Validate a card number's length and Luhn checksum."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        len(digits) in CARD_DIGITS
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_valid_phone(digits: str) -> bool:
    return len(digits) in PHONE_DIGITS
