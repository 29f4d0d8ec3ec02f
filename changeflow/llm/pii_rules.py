"""Regex-based detection of structured PII and candidate identifier tokens."""

from collections.abc import Callable
from typing import NamedTuple

import regex

IDENTIFIER = "identifier"


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(octet := raw.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_digits(match)) <= 15


# Regex and validator for each PII kind. A match may start only at the beginning of a run of its characters or at the
# end of the previous match. This does not affect results and keeps matching linear-time on long runs.
_PII_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_PII_RULES)

# Every rule match and candidate identifier contains a digit or `@` and never spans multiple lines.
PREFILTER_PATTERN = "[0123456789@]"
_PREFILTER_RE = regex.compile(PREFILTER_PATTERN)
_TOKEN_RE = regex.compile(r"[A-Za-z0-9@]++(?:[._%+/:-]++[A-Za-z0-9@]++)*+")
_MIN_IDENTIFIER_LENGTH = 6


def mentions(text: str) -> list[Span]:
    """Return spans for PII rule matches and candidate identifiers that don't overlap them, sorted by start, then kind.

    A candidate identifier has at least six letters, digits or separators, including a digit or `@`.
    """
    spans, line_end = [], 0
    while prefilter_match := _PREFILTER_RE.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = (
            end if (end := text.find("\n", prefilter_match.start())) >= 0 else len(text)
        )
        matched_mask = bytearray(line_end - line_start)
        for kind, (pattern, is_valid) in _PII_RULES.items():
            for match in pattern.finditer(text, line_start, line_end):
                if is_valid(match[0]):
                    spans.append(Span(kind, *match.span()))
                    matched_mask[
                        match.start() - line_start : match.end() - line_start
                    ] = b"\1" * len(match[0])
        for match in _TOKEN_RE.finditer(text, line_start, line_end):
            if len(match[0]) >= _MIN_IDENTIFIER_LENGTH and _PREFILTER_RE.search(
                match[0]
            ):
                if not any(
                    matched_mask[match.start() - line_start : match.end() - line_start]
                ):
                    spans.append(Span(IDENTIFIER, *match.span()))
    return sorted(spans, key=lambda span: span.start)
