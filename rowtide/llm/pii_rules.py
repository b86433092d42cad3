"""Rule-based PII detection using regular expressions and checksums, in time linear in the text length."""

import re
import string
from collections.abc import Iterator

from rowtide.llm.tagger import Span

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of `value`."""
    return re.sub("[^0-9]", "", value)


def _is_ipv4_address(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_card_number(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# A (pattern, validator) pair for each kind. Matches that fail validation are discarded and not rescanned.
_NUMBER_RULES = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning outwards from each @ to avoid trying every letter of a long word as a start."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        min_start = max(min_start, text.rfind("@", min_start, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Matches of different kinds may overlap."""
    number_spans = (
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _NUMBER_RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return [*_find_emails(text), *number_spans]
