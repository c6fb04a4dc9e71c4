"""Detect PII in a single text: identifiers in known formats, plus candidate identifiers and their context.

Every scan runs in time linear in the length of the text, regardless of its content.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

EMAIL, IP, CARD, PHONE = SEED_KINDS = ("email", "ip", "card", "phone")

# Every PII mention contains one of these characters, so texts without any can be skipped.
PII_HINT_PATTERN = "[0-9@]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches digit groups separated by spaces or parentheses, or word characters joined by punctuation.
_CANDIDATE = re.compile(
    r"\+?(?:\([0-9]++\) ?)?[0-9]++(?:(?:[ ./-]| ?\([0-9]++\) ?)[0-9]++\b)*+(?![\w@]|[.:/+-]\w)"
    r"|@?\w++(?:[@.:/+-]{1,2}+\w++)*+"
)
_PII_HINT = re.compile(PII_HINT_PATTERN)
_MIN_CANDIDATE_LENGTH = 5

_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARACTERS = 64
# Number of context tokens before and after the placeholder in each pattern.
_PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2), (0, 3))


class Span(NamedTuple):
    """A zero-based, end-exclusive range of code points. `kind` is None for candidates."""

    start: int
    end: int
    kind: str | None


def find_seed_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers.

    Spans are sorted by start offset, then by `SEED_KINDS` order. Matches of each kind are leftmost and
    non-overlapping. A match that fails validation is dropped, not shortened.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        (IP, _IP, _is_ip),
        (CARD, _CARD, _is_card),
        (PHONE, _PHONE, _is_phone),
    ):
        spans += [
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str, seeds: list[Span]) -> Iterator[Span]:
    """Yield spans of at least five characters that contain a digit or `@` and do not overlap a seed."""
    seed_mask = bytearray(len(text))
    for seed in seeds:
        seed_mask[seed.start : seed.end] = b"\1" * (seed.end - seed.start)
    line_end = 0
    while hint_match := _PII_HINT.search(text, line_end):
        line_start = text.rfind("\n", 0, hint_match.start()) + 1
        line_end = text.find("\n", hint_match.end())
        line_end = len(text) if line_end < 0 else line_end
        for match in _CANDIDATE.finditer(text, line_start, line_end):
            start, end = match.span()
            if (
                end - start >= _MIN_CANDIDATE_LENGTH
                and _PII_HINT.search(match[0])
                and not any(seed_mask[start:end])
            ):
                yield Span(start, end, None)


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the lexical patterns around a span on the same line, such as `call me on <>`.

    Patterns are lowercased and numbers are normalized to 0. Each must contain at least one word, since
    punctuation alone is too weak a signal.
    """
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].rpartition(
        "\n"
    )[2]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS].partition("\n")[0]
    left, right = (
        _CONTEXT_TOKEN.findall(re.sub("[0-9]+", "0", context.lower()))
        for context in (before, after)
    )
    patterns = (
        [*left[len(left) - n_left :], "<>", *right[:n_right]]
        for n_left, n_right in _PATTERN_SHAPES
        if n_left <= len(left) and n_right <= len(right)
    )
    return [" ".join(tokens) for tokens in patterns if any(map(str.isalpha, tokens))]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each `@`. Trying every start offset would be quadratic on long words."""
    search_start = 0
    for domain_match in _DOMAIN.finditer(text):
        at_index, end = domain_match.span()
        start = search_start + len(
            text[search_start:at_index].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < at_index < end - 1:
            yield Span(start, end, EMAIL)
            search_start = end
        else:
            search_start = at_index + 1


def _is_ip(found: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15
