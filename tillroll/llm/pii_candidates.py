"""Candidate span generation and feature extraction for PII detection."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")

# Strict, high-confidence patterns. (*SKIP) doesn't change the matches; it avoids rescanning a long
# run from every character.
BASE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_NAME = r"[\w%+-]{1,64}+"
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
LOOSE_PATTERNS = {
    "email": regex.compile(
        rf"(?<![\w%+-]){_NAME}(?:{_DOT}{_NAME}){{0,3}}{_AT}{_NAME}(?:{_DOT}{_NAME}){{1,4}}",
        regex.I,
    ),
    "ip": regex.compile(
        r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])", regex.I
    ),
}
DIGIT_GROUP = regex.compile(r"\([0-9]+\)|\+?[0-9]+")
GROUP_SEPARATORS = ("", " ", "-", ".", "/", " - ")
MAX_GROUPS = 7
DIGIT_COUNTS = {"card": range(12, 20), "phone": range(7, 16)}

# Lines can be prefiltered: every candidate contains a match, and none crosses a line break.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[(]at[\])]| at \S+( dot | ?[\[(]dot|\.\S)|:[a-f]*:"
EMAIL_PREFILTER = regex.compile(
    r"@|[\[(]at[\])]| at [\w%+-]{1,64}+" + _DOT + r"\S", regex.I
)

CONTEXT_CHARACTERS = 32
# Context keywords for each PII kind. Those under "other" indicate non-PII numbers.
CUE_WORDS = {
    "email": "mail email write contact courriel correo",
    "ip": "ip host server client login from",
    "card": "card visa mastercard amex credit pay karte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
    "other": "order invoice isbn tracking serial version total price date id ref sku time mac",
}
_CUE_SETS = [set(words.split()) for words in CUE_WORDS.values()]
_WORD = regex.compile(r"\p{L}+")
_DIGITS = regex.compile(r"[0-9]+")
_DATE = regex.compile(
    r"(19|20)\d\d[-./][01]?\d[-./][0-3]?\d\b|[0-3]?\d[-./][0-3]?\d[-./](19|20)\d\d\b"
)


class Span(NamedTuple):
    """A code point range ``[start, end)``. Spans sort by start, then in ``PII_KINDS`` order."""

    start: int
    kind: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each base pattern that pass validation."""
    return sorted(span for span in _iter_base_matches(text) if _is_valid(span, text))


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans. Spans may overlap."""
    loose_spans = [
        Span(match.start(), PII_KINDS.index(kind), match.end())
        for kind, may_match in (
            ("email", EMAIL_PREFILTER.search(text)),
            ("ip", ":" in text),
        )
        if may_match
        for match in LOOSE_PATTERNS[kind].finditer(text, overlapped=True)
    ]
    return sorted({*_iter_base_matches(text), *loose_spans, *_iter_digit_runs(text)})


def features(span: Span, text: str) -> list[int]:
    """Extract a span's features: format, adjacent characters and distance to each cue word type."""
    value = text[span.start : span.end].lower()
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start].lower()
    after = text[span.end : span.end + 2]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    words = _WORD.findall(before)[::-1]
    return [
        span.kind,
        len(value),
        len(digits),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        max(map(len, groups)),
        min(map(len, groups)),
        len(set(digits)),
        digits.startswith("0"),
        value.startswith("+"),
        passes_luhn(digits),
        _is_valid(span, text),
        bool(_DATE.match(value)),
        len((_WORD.findall(value) or [""])[-1]),
        *map(
            value.count, (" ", "-", ".", "/", "(", "[", ":", "::", "@", " at ", "dot")
        ),
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:])),
        *[
            next((i for i, word in enumerate(words[:3]) if word in cues), 3)
            for cues in _CUE_SETS
        ],
    ]


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _iter_base_matches(text: str) -> Iterator[Span]:
    for kind, pattern in BASE_PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                yield Span(match.start(), PII_KINDS.index(kind), match.end())


def _is_valid(span: Span, text: str) -> bool:
    kind = PII_KINDS[span.kind]
    value = text[span.start : span.end]
    if not BASE_PATTERNS[kind].fullmatch(value):
        return False
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    if kind == "ip":
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _iter_digit_runs(text: str) -> Iterator[Span]:
    """Yield each run of adjacent digit groups whose digit count fits a card or phone number."""
    run: list[tuple[int, int]] = []
    end = 0
    for group in DIGIT_GROUP.finditer(text):
        if text[end : group.start()] not in GROUP_SEPARATORS:
            run = []
        run = [(group.start(), len(group[0].strip("+()"))), *run[: MAX_GROUPS - 1]]
        end, n_digits = group.end(), 0
        for start, group_length in run:
            n_digits += group_length
            for kind, valid_counts in DIGIT_COUNTS.items():
                if n_digits in valid_counts:
                    yield Span(start, PII_KINDS.index(kind), end)


def _character_class(character: str) -> int:
    """Rank an adjacent character by how strongly it suggests the value extends past the span."""
    if not character or character.isspace():
        return 0
    if character.isalnum():
        return 4 if character.isdigit() else 3
    return 2 if character in "+-./()" else 1
