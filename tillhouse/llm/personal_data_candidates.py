"""Rule-based matching, candidate generation and feature extraction for PII detection."""

import ipaddress
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

# Texts that do not match this pattern (RE2 syntax) contain no spans and can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[({](?i:at)[\])}]| (?i:dot) "

# Strict patterns for standard formats. The lookbehinds do not affect the matches; they avoid
# rescanning a long run from each of its characters.
_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_PLAIN_EMAIL = regex.compile(
    rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_PLAIN_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_PLAIN_CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++")
_PLAIN_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose patterns, which also produce many false positives.
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_HAS_AT = re.compile(r"@|[\[({]at[\])}]| dot ", re.IGNORECASE)
_LOOSE_EMAIL = regex.compile(
    rf"(?<![\w.%+-])[\w.%+-]++(?: dot \w++){{0,3}}{_AT}[\w-]++(?:{_DOT}[\w-]++){{0,8}}",
    regex.IGNORECASE,
)
_LOOSE_IP = regex.compile(
    rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"
    r"|(?<![\w:])(?=[a-f:]{0,38}[0-9])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])",
    regex.IGNORECASE,
)
_ANY_DOT = re.compile(_DOT, re.IGNORECASE)
_DIGITS = re.compile(r"[0-9]+")
_DIGIT_GROUP_SEPARATOR = re.compile(r"[ ./-]|\) ?| ?\(|\)-")
_MAX_DIGIT_GROUPS = 6
_DIGIT_COUNTS = {CARD: range(13, 20), PHONE: range(7, 16)}

_DATE = re.compile(
    r"(19|20)\d\d([./-])[01]\d\2[0-3]\d|[0-3]?\d([./-])[0-3]?\d\3(19|20)\d\d"
)
_CONTEXT_CHARACTERS = 32
_LETTERS = re.compile(r"[^\W\d_]+")

# Context keywords for each PII kind, and negative keywords that suggest a non-PII value.
CONTEXT_KEYWORDS = (
    ("email", "mail", "contact", "write", "from", "correo", "courriel", "kontakt"),
    ("ip", "host", "address", "client", "server", "login", "adresse"),
    (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
)
NEGATIVE_CONTEXT_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "version",
        "build",
        "ref",
        "id",
    ),
    *("total", "price", "date", "timestamp", "sku", "rechnung", "commande", "pedido"),
)


class Span(NamedTuple):
    """A code point range ``[start, end)``, with ``kind`` as an index into ``KINDS``."""

    start: int
    kind: int
    end: int


def find_plain_spans(text: str) -> list[Span]:
    """Find valid PII in standard formats, using leftmost, non-overlapping matches per kind.

    Matches email addresses, IPv4 addresses, card numbers of 14 to 19 digits that pass the Luhn
    check, and phone numbers of 10 to 15 digits with a leading plus. Matches that fail validation
    are not searched for valid substrings.
    """
    rules = (
        (_PLAIN_EMAIL if "@" in text else None, bool),
        (_PLAIN_IP, _has_valid_octets),
        (
            _PLAIN_CARD,
            lambda value: 14 <= len(_extract_digits(value)) <= 19
            and passes_luhn(value),
        ),
        (_PLAIN_PHONE, lambda value: 10 <= len(_extract_digits(value)) <= 15),
    )
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        if pattern is not None
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield high-recall candidate spans, which may overlap.

    Candidates include obfuscated and internationalized email addresses, defanged and IPv6
    addresses, and every sequence of digit groups with as many digits as a card or phone number.
    """
    if _HAS_AT.search(text):
        for match in _LOOSE_EMAIL.finditer(text, overlapped=True):
            if _HAS_AT.search(match[0]):
                yield Span(match.start(), EMAIL, match.end())
    for match in _LOOSE_IP.finditer(text, overlapped=True):
        yield Span(match.start(), IP, match.end())
    digit_groups: deque[re.Match] = deque(maxlen=_MAX_DIGIT_GROUPS)
    for last in _DIGITS.finditer(text):
        if digit_groups and not _DIGIT_GROUP_SEPARATOR.fullmatch(
            text, digit_groups[0].end(), last.start()
        ):
            digit_groups.clear()
        digit_groups.appendleft(last)
        digit_count = 0
        for first in digit_groups:
            digit_count += first.end() - first.start()
            has_prefix = text.endswith(("+", "("), 0, first.start())
            include_prefix = has_prefix and (
                text[first.start() - 1] == "+" or first is not last
            )
            for kind, valid_counts in _DIGIT_COUNTS.items():
                if digit_count in valid_counts:
                    yield Span(first.start(), kind, last.end())
                    if include_prefix and kind == PHONE:
                        yield Span(first.start() - 1, kind, last.end())


def extract_features(text: str, span: Span) -> bytes:
    """Encode a candidate's format and context features as one byte each, capped at 255."""
    start, kind, end = span
    value = text[start:end]
    digits = _extract_digits(text[start:end])
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    segments = _ANY_DOT.split(value)
    before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    after = text[end : end + 2]
    context_words = _LETTERS.findall(before.lower())[:-4:-1]
    features = (
        kind,
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 10),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *map(value.count, " -./:+@"),
        value.count("(") + value.count("["),
        value.count("(") == value.count(")"),
        len(segments),
        len(segments[-1]) if segments[-1].isalpha() else 0,
        kind == CARD and passes_luhn(digits),
        kind == IP and _is_ip_address(".".join(segments)),
        _DATE.search(value) is not None,
        *map(_character_class, before[-2:].rjust(2) + after.ljust(2)),
        _keyword_proximity(context_words, CONTEXT_KEYWORDS[kind]),
        _keyword_proximity(context_words, NEGATIVE_CONTEXT_KEYWORDS),
    )
    return bytes(min(feature, 255) for feature in features)


def passes_luhn(value: str) -> bool:
    """Return whether the digits in ``value`` have a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _character_class(character: str) -> int:
    """Encode a character as 0 whitespace, 1 other symbol, 2 dot, 3 ``-/+``, 4 letter or 5 digit."""
    if character.isalnum():
        return 5 if character.isdigit() else 4
    if character in ".-/+":
        return 2 if character == "." else 3
    return 0 if character.isspace() else 1


def _keyword_proximity(words: list[str], keywords: tuple[str, ...]) -> int:
    """Score the nearest keyword in up to three words, from 3 (adjacent) to 0 (no keyword)."""
    return next(
        (3 - distance for distance, word in enumerate(words) if word in keywords), 0
    )


N_FEATURES = len(extract_features("0", Span(0, PHONE, 1)))
