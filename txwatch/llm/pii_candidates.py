"""Pattern recognizers that generate PII candidates, and the features used to score those candidates."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "birth_date")

# English, German, French and Spanish context keywords for each kind, and keywords that indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write to",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": ("ip", "ipv6", "host", "client", "address", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
    "national_id": (
        "ssn",
        "social security",
        "tax id",
        "passport",
        "ausweis",
        "passeport",
        "dni",
    ),
    "birth_date": (
        "born",
        "birthday",
        "date of birth",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "serial",
    "part",
    "isbn",
    "version",
    "build",
    "tracking",
    "total",
    "ref",
    "updated",
)
CONTEXT_CHARS = 32

# Every candidate contains a match of this pattern, and no candidate spans multiple lines.
PREFILTER_REGEX = r"[0-9@]|::|[\[({][Aa][Tt][\])}]|[ \[({][Dd][Oo][Tt][ \])}]"


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_card(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


class Recognizer(NamedTuple):
    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool] = bool


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    is_valid: bool


# Formats accepted without scoring if valid. `(*SKIP)` changes no match, but keeps matching linear-time on long runs.
STRICT = (
    Recognizer(
        "email",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
    ),
    Recognizer("ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ipv4),
    Recognizer("card", regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    Recognizer("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)

AT_REGEX = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
DOT_REGEX = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
EMAIL_PART_REGEX = r"[\w%+-]{1,64}+"


def _make_loose_recognizer(
    kind: str, pattern: str, is_valid: Callable[[str], bool] = bool
) -> Recognizer:
    return Recognizer(kind, regex.compile(rf"(?<!\w)(?:{pattern})(?!\w)"), is_valid)


# Formats with many false positives. They are matched at every position, so candidates can overlap.
LOOSE_RECOGNIZERS = (
    _make_loose_recognizer(
        "email",
        rf"(?i:{EMAIL_PART_REGEX}(?:{DOT_REGEX}{EMAIL_PART_REGEX}){{0,3}}{AT_REGEX}{EMAIL_PART_REGEX}(?:{DOT_REGEX}{EMAIL_PART_REGEX}){{1,4}})",
    ),
    _make_loose_recognizer("ip", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _is_ipv4),
    _make_loose_recognizer(
        "ip", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}", _is_ipv6
    ),
    _make_loose_recognizer(
        "card",
        r"[0-9]{12,19}|[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})",
        _is_card,
    ),
    _make_loose_recognizer(
        "phone",
        r"(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        _is_phone,
    ),
    _make_loose_recognizer(
        "phone",
        r"(?:\(0[0-9]{1,4}\) ?|0[0-9]{1,4}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}",
        _is_phone,
    ),
    _make_loose_recognizer(
        "phone", r"[0-9]{9,12}|[0-9]{3}(?:[ -][0-9]{2,4}){1,3}", _is_phone
    ),
    _make_loose_recognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        lambda iban: iban_remainder(iban) == 1,
    ),
    _make_loose_recognizer(
        "national_id",
        r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}|[A-Z]{1,2}[0-9]{7,8}|[0-9]{8}[A-Z]",
    ),
    _make_loose_recognizer(
        "birth_date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}",
    ),
    _make_loose_recognizer(
        "birth_date",
        r"[0-9]{1,2}\.? \p{L}{3,10} [0-9]{4}|\p{Lu}\p{L}{2,9} [0-9]{1,2}, [0-9]{4}",
    ),
)


def _compile_keyword_pattern(keywords: tuple[str, ...]) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(map(re.escape, keywords))})\b")


CONTEXT_KEYWORD_PATTERNS = {
    kind: _compile_keyword_pattern(keywords)
    for kind, keywords in CONTEXT_KEYWORDS.items()
}
NEGATIVE_KEYWORD_PATTERN = _compile_keyword_pattern(NEGATIVE_KEYWORDS)
PREFILTER_PATTERN = regex.compile(PREFILTER_REGEX)


def find_candidates(text: str) -> tuple[list[Candidate], list[Candidate]]:
    """Return the strict matches (leftmost and non-overlapping per kind) and the remaining candidates to score."""
    strict_matches = []
    loose_matches = {}
    line_end = 0
    while hit := PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, hit.start()) + 1
        next_newline = text.find("\n", hit.start())
        line_end = len(text) if next_newline < 0 else next_newline
        for kind, pattern, is_valid in STRICT:
            matches = pattern.finditer(text, line_start, line_end)
            strict_matches += (
                Candidate(kind, *match.span(), True)
                for match in matches
                if is_valid(match[0])
            )
        for kind, pattern, is_valid in LOOSE_RECOGNIZERS:
            for match in pattern.finditer(text, line_start, line_end, overlapped=True):
                loose_matches[Candidate(kind, *match.span(), is_valid(match[0]))] = None
    strict_set = set(strict_matches)
    return strict_matches, [
        candidate for candidate in loose_matches if candidate not in strict_set
    ]


def extract_features(text: str, candidate: Candidate) -> list[float]:
    """Return a candidate's features: format, adjacent characters, and distances to context and negative keywords."""
    kind, start, end, is_valid = candidate
    value = text[start:end]
    prefix = text[max(0, start - CONTEXT_CHARS) : start].lower()
    suffix = text[end : end + 2]
    digits = extract_digits(value)
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]

    def get_keyword_distance(pattern: re.Pattern) -> int:
        return min(
            (len(prefix) - match.end() for match in pattern.finditer(prefix)),
            default=CONTEXT_CHARS,
        )

    shape = (
        len(value),
        len(digits),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        int(digits[:1] or -1),
    )
    punctuation = (
        *map(value.count, " -.:@"),
        sum(map(value.count, "([{")),
        len(re.split(r"\W", value)[-1]),
    )
    follows_number = re.search(r"[0-9)][ .:/-]?$", prefix[-2:])
    precedes_number = re.match(" [0-9]", suffix)
    starts_mid_token = re.search(r"(?:\w[.+-]|:|dot\W{1,2})$", prefix[-5:])
    ends_mid_token = re.match(r"[.:/-]\w", suffix)
    return [
        *(kind == other for other in PII_KINDS),
        is_valid,
        *shape,
        *punctuation,
        *map(bool, (follows_number, precedes_number, starts_mid_token, ends_mid_token)),
        get_keyword_distance(CONTEXT_KEYWORD_PATTERNS[kind]),
        get_keyword_distance(NEGATIVE_KEYWORD_PATTERN),
    ]
