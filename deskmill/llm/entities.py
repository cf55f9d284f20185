"""Detect personally identifiable information (PII) and secrets in text."""

from __future__ import annotations

import ipaddress
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from deskmill.llm.names import GIVEN_NAMES, TITLES

# API key prefixes used by common public services.
KEY_PREFIX = (
    r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_(?:live|test)_|sk-"
)
SECRET_NAME = r"passw(?:or)?d|pwd|secret|token|(?:api|access)[_-]?key"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
NAME = r"\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?|\p{Lu}['’]\p{Lu}\p{Ll}+"
GENDER_BY_GIVEN_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
PERSON_PATTERN = regex.compile(
    rf"\b(?:(?P<title>\L<titles>)\.? (?:(?P<given>{NAME}) )?|(?P<given>\L<given>) )"
    rf"(?:\p{{Lu}}\. |(?P<given>\L<given>) )?(?P<family>(?!\L<titles>\b)(?:{NAME}))\b",
    titles=list(GENDER_BY_TITLE),
    given=list(GENDER_BY_GIVEN_NAME),
)
# Uses RE2 syntax. Text that fails this prefilter cannot match `DETECTION_RULES` or `PERSON_PATTERN`.
PII_PREFILTER_PATTERN = rf"[0-9@:=]|{KEY_PREFIX}|(?:{'|'.join([*GENDER_BY_GIVEN_NAME, *GENDER_BY_TITLE])})\.? \p{{Lu}}"


class Mention(NamedTuple):
    """A text span that refers to an entity. All surface forms of an entity share the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = "any"


class DetectionRule(NamedTuple):
    """A rule that detects an entity in capture group 1, if the text contains ``cue`` and the value is valid."""

    kind: str
    cue: str
    pattern: regex.Pattern
    canonical: Callable[[str], str]
    is_valid: Callable[[str], bool] = bool


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << idx % 2, 10))
            for idx, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _normalize_ipv6(written: str) -> str:
    try:
        return (
            ipaddress.IPv6Address(written).compressed
            if len(_strip_non_alphanumeric(written)) >= 5
            else ""
        )
    except ValueError:
        return ""


def _compile_ascii(pattern: str) -> regex.Pattern:
    return regex.compile(pattern, regex.ASCII)


# Earlier rules take precedence when matches overlap.
DETECTION_RULES = (
    DetectionRule(
        "secret", "", _compile_ascii(rf"\b((?:{KEY_PREFIX})[\w-]{{16,}})"), str
    ),
    DetectionRule(
        "secret",
        "",
        _compile_ascii(
            rf"""(?i)(?:{SECRET_NAME})["']? ?[=:] ?["']?([^\s"',;]{{6,}}(?<!\.))"""
        ),
        str,
        lambda value: not value.isalpha()
        and bool(_strip_non_alphanumeric(value))
        or len(_strip_non_alphanumeric(value)) >= 16,
    ),
    DetectionRule(
        "email",
        "@",
        regex.compile(r"(?<![\w.%+-])([\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,})"),
        str.lower,
    ),
    DetectionRule(
        "iban",
        "",
        _compile_ascii(r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b"),
        _strip_non_alphanumeric,
        lambda value: iban_remainder(value) == 1,
    ),
    DetectionRule(
        "card",
        "",
        _compile_ascii(
            r"\b([2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}))\b"
        ),
        _strip_non_alphanumeric,
        lambda value: luhn_sum(value) == 0,
    ),
    DetectionRule(
        "ipv4",
        "",
        _compile_ascii(rf"\b(?<!\d\.)((?:{OCTET}\.){{3}}{OCTET})\b(?!\.\d)"),
        str,
    ),
    DetectionRule(
        "ipv6",
        ":",
        _compile_ascii(
            r"(?<![\w:])((?:[\dA-Fa-f]{0,4}:){2,7}[\dA-Fa-f]{1,4})(?![\w:])"
        ),
        _normalize_ipv6,
    ),
    DetectionRule(
        "ssn",
        "-",
        _compile_ascii(r"\b(?<!-)(\d{3}-\d\d-\d{4})\b(?!-\d)"),
        _strip_non_alphanumeric,
    ),
    # Exclude the country code from the mention, so a number resolves to the same entity with or without it.
    DetectionRule(
        "phone",
        "",
        _compile_ascii(r"(?<!\w)((?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4})\b"),
        _strip_non_alphanumeric,
    ),
    DetectionRule(
        "phone",
        "+",
        _compile_ascii(
            r"(?<!\w)\+(?:[17]|\d{2,3}\b|\d\d)[ .-]?(\(?\d(?:\)?[ .-]?\d){6,11})\b"
        ),
        _strip_non_alphanumeric,
    ),
)


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping entity mentions in a text, sorted by position."""
    covered_mask, mentions = bytearray(len(text)), []
    for mention in (*_find_structured_mentions(text), *_find_person_mentions(text)):
        if covered_mask.find(1, mention.start, mention.end) < 0:
            covered_mask[mention.start : mention.end] = b"\1" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for rule in DETECTION_RULES:
        for match in rule.pattern.finditer(text) if rule.cue in text else ():
            if rule.is_valid(value := rule.canonical(match[1])):
                yield Mention(*match.span(1), rule.kind, value)


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Find names that start with a known given name or title, then yield every occurrence of each name part."""
    name_parts = {}
    for match in PERSON_PATTERN.finditer(text):
        for given_name in match.captures("given"):
            gender = (
                GENDER_BY_GIVEN_NAME.get(given_name) or GENDER_BY_TITLE[match["title"]]
            )
            name_parts.setdefault(
                given_name.lower(), ("given_name", given_name, gender)
            )
        name_parts.setdefault(
            match["family"].lower(), ("family_name", match["family"], "any")
        )
    if name_parts:
        part_by_spelling = {
            spelling: part
            for part in name_parts.values()
            for spelling in (part[1], part[1].upper())
        }
        for match in regex.finditer(
            r"\b\p{Lu}(?:['’](?=\p{Lu}))?\p{L}+(?:-\p{Lu}\p{L}+)?\b", text
        ):
            if match[0] in part_by_spelling:
                yield Mention(*match.span(), *part_by_spelling[match[0]])


def get_script(letter: str) -> str:
    """Return a letter's script, taken from the first word of its Unicode name."""
    return unicodedata.name(letter, "LATIN").split()[0]
