"""Generate surrogate values that preserve an entity's type and format and are deterministic for a given key."""

from __future__ import annotations

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Sequence
from itertools import count

import regex

from deskmill.llm.entities import KEY_PREFIX, iban_remainder, luhn_sum, get_script
from deskmill.llm.names import FAMILY_NAMES, GENDERED_ENDINGS, GIVEN_NAMES

# A format can run out of unused values, so the surrogate may grow each time this many attempts fail.
ATTEMPTS_PER_LENGTH = 8
VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnpqrstvwxyz"
GROUPED_KINDS = ("card", "iban", "phone", "ssn")


class KeyedRandom:
    """An HMAC-SHA256 pseudorandom generator seeded by a key and a message, unpredictable without the key."""

    def __init__(self, key: bytes, message: str) -> None:
        self._seed = hmac.digest(key, message.encode(), "sha256")
        self._counter = count()

    def pick[T](self, options: Sequence[T]) -> T:
        """Return the next pseudorandom choice from ``options``."""
        block = hmac.digest(self._seed, next(self._counter).to_bytes(8), "sha256")
        return options[int.from_bytes(block) % len(options)]

    def digits(self, length: int) -> str:
        """Return a string of ``length`` pseudorandom decimal digits."""
        return "".join(self.pick(string.digits) for _ in range(length))

    def like(self, text: str) -> str:
        """Replace each digit with a random digit, and each letter with one of the same script and case."""
        return "".join(self.pick(_get_similar_letters(char)) for char in text)


def _get_similar_letters(char: str) -> Sequence[str]:
    for alphabet in (
        string.digits,
        VOWELS,
        CONSONANTS,
        VOWELS.upper(),
        CONSONANTS.upper(),
    ):
        if char in alphabet:
            return alphabet
    if not char.isalnum():
        return char
    candidates = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    char_class = unicodedata.category(char), get_script(char)
    return [
        other
        for other in candidates
        if (unicodedata.category(other), get_script(other)) == char_class
    ]


def generate_candidate(
    key: bytes, kind: str, value: str, gender: str, attempt: int
) -> str:
    """Generate an entity's candidate surrogate for the given ``attempt``, in the same canonical form as ``value``."""
    rng = KeyedRandom(key, f"{kind}\0{value}\0{attempt}")
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    match kind:
        case "given_name" | "family_name":
            return _generate_name(rng, kind, value, gender, extra_length)
        case "email":
            prefix, tld = value.rsplit(".", 1)
            return f"{rng.like(prefix)}{rng.digits(extra_length)}.{tld}"
        case "card":
            payload = value[0] + rng.digits(len(value) - 2)
            return payload + str(-luhn_sum(payload + "0") % 10)
        case "iban":
            account = rng.like(value[4:]) + rng.digits(extra_length)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "ipv4":
            ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
            octet_ranges = (
                range(256) if extra_length else ranges_by_width[len(part)]
                for part in value.split(".")
            )
            return ".".join(str(rng.pick(octet_range)) for octet_range in octet_ranges)
        case "ipv6":
            widths = [4] * 8 if extra_length else map(len, value.split(":"))
            groups = (
                "".join(rng.pick("123456789abcdef") for _ in range(width))
                for width in widths
            )
            return ipaddress.IPv6Address(":".join(groups)).compressed
        case "secret":
            return _generate_secret(rng, value) + rng.digits(extra_length)
        case _:
            return rng.pick("2345678") + rng.digits(len(value) - 1 + extra_length)


def _generate_secret(rng: KeyedRandom, value: str) -> str:
    for alphabet in (string.digits, "0123456789abcdef", "0123456789ABCDEF"):
        if not value.strip(alphabet):
            return "".join(rng.pick(alphabet) for _ in value)
    prefix = regex.match(f"(?:{KEY_PREFIX})?", value)[0]
    return prefix + rng.like(value[len(prefix) :])


def _generate_name(
    rng: KeyedRandom, kind: str, value: str, gender: str, num_prefixes: int
) -> str:
    """Pick a listed name of the same script and gender, prepending prefixes of other names once those run out."""
    if kind == "family_name":
        gender = next(
            (
                label
                for label, suffixes in GENDERED_ENDINGS.items()
                if value.endswith(suffixes)
            ),
            "any",
        )
        names = FAMILY_NAMES.get((get_script(value[0]), gender))
    else:
        names = GIVEN_NAMES.get(
            (
                get_script(value[0]),
                rng.pick(("female", "male")) if gender == "any" else gender,
            )
        )
    if not names:
        return rng.like(value + value[-1] * num_prefixes)
    return "".join(
        [*(rng.pick(names)[:3] for _ in range(num_prefixes)), rng.pick(names)]
    ).capitalize()


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format a surrogate to match the separators or capitalisation of the original ``mention``."""
    if kind in GROUPED_KINDS:
        chars = iter(surrogate)
        return "".join(
            [*(next(chars) if char.isalnum() else char for char in mention), *chars]
        )
    if kind == "email":
        cased = (
            new.upper() if old.isupper() else new
            for new, old in zip(surrogate, mention)
        )
        return "".join(cased) + surrogate[len(mention) :]
    return surrogate.upper() if kind != "secret" and mention.isupper() else surrogate
