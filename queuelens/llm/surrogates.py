"""Generate keyed surrogates that preserve an entity's type, script, gender and format.

An entity is identified by an HMAC digest of its canonical value and a shape that retains only its format. The surrogate
is derived deterministically from those two, so no table needs to store the original value.
"""

import hmac
import random
import string
import unicodedata
from typing import NamedTuple

from queuelens.llm.entities import iban_remainder, get_unicode_script
from queuelens.llm.person_names import (
    FAMILY_NAME_SUFFIXES,
    GIVEN_NAME_SUFFIXES,
    GIVEN_NAMES,
    LETTERS_BY_SCRIPT,
)

_NAME_KINDS = ("given_name", "family_name")
_NUMBER_KINDS = ("phone", "card", "ssn", "iban")
_LOWER_CASE_ALPHABETS = (
    string.ascii_lowercase,
    "абвгдежзиклмнопрстуфхцчшэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_ALPHABETS = {
    (get_unicode_script(alphabet[0]), unicodedata.category(alphabet[0])): alphabet
    for alphabet in (
        string.digits,
        *_LOWER_CASE_ALPHABETS,
        *map(str.upper, _LOWER_CASE_ALPHABETS),
    )
}
_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
_ATTEMPTS_PER_LENGTH = 4


class Entity(NamedTuple):
    """The type, digest and format of a detected value. The value itself is not stored."""

    kind: str
    digest: bytes
    shape: str


def resolve_entity(key: bytes, kind: str, gender: str, mention: str) -> Entity:
    """Resolve a mention to its entity. Mentions that differ only in case or number separators share an entity."""
    value = _canonicalise(kind, mention)
    if kind in _NAME_KINDS:
        shape = f"{_get_alphabet(value[0])[0]} {gender}"
    elif kind == "ipv6":
        shape = ":".join("0" * len(group) for group in value.split(":"))
    else:
        prefix_length = {"card": 1, "iban": 2}.get(kind, 0)
        shape = value[:prefix_length] + "".join(
            _get_alphabet(character)[0] for character in value[prefix_length:]
        )
    return Entity(kind, fingerprint(key, kind, value), shape)


def fingerprint(key: bytes, kind: str, value: str) -> bytes:
    """Return the HMAC of a real or surrogate value. Given and family names can be confused, so they share a namespace."""
    namespace = "name" if kind in _NAME_KINDS else kind
    return hmac.digest(
        key, f"{namespace} {_canonicalise(kind, value)}".encode(), "sha256"
    )[:16]


def generate_surrogate(key: bytes, entity: Entity, attempt: int) -> str:
    """Generate the entity's canonical surrogate for this attempt. The format widens after repeated collisions."""
    kind, digest, shape = entity
    rng = random.Random(
        hmac.digest(key, digest + f"{kind} {shape} {attempt}".encode(), "sha256")
    )
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind in _NAME_KINDS:
        return _generate_name(rng, kind, *shape.split(), attempt)
    if kind == "ipv4":
        octet_ranges = (
            range(1, 255) if extra_length else _OCTETS_BY_WIDTH[len(octet)]
            for octet in shape.split(".")
        )
        return ".".join(str(rng.choice(values)) for values in octet_ranges)
    if kind == "ipv6":
        widths = (
            4 if extra_length and group else len(group) for group in shape.split(":")
        )
        return ":".join(
            "".join(rng.choices("0123456789abcdef", k=width)) for width in widths
        )
    if kind == "card":
        digits = shape[0] + _generate_from_shape(rng, shape[1:-1])
        luhn_sum = sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return f"{digits}{-luhn_sum % 10}"
    if kind == "iban":
        account = _generate_from_shape(rng, shape[4:])
        return (
            f"{shape[:2]}{98 - iban_remainder(f'{shape[:2]}00{account}'):02}{account}"
        )
    if kind == "phone":
        return rng.choice(_get_alphabet(shape[0])[2:]) + _generate_from_shape(
            rng, shape[0] * extra_length + shape[1:]
        )
    return _generate_from_shape(
        rng, next(filter(str.isalnum, shape), "a") * extra_length + shape
    )


def apply_original_format(kind: str, mention: str, surrogate: str) -> str:
    """Apply the original mention's separators and capitalisation to a canonical surrogate."""
    if kind in _NAME_KINDS:
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if kind in ("ipv4", "secret"):
        return surrogate
    if kind in _NUMBER_KINDS:
        characters = iter(surrogate)
        surrogate = "".join(
            [
                *(next(characters) if old.isalnum() else old for old in mention),
                *characters,
            ]
        )
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(mention.ljust(len(surrogate)), surrogate)
    )


def _canonicalise(kind: str, value: str) -> str:
    if kind == "secret":
        return value
    return (
        "".join(filter(str.isalnum, value)) if kind in _NUMBER_KINDS else value
    ).lower()


def _get_alphabet(character: str) -> str:
    """Return replacement characters of the same Unicode script and category. Non-alphanumerics map to themselves."""
    if not character.isalnum():
        return character

    def get_script_and_category(char: str) -> tuple[str, str]:
        return get_unicode_script(char), unicodedata.category(char)

    target = get_script_and_category(character)
    block_start = ord(character) & ~127
    candidates = (
        char
        for char in map(chr, range(block_start, block_start + 128))
        if get_script_and_category(char) == target
    )
    return _ALPHABETS.get(target) or "".join(candidates)


def _generate_from_shape(rng: random.Random, shape: str) -> str:
    return "".join(rng.choice(_get_alphabet(character)) for character in shape)


def _generate_name(
    rng: random.Random, kind: str, letter: str, gender: str, attempt: int
) -> str:
    """Pick a real given name on the first attempt; otherwise build a name from syllables and a gendered suffix."""
    script = get_unicode_script(letter)
    num_syllables = 2 + attempt // _ATTEMPTS_PER_LENGTH
    if kind == "given_name" and attempt == 0 and (script, gender) in GIVEN_NAMES:
        return rng.choice(GIVEN_NAMES[script, gender]).lower()
    consonants, vowels = LETTERS_BY_SCRIPT.get(script) or [_get_alphabet(letter)] * 2
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(num_syllables)
    )
    suffix = rng.choice(
        (GIVEN_NAME_SUFFIXES if kind == "given_name" else FAMILY_NAME_SUFFIXES).get(
            (script, gender), [""]
        )
    )
    return stem + rng.choice(consonants) * (suffix[:1] not in consonants) + suffix
