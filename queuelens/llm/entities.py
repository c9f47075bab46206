"""Detect personally identifiable information (PII) and secrets in text."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from queuelens.llm.person_names import (
    FAMILY_NAME_SUFFIXES,
    GIVEN_NAMES,
    TITLES,
    UNKNOWN,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEXTETS = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4})"
_COUNTRY_CODE = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_NUMBER_START = r"(?<!\w|\d[.-])"
_SECRET_WORDS = "passw(?:or)?d|pwd|secret|token|(?:api|access)[_-]?key"
_KEY_PREFIXES = (
    "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abpr]-|sk[_-](?:live|test)[_-]"
)

# (entity kind, cheap RE2 prefilter, full pattern), in order of precedence. Only the ``value`` group is replaced.
# The rest of the match (top-level domain, country code or key prefix) identifies the format, not the person.
_PATTERNS = (
    (
        "email",
        "@",
        r"(?<![\w.+%-])(?P<value>[\w.+%-]++@[\w-]+(?:\.[\w-]+)*)\.\p{L}{2,}",
    ),
    (
        "secret",
        "PRIVATE KEY-",
        r"PRIVATE KEY-----\s*+(?P<value>[A-Za-z0-9+/]{16}[A-Za-z0-9+/=\s]*+)-----END",
    ),
    ("secret", "Bearer ", r"(?a)\bBearer (?=\S*\d)(?P<value>\w[\w.~+/-]{18,}\w)"),
    ("secret", "eyJ", r"(?a)(?<![\w-])eyJ(?P<value>[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++)"),
    (
        "secret",
        _KEY_PREFIXES,
        rf"\b(?:{_KEY_PREFIXES})(?P<value>[A-Za-z0-9][A-Za-z0-9_-]{{15,}})",
    ),
    (
        "secret",
        f"(?i){_SECRET_WORDS}",
        rf"""(?i)(?:{_SECRET_WORDS})["']? ?(?:= ?["']?|: ?(?:["']|(?=\S*\d)))(?P<value>\w[^\s"',;&]{{4,}}\w)""",
    ),
    (
        "iban",
        r"[A-Z]{2}\d\d",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    ),
    (
        "card",
        r"\d{4}[ -]?\d{4}",
        rf"(?a){_NUMBER_START}(?P<value>[2-6]\d{{3}}([ -]?)(?:\d{{4}}\2\d{{4}}\2\d{{4}}|\d{{6}}\2\d{{5}}))(?!\d)",
    ),
    (
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        rf"(?a){_NUMBER_START}(?P<value>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)",
    ),
    (
        "ipv6",
        r"(?i):[0-9a-f]{1,4}:",
        rf"(?i)(?<![\w:])(?P<value>{_HEXTETS}{{7}}|{_HEXTETS}{{1,5}}::{_HEXTETS}{{0,4}})(?!:?\w)",
    ),
    ("ssn", r"\d-\d\d-\d", rf"{_NUMBER_START}(?P<value>\d{{3}}-\d\d-\d{{4}})(?!-?\d)"),
    (
        "phone",
        r"\p{Nd}{3}[ .-]\p{Nd}{4}",
        rf"(?:(?<=\b1[.-]?)|{_NUMBER_START})(?P<value>(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})(?!\d)",
    ),
    (
        "phone",
        r"\+\p{Nd}",
        rf"(?<!\w){_COUNTRY_CODE}[ .(-]{{0,2}}(?P<value>\d(?:[ .()-]{{0,2}}\d){{6,12}})(?!\d)",
    ),
)
_DETECTORS = [
    (kind, prefilter, regex.compile(pattern)) for kind, prefilter, pattern in _PATTERNS
]

_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_GENDER_BY_GIVEN_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_NAME_HINT = rf"(?:(?:{'|'.join(_GENDER_BY_TITLE)})\.?|{'|'.join(_GENDER_BY_GIVEN_NAME)}) \p{{Lu}}"
_NAME_PART = r"(?:\p{Lu}['’])?(?P<part>\p{Lu}\p{Ll}[\p{L}\p{M}]*)"
_FULL_NAME = regex.compile(
    r"\b(?:(?:(?P<title>\L<titles>)\.? )+|(?=\L<given> \p{Lu}))"
    rf"{_NAME_PART}(?:(?: \p{{Lu}}\.)?[ -]{_NAME_PART}){{0,2}}",
    titles=list(_GENDER_BY_TITLE),
    given=list(_GENDER_BY_GIVEN_NAME),
)
_CAPITALISED = regex.compile(r"\b\p{Lu}[\p{L}\p{M}]+")


class Mention(NamedTuple):
    """A detected entity: its ``start`` and ``end`` code point offsets, its kind and, for names, its gender."""

    start: int
    end: int
    kind: str
    gender: str = UNKNOWN


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and sorted, non-overlapping mentions for each text that has any."""
    prefilters = [*(prefilter for _, prefilter, _ in _DETECTORS), _NAME_HINT]
    row_indices = np.flatnonzero(
        _regex_match_mask(
            texts, "|".join(f"(?:{prefilter})" for prefilter in prefilters)
        )
    )
    candidates = texts.take(row_indices)
    for row_index, text, *prefilter_hits in zip(
        row_indices.tolist(),
        candidates.to_pylist(),
        *(_regex_match_mask(candidates, prefilter) for prefilter in prefilters),
    ):
        mentions, masked_text = [], text
        for (kind, _, pattern), prefilter_hit in zip(_DETECTORS, prefilter_hits):
            if prefilter_hit:
                matches = (
                    match
                    for match in pattern.finditer(masked_text)
                    if kind != "iban" or _is_valid_iban(match["value"])
                )
                new_mentions = [
                    Mention(*match.span("value"), kind) for match in matches
                ]
                masked_text = replace_mentions(
                    masked_text,
                    new_mentions,
                    ["\0" * (end - start) for start, end, *_ in new_mentions],
                )
                mentions += new_mentions
        if prefilter_hits[-1]:
            mentions += _find_name_mentions(masked_text)
        if mentions:
            yield row_index, text, sorted(mentions)


def replace_mentions(
    text: str, mentions: list[Mention], replacements: list[str]
) -> str:
    """Return the text with each mention replaced. ``mentions`` must be sorted by position."""
    parts, position = [], 0
    for mention, replacement in zip(mentions, replacements):
        parts += text[position : mention.start], replacement
        position = mention.end
    return "".join([*parts, text[position:]])


def get_unicode_script(character: str) -> str:
    """Return the first word of the character's Unicode name, such as LATIN or CYRILLIC."""
    return unicodedata.name(character, "").partition(" ")[0]


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 checksum of an IBAN without spaces. A valid IBAN gives 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_valid_iban(value: str) -> bool:
    return iban_remainder(value.replace(" ", "")) == 1


def _regex_match_mask(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _find_name_mentions(text: str) -> list[Mention]:
    """Find names that follow a title or start with a known given name, plus all other mentions of their parts."""
    labels_by_part = {}
    for match in _FULL_NAME.finditer(text):
        *given_names, last_name = match.captures("part")
        title_gender = (
            _GENDER_BY_TITLE[match.captures("title")[0]] if match["title"] else UNKNOWN
        )
        if not given_names and last_name in _GENDER_BY_GIVEN_NAME:
            given_names, last_name = [last_name], None
        for index, part in enumerate(
            [*given_names, last_name] if last_name else given_names
        ):
            if part in _GENDER_BY_GIVEN_NAME or (index == 0 and given_names):
                labels_by_part.setdefault(
                    part.lower(),
                    ("given_name", _GENDER_BY_GIVEN_NAME.get(part, title_gender)),
                )
            else:
                genders = (
                    gender
                    for (_, gender), suffixes in FAMILY_NAME_SUFFIXES.items()
                    if part.endswith(suffixes)
                )
                labels_by_part.setdefault(
                    part.lower(), ("family_name", next(genders, UNKNOWN))
                )
    words = _CAPITALISED.finditer(text) if labels_by_part else ()
    return [
        Mention(*word.span(), *labels_by_part[word[0].lower()])
        for word in words
        if word[0].lower() in labels_by_part
    ]
