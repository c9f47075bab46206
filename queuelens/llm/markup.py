"""Convert HTML to lines of plain text, using blank lines to preserve the page layout."""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q ruby s samp
    small span strike strong sub sup svg time tt u var wbr""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg template".split()
)
_CONTAINER_TAGS = frozenset("article center div header main section table td".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
_PAGE_ROOT_TAGS = frozenset("html body main".split())

# Keywords in class names, ids and ARIA roles that commonly indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar signup social sponsor sponsored subscribe widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Modifiers indicating that a name describes the layout rather than the element, as in "has-sidebar".
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{"|".join(_RAW_TEXT_TAGS.split())})(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <[!?][^>]*+>?
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python's int() rejects strings with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


class Line(NamedTuple):
    """A text block with its link character count and metadata about its enclosing elements.

    ``article`` and ``content`` are the 1-based indices of the outermost article and main-content elements, or 0 if none.
    ``depth`` is the number of enclosing containers, and ``path`` is a hash of their tags and classes.
    """

    text: str = ""
    linked: int = 0
    article: int = 0
    content: int = 0
    depth: int = 0
    path: int = 0
    is_headline: bool = False


class _Element(NamedTuple):
    name: str = ""
    role: str = "plain"
    attributes: str = ""
    depth: int = 0
    path: int = 0


def strip_markup(page: str) -> list[Line]:
    """Return one line per text block, plus an empty line for each container tag outside an article.

    Text in scripts, styles, hidden elements and boilerplate is dropped. Missing and unmatched end tags are tolerated.
    """
    parser, position = _MarkupParser(), 0
    for token in _TOKEN.finditer(page):
        parser.add(page[position : token.start()])
        position = token.end()
        if token["closing"]:
            parser.close(token["name"].lower())
        elif token["name"]:
            parser.open(token["name"].lower(), token["attributes"])
    parser.add(page[position:])
    parser.end_line()
    return parser.lines


class _MarkupParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.linked = 0
        self.stack = [_Element()]
        self.wrappers: list[int] = []
        self.last_holder = None
        self.names = Counter()
        self.roles = Counter()
        self.entered = Counter()

    def add(self, text: str) -> None:
        if text and not self.roles["furniture"]:
            self.parts.append(
                html.unescape(
                    _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            )
            if self.roles["link"]:
                self.linked += len(" ".join(self.parts[-1].split()))

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _IMPLICITLY_CLOSED_TAGS:
            open_blocks = (
                open_tag
                for open_tag, *_ in self.stack[:-9:-1]
                if open_tag not in _INLINE_TAGS
            )
            if next(open_blocks, None) == tag:
                self.close(tag)
        self.end_line(tag)
        # Ancestors of the main element, such as a page-wide form, are not boilerplate.
        while tag == "main" and self.roles["furniture"]:
            self.close(self.stack[-1].name)
        if (
            tag == "h1"
            and self.is_marked()
            and len(self.wrappers) == self.roles["furniture"]
        ):
            self.free_wrappers()
        if (
            tag not in _VOID_TAGS
            and not raw_attrs.endswith(('"/', "'/", " /"))
            and raw_attrs != "/"
        ):
            self.enter(tag, raw_attrs)

    def enter(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        words = (
            _extract_attribute_words(attrs)
            if attrs and tag not in _PAGE_ROOT_TAGS
            else set()
        )
        role, (*_, depth, path) = self.role_of(tag, attrs, words), self.stack[-1]
        if tag in _CONTAINER_TAGS:
            depth = depth + 1
            path = hash((path, tag, attrs.get("class")))
        if (
            role == "furniture"
            and _may_wrap_page(tag, words)
            and not _is_hidden(attrs)
            and not self.is_marked()
        ):
            self.wrappers.append(len(self.stack))
        self.stack.append(_Element(tag, role, raw_attrs, depth, path))
        self.entered[role] += not self.roles[role]
        self.names[tag] += 1
        self.roles[role] += 1

    def free_wrappers(self) -> None:
        """A form or sidebar layout that turns out to hold the article and its headline is no furniture either."""
        while self.wrappers:
            index = self.wrappers.pop()
            self.stack[index] = self.stack[index]._replace(role="plain")
            self.roles.update(furniture=-1, plain=1)

    def close(self, tag: str) -> None:
        self.end_line(tag)
        target_count = self.names[tag] - 1
        while self.names[tag] > target_count >= 0:
            element = self.stack.pop()
            self.names[element.name] -= 1
            self.roles[element.role] -= 1
            if self.wrappers and self.wrappers[-1] == len(self.stack):
                self.wrappers.pop()

    def end_line(self, tag: str = "") -> None:
        if tag in _INLINE_TAGS:
            return
        current = self.stack[-1]
        if text := " ".join("".join(self.parts).split()):
            container = (
                (len(self.stack), current) if current.name in _CONTAINER_TAGS else None
            )
            # Treat consecutive identical containers that hold text directly as paragraphs.
            if (
                container
                and container == self.last_holder
                and not any(line.text for line in self.lines[-2:])
            ):
                del self.lines[-2:]
            region_ids = (
                self.entered[role] if self.roles[role] else 0
                for role in ("article", "content")
            )
            self.lines.append(
                Line(
                    text,
                    self.linked,
                    *region_ids,
                    current.depth,
                    current.path,
                    self.names["h1"] > 0,
                )
            )
            self.last_holder = container
        self.parts, self.linked = [], 0
        if (
            tag in _CONTAINER_TAGS
            and not self.roles["article"]
            and not self.roles["furniture"]
        ):
            self.lines.append(Line(depth=current.depth))

    def is_marked(self) -> bool:
        return self.roles["article"] > 0 or self.roles["content"] > 0

    def role_of(self, tag: str, attrs: dict[str, str], words: set[str]) -> str:
        is_page_header = "header" in (tag, *words) and not self.is_marked()
        if (
            tag in _BOILERPLATE_TAGS
            or words & _BOILERPLATE_WORDS
            or is_page_header
            or (_is_hidden(attrs) and tag not in _PAGE_ROOT_TAGS)
        ):
            return "furniture"
        if tag == "article":
            return "article"
        if tag == "main" or (tag in _CONTAINER_TAGS and words & _CONTENT_WORDS):
            return "content"
        return "link" if tag == "a" and "href" in attrs else "plain"


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )


def _may_wrap_page(tag: str, words: set[str]) -> bool:
    """Check for a form or a container like "layout sidebar-left", which some sites use to wrap the whole page."""
    matched = words & _BOILERPLATE_WORDS
    return (
        not matched
        if tag == "form"
        else tag in _CONTAINER_TAGS and matched == {"sidebar"} and matched != words
    )


def _extract_attribute_words(attrs: dict[str, str]) -> set[str]:
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    word_sets = (
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}
        for label in labels
    )
    return {word for words in word_sets if not words & _LAYOUT_WORDS for word in words}
