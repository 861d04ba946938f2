"""Lenient HTML parser that extracts block-level elements and their text, since web pages are rarely well formed."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by role: text blocks, containers, and void elements (no end tag).
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figcaption caption address summary".split()
)
LIST_TAGS = frozenset("ul ol dl table thead tbody tfoot figure hgroup details".split())
_CONTAINER_TAGS = frozenset("div section article main header center".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Tags and class/id/role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_BLOCK_TAGS = frozenset(
    "nav aside footer form fieldset dialog menu".split()
)
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "button select label svg canvas audio video object".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer login masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo promotion recommended related replies reply share sidebar signup
    social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Class names with these prefixes describe the surrounding layout, not the element itself (e.g. "has-sidebar").
_LAYOUT_WORDS = frozenset(["has", "with", "no", "without", "tag", "category"])

_BLOCK_TAGS = TEXT_TAGS | LIST_TAGS | _CONTAINER_TAGS | _BOILERPLATE_BLOCK_TAGS

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}


@dataclass(eq=False, repr=False)
class Element:
    """A DOM node. ``label`` is the tag plus its class, id and role words; ``texts`` excludes text in child elements."""

    tag: str
    label: str
    parent: int
    is_aside: bool = False
    children: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0


class Page:
    """A parsed page: ``elements`` in document order, body first, and ``blocks`` as (element index, text) pairs."""

    def __init__(self, html: str):
        self.elements = [Element("body", "body", parent=-1)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [0]
        self._open_tags = Counter()
        self._pieces = []
        self._in_link = False
        position = 0
        for match in _MARKUP_RE.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        self._pieces.append(
            unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", raw)) if "&" in raw else raw
        )
        if self._in_link:
            self.elements[self._open[-1]].link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            text, self._pieces = " ".join("".join(self._pieces).split()), []
            if text:
                self.blocks.append((self._open[-1], text))
                self.elements[self._open[-1]].texts.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                current := self.elements[self._open[-1]].tag
            ) == "p" or current in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._push(tag, *_classify_element(tag, attributes))
        elif (
            tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
            and not attributes.endswith("/")
        ):
            label, is_boilerplate = _classify_element(tag, attributes)
            if (is_boilerplate and not self._open_tags["pre"]) or self._open_tags[tag]:
                self._end_block()
                self._push(tag, label, is_boilerplate)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                self._in_link = False
        elif tag in _BLOCK_TAGS or tag == "br":
            self._end_block()

    def _push(self, tag: str, label: str, is_boilerplate: bool) -> None:
        self.elements[self._open[-1]].children.append(len(self.elements))
        self.elements.append(Element(tag, label, self._open[-1], is_boilerplate))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's label and whether it is hidden or marked as boilerplate."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    tokenized_names = [
        [word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names
    ]
    words = {
        word
        for tokens in tokenized_names
        if tokens and tokens[0] not in _LAYOUT_WORDS
        for word in tokens
    }
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
    return " ".join([tag, *sorted(words)]), bool(
        tag in _BOILERPLATE_TAGS or hidden or words & _BOILERPLATE_WORDS
    )
