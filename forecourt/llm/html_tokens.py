"""Parse HTML into a tree of block elements and text blocks, dropping elements whose markup indicates boilerplate.

Inline tags are flattened into their text, missing end tags are inferred, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Nesting depth is capped, as in browsers. Deeper tags only separate text blocks, and their text is kept.
_MAX_DEPTH = 100

_TOKEN = re.compile(
    r"<(?:(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncates long references: Python rejects integers with thousands of digits, and code points have at most seven.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_TEXTLESS_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_SEPARATOR_TAGS = frozenset("body br head hr html".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies foot "
    "footer menu modal nav navbar navigation newsletter notice popup promo related replies reply share side sidebar "
    "social sponsor sponsored subscribe widget".split()
)
_HEADER_WORDS = frozenset({"header", "masthead"})
# Prefixes of classes that describe a state or topic rather than the element's purpose.
_MODIFIER_PREFIXES = ("has-", "is-", "with-", "no-", "tag-", "category-")


class Block(NamedTuple):
    """The text between two block tags, with its position in the page and the number of characters inside links."""

    position: int
    text: str
    link_chars: int


@dataclass
class Element:
    """An HTML element and its children. ``name`` is its first class or its id, with digits removed."""

    tag: str
    name: str = ""
    furniture: bool = False
    suspect: bool = False
    children: list[Element | Block] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)


def parse(html: str) -> Element:
    """Parse a page and return its root element. Accepts any string, including malformed HTML."""
    builder, offset = _TreeBuilder(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > offset:
            builder.text(html[offset : token.start()])
        offset = token.end()
        _, slash, tag, attributes = token.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[offset:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body")]
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.blocks = 0

    def text(self, raw: str) -> None:
        self.pieces.append(
            unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        if self.in_link:
            self.link_chars += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TEXTLESS_TAGS:
            return
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        element = self._describe(tag, attributes)
        if tag in _INLINE_TAGS and not (
            element.furniture or element.suspect or tag == self.open[-1].tag
        ):
            return
        self._end_block()
        if tag in _SEPARATOR_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        while tag not in _INLINE_TAGS and self.open[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()
        if len(self.open) < _MAX_DEPTH:
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS or tag == "a":
            self.in_link = False
        depth = next(
            (i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag),
            None,
        )
        if depth or tag not in _INLINE_TAGS:
            self._end_block()
        while depth and len(self.open) > depth:
            self._close()

    def finish(self) -> Element:
        self._end_block()
        while len(self.open) > 1:
            self._close()
        return self.open[0]

    def _describe(self, tag: str, attributes: str) -> Element:
        attrs = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        names = [
            n
            for n in f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
            if not n.startswith(_MODIFIER_PREFIXES)
        ]
        words = {tag, *re.findall("[a-z]+", " ".join(names))}
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_likely_boilerplate = (
            tag == "form"
            or (words & _BOILERPLATE_WORDS and not self._inside("pre"))
            or (words & _HEADER_WORDS and not self._inside("article", "main"))
        )
        is_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or attrs.get("role") in _BOILERPLATE_ROLES
        )
        return Element(
            tag,
            re.sub("[0-9]+", "", names[0]) if names else "",
            is_boilerplate,
            bool(is_likely_boilerplate),
        )

    def _inside(self, *tags: str) -> bool:
        return any(element.tag in tags for element in self.open)

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.open[-1].children.append(
                Block(self.blocks, text, min(self.link_chars, len(text)))
            )
            self.blocks += 1
        self.pieces, self.link_chars = [], 0

    def _close(self) -> None:
        element, parent = self.open.pop(), self.open[-1]
        element.holds.add(element.tag)
        # Some sites wrap the whole page in a form, or in a container named after the sidebar.
        wraps_content = (
            "main" in element.holds
            or {"h1", "p"} <= element.holds
            and element.tag != "header"
        )
        if (
            element.children
            and not element.furniture
            and (wraps_content or not element.suspect)
        ):
            parent.children.append(element)
            parent.holds |= element.holds
