"""Wrapper induction: union-free regular expressions over a site's pages (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialised from one page and aligned with each further page. On a text mismatch, a constant becomes a
slot. On a tag mismatch, consecutive matching groups become one repeated group, and unmatched terms become optional.
Two wrappers are aligned in the same way, so partial wrappers for a site can be learnt independently and then merged.
"""

from __future__ import annotations

import json
import math
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate

from forecourt.llm.html_tokens import Block, Element

TEXT, GROUP = "#text", "#group"
_MAX_GROUP_WIDTH = 4
# A few consecutive unnamed containers are more likely to be distinct layout sections than list items.
_LAYOUT_TAGS = frozenset({"div", "table", "tr", "td"})
_LAYOUT_BOXES = 4


@dataclass
class Term:
    """An element, group or text node, with aggregate statistics over everything it has matched.

    ``constant`` is a checksum of the text if it is identical on every page, otherwise None. ``blocks`` holds the
    text blocks and is populated only in a single page's expression.
    """

    tag: str
    label: str
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    children: list[Term] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        if self.tag == TEXT:
            body = "SLOT" if self.constant is None else "TEXT"
        else:
            body = f"({inner})" if self.tag == GROUP else f"{self.label}[{inner}]"
        return body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]

    @property
    def is_layout(self) -> bool:
        """Whether this is an unnamed layout container, which is labelled by its first child's tag."""
        return self.label.startswith(f"{self.tag}>")

    def walk(self) -> list[Term]:
        """Return this term and all its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.children
        return terms

    def children_for(self, labels: list[str]) -> list[Term]:
        """Return the children, omitting optional ones that an alignment with these labels would skip.

        Call this only on a finished wrapper, because the child index is cached.
        """
        positions = self._places
        return [
            self.children[i]
            for i in sorted(
                i for label in {None, *labels} for i in positions.get(label, ())
            )
        ]

    @cached_property
    def _places(self) -> dict[str | None, list[int]]:
        positions = defaultdict(list)
        for i, child in enumerate(self.children):
            positions[
                child.label if child.optional and child.tag != GROUP else None
            ].append(i)
        return positions

    def to_bytes(self) -> bytes:
        """Serialize the expression and its statistics as compressed JSON, excluding text blocks."""

        def to_dict(term: Term) -> dict:
            return {
                name: value
                for name, value in vars(term).items()
                if name not in ("blocks", "_places")
            }

        return zlib.compress(json.dumps(self, default=to_dict).encode())

    @classmethod
    def from_bytes(cls, data: bytes) -> Term:
        """Deserialize a term produced by `to_bytes`."""
        return json.loads(
            zlib.decompress(data), object_hook=lambda fields: cls(**fields)
        )


def induce(page: Element) -> Term:
    """Build the expression for a single page, collapsing adjacent repetitions."""
    root = _node_to_term(page)
    for term in root.walk():
        term.pages = 1
        if term.blocks:
            term.constant = sum(
                zlib.crc32(block.text.encode()) for block in term.blocks
            )
    return root


def generalise(wrapper: Term, other: Term) -> Term:
    """Generalise ``wrapper`` in place to also match ``other``, which is mutated and must not be reused."""
    left_terms = wrapper.children
    right_terms = other.children
    children = []
    for left, right in _align_terms(
        _group_single_occurrences(left_terms, right_terms),
        _group_single_occurrences(right_terms, left_terms),
    ):
        if left and right:
            children.append(generalise(left, right))
        else:
            children.append(left or right)
            children[-1].optional |= wrapper.count > 0
    wrapper.children = children
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.pages += other.pages
    wrapper.count += other.count
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.constant = wrapper.constant if wrapper.constant == other.constant else None
    wrapper.blocks += other.blocks
    return wrapper


def match(page: Term, wrapper: Term) -> None:
    """Copy the wrapper's site-wide statistics onto the matching page terms. Unmatched terms keep their own."""
    for attribute in ("repeated", "pages", "count", "chars", "link_chars"):
        setattr(page, attribute, getattr(wrapper, attribute))
    page.constant = page.constant if page.constant == wrapper.constant else None
    children = wrapper.children_for(_labels(page.children))
    page.children = _group_single_occurrences(page.children, children)
    for wrapper_term, page_term in _align_terms(children, page.children):
        if wrapper_term and page_term:
            match(page_term, wrapper_term)


def _node_to_term(node: Element | Block) -> Term:
    if isinstance(node, Block):
        return Term(
            TEXT, TEXT, chars=len(node.text), link_chars=node.link_chars, blocks=[node]
        )
    children = [_node_to_term(child) for child in node.children]
    if node.name:
        label = f"{node.tag}.{node.name}"
    else:
        label = (
            f"{node.tag}>{children[0].tag}" if node.tag in _LAYOUT_TAGS else node.tag
        )
    for width in range(1, _MAX_GROUP_WIDTH + 1):
        if len(children) >= 2 * width:
            children = _collapse_repeats(children, width)
    return _make_parent_term(node.tag, label, children)


def _make_parent_term(tag: str, label: str, children: list[Term]) -> Term:
    chars = sum(child.chars for child in children)
    link_chars = sum(child.link_chars for child in children)
    return Term(tag, label, chars=chars, link_chars=link_chars, children=children)


def _make_group(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    group = _make_parent_term(GROUP, f"({' '.join(_labels(terms))})", terms)
    group.pages, group.count = max(term.pages for term in terms), min(
        term.count for term in terms
    )
    return group


def _labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _collapse_repeats(terms: list[Term], width: int) -> list[Term]:
    """Collapse consecutive sequences of ``width`` terms with the same labels into one repeated group."""
    labels, collapsed, pos = _labels(terms), [], 0
    while pos < len(terms):
        end = pos + width
        while labels[end : end + width] == labels[pos : pos + width]:
            end += width
        is_layout = all(term.is_layout for term in terms[pos : pos + width])
        if end - pos <= max(width, _LAYOUT_BOXES * is_layout):
            collapsed.append(terms[pos])
            pos += 1
            continue
        group = _make_group(terms[pos : pos + width])
        for start in range(pos + width, end, width):
            generalise(group, _make_group(terms[start : start + width]))
        group.repeated = True
        collapsed.append(group)
        pos = end
    return collapsed


def _group_single_occurrences(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group each sequence of terms that matches one occurrence of a repeated group in ``other_terms``."""
    for pattern in dict.fromkeys(
        tuple(_labels(other.children)) for other in other_terms if other.tag == GROUP
    ):
        grouped = []
        for term in terms:
            grouped.append(term)
            if tuple(_labels(grouped[-len(pattern) :])) == pattern:
                grouped[-len(pattern) :] = [_make_group(grouped[-len(pattern) :])]
        terms = grouped
    return terms


def _align_terms(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences by label, pairing unmatched terms with None.

    On a mismatch, look ahead on each side for the other's current label and advance the side with the nearer match.
    """
    if _labels(left) == _labels(right):
        yield from zip(left, right)
        return
    distance_in_left = _make_lookahead(left)
    distance_in_right = _make_lookahead(right)
    i = j = 0
    while i < len(left) and j < len(right):
        if left[i].label == right[j].label:
            yield left[i], right[j]
            i, j = i + 1, j + 1
        elif distance_in_left(i, right[j].label) <= distance_in_right(j, left[i].label):
            yield left[i], None
            i += 1
        else:
            yield None, right[j]
            j += 1
    yield from ((term, None) for term in left[i:])
    yield from ((None, term) for term in right[j:])


def _make_lookahead(terms: list[Term]) -> Callable[[int, str], float]:
    """Return a function that counts the required terms between a position and the next term with a given label."""
    positions = defaultdict(list)
    required_before = [0, *accumulate(int(not term.optional) for term in terms)]
    for i, term in enumerate(terms):
        positions[term.label].append(i)

    def distance(start: int, label: str) -> float:
        index = bisect_left(positions[label], start)
        return (
            required_before[positions[label][index]] - required_before[start]
            if index < len(positions[label])
            else math.inf
        )

    return distance
