"""Split possibly malformed HTML into leaf blocks: the runs of text between block-level tags.

An inline element whose name indicates boilerplate, such as an advert in the middle of a
paragraph, becomes its own block so that it can be classified separately from the surrounding text.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from daybook.functions.markup import decode_entities
from daybook.llm.html_names import (
    CONTROL_TAGS,
    LINK,
    NO_REGION,
    REGIONS,
    TAG_NUMBERS,
    ElementFeatures,
    extract_element_features,
)

_ARTICLE = REGIONS.index("article")
_IGNORED_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements whose end tag may be omitted, mapped to the start tags that implicitly close them.
_CLOSED_BY = {
    "li": ["li"],
    **dict.fromkeys(["dt", "dd"], ["dt", "dd"]),
    **dict.fromkeys(["td", "th"], ["td", "th", "tr"]),
    **dict.fromkeys(["caption", "tr"], ["tr"]),
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
# Only <script> ignores a self-closing slash; the other tags can be self-closing in SVG and XHTML.
_MARKUP = re.compile(
    rf"""<(?:
        (script|(?:style|title|textarea|iframe|noembed|noframes)
            (?!/>|{_ATTRIBUTES}(?<=["'\s]/)>))
            (?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class Block(NamedTuple):
    """A leaf block and its structural features. Shares are fractions of the page's non-link text."""

    text: str
    path: int  # bitmask of all elements that enclose its entire text
    tag: int  # index of its own tag in BLOCK_TAGS
    region: int  # index in REGIONS of the innermost declared region
    hint: int  # index in REGIONS hinted at by an element nested inside that region
    link_share: float
    closed: int  # number of block elements closed since the previous block
    opened: int  # number of block elements opened since the previous block
    is_inline: bool  # whether it is a named element within a run of text
    continues: bool  # whether the previous block is part of the same run
    is_glued: bool  # whether it continues that run with no whitespace in between
    parent_share: float
    grandparent_share: float
    named_share: (
        float  # share of the innermost element that declares or hints at a region
    )
    own_share: float  # the block's share of the text not marked as boilerplate
    named_has_headline: bool
    furniture_has_headline: (
        bool  # refers to the innermost element marked as boilerplate, if any
    )


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return all non-empty blocks in document order, with entities decoded and whitespace collapsed.

    Scripts, styles, the title and comments are skipped. Unclosed elements end with their parent,
    unmatched end tags are ignored, and the page may be truncated anywhere. An icon, button or
    media player splits a paragraph without closing it.
    """
    leading_text, *tokens = _MARKUP.split(html)
    page = _PageState()
    page.add_text(leading_text)
    for _, is_end_tag, tag, attributes, text in zip(*[iter(tokens)] * 5):
        if is_end_tag:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes)
        if text:
            page.add_text(text)
    return page.finish()


def join_blocks(blocks: Iterable[Block], keep_mask: Iterable[bool]) -> str:
    """Join the selected blocks with a space, except where their text run had no whitespace between them."""
    parts, omit_space = [], True
    for block, keep in zip(blocks, keep_mask):
        omit_space &= block.is_glued
        if keep:
            parts.append(block.text if omit_space or not parts else f" {block.text}")
            omit_space = True
    return "".join(parts)


@dataclass(slots=True)
class _Element:
    """An element with its inherited state and its start and stop offsets in the page's non-link text."""

    tag: str
    level: int = 0  # nesting level among all open elements
    depth: int = 0  # nesting depth among block elements only
    start: int = 0
    path: int = 0
    region: int = NO_REGION
    hint: int = NO_REGION
    parent: "_Element | None" = None  # the enclosing block element
    named_level: int = 0
    furniture_level: int = 0
    is_apart: bool = False  # whether it is an inline element that forms its own blocks
    stop: int = 0


class _PageState:
    """Parser state for a page: the stack of open elements and the blocks collected so far."""

    def __init__(self):
        self.box = _Element("body")
        self.elements = [self.box]
        self.levels_of = defaultdict(list)
        self.leaves = []
        self.blocks = []
        self.headlines = []
        self.unlinked = self.untold = self.last_depth = self.least_depth = 0
        self.continues = self.is_glued = False

    def add_text(self, text: str) -> None:
        self.leaves.append((decode_entities(text), self.elements[-1]))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in TAG_NUMBERS
        if tag in ("br", "hr"):
            self.add_text(" ")
        elif tag in CONTROL_TAGS:
            self._end_block()
        elif is_block:
            self._end_run()
            while self.box.tag == "p" or tag in _CLOSED_BY.get(self.box.tag, ()):
                self._close_from(self.box.level)
        if (
            tag in _IGNORED_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        path_bits, region, hint = self._traits(tag, attributes)
        enclosing = self.elements[-1]
        level = len(self.elements)
        element = _Element(
            tag,
            level,
            depth=self.box.depth + is_block,
            start=self.unlinked,
            path=enclosing.path | path_bits,
            region=enclosing.region,
            hint=enclosing.hint,
            parent=self.box,
            named_level=enclosing.named_level,
            furniture_level=level if region > _ARTICLE else enclosing.furniture_level,
            is_apart=not is_block and max(region, hint) > _ARTICLE,
        )
        if element.is_apart:
            self._end_block()
            element.start = self.unlinked
        if is_block or element.is_apart:
            if region != NO_REGION:
                element.region, element.hint, element.named_level = (
                    region,
                    NO_REGION,
                    level,
                )
            elif hint != NO_REGION:
                element.hint, element.named_level = hint, level
        if is_block:
            self.box = element
        if tag == "h1":
            self.headlines.append(self.unlinked)
        self.levels_of[tag].append(level)
        self.elements.append(element)

    def close(self, tag: str) -> None:
        if tag in _HEADINGS and self.box.tag in _HEADINGS:
            tag = self.box.tag
        is_block = tag in TAG_NUMBERS
        levels = self.levels_of.get(tag)
        if tag in CONTROL_TAGS:
            self._end_block()
        elif is_block:
            self._end_run()
        if levels and (is_block or levels[-1] > self.box.level):
            self._close_from(levels[-1])

    def finish(self) -> list[Block]:
        self._end_run()
        self._close_from(1)
        self.box.stop, total_length = self.unlinked, max(self.unlinked, 1)
        blocks = []
        for (
            *fields,
            content_length,
            container,
            region_element,
            boilerplate,
        ) in self.blocks:
            parent = container.parent or container
            ancestors = parent, parent.parent or parent, region_element
            shares = (
                (ancestor.stop - ancestor.start) / total_length
                for ancestor in ancestors
            )
            headline_flags = self._has_headline(
                region_element
            ), not boilerplate.level or self._has_headline(boilerplate)
            blocks.append(
                Block(
                    *fields,
                    *shares,
                    content_length / max(self.untold, 1),
                    *headline_flags,
                )
            )
        return blocks

    def _traits(self, tag: str, attributes: str) -> ElementFeatures:
        """Return an element's features, given the context in which it opens."""
        if tag == "footer" and self.box.tag in ("blockquote", "figure"):
            return extract_element_features("figcaption", "")
        # In a code block, names such as "comment" describe the code rather than a page region.
        if tag not in TAG_NUMBERS and (
            self.levels_of.get("pre") or self.levels_of.get("code")
        ):
            return extract_element_features(tag, "")
        is_titled = tag == "section" or tag in _HEADINGS or self.box.tag in _HEADINGS
        return extract_element_features(
            tag, attributes, is_titled and self.elements[-1].region == _ARTICLE
        )

    def _has_headline(self, element: _Element) -> bool:
        index = bisect_left(self.headlines, element.start)
        return index < len(self.headlines) and self.headlines[index] < element.stop

    def _close_from(self, level: int) -> None:
        while len(self.elements) > level:
            if self.elements[-1].is_apart:
                self._end_block()
            element = self.elements.pop()
            element.stop = self.unlinked
            self.levels_of[element.tag].pop()
            if element is self.box:
                self.box = element.parent
        self.least_depth = min(self.least_depth, self.box.depth)

    def _end_run(self) -> None:
        self._end_block()
        self.continues = self.is_glued = False

    def _end_block(self) -> None:
        if not self.leaves:
            return
        leaves, self.leaves = self.leaves, []
        raw_text = "".join([leaf for leaf, _ in leaves])
        omit_space, self.is_glued = (
            self.is_glued and not raw_text[:1].isspace(),
            not raw_text[-1:].isspace(),
        )
        text = " ".join(raw_text.split())
        if not text:
            self.is_glued = omit_space
            return
        path, length, link_length = -1, 0, 0
        for leaf, element in leaves:
            if leaf_length := len(leaf.strip()):
                path = path & element.path
                length = length + leaf_length
                link_length += leaf_length if element.path & LINK else 0
        container = self.box
        innermost = self.elements[-1]
        min_depth = self.least_depth
        region_element = self.elements[innermost.named_level]
        boilerplate = self.elements[innermost.furniture_level]
        context = (
            TAG_NUMBERS[container.tag],
            region_element.region,
            region_element.hint,
            link_length / length,
        )
        transition = (
            self.last_depth - min_depth,
            container.depth - min_depth,
            region_element.is_apart,
            self.continues,
            omit_space,
        )
        content_length = 0 if boilerplate.level else length - link_length
        self.blocks.append(
            (
                text,
                path,
                *context,
                *transition,
                content_length,
                container,
                region_element,
                boilerplate,
            )
        )
        self.untold += content_length
        self.unlinked += length - link_length
        self.last_depth = self.least_depth = container.depth
        self.continues = True
