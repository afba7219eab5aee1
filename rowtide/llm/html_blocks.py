"""Parse HTML into text blocks, each with its enclosing element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML element categories: block-level, void (no content), and skipped (no readable text).
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# End tags may be omitted. Each start tag implicitly closes the open elements listed for it.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the text blocks from ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: Element | None = None
    first: int = 0
    end: int = 0


@dataclass(frozen=True)
class TextBlock:
    """The text between two block-level tags, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return visible text blocks and block elements in document order. Accepts any string."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks, parser.elements


@dataclass(frozen=True)
class _OpenTag:
    tag: str
    element: Element
    is_hidden: bool = False
    is_link: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.elements = [Element("body")]
        self._stack = [_OpenTag("body", self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._follows_break):
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._follows_break = True
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self._stack[-1].element.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(current_tag)

        attributes, parent = dict(attrs), self._stack[-1]
        element = parent.element
        if tag in _BLOCK_TAGS:
            element = Element(tag, attributes, element, len(self.blocks))
            self.elements.append(element)
        is_hidden = parent.is_hidden or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._stack.append(_OpenTag(tag, element, is_hidden, is_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._texts.append(data)
            self._follows_break &= data.isspace()
            if self._stack[-1].is_link:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._stack:
            self._pop()
        self.elements[0].end = len(self.blocks)

    def _pop(self) -> str:
        closed = self._stack[-1]
        if closed.tag in _BLOCK_TAGS:
            self._end_block()
            closed.element.end = len(self.blocks)
        self._open_tags[closed.tag] -= 1
        return self._stack.pop().tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                TextBlock(text, self._link_chars, self._stack[-1].element)
            )
        self._texts, self._link_chars, self._follows_break = [], 0, False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
