"""Fault-tolerant HTML parser that produces page text and a flat list of block elements with subtree hashes.

Inline markup only becomes an element if it is flagged as boilerplate. Parsing is iterative, so nesting depth is
unlimited, and runs in time linear in the length of the page.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import takewhile

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements (no content) and raw text elements (content is not parsed as markup).
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object search select svg template video".split()
)
_SIGNAL_TAGS = _BOILERPLATE_TAGS | {"form", "header", "main"}
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# In a class name, the words after one of these describe a state or topic rather than the element's purpose.
_QUALIFIERS = frozenset("category has is no tag with without".split())
# These class name keywords distinguish an article header from the site header.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SIGNAL_ATTRIBUTE = re.compile(r"class|id\s*=|role|hidden|style", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python's int conversion rejects numbers with thousands of digits, which are not valid code points anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element whose subtree text is ``Page.chunks[start:end]``."""

    tag: str
    parent: Element | None
    start: int
    end: int = 0
    classes: str = ""
    is_main: bool = False
    is_header: bool = False
    is_furniture: bool = False
    looks_like_furniture: bool = False
    own_chars: int = 0
    own_link_chars: int = 0
    own_links: int = 0
    has_text: bool = False
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class Page:
    """A parsed page: text ``chunks`` in document order and ``elements`` in start tag order, beginning with the root."""

    def __init__(self, markup: str) -> None:
        self.chunks: list[str] = []
        self.elements = [Element("body", None, 0)]
        self._open = [self.elements[0]]
        self._depths: dict[str, list[int | None]] = defaultdict(list)
        self._in_link = False
        position = 0
        while match := _MARKUP.search(markup, position):
            if match.start() > position:
                self._text(markup[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(markup, position).start()
            elif tag:
                self._start_tag(tag, attributes)
        self._text(markup[position:])
        self._close_down_to(0)

    def _text(self, raw_text: str) -> None:
        text, element = (
            html.unescape(_OVERLONG_CHAR_REFERENCE.sub("&#0;", raw_text)),
            self._open[-1],
        )
        self.chunks.append(text)
        if stripped := text.strip():
            element.parts.append(stripped)
            element.own_chars += len(stripped)
            element.own_link_chars += len(stripped) * self._in_link

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.chunks.append(" ")
        is_block = tag in _BLOCK_TAGS
        is_self_closing = attributes.endswith("/") and not is_block and tag != "a"
        if is_self_closing or tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if is_block:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_down_to(len(self._open) - 1)
            self.chunks.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._open[-1].own_links += self._in_link
        signals = (
            _classify_start_tag(tag, attributes)
            if tag in _SIGNAL_TAGS or _SIGNAL_ATTRIBUTE.search(attributes)
            else {}
        )
        if (
            is_block
            or signals.get("is_furniture")
            or signals.get("looks_like_furniture")
        ):
            self._depths[tag].append(len(self._open))
            self.elements.append(
                Element(tag, self._open[-1], len(self.chunks), **signals)
            )
            self._open.append(self.elements[-1])
        elif self._depths.get(tag):
            # Push a placeholder so that the matching end tag does not close the enclosing boilerplate element.
            self._depths[tag].append(None)

    def _end_tag(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        depths = self._depths.get(
            self._open[-1].tag
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS
            else tag
        )
        if depths and depths[-1] is None:
            depths.pop()
        elif depths:
            self._close_down_to(depths[-1])
        elif tag in _BLOCK_TAGS or tag == "br":
            self.chunks.append(" ")

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            depths = self._depths[element.tag]
            while depths and depths.pop() is None:
                pass
            element.end, element.has_text = len(self.chunks), bool(element.parts)
            element.digest = (
                xxhash.xxh3_64_intdigest(
                    "\0".join([element.tag, *element.parts]).encode()
                )
                >> 1
            )
            if element.has_text and element.parent:
                element.parent.parts.append(f"<{element.digest}>")
            if element.tag in _BLOCK_TAGS:
                self.chunks.append(" ")


def _classify_start_tag(tag: str, attributes: str) -> dict[str, object]:
    """Return the ``Element`` fields derived from a start tag's name and attributes."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }
    role = attrs.get("role", "").lower()
    classes = attrs.get("class", "")
    labels = f"{classes} {attrs.get('id', '')}".split()
    tokenized_labels = [
        [part.lower() for part in _NAME_PARTS.findall(label)] for label in labels
    ]
    words = {
        word
        for parts in tokenized_labels
        for word in takewhile(lambda part: part not in _QUALIFIERS, parts)
    }
    style = attrs.get("style", "")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(style)
    )
    return {
        "classes": classes,
        "is_main": "main" in (tag, role),
        "is_furniture": tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or bool(is_hidden),
        "looks_like_furniture": tag == "form"
        or (tag not in HEADING_TAGS and not words.isdisjoint(_BOILERPLATE_KEYWORDS)),
        "is_header": (tag == "header" or "header" in words)
        and words.isdisjoint(_ARTICLE_KEYWORDS),
    }
