"""Extract the article text from a page, using the subtrees that recur across its site to detect boilerplate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Container, Iterator

from pricewright.llm.html_tree import HEADING_TAGS, Element, Page

_PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table td th tr ul".split()
)
_LINK_DENSITY_THRESHOLD = 0.7
# A title's container that meets either threshold (text share or paragraph count) holds a body, not just a teaser.
_BODY_SHARE, _BODY_PARAGRAPHS = 0.25, 3


def extract_article_text(
    page: Page,
    recurring: Container[int],
    sitewide: Container[int],
    rare: Container[int] = (),
) -> str:
    """Return the page's whitespace-normalised text with the site template and other boilerplate removed.

    ``sitewide`` subtrees are removed regardless of position. Subtrees that are only ``recurring``, such as rotating
    ads, are kept if they look like part of the article, because articles also quote and copy each other.
    Recurring subtrees that are ``rare`` (on only a small share of the site's pages) are also kept within the content.
    Page-specific boilerplate, such as comments, never recurs and is detected by its markup and position instead.
    """
    outline = _Outline(page)
    content_containers = outline.around(_is_declared_content)
    # Keep an article that appears on every page: the site consists of duplicates of it.
    sitewide_content = outline.inside(
        lambda element: _is_declared_content(element) and element.digest in sitewide
    )
    outline.delete(
        lambda element: element.digest in sitewide
        and element not in content_containers
        and element not in sitewide_content
    )
    _delete_marked_boilerplate(outline)

    non_recurring_signatures = {
        _sibling_signature(element)
        for element in outline.elements
        if element.digest not in recurring
    }
    in_content = outline.inside(_is_declared_content)
    rare_content = _find_rare_content(outline, in_content, rare)
    # On a small site even a few near-duplicates are a large share of the pages, so detect their sections by size.
    dominant = _find_dominant_elements(
        outline,
        {
            element
            for element in in_content - rare_content
            if element.digest in recurring
        },
    )
    duplicated_content = outline.inside(
        lambda element: element.digest in recurring
        and (element in dominant or element in content_containers)
    )
    protected = duplicated_content | rare_content
    outline.delete(
        lambda element: element.digest in recurring
        and not (
            element in protected
            or element.tag in _PROSE_TAGS
            or element.is_header
            or _sibling_signature(element) in non_recurring_signatures
        )
    )
    _delete_link_lists(outline)
    return outline.text_of(_select_article_elements(outline))


class _Outline:
    """Mutable view of a page that tracks the remaining non-empty elements and their character counts."""

    def __init__(self, page: Page) -> None:
        self._chunks = list(page.chunks)
        self.root = page.elements[0]
        self.elements = page.elements
        self._measure()

    @property
    def total(self) -> int:
        return self.chars[self.root]

    def around(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match ``predicate`` and their ancestors."""
        matches: set[Element] = set()
        for element in reversed(self.elements):
            if element in matches or predicate(element):
                matches.update((element, element.parent or element))
        return matches

    def inside(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match ``predicate`` and their descendants."""
        matches: set[Element] = set()
        for element in self.elements:
            if element.parent in matches or predicate(element):
                matches.add(element)
        return matches

    def delete(self, predicate: Callable[[Element], bool]) -> None:
        if to_delete := self.inside(
            lambda element: element is not self.root and predicate(element)
        ):
            for element in to_delete:
                if element.parent not in to_delete:
                    self._chunks[element.start : element.end] = [""] * (
                        element.end - element.start
                    )
            self.elements = [
                element for element in self.elements if element not in to_delete
            ]
            self._measure()

    def text_of(self, elements: list[Element]) -> str:
        return " ".join(
            " ".join(
                "".join(self._chunks[element.start : element.end])
                for element in elements
            ).split()
        )

    def _measure(self) -> None:
        self.chars: Counter[Element | None] = Counter(
            {element: element.own_chars for element in self.elements}
        )
        for element in reversed(self.elements):
            self.chars[element.parent] += self.chars[element]
        self.elements = [element for element in self.elements if self.chars[element]]


def _is_declared_content(element: Element) -> bool:
    return element.is_main or element.tag == "article"


def _sibling_signature(element: Element) -> tuple[Element | None, str, str]:
    """Return a key that groups siblings with the same tag and classes, such as the paragraphs of an article."""
    return element.parent, element.tag, element.classes


def _ancestors(element: Element) -> Iterator[Element]:
    while element := element.parent:
        yield element


def _find_rare_content(
    outline: _Outline, in_content: set[Element], rare: Container[int]
) -> set[Element]:
    """Return the rare subtrees within the declared content.

    If the page declares no content, return all rare subtrees, provided they hold more than half of the text.
    """
    rare_elements = {element for element in outline.elements if element.digest in rare}
    if in_content:
        return rare_elements & in_content
    rare_chars = sum(
        element.own_chars for element in outline.inside(rare_elements.__contains__)
    )
    return rare_elements if 2 * rare_chars > outline.total else set()


def _find_dominant_elements(outline: _Outline, sections: set[Element]) -> set[Element]:
    """Return the elements that hold more than half of the text, aggregating ``sections`` by sibling signature."""
    chars_by_signature: Counter[tuple[Element | None, str, str]] = Counter()
    for element in sections:
        chars_by_signature[_sibling_signature(element)] += outline.chars[element]
    dominant = {
        element
        for element in outline.elements
        if 2 * outline.chars[element] > outline.total
    }
    return dominant | {
        element
        for element in sections
        if 2 * chars_by_signature[_sibling_signature(element)] > outline.total
    }


def _delete_marked_boilerplate(outline: _Outline) -> None:
    # A wrapper or an unclosed tag may contain the entire content, in which case it must be kept.
    title_containers = outline.around(lambda element: element.tag == "h1")
    wrappers = outline.around(
        lambda element: element.is_main
        or (element.tag == "article" and element in title_containers)
    )
    dominant_wrappers = {
        element for element in wrappers if 2 * outline.chars[element] > outline.total
    }
    outline.delete(
        lambda element: element.is_furniture and element not in dominant_wrappers
    )

    # Per the HTML spec, a nested article represents a comment on the outer article.
    in_article = outline.inside(lambda element: element.tag == "article")
    outline.delete(
        lambda element: (
            element.looks_like_furniture
            or (element.tag == "article" and element.parent in in_article)
        )
        and element not in wrappers
        and not (
            element in title_containers and 2 * outline.chars[element] > outline.total
        )
    )
    in_content = outline.inside(_is_declared_content)
    content_and_ancestors = outline.around(in_content.__contains__)
    outline.delete(
        lambda element: element.is_header and element not in content_and_ancestors
    )


def _delete_link_lists(outline: _Outline) -> None:
    """Delete containers with high link density, working bottom-up so a menu does not count against its wrapper."""
    link_lists = set()
    totals = {
        element: [element.own_chars, element.own_link_chars, element.own_links]
        for element in outline.elements
    }
    protected = outline.around(
        lambda element: element.tag == "h1" or _is_declared_content(element)
    )
    for element in reversed(outline.elements[1:]):
        n_chars, n_link_chars, n_links = totals[element]
        if (
            n_links > 1
            and n_link_chars >= _LINK_DENSITY_THRESHOLD * n_chars
            and element.tag != "p"
            and element not in protected
        ):
            link_lists.add(element)
        else:
            totals[element.parent] = [
                a + b for a, b in zip(totals[element.parent], totals[element])
            ]
    outline.delete(link_lists.__contains__)


def _select_article_elements(outline: _Outline) -> list[Element]:
    """Return the elements that make up the article, in document order."""
    scope = next(
        (element for element in outline.elements if element.is_main), outline.root
    )
    in_scope = outline.inside(lambda element: element is scope)
    elements = [element for element in outline.elements if element in in_scope]
    title = next((element for element in elements if element.tag == "h1"), None)
    title_containers = outline.around(lambda element: element.tag == "h1")
    articles = [element for element in elements if element.tag == "article"]
    if titled_articles := [
        article for article in articles if article in title_containers
    ]:
        return [max(titled_articles, key=outline.chars.get)]
    if dominant_articles := [
        article
        for article in articles
        if 2 * outline.chars[article] > outline.chars[scope]
    ]:
        return (
            [title, *dominant_articles]
            if title and title.end <= dominant_articles[0].start
            else dominant_articles
        )
    if title is None or title is scope:
        return [scope]

    def has_body(container: Element) -> bool:
        body_chars = outline.chars[container] - outline.chars[title]
        min_body_chars = _BODY_SHARE * (outline.chars[scope] - outline.chars[title])
        return (
            body_chars >= min_body_chars
            or paragraph_counts[container] >= _BODY_PARAGRAPHS
        )

    paragraph_counts = Counter(
        element.parent for element in elements if element.tag == "p"
    )
    body_container = next(filter(has_body, _ancestors(title)))
    if not body_container.classes and body_container.tag != "section":
        return [body_container]
    return [
        element
        for element in elements
        if _sibling_signature(element) == _sibling_signature(body_container)
    ]
