"""Tokenize an HTML page into the tags and text blocks scored during content extraction."""

import re
from typing import NamedTuple

from tablewright.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    TABLE_TAGS,
    Element,
    parse_html,
)

# Token zones: inside or outside the article, or unmarked when the markup does not say.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Feature names for text blocks and tags. Prose elements use their own tag name as the feature.
WORD = "word"
LINK_WORD = "link word"
INLINE_TAG = "inline"
BOX_TAG, LINK_TAG = "box", "links"

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\w+")
_ARTICLE_HEADER_PATTERN = re.compile(
    r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=["']?true|display:\s*none|visibility:\s*hidden"""
)

# A container with the headline and more than this many other words is not just a title and byline.
_MAX_TITLE_WORDS = 80


class Token(NamedTuple):
    """A block-level tag (with empty text), or all the text between two such tags.

    ``counts`` maps each feature to its number of occurrences. ``furniture`` is true if the markup
    identifies the token as boilerplate, such as a menu, advert, form or comment.
    """

    text: str
    counts: dict[str, int]
    zone: str
    furniture: bool


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, decoding character references and collapsing whitespace."""
    elements, events = parse_html(html)
    boilerplate = _find_boilerplate(elements)
    zones = _assign_zones(elements, boilerplate)
    tokens, buffer = [], []

    def flush_block() -> None:
        texts = [(element, text) for element, text in buffer if text is not None]
        if words := "".join(text for _, text in texts).split():
            n_link_words = sum(
                len(text.split()) for element, text in texts if element.in_link
            )
            n_link_words = min(n_link_words, len(words))
            tag = LINK_TAG if 2 * n_link_words > len(words) else INLINE_TAG
            counts = {
                WORD: len(words) - n_link_words,
                LINK_WORD: n_link_words,
                tag: len(buffer) - len(texts),
            }
            dominant_element = max(texts, key=lambda event: len(event[1]))[0]
            tokens.append(
                Token(
                    " ".join(words),
                    counts,
                    zones[dominant_element],
                    dominant_element in boilerplate,
                )
            )
        buffer.clear()

    for element, text in events:
        is_boilerplate = element in boilerplate
        if text is None and element.name in BLOCK_TAGS:
            if buffer:
                flush_block()
            tokens.append(
                Token("", {_classify_tag(element): 1}, zones[element], is_boilerplate)
            )
        elif not is_boilerplate or (element.block or element) in boilerplate:
            buffer.append((element, text))
    flush_block()
    return tokens


def _classify_tag(element: Element) -> str:
    if 2 * element.link_words > element.words:
        return LINK_TAG
    if element.name not in CONTAINER_TAGS:
        return BOX_TAG if _is_layout_table_part(element) else element.name
    # Treat repeated text-only sibling containers as paragraphs.
    return (
        "p"
        if element.is_repeated and element.words and not element.has_blocks
        else BOX_TAG
    )


def _is_layout_table_part(element: Element) -> bool:
    """Return whether the element is part of a table used for layout rather than data."""
    if element.name not in TABLE_TAGS:
        return False
    for parent_tags in ({"tr"}, {"tbody", "tfoot", "thead"}, {"table"}):
        if element.parent.name in parent_tags:
            element = element.parent
    return element.has_blocks


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return hidden elements, controls, declared boilerplate, menus and all their descendants."""
    wrappers = {element for element in elements if element.name in ("html", "body")}
    for element in elements:
        if element.name == "main" or element.name == "article" and element.has_headline:
            while element and element not in wrappers:
                wrappers.add(element)
                element = element.parent

    root, boilerplate = elements[0], set()
    for element in elements[1:]:
        if element.parent in boilerplate or _is_hidden_or_control(element):
            boilerplate.add(element)
        elif element not in wrappers and _is_declared_boilerplate(element, root):
            boilerplate.add(element)
    return boilerplate


def _is_hidden_or_control(element: Element) -> bool:
    return element.name in _CONTROL_TAGS or bool(
        _HIDDEN_PATTERN.search(element.attributes)
    )


def _is_declared_boilerplate(element: Element, root: Element) -> bool:
    labels = _get_boilerplate_labels(element) | ({element.name} & _BOILERPLATE_TAGS)
    if not element.has_headline:
        is_container = element.name in CONTAINER_TAGS or element.name in ("ul", "ol")
        return (
            bool(labels)
            or is_container
            and element.link_words > 4 * _count_non_link_words(element)
        )
    if labels == {"header"}:
        return element.parent.name != "article" and not _ARTICLE_HEADER_PATTERN.search(
            element.attributes
        )
    # A container with the headline and most of the text may be named after adjacent boilerplate.
    return bool(labels) and 2 * _count_non_link_words(element) <= _count_non_link_words(
        root
    )


def _get_boilerplate_labels(element: Element) -> frozenset[str]:
    if not element.attributes:
        return frozenset()
    labels = _LAYOUT_MODIFIER_PATTERN.sub(
        "", " ".join(_LABEL_ATTRIBUTE_PATTERN.findall(element.attributes))
    )
    return _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, _LABEL_WORD_PATTERN.findall(labels))
    )


def _count_non_link_words(element: Element) -> int:
    return element.words - element.link_words


def _assign_zones(
    elements: list[Element], boilerplate: set[Element]
) -> dict[Element, str]:
    n_boilerplate_words = sum(
        _count_non_link_words(node)
        for node in boilerplate
        if node.parent not in boilerplate
    )
    content_elements = [
        element for element in elements if element not in boilerplate and element.words
    ]
    article_zones = _find_article_zones(
        content_elements,
        much=(_count_non_link_words(elements[0]) - n_boilerplate_words) / 3,
    )
    zones = {None: OUTSIDE if article_zones else UNMARKED}
    for element in elements:
        zones[element] = article_zones.get(element, zones[element.parent])
    return zones


def _find_article_zones(
    content_elements: list[Element], much: float
) -> dict[Element, str]:
    """Map the main article to INSIDE, or else its innermost known containers to UNMARKED.

    An ``article`` with no headline and fewer than ``much`` non-link words is ignored as a teaser.
    """
    articles, containers = [], []
    for element in content_elements:
        n_words = _count_non_link_words(element)
        if element.name == "article" and (element.has_headline or n_words >= much):
            articles.append(element)
        has_body = n_words - element.headline_words > min(much, _MAX_TITLE_WORDS)
        if element.name == "main" or element.headline_words and has_body:
            containers.append(element)
    if articles:
        return {
            max(
                articles,
                key=lambda article: (
                    article.has_headline,
                    _count_non_link_words(article),
                ),
            ): INSIDE
        }
    parents = {container.parent for container in containers}
    return {container: UNMARKED for container in containers if container not in parents}
