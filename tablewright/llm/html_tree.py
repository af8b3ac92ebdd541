"""Parse possibly malformed HTML into elements and tag and text events, in linear time."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Container tags group other blocks, prose tags hold running text, and void tags have no content.
CONTAINER_TAGS = frozenset(
    """address article aside body center details dialog div fieldset footer form header hgroup html
    main menu nav section""".split()
)
PROSE_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table
    tbody td tfoot th thead tr ul""".split()
)
BLOCK_TAGS = CONTAINER_TAGS | PROSE_TAGS
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|iframe|noscript)(?=[\s/>])[^>]*+(?<!/)(?:>|\Z).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with word counts aggregated over its subtree.

    ``block`` is the enclosing block of an inline element. ``has_blocks`` ignores table tags.
    ``is_repeated`` marks adjacent text-only sibling blocks with the same tag and attributes.
    """

    name: str
    attributes: str
    parent: "Element | None"
    in_link: bool = False
    words: int = 0
    link_words: int = 0
    headline_words: int = 0
    has_blocks: bool = False
    is_repeated: bool = False
    block: "Element | None" = None
    last_block: "Element | None" = None

    @property
    def has_headline(self) -> bool:
        """Whether the element is or contains an ``h1``."""
        return self.name == "h1" or self.headline_words > 0

    def add(self, child: "Element") -> None:
        """Merge a closed child's counts into this element and flag repeated sibling blocks."""
        self.words += child.words
        self.link_words += child.link_words
        self.headline_words += (
            child.words if child.name == "h1" else child.headline_words
        )
        self.has_blocks |= child.has_blocks
        if child.name in BLOCK_TAGS:
            self.has_blocks |= child.name not in TABLE_TAGS
            sibling, self.last_block = self.last_block, child
            matches_sibling = sibling and (sibling.name, sibling.attributes) == (
                child.name,
                child.attributes,
            )
            if matches_sibling and not (sibling.has_blocks or child.has_blocks):
                sibling.is_repeated = child.is_repeated = True


# (element, None) for a start or end tag, or (element, text) for decoded text directly inside it.
Event = tuple[Element, str | None]


def parse_html(html: str) -> tuple[list[Element], list[Event]]:
    """Return a page's elements, parents first, and its tag and text events in document order.

    Comments, scripts, styles and other raw text are skipped. Unmatched end tags are ignored, and
    an element without an end tag is closed with its parent.
    """
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            builder.text(unescape(html[offset : match.start()]))
        offset = match.end()
        _, closing_slash, name, attributes = match.groups()
        if closing_slash:
            builder.close(name.lower())
        elif name:
            builder.open(name.lower(), attributes)
    builder.text(unescape(html[offset:]))
    builder.close("")
    return builder.elements, builder.events


class _TreeBuilder:
    def __init__(self):
        root = Element("", "", None)
        self.elements, self.events = [root], []
        self._current = root
        self._blocks = [root]
        self._n_open = Counter({"": 1})

    def text(self, text: str) -> None:
        element = self._current
        n_words = len(text.split())
        element.words += n_words
        element.link_words += n_words * element.in_link
        self.events.append((element, text))

    def open(self, name: str, attributes: str) -> None:
        if name in _VOID_TAGS:
            if name in ("br", "hr"):
                self.text(" ")
            return
        if name in BLOCK_TAGS:
            while (
                block_name := self._blocks[-1].name
            ) == "p" or block_name in _IMPLIED_END_TAGS.get(name, ()):
                self.close(block_name)
        elif name == "a":
            self.close("a")
        parent = self._current
        is_link = name == "a" and "href" in attributes.lower()
        element = Element(name, attributes, parent, parent.in_link or is_link)
        if name in BLOCK_TAGS:
            self._blocks.append(element)
        else:
            element.block = self._blocks[-1]
        self._current = element
        self._n_open[name] += 1
        self.elements.append(element)
        self.events.append((element, None))
        if name not in BLOCK_TAGS and name != "a" and attributes.endswith("/"):
            self.close(name)

    def close(self, name: str) -> None:
        while self._n_open[name]:
            element = self._current
            parent = self._current.parent
            self._n_open[element.name] -= 1
            self.events.append((element, None))
            if element is self._blocks[-1]:
                self._blocks.pop()
            if parent:
                parent.add(element)
                self._current = parent
            if element.name == name:
                break
