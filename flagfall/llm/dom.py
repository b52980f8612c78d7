"""Parse an HTML page into elements and leaf blocks (the runs of text between block-level tags)."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags that start a new line, void tags, and tags whose content is not page text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Element:
    """An HTML element. ``parent`` and ``box`` (nearest block element) index ``Page.elements``."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    box: int
    is_link: bool = False
    is_unseen: bool = False


@dataclass
class Block:
    """A text block. ``element`` is the index of an element that contains all of its text."""

    text: str
    link_share: float
    element: int


@dataclass
class Page:
    """A parsed page. The first element is a synthetic root, and parents precede their children."""

    elements: list[Element]
    blocks: list[Block]


class _PageBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([Element("", {}, 0, 0)], [])
        self._current, self._open_tags = 0, Counter()
        self._pieces: list[tuple[str, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        elements = self.page.elements
        if is_block := tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while (
                container := elements[elements[self._current].box]
            ).tag in tags_to_close:
                self.handle_endtag(container.tag)
        if tag in _VOID_TAGS:
            return
        parent = elements[self._current]
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        element = Element(
            tag, attributes, self._current, len(elements) if is_block else parent.box
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element.is_unseen = (
            parent.is_unseen or tag in _NON_CONTENT_TAGS or bool(is_hidden)
        )
        self._current = len(elements)
        self._open_tags[tag] += 1
        elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            element = self.page.elements[self._current]
            closed_tag, self._current = element.tag, element.parent
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.page.elements[self._current].is_unseen:
            self._pieces.append((data, self._current))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, like browsers. The base class fails on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._pieces:
            return
        elements, fragments, self._pieces = self.page.elements, self._pieces, []
        non_blank = [(len(text), idx) for text, idx in fragments if text.strip()]
        if non_blank:
            link_chars = sum(
                length for length, idx in non_blank if elements[idx].is_link
            )
            first_idx = non_blank[0][1]
            self.page.blocks.append(
                Block(
                    " ".join("".join(text for text, _ in fragments).split()),
                    link_chars / sum(length for length, _ in non_blank),
                    first_idx if len(non_blank) == 1 else elements[first_idx].box,
                )
            )


# Python's int() rejects thousands of digits. Such references are outside the Unicode range anyway.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")


def parse_page(html: str | None) -> Page:
    """Parse HTML, tolerating malformed markup. In block text, character references are decoded
    and whitespace is collapsed and trimmed. Empty blocks are omitted."""
    builder = _PageBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("&#65533", html or ""))
    builder.close()
    builder.end_block()
    return builder.page
