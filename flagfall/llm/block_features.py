"""DOM ancestor and text features for classifying leaf blocks as article content or boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import compress

import numpy as np

from flagfall.llm.dom import HEADINGS, Block, Element, Page

# Feature weights before training. Positive weights favour article content.
PRIOR_WEIGHTS = {
    "bias": -0.5,
    "in_landmark": 12.0,
    "in_named_content": 2.0,
    "in_furniture_tag": -30.0,
    "in_named_furniture": -30.0,
    "in_evident_furniture": -30.0,
    "in_headline_box": 2.0,
    "in_densest_box": 1.5,
    "before_headline": -1.5,
    "headline": 3.0,
    "heading": 0.5,
    "paragraph": 0.5,
    "list_item": 0.0,
    "loose_text": -1.0,
    "link_share": -4.0,
    "log_length": 0.3,
    "ends_sentence": 0.5,
    "notice_words": -6.0,
    "copyright_line": -8.0,
}

# HTML tags and ARIA roles that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

# Common class and id tokens for boilerplate and for article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright discussion disqus "
    "foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOTICE_PATTERN = re.compile(
    r"advertisement|all rights reserved|cookies|privacy policy|sign up|sponsored|subscribe"
)
_MAX_NOTICE_CHARS = 300

# Common headings of comment and related-content sections, and common ad captions.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ |reader |user )?(comments?|commentaires|comentarios|kommentare)( ?\(\d+\))?:?|"
    r"\d+ (replies|responses)|leave a (comment|reply)|"
    r"(more|related) (articles|posts|stories)|share this|you (may|might) also like"
)
_AD_CAPTION_PATTERN = re.compile(
    r"(?i)advertisement|anzeige|publicidad|publicité|sponsored"
)

# A container is a menu if it has at least this many links and a prose ratio below this threshold.
_MENU_LINKS, _MENU_PROSE = 3, 0.2

# Elements whose text is attributed to their parent container.
_FLOW_TAGS = HEADINGS | frozenset("blockquote dd dl dt li ol p pre ul".split())


def _extract_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    class_and_id = " ".join(
        element.attributes.get(key) or "" for key in ("class", "id")
    )
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)}


class PageLayout:
    """The regions of a page, each represented as a boolean mask over its blocks.

    ``tags=False`` ignores semantic elements, and ``names=False`` ignores classes and ids.
    Training on these ablated views helps the model generalise to pages without such markup.
    """

    def __init__(self, page: Page, tags: bool = True, names: bool = True):
        self._elements, self._blocks = elements, blocks = page.elements, page.blocks
        self._tags = [elements[elements[block.element].box].tag for block in blocks]
        self._prose = [
            0 if tag in HEADINGS else len(block.text) * (1 - block.link_share)
            for block, tag in zip(blocks, self._tags)
        ]
        roles = [
            {elem.tag, elem.attributes.get("role")} if tags else set()
            for elem in elements
        ]
        name_tokens = [
            _extract_name_tokens(elem) if names else set() for elem in elements
        ]

        content_mask = [
            bool(elem_roles & {"article", "main"} or tokens & _CONTENT_NAMES)
            for elem_roles, tokens in zip(roles, name_tokens)
        ]
        self._in_content = self._inherited(content_mask)
        content_only = [
            flag and not tokens & _BOILERPLATE_NAMES
            for flag, tokens in zip(content_mask, name_tokens)
        ]
        self._wrappers = self._wrapping(self._blocks_in(content_only))
        self.furniture_by_tag = self._furniture(
            roles, _BOILERPLATE_TAGS | _BOILERPLATE_ROLES
        )
        self.furniture_by_name = self._furniture(name_tokens, _BOILERPLATE_NAMES)
        self.evident_furniture = self._evident_furniture()
        boilerplate_flags = zip(
            self.furniture_by_tag, self.furniture_by_name, self.evident_furniture
        )
        self._is_open = [not any(flags) for flags in boilerplate_flags]

        named_content = self._blocks_in(
            [bool(tokens & _CONTENT_NAMES) for tokens in name_tokens]
        )
        self.named_content = (
            named_content if any(map(all, zip(named_content, self._is_open))) else None
        )
        self.densest_box = self._densest_box()
        self.headline, self.headline_box = self._headline()
        self.landmark = self._landmark(roles)

    def marked_article(self) -> list[bool] | None:
        """Return the block mask of the article declared by the markup, or None if there is none."""
        return self.landmark and list(map(all, zip(self.landmark, self._is_open)))

    def features(self) -> np.ndarray:
        """Build the feature matrix: one row per block, with columns in ``PRIOR_WEIGHTS`` order."""
        blocks, tags = self._blocks, self._tags

        def encode_region(region: list[bool] | None) -> list[int]:
            """Encode blocks as 1 inside the region, -1 outside, or 0 if there is no such region."""
            return (
                [2 * inside - 1 for inside in region] if region else [0] * len(blocks)
            )

        def is_notice(block: Block) -> bool:
            is_short = len(block.text) < _MAX_NOTICE_CHARS
            return is_short and bool(_NOTICE_PATTERN.search(block.text.lower()))

        columns = {
            "bias": [1] * len(blocks),
            "in_landmark": encode_region(self.landmark),
            "in_named_content": encode_region(self.named_content),
            "in_furniture_tag": self.furniture_by_tag,
            "in_named_furniture": self.furniture_by_name,
            "in_evident_furniture": self.evident_furniture,
            "in_headline_box": encode_region(self.headline_box),
            "in_densest_box": encode_region(self.densest_box),
            "before_headline": [i < self.headline for i in range(len(blocks))],
            "headline": [i == self.headline for i in range(len(blocks))],
            "heading": [tag in HEADINGS for tag in tags],
            "paragraph": [tag in ("p", "pre", "blockquote") for tag in tags],
            "list_item": [tag in ("li", "dd", "dt") for tag in tags],
            "loose_text": [tag == "div" for tag in tags],
            "link_share": [block.link_share for block in blocks],
            "log_length": [math.log(len(block.text) / 40 + 0.5) for block in blocks],
            "ends_sentence": [block.text[-1] in ".!?。" for block in blocks],
            "notice_words": list(map(is_notice, blocks)),
            "copyright_line": [
                block.text.startswith(("©", "Copyright ©")) for block in blocks
            ],
        }
        return np.array([columns[name] for name in PRIOR_WEIGHTS], float).T

    def _totals(self, block_values: Iterable[float]) -> list[float]:
        """Sum per-block values over each element's subtree."""
        totals = [0.0] * len(self._elements)
        for block, value in zip(self._blocks, block_values):
            totals[block.element] += value
        return self._rolled_up(totals)

    def _rolled_up(self, element_values: Iterable[float]) -> list[float]:
        """Sum per-element values over each element and its descendants."""
        totals = list(element_values)
        for i in range(len(totals) - 1, 0, -1):
            totals[self._elements[i].parent] += totals[i]
        return totals

    def _inherited(self, element_mask: list[bool]) -> list[bool]:
        element_mask = list(element_mask)
        for i, element in enumerate(self._elements):
            element_mask[i] = element_mask[i] or element_mask[element.parent]
        return element_mask

    def _blocks_in(self, element_mask: list[bool]) -> list[bool]:
        inherited = self._inherited(element_mask)
        return [inherited[block.element] for block in self._blocks]

    def _blocks_of(self, element_index: int) -> list[bool]:
        return self._blocks_in([i == element_index for i in range(len(self._elements))])

    def _open_prose(self) -> list[float]:
        return [
            length * is_candidate
            for length, is_candidate in zip(self._prose, self._is_open)
        ]

    def _wrapping(self, content_mask: list[bool]) -> list[bool]:
        """Flag elements that wrap the article, regardless of their name. A wrapper contains most
        of the prose, plus either the title or every block in ``content_mask``."""
        prose_lengths = self._totals(self._prose)
        content_counts = self._totals(content_mask)
        title_counts = self._totals(tag == "h1" for tag in self._tags)

        def encloses_content(i: int) -> bool:
            return (
                content_counts[i] == content_counts[0] > 0
                and not self._in_content[self._elements[i].parent]
            )

        return [
            elem.tag in ("html", "body")
            or (
                2 * prose_lengths[i] > prose_lengths[0]
                and (title_counts[i] > 0 or encloses_content(i))
            )
            for i, elem in enumerate(self._elements)
        ]

    def _furniture(self, token_sets: list[set], keywords: frozenset[str]) -> list[bool]:
        """Flag blocks in elements matching a boilerplate keyword, except an article's own title."""
        matches = [
            set() if is_wrapper else tokens & keywords
            for tokens, is_wrapper in zip(token_sets, self._wrappers)
        ]
        headers = [
            matched == {"header"} and inside
            for matched, inside in zip(matches, self._in_content)
        ]
        other_blocks = self._blocks_in(
            [
                bool(matched) and not is_header
                for matched, is_header in zip(matches, headers)
            ]
        )
        return [
            in_other or (in_header and tag not in HEADINGS)
            for in_other, in_header, tag in zip(
                other_blocks, self._blocks_in(headers), self._tags
            )
        ]

    def _captions(self) -> tuple[dict[int, str], dict[int, str]]:
        """Return each container's own leading heading and leading text, keyed by element index."""
        elements = self._elements
        headings = {}
        captions = {}
        visited = set()
        for block, tag in zip(self._blocks, self._tags):
            box = elements[block.element].box
            container = elements[box].parent if tag in _FLOW_TAGS else box
            if container not in visited:
                captions[container], headings[container] = block.text, (
                    block.text if tag in HEADINGS else ""
                )
            while container not in visited:
                visited.add(container)
                container = elements[container].parent
        return headings, captions

    def _evident_furniture(self) -> list[bool]:
        """Flag blocks in containers that have no ``h1`` and look like boilerplate regardless of
        class, based on their caption, ad slot attributes or high link density."""
        elements, (headings, captions) = self._elements, self._captions()
        prose_lengths = self._totals(self._prose)
        title_counts = self._totals(tag == "h1" for tag in self._tags)
        text_lengths = self._totals(len(block.text) for block in self._blocks)
        link_counts = self._rolled_up(
            elem.tag == "a" and elem.is_link for elem in elements
        )

        def is_boilerplate(i: int, element: Element) -> bool:
            if (
                element.tag not in ("div", "section")
                or title_counts[i]
                or 0 < prose_lengths[i] == prose_lengths[0]
            ):
                return False
            return bool(
                _BOILERPLATE_HEADING_PATTERN.fullmatch(headings.get(i, ""))
                or (
                    text_lengths[i] < _MAX_NOTICE_CHARS
                    and _AD_CAPTION_PATTERN.fullmatch(captions.get(i, ""))
                )
                or _AD_CAPTION_PATTERN.fullmatch(
                    element.attributes.get("aria-label") or ""
                )
                or any(f"{name}-".startswith("data-ad-") for name in element.attributes)
                or (
                    link_counts[i] >= _MENU_LINKS
                    and prose_lengths[i] < _MENU_PROSE * text_lengths[i]
                )
            )

        return self._blocks_in(
            [is_boilerplate(i, elem) for i, elem in enumerate(elements)]
        )

    def _landmark(self, roles: list[set]) -> list[bool] | None:
        """Select the ``article`` with the title or else the most text, falling back to ``main``."""
        lengths = [len(block.text) for block in self._blocks]
        for role in ("article", "main"):
            if candidates := [
                i for i, elem_roles in enumerate(roles) if role in elem_roles
            ]:
                content_lengths = self._totals(
                    n * is_candidate for n, is_candidate in zip(lengths, self._is_open)
                )
                title_counts, text_lengths = self._totals(
                    self._open_titles()
                ), self._totals(lengths)
                # Skip candidates whose text is all boilerplate: they are comments or teasers.
                if candidates := [
                    i for i in candidates if content_lengths[i] or not text_lengths[i]
                ]:
                    best = max(
                        candidates,
                        key=lambda i: (title_counts[i] > 0, content_lengths[i]),
                    )
                    if not self._is_outweighed(region := self._blocks_of(best)):
                        nested = {
                            i for i in candidates if i > best and not title_counts[i]
                        }
                        return self._with_title(self._without(region, nested))
        return None

    def _prose_in(self, region: list[bool]) -> float:
        return sum(compress(self._open_prose(), region))

    def _is_outweighed(self, region: list[bool]) -> bool:
        """Check if a disjoint headline region has more prose, suggesting ``region`` is a teaser."""
        headline_region = self.headline_box
        is_disjoint = bool(headline_region) and not any(
            compress(headline_region, region)
        )
        return (
            is_disjoint and self._prose_in(headline_region) > self._prose_in(region) > 0
        )

    def _without(self, region: list[bool], articles: set[int]) -> list[bool]:
        """Remove nested ``articles`` (assumed comments) from ``region`` if other prose remains."""
        nested = self._blocks_in([i in articles for i in range(len(self._elements))])
        remaining = [
            inside and not is_nested for inside, is_nested in zip(region, nested)
        ]
        return remaining if self._prose_in(remaining) else region

    def _with_title(self, region: list[bool]) -> list[bool]:
        """Add the immediately preceding title to ``region``, unless it starts with a heading."""
        start = region.index(True) if any(region) else 0
        if (
            start
            and self._tags[start] not in HEADINGS
            and self._open_titles()[start - 1]
        ):
            region[start - 1] = True
        return region

    def _open_titles(self) -> list[bool]:
        return [
            tag == "h1" and is_candidate
            for tag, is_candidate in zip(self._tags, self._is_open)
        ]

    def _densest_box(self) -> list[bool] | None:
        """Return the block mask of the container with the most directly contained prose."""
        containers = []
        for i, element in enumerate(self._elements):
            is_container = element.box == i and element.tag not in _FLOW_TAGS
            containers.append(i if is_container else containers[element.parent])
        prose_lengths = Counter()
        for block, length in zip(self._blocks, self._open_prose()):
            prose_lengths[containers[block.element]] += length
        return (
            self._blocks_of(max(prose_lengths, key=prose_lengths.get))
            if prose_lengths.total()
            else None
        )

    def _headline(self) -> tuple[int, list[bool] | None]:
        """Find the title nearest the densest container, and its closest ancestor with prose."""
        title_indices = [
            i for i, is_title in enumerate(self._open_titles()) if is_title
        ]
        if not title_indices:
            return -1, None
        start = self.densest_box.index(True) if self.densest_box else 0
        headline = min(title_indices, key=lambda i: abs(i - start))
        container = self._blocks[headline].element
        prose_lengths = self._totals(self._open_prose())
        while container and not prose_lengths[container]:
            container = self._elements[container].parent
        return headline, self._blocks_of(container)
