"""Classify each text block's placement on its page: boilerplate, likely article, or elsewhere.

Placement is one feature of the block classifier. It uses semantic tags and element names where a
page has them, and otherwise falls back to the element with the most body text.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from enum import IntEnum

from logkiln.llm.html_blocks import INLINE_TAGS, Element, Page, TextBlock

# Tags, and words in element names, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_COMMENT_NAME_PATTERN = re.compile(
    r"comment(?!ary)|disqus|^(?:discussion|replies|reply|responses)$"
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"advert|banner|breadcrumb|consent|cookie|copyright|footer|masthead|menu|newsletter|popup"
    r"|promo(?!tion$)|sidebar|signup|sponsor|subscri(?!ber)|toolbar|widget|^nav|nav$"
    r"|^ads?(?:box|sense|slot|unit)?$|^share(?!d|hold)|^related|^social|^(?:alert|complementary"
    r"|contentinfo|gdpr|header|login|modal|notice|pagination)$"
)
# Generic words that describe only layout or position. Any other word may be a topic.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container content form icons inline links list "
    "media post posts reader section site slot stories thread top unit user wrap wrapper".split()
)
# Words in element names that suggest an article.
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Tags that are part of the body text rather than a region of the page.
_TEXT_CONTENT_TAGS = INLINE_TAGS | frozenset(
    "blockquote dd dl dt figure header hgroup li ol p pre ul".split()
)
# Headings that mark the end of the article.
_CLOSING_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:readers?'? )?(?:comments?|comentarios|commentaires|kommentare)(?: ?\(\d+\))?:?"
    r"|\d+ (?:replies|responses):?|(?:replies|responses) ?\(\d+\):?"
    r"|leave a (?:comment|reply)|related(?: articles| links| posts| stories)?:?",
    re.IGNORECASE,
)

# Word count multiplier, applied once per cue: the element's own headline, or an article signal.
_CUE_FACTOR = 3
# Maximum distance, in blocks, from a headline to the start of the text it belongs to.
_MAX_HEADLINE_DISTANCE = 3


class Placement(IntEnum):
    FURNITURE = 0
    ELSEWHERE = 1
    DENSEST_TEXT = 2
    MARKED_ARTICLE = 3


class _ArticleSignal(IntEnum):
    """How strongly an element's markup indicates that it is the article."""

    NONE = 0
    NAMED = 1
    MAIN = 2
    ARTICLE = 3


def classify_placements(page: Page) -> list[Placement]:
    """Return the placement of each block on the page."""
    layout = _Layout(page)
    densest_index = layout.densest_element()
    if article_index := layout.marked_article(densest_index):
        article_blocks = layout.without_nested_articles(article_index, densest_index)
        inside, outside = Placement.MARKED_ARTICLE, Placement.FURNITURE
    else:
        article_blocks = layout.running_text(densest_index)
        inside, outside = Placement.DENSEST_TEXT, Placement.ELSEWHERE
    return [
        (inside if i in article_blocks else outside) if is_text else Placement.FURNITURE
        for i, is_text in enumerate(layout.is_text)
    ]


class _Layout:
    """Per-element content statistics for a page. Elements and blocks are referenced by index.

    Parents precede their children, so a single pass propagates values up or down the whole tree.
    """

    def __init__(self, page: Page) -> None:
        self._blocks = page.blocks
        self._elements = page.elements
        self._marks = [_get_article_signal(element) for element in page.elements]
        self._spans = self._block_spans()
        in_boilerplate = self._furniture()
        closing_blocks = set(self._closing_sections())
        self.is_text = [
            not in_boilerplate[block.element] and i not in closing_blocks
            for i, block in enumerate(page.blocks)
        ]
        self._text = {
            i: block for i, block in enumerate(page.blocks) if self.is_text[i]
        }
        self._words = self._totals(
            (b, _count_non_link_words(b)) for b in self._text.values()
        )
        self._headlines = self._totals((b, b.heading == 1) for b in self._text.values())
        self._regions = self._innermost_regions()

    def densest_element(self) -> int:
        """Return the region with the most non-link words, excluding those in nested regions.

        A headline or an article signal increases a region's weight.
        """
        word_counts: Counter[int] = Counter()
        for block in self._text.values():
            word_counts[self._regions[block.element]] += _count_non_link_words(block)
        headline_regions = {
            self._regions[b.element] for b in self._text.values() if b.heading == 1
        }
        has_signal = self._inherited(self._marks)

        def score_region(index: int) -> float:
            n_cues = has_signal[index] + (
                index in headline_regions and not self._is_whole_page(index)
            )
            return word_counts[index] * _CUE_FACTOR**n_cues

        return max(word_counts, key=score_region, default=0)

    def marked_article(self, densest_index: int) -> int | None:
        """Return the best `article` or `main` element, or None if there is none or it is a teaser."""
        block_counts = self._totals((block, 1) for block in self._text.values())
        candidates = [
            i
            for i, signal in enumerate(self._marks)
            if signal >= _ArticleSignal.MAIN and block_counts[i]
        ]
        if not candidates:
            return None
        best_index = max(
            candidates,
            key=lambda i: (self._headlines[i] > 0, self._marks[i], self._words[i]),
        )
        is_teaser = (
            self._headlines[densest_index] > self._headlines[best_index] == 0
            and self._words[densest_index] > self._words[best_index]
            and not self._holds(densest_index, best_index)
        )
        return None if is_teaser else best_index

    def without_nested_articles(
        self, article_index: int, densest_index: int
    ) -> set[int]:
        """Return an element's blocks, excluding comments or teasers marked up as nested articles."""
        is_other_article = [
            i > article_index
            and signal == _ArticleSignal.ARTICLE
            and not self._holds(i, densest_index)
            for i, signal in enumerate(self._marks)
        ]
        in_other_article = self._inherited(is_other_article)
        return {
            i
            for i in self._spans[article_index]
            if not in_other_article[self._blocks[i].element]
        }

    def running_text(self, densest_index: int) -> range:
        """Return the block range of a region, its same-named siblings and any preceding headline."""
        densest = self._elements[densest_index]
        regions = {
            i
            for i, element in enumerate(self._elements)
            if densest.names and element == densest
        }
        regions.add(densest_index)
        block_indices = [
            i
            for i, block in self._text.items()
            if self._regions[block.element] in regions
        ]
        if not block_indices:
            return range(0)
        if (
            not self._headlines[densest_index]
            and not self._blocks[block_indices[0]].heading
        ):
            for i in reversed(
                range(
                    max(block_indices[0] - _MAX_HEADLINE_DISTANCE, 0), block_indices[0]
                )
            ):
                if self._blocks[i].heading == 1:
                    return range(i, block_indices[-1] + 1)
                if self._blocks[i].link_density > 0.5:
                    break
        return range(block_indices[0], block_indices[-1] + 1)

    def _furniture(self) -> list[bool]:
        """Return whether each element is boilerplate or is nested in it.

        Some sites wrap their article in a form, or in an element with a name like `sidebar-right`.
        Such a wrapper is exempt if it contains a headline or an article signal, and has more body
        text than there is outside boilerplate.
        """
        in_article = self._inherited(
            [signal >= _ArticleSignal.MAIN for signal in self._marks]
        )
        is_boilerplate = [
            _is_boilerplate(element, in_article[element.parent])
            for element in self._elements
        ]
        in_boilerplate = self._inherited(is_boilerplate)
        word_counts = [0.0] * len(is_boilerplate)
        non_boilerplate_words = 0.0
        for block in self._blocks:
            if not block.heading:
                word_counts[block.element] += _count_non_link_words(block)
                non_boilerplate_words += (
                    0 if in_boilerplate[block.element] else _count_non_link_words(block)
                )
        has_headline = [element.tag == "h1" for element in self._elements]
        has_article = [signal >= _ArticleSignal.MAIN for signal in self._marks]
        for i, element in reversed(list(enumerate(self._elements))[1:]):
            if (
                is_boilerplate[i]
                and element.tag not in _BOILERPLATE_TAGS
                and word_counts[i] > non_boilerplate_words
            ):
                is_comment = _has_matching_name(element, _COMMENT_NAME_PATTERN)
                is_boilerplate[i] = not (
                    has_headline[i] or has_article[i] and not is_comment
                )
            if not is_boilerplate[i]:
                word_counts[element.parent] += word_counts[i]
                has_headline[element.parent] |= has_headline[i]
                has_article[element.parent] |= (
                    has_article[i] or self._marks[i] > _ArticleSignal.NONE
                )
        # Stop propagating at `main`, in case a boilerplate element is missing its end tag.
        for i, element in enumerate(self._elements):
            is_boilerplate[i] |= (
                is_boilerplate[element.parent] and element.tag != "main"
            )
        return is_boilerplate

    def _closing_sections(self) -> Iterator[int]:
        """Yield the indices of blocks in sections that start with a heading like "Comments".

        A section ends at the next heading of equal or higher rank, or with its enclosing element.
        """
        section_ends = []
        for i, element in enumerate(self._elements):
            is_section = not i or len(self._spans[i]) > 1
            section_ends.append(
                self._spans[i].stop if is_section else section_ends[element.parent]
            )
        end = heading_level = 0
        for i, block in enumerate(self._blocks):
            if i >= end or 0 < block.heading <= heading_level:
                is_closing = block.heading > 1 and _CLOSING_HEADING_PATTERN.fullmatch(
                    block.text
                )
                end = section_ends[block.element] if is_closing else 0
                heading_level = block.heading
            if i < end:
                yield i

    def _innermost_regions(self) -> list[int]:
        """Map each element to its region: the nearest ancestor or self that is not just body text."""
        regions = [0]
        for i, element in enumerate(self._elements[1:], start=1):
            is_subsection = (
                element.tag == "section"
                and not self._headlines[i]
                and not self._is_whole_page(element.parent)
            )
            is_text_content = (
                element.tag in _TEXT_CONTENT_TAGS
                or is_subsection
                or len(self._spans[i]) < 2
            )
            regions.append(
                regions[element.parent] if is_text_content and not self._marks[i] else i
            )
        return regions

    def _block_spans(self) -> list[range]:
        starts = [len(self._blocks)] * len(self._elements)
        ends = [0] * len(self._elements)
        for i, block in enumerate(self._blocks):
            starts[block.element], ends[block.element] = (
                min(starts[block.element], i),
                i + 1,
            )
        for i in reversed(range(1, len(starts))):
            parent = self._elements[i].parent
            starts[parent], ends[parent] = min(starts[parent], starts[i]), max(
                ends[parent], ends[i]
            )
        return list(map(range, starts, ends))

    def _totals(self, values: Iterable[tuple[TextBlock, float]]) -> list[float]:
        """Sum the block values over each element's subtree."""
        totals = [0.0] * len(self._elements)
        for block, value in values:
            totals[block.element] += value
        for i in reversed(range(1, len(totals))):
            totals[self._elements[i].parent] += totals[i]
        return totals

    def _inherited(self, flags: Sequence[int]) -> list[bool]:
        """Return whether each element, or any of its ancestors, has the flag set."""
        inherited = [bool(flags[0])]
        for element, flag in zip(self._elements[1:], flags[1:]):
            inherited.append(bool(flag) or inherited[element.parent])
        return inherited

    def _holds(self, outer: int, inner: int) -> bool:
        return outer <= inner and self._spans[inner].start in self._spans[outer]

    def _is_whole_page(self, index: int) -> bool:
        return self._elements[index].tag in ("", "html", "body")


def _count_non_link_words(block: TextBlock) -> float:
    return block.words * (1 - block.link_density)


def _has_matching_name(element: Element, pattern: re.Pattern) -> bool:
    return any(map(pattern.search, element.names))


def _get_article_signal(element: Element) -> _ArticleSignal:
    if "article" in (element.tag, element.role):
        return _ArticleSignal.ARTICLE
    if "main" in (element.tag, element.role):
        return _ArticleSignal.MAIN
    return (
        _ArticleSignal.NAMED if element.names & _ARTICLE_NAMES else _ArticleSignal.NONE
    )


def _may_be_topic(word: str) -> bool:
    is_known = (
        _BOILERPLATE_NAME_PATTERN.search(word)
        or _COMMENT_NAME_PATTERN.search(word)
        or word in _LAYOUT_WORDS
    )
    return word.isalpha() and not is_known


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    """Return whether an element's own tag or names identify it as boilerplate.

    An article's header is exempt because it contains the headline. So is an article section named
    after its topic, such as `social-history`.
    """
    if (
        in_article
        and element.tag == "section"
        and any(map(_may_be_topic, element.names))
    ):
        return _has_matching_name(element, _COMMENT_NAME_PATTERN)
    if in_article or element.names & (_ARTICLE_NAMES - {"main"}):
        tag = "" if element.tag == "header" else element.tag
        element = element._replace(tag=tag, names=element.names - {"header"})
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.tag == "form"
        or _has_matching_name(element, _BOILERPLATE_NAME_PATTERN)
        or _has_matching_name(element, _COMMENT_NAME_PATTERN)
    )
