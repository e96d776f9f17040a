"""Parse a web page into a flat list of text blocks, each with its word count and link density.

The blocks follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text
features" (2010). The page is parsed in a single pass, and malformed markup never raises an error.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Elements that do not interrupt a block of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements whose text is not rendered as page content.
_HIDDEN_TAGS = frozenset("button canvas datalist object select svg template".split())
# Elements that are implicitly closed by the next start tag with the same name.
_AUTO_CLOSING_TAGS = frozenset("a dd dt li option td th tr".split())
_HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}

# A name that starts with one of these words describes a layout or a topic, as in `has-sidebar`.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+")


class Element(NamedTuple):
    """An HTML element, with tokens from its naming attributes (`names`) and its `parent` index.

    Descendants inherit `link`, `heading` (a rank from 1 to 6, or 0) and `unseen` (hidden).
    """

    tag: str = ""
    role: str = ""
    names: frozenset[str] = frozenset()
    parent: int = 0
    link: bool = False
    heading: int = 0
    unseen: bool = False


class TextBlock(NamedTuple):
    """A contiguous run of text, with the index of the `element` holding its longest fragment."""

    text: str
    words: int
    link_density: float
    heading: int
    element: int


@dataclass(frozen=True)
class Page:
    """A page's visible blocks and all its elements, in document order. Element 0 is the root."""

    blocks: list[TextBlock]
    elements: list[Element]


def parse_page(source: str) -> Page:
    """Split a page into text blocks, decoding character references and collapsing whitespace."""
    page, fragments = Page([], [Element()]), []
    for fragment in _iter_text_fragments(
        source.removeprefix("\N{BYTE ORDER MARK}"), page.elements
    ):
        if fragment:
            fragments.append(fragment)
            continue
        if words := "".join(text for text, _ in fragments).split():
            link_chars = _count_alphanumeric(
                "".join(text for text, i in fragments if page.elements[i].link)
            )
            text, element_idx = (
                " ".join(words),
                max(fragments, key=lambda x: len(x[0].strip()))[1],
            )
            density = link_chars and link_chars / _count_alphanumeric(text)
            heading = page.elements[element_idx].heading
            page.blocks.append(
                TextBlock(text, len(words), density, heading, element_idx)
            )
        fragments = []
    return page


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _iter_text_fragments(
    source: str, elements: list[Element]
) -> Iterator[tuple[str, int] | None]:
    """Yield each visible text fragment with its element index, and None at each block boundary.

    Elements are appended to `elements` as they are opened.
    """
    stack, open_tags, pos = [0], Counter(), 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = elements[stack.pop()].tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    while pos < len(source):
        markup = _MARKUP.search(source, pos)
        text = source[pos : markup.start() if markup else None]
        if text and not elements[stack[-1]].unseen:
            yield html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)), stack[-1]
        pos = markup.end() if markup else len(source)
        if not markup or not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        if tag in _RAW_TEXT_TAGS and not markup["end"]:
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                source, pos
            )
            pos = end_tag.start() if end_tag else len(source)
        elif markup["end"]:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not f" {markup['rest']}".endswith(
            ('"/', "'/", " /")
        ):
            if tag in _AUTO_CLOSING_TAGS and elements[stack[-1]].tag == tag:
                close_tag(tag)
            if tag not in INLINE_TAGS and tag not in _HIDDEN_TAGS:
                close_tag("p")
            elements.append(
                _build_element(elements[stack[-1]], stack[-1], tag, markup["rest"])
            )
            stack.append(len(elements) - 1)
            open_tags[tag] += 1
        if tag not in INLINE_TAGS and tag not in _RAW_TEXT_TAGS:
            yield None
    yield None


def _build_element(
    parent: Element, parent_idx: int, tag: str, raw_attributes: str
) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    naming_attributes = () if tag in ("html", "body") else _NAMING_ATTRIBUTES
    hidden = "hidden" in attributes or re.search(
        r"display:\s*none", attributes.get("style", "")
    )
    return Element(
        tag=tag,
        role=attributes.get("role", "").lower(),
        names=_tokenize_names(
            " ".join(attributes.get(key, "") for key in naming_attributes)
        ),
        parent=parent_idx,
        link=parent.link or tag == "a" and "href" in attributes,
        heading=parent.heading or _HEADING_RANKS.get(tag, 0),
        unseen=parent.unseen or tag in _HIDDEN_TAGS or bool(hidden),
    )


@lru_cache(maxsize=1024)
def _tokenize_names(names: str) -> frozenset[str]:
    tokens = set()
    for name in names.split():
        words = [
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+|[0-9]+", name)
        ]
        if words and words[0] not in _MODIFIER_WORDS:
            tokens.update(words)
    return frozenset(tokens)
