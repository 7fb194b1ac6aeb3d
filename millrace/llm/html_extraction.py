"""Extract the main text of web pages using composite text density.

The metric is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each page is scored
in one pass, and its content is selected by density. Boilerplate keywords in a container's class, id or role only
down-weight its density. Two kinds of elements are dropped up front, because density cannot distinguish them from an
article: those that HTML itself defines as boilerplate or hidden, and user comments.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.frames import text_or_empty
from millrace.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_html,
)
from millrace.llm.tokens import with_text_fields

# Tags that HTML defines as non-content.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog button select template svg object".split()
)
# Keywords in a class, id or role that mark a container as likely boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination header masthead banner footer contentinfo
    sidebar complementary widget related recommended share sharing social cookie cookies consent notice alert
    alertdialog dialog modal popup newsletter subscribe signup search ad ads advert adverts advertisement sponsor
    sponsored promo""".split()
)
_COMMENT_KEYWORDS = frozenset(("comment", "comments", "replies"))
_NAMED_CONTAINER_TAGS = CONTAINER_TAGS - {"td"} | {"ul", "ol"}
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Another subtree also counts as content if its density sum is at least this fraction of the highest.
_RIVAL_CANDIDATE_RATIO = 0.4
# Within the content, a container with several links is a link list if they make up at least this fraction of its text.
_LINK_LIST_RATIO = 0.7
# Weight applied to the density of a container that is likely boilerplate.
_BOILERPLATE_WEIGHT = 0.05


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add the article's ``text`` and its length in code points, ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. A page that is null or has no article yields an empty string. Malformed HTML is parsed
    roughly as a browser would, with no length or depth limit, and duplicate rows are preserved. If subtrees tie on
    density sum, the first is the main one and the others become secondary candidates.
    """

    def extract_batch(sources: pa.Array) -> list:
        texts = [parse_main_text(source) for source in sources.to_pylist()]
        return [texts, list(map(len, texts))]

    return with_text_fields(
        pages, text_or_empty(html), "text string, n_chars long", extract_batch
    )


def parse_main_text(source: str) -> str:
    return _Page(parse_html(source)).text()


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a factor that approaches 0 as links dominate the text and tags."""
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    tags = max(tags, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / max(link_tags, 1), base)


@dataclass(slots=True)
class _SubtreeStats:
    """Statistics for an element's subtree. Dropped subtrees do not count towards their ancestors."""

    in_link: bool = False
    dropped: bool = False
    trust: float = 1.0
    inherited_trust: float = 1.0
    has_headline: bool = False
    has_heading: bool = False
    has_paragraph: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _Page:
    def __init__(self, elements: list[Element]):
        self._of = {element: _SubtreeStats() for element in elements}
        self._body = elements[0]
        self._measure(self._count_text())
        for element in elements[1:]:
            stats, parent_stats = self._of[element], self._of[element.parent]
            stats.dropped |= parent_stats.dropped
            stats.inherited_trust = stats.trust * parent_stats.inherited_trust
        self._kept = [
            element for element, stats in self._of.items() if not stats.dropped
        ]
        self._best = max(self._kept, key=self._score)
        self._threshold = min(
            self._of[element].density for element in self._best.lineage()
        )

    def _score(self, element: Element) -> float:
        return self._of[element].density_sum * self._of[element].inherited_trust

    def text(self) -> str:
        blocks = (" ".join(block.split()) for block in self._blocks(self._content()))
        return "\n".join(filter(None, blocks))

    def _count_text(self) -> float:
        """Count each element's direct text characters and return the fraction of the page's text that is in links."""
        for element, stats in self._of.items():
            parent_stats = self._of.get(element.parent, stats)
            stats.in_link = (
                parent_stats.in_link
                or element.tag == "a"
                and "href" in element.attributes.lower()
            )
            stats.own_chars = sum(
                [
                    len(child.strip())
                    for child in element.children
                    if isinstance(child, str)
                ]
            )
        link_chars = sum(
            stats.own_chars for stats in self._of.values() if stats.in_link
        )
        return link_chars / max(sum(stats.own_chars for stats in self._of.values()), 1)

    def _measure(self, link_ratio: float) -> None:
        """Compute subtree statistics bottom-up. An element's direct text counts as an extra child in its density sum."""
        for element, stats in reversed(self._of.items()):
            own_link_chars = stats.own_chars * stats.in_link
            stats.chars += stats.own_chars
            stats.link_chars += own_link_chars
            stats.tags += element.children.count(None)
            stats.has_headline |= element.tag in ("h1", "main")
            stats.has_heading |= element.tag in HEADING_TAGS
            stats.has_paragraph |= (
                element.tag in PARAGRAPH_TAGS or element.tag == "table"
            )
            stats.density = composite_density(
                stats.chars, stats.tags, stats.link_chars, stats.link_tags, link_ratio
            )
            stats.density_sum += composite_density(
                stats.own_chars, 0, own_link_chars, 0, link_ratio
            )
            stats.dropped, stats.trust = _classify_element(element, stats)
            if element.parent and not stats.dropped:
                parent_stats = self._of[element.parent]
                parent_stats.chars += stats.chars
                parent_stats.link_chars += stats.link_chars
                parent_stats.tags += stats.tags + 1
                parent_stats.link_tags += stats.link_tags + (
                    element.tag == "a" and stats.in_link
                )
                parent_stats.has_headline |= stats.has_headline
                parent_stats.has_heading |= stats.has_heading
                parent_stats.has_paragraph |= stats.has_paragraph
                parent_stats.density_sum += stats.density * stats.trust

    def _content(self) -> set[Element]:
        """Select the subtree with the highest density sum, plus any other subtrees with a comparable score.

        The density threshold for those is the minimum density on the path from the best subtree to the body.
        """
        min_score = _RIVAL_CANDIDATE_RATIO * self._score(self._best)
        main = self._whole_of(self._best, min_score)

        reachable = set(main.lineage())
        for element in self._kept[1:]:
            if (
                element.parent in reachable
                and self._of[element].density >= self._threshold
            ):
                reachable.add(element)
        candidates = reachable.difference(main.lineage())
        secondary = {
            node
            for node in candidates
            if self._score(node) >= min_score and self._of[node].tags > 1
        }
        if main.tag == "article":
            return {main, *(node for node in secondary if node.tag == "article")}
        siblings = [node for node in self._kept if node.parent is main.parent]
        return {
            main,
            *secondary,
            *(node for node in siblings if _is_content_sibling(node, main)),
        }

    def _whole_of(self, best: Element, min_score: float) -> Element:
        """Return the article or container enclosing ``best``, descending into it if it is only a layout wrapper."""
        containers = [
            element for element in best.lineage() if element.tag in CONTAINER_TAGS
        ]
        container = next(
            (element for element in containers if element.tag == "article"),
            containers[0],
        )
        while container.tag != "article":
            children = (
                node
                for node in container.children
                if isinstance(node, Element) and node.tag in CONTAINER_TAGS
            )
            titled_children = [
                node for node in children if self._is_titled_text(node, min_score)
            ]
            if len(titled_children) != 1:
                break
            container = titled_children[0]
        return container

    def _is_titled_text(self, element: Element, min_score: float) -> bool:
        stats = self._of[element]
        return (
            stats.has_headline
            and not stats.dropped
            and stats.tags > 1
            and self._score(element) > min_score
        )

    def _is_noise(self, element: Element) -> bool:
        """Check if an element in the content is a form, a link list, or low-density boilerplate without paragraphs."""
        stats = self._of[element]
        is_likely_boilerplate = (
            stats.trust < 1 and element.tag != "section" and not stats.has_paragraph
        )
        is_sparse_boilerplate = (
            is_likely_boilerplate and stats.density * stats.trust < self._threshold
        )
        return (
            is_sparse_boilerplate
            or element.tag == "form"
            or _is_link_list(element, stats)
        )

    def _blocks(self, content: set[Element]) -> Iterator[str]:
        """Yield the text of ``content`` in document order, split at block boundaries."""
        fragments: list[str] = []
        protected = set(self._best.lineage())
        stack: list[tuple[Element | str | None, bool]] = [(self._body, False)]
        while stack:
            node, in_content = stack.pop()
            if node is None:
                yield "".join(fragments)
                fragments.clear()
            elif isinstance(node, str):
                fragments.append(node if in_content else "")
            else:
                boundary = [(None, in_content)] if node.tag in BLOCK_TAGS else []
                skip = (
                    self._of[node].dropped
                    or in_content
                    and node not in protected
                    and self._is_noise(node)
                )
                in_content = in_content or node in content
                stack += (
                    boundary
                    if skip
                    else boundary
                    + [(child, in_content) for child in reversed(node.children)]
                    + boundary
                )


def _classify_element(element: Element, stats: _SubtreeStats) -> tuple[bool, float]:
    """Return whether to drop an element, and its density weight. Nested headers that contain a heading are kept."""
    if element.tag in _BOILERPLATE_TAGS:
        return (
            not (
                element.tag == "header"
                and stats.has_heading
                and element.parent.tag != "body"
            ),
            1.0,
        )
    words = set()
    for name, value in _ATTRIBUTE.findall(element.attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            return True, 1.0
        if name in ("class", "id", "role") and element.tag in _NAMED_CONTAINER_TAGS:
            words.update(
                map(str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", value)))
            )
    is_comment = not words.isdisjoint(_COMMENT_KEYWORDS) and not stats.has_headline
    return is_comment, (
        _BOILERPLATE_WEIGHT
        if element.tag == "form" or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        else 1.0
    )


def _is_link_list(element: Element, stats: _SubtreeStats) -> bool:
    is_container = element.tag in CONTAINER_TAGS or element.tag in ("ul", "ol", "table")
    return (
        is_container
        and stats.link_tags > 1
        and stats.link_chars >= _LINK_LIST_RATIO * stats.chars
    )


def _is_content_sibling(sibling: Element, main: Element) -> bool:
    """Check if a sibling is the content's headline, a standalone paragraph, or another container of the same kind."""
    if sibling.tag in PARAGRAPH_TAGS:
        return (
            sibling.tag == "h1"
            or sibling.tag not in ("ul", "ol")
            and sibling.parent.tag != "body"
        )
    same_class = sibling.attributes == main.attributes and "class" in main.attributes
    return sibling.tag == main.tag and (
        main.tag == "section" and main.parent.tag != "body" or same_class
    )
