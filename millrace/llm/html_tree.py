"""A lenient, single-pass HTML parser that builds an element tree without recursion, even for malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

# Standard HTML tags, grouped by parsing and layout behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
CONTAINER_TAGS = frozenset(
    "body main article section div center td header footer nav aside form dialog".split()
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | frozenset("table thead tbody tfoot tr th details summary fieldset menu".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noframes noembed".split()
_STRUCTURAL_TAGS = frozenset(("html", "head", "body"))

# Maps a start tag to (tags it implicitly closes, scope boundary tags). The nearest matching open element is
# closed unless a boundary element is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

_MARKUP = re.compile(
    r"""<(/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
      | <!--(?: -?> | .*?(?:--!?>|\Z) )
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Python rejects integers with thousands of digits. Truncating to eight is safe: that already exceeds the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``children`` contains elements, decoded text, and ``None`` for each line break."""

    tag: str
    attributes: str
    parent: Element | None
    number: int
    children: list[Element | str | None] = field(default_factory=list)

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


def parse_html(source: str) -> list[Element]:
    """Return all elements in document order, body first. Scripts, styles, the title and comments are skipped."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(source, position):
        builder.add_text(source[position : match.start()])
        position = match.end()
        closing_slash, name, attributes = match.groups()
        if not name or (tag := name.lower()) in _STRUCTURAL_TAGS:
            continue
        if closing_slash:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
    builder.add_text(source[position:])
    return builder.elements


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("body", "", None, 0)]
        self._current = self.elements[0]
        self._open: defaultdict[str, list[int]] = defaultdict(list)
        self._open_blocks = [0]

    def add_text(self, text: str) -> None:
        if text:
            self._current.children.append(
                html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
                if "&" in text
                else text
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close(self._nearest("p"))
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            if (index := self._nearest(*tags_to_close)) and index > self._nearest(
                *boundary_tags
            ):
                self._close(index)
        if tag in ("br", "hr"):
            self._current.children.append(None)
        elif tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            element = Element(tag, attributes, self._current, len(self.elements))
            self.elements.append(element)
            self._current.children.append(element)
            self._current = element
            self._open[tag].append(element.number)
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element.number)

    def end(self, tag: str) -> None:
        """Handle an end tag. Inline tags cannot close a nested block, and an unmatched ``</p>`` adds a line break."""
        index = self._nearest(tag)
        if index and (tag in BLOCK_TAGS or index > self._open_blocks[-1]):
            self._close(index)
        elif tag in ("p", "br"):
            self._current.children.append(None)

    def _nearest(self, *tags: str) -> int:
        """Return the index of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [indices[-1] for tag in tags if (indices := self._open[tag])], default=0
        )

    def _close(self, index: int) -> None:
        while 0 < index <= self._current.number:
            self._open[self._current.tag].pop()
            if self._current.tag in BLOCK_TAGS:
                self._open_blocks.pop()
            self._current = self._current.parent
