"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT_TAG = "#text"
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# End-tag patterns for elements whose content is not markup or not readable text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
_CONTROL_TAGS = frozenset({"audio", "button", "canvas", "label", "object", "video"})
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tag names, classes, ids and roles that hint at an element's purpose.
HINT_KEYWORDS = {
    "main": "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tags",
    "header": "banner header masthead topbar",
    "footer": "contentinfo copyright foot footer legal",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup share social",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply respond responses thread",
}
_HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
        | < (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ATTRIBUTE_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class DomForest:
    """The DOM nodes of a batch of pages in document order. Each page's root has parent -1."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: list[bytes]) -> DomForest:
        """Parse pages, dropping text in scripts, styles, comments, controls and hidden elements."""
        forest = cls()
        for page in pages:
            _PageParser(forest).read(page.decode("utf-8-sig", "replace"))
        return forest

    def add(
        self, parent: int, tag: str, hints: int = 0, text: str = "", link_chars: int = 0
    ) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.hints.append(hints)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


class _PageParser:
    def __init__(self, forest: DomForest):
        self._forest = forest
        self._open = [(forest.add(-1, "body"), "body", False)]
        self._n_open = Counter()
        self._pieces = []
        self._linked = 0
        self._block_hints = 0
        self._in_link, self._inline_hints = False, 0
        self._muted = []

    def read(self, page: str) -> None:
        pos = 0
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            pos = markup.end()
            if tag := markup[2] and markup[2].lower():
                if markup[1]:
                    self._end(tag)
                elif tag not in _RAW_TEXT_END_PATTERNS:
                    self._start(tag, markup[3])
                elif not markup[3].endswith("/"):
                    pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
        self._text(page[pos:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if self._muted or self._open[-1][2] or not (self._pieces or raw.strip()):
            return
        text = (
            html.unescape(_OVERLONG_CHAR_REFERENCE.sub("&#0;", raw))
            if "&" in raw
            else raw
        )
        # A block inherits hints from inline elements only if they cover all of its text.
        if not text.isspace():
            self._block_hints = self._inline_hints & (
                self._block_hints if self._pieces else -1
            )
        self._pieces.append(text)
        self._linked += len(text) * self._in_link

    def _start(self, tag: str, attributes: str) -> None:
        hints, hidden = _parse_attributes(attributes) if attributes else (0, False)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1][1]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, HEADING_TAGS):
                self._close()
            parent, _, parent_hidden = self._open[-1]
            node = self._forest.add(parent, tag, hints | _HINT_BITS.get(tag, 0))
            self._open.append((node, tag, hidden or parent_hidden))
            self._n_open[tag] += 1
        elif tag == "hr":
            self._end_block()
        elif tag == "br":
            self._text(" ")
        elif tag not in _VOID_TAGS:
            if (
                tag in self._muted
                or not self._muted
                and (hidden or tag in _CONTROL_TAGS)
            ):
                self._muted.append(tag)
            self._in_link |= tag == "a"
            self._inline_hints |= hints

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link, self._muted = False, []
            while self._n_open[tag] and self._close() != tag:
                pass
        else:
            if tag in self._muted:
                self._muted.pop()
            self._in_link &= tag != "a"
            self._inline_hints = 0

    def _close(self) -> str:
        _, tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._linked, len(text))
            self._forest.add(
                self._open[-1][0], TEXT_TAG, self._block_hints, text, link_chars
            )
        self._pieces, self._linked, self._inline_hints = [], 0, 0


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask (one bit per category) and whether it is hidden."""
    hints, hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in _ATTRIBUTE_WORD.findall(value):
                hints |= _HINT_BITS.get(word.lower(), 0)
        hidden |= (
            name == "hidden" or name == "style" and bool(_HIDDEN_STYLE.search(value))
        )
    return hints, hidden
