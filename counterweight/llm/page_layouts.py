"""Generate synthetic pages with known main text to train the extractor on non-semantic layouts.

Crawled pages with semantic markup can be labelled automatically, but they do not cover layouts
built from plain ``div`` elements or tables. Synthetic pages fill that gap. Filler text is enough
because the extractor only uses lengths, punctuation, links and markup.
"""

from __future__ import annotations

import random
from itertools import batched

from counterweight.llm.dom import HINT_KEYWORDS

_SEMANTIC_TAGS = {
    "main": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "side": "aside",
    "form": "form",
}


def generated_page(seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its ground-truth main text."""
    generator = _LayoutGenerator(seed)
    return generator.page(), "\n\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._tag_share, self._name_share = self._random.choice(
            [(1, 1), (1, 1), (0.8, 0.7), (0, 1), (0, 1), (0, 0.7), (0, 0), (0, 0)]
        )
        self._paragraph_words = self._random.choice([8, 30, 60, 120])
        self.main_blocks = []

    def page(self) -> str:
        article = self._article() if self._chance(0.95) else ""
        main_column = article + self._some(
            self._advert, self._side, self._comments, self._form
        )
        if self._chance(0.6):
            main_column = _render_element(
                "main" if self._chance(self._tag_share) else "div", main_column
            )
        columns = [
            main_column,
            self._some(self._side),
            self._some(self._menu, share=0.15),
        ]
        self._random.shuffle(columns)
        if not self._tag_share and self._chance(0.2):
            middle = _render_element(
                "table",
                _render_element(
                    "tr", "".join(_render_element("td", c) for c in columns)
                ),
            )
        else:
            middle = self._wrapped("".join(columns))
        top = self._some(self._notice, self._advert)
        top += self._some(self._header, self._menu, share=0.8)
        bottom = self._some(self._footer, share=0.9) + self._some(
            self._notice, share=0.15
        )
        return article if self._chance(0.04) else self._wrapped(top + middle + bottom)

    def _article(self) -> str:
        title = ""
        if self._chance(0.85):
            title = _render_element(
                self._random.choice(["h1"] * 5 + ["h2"]), self._main_text(9)
            )
        if title and self._tag_share == 1 and self._chance(0.2):
            title = _render_element("header", title)
        tag = self._random.choice(["p"] * 5 + ["div"])
        parts = [
            self._passage(tag)
            for _ in range(self._random.choice([1, 1, 2, 4, 6, 10, 16]))
        ]
        if len(parts) > 3 and self._chance(0.2):
            section_tag = "section" if self._tag_share else "div"
            parts = [
                _render_element(section_tag, "".join(chunk))
                for chunk in batched(parts, 3)
            ]
        for make_boilerplate in (
            self._advert,
            self._notice,
            self._side,
            self._form,
            self._menu,
        ):
            if self._chance(0.2 * self._name_share):
                parts.insert(self._random.randint(0, len(parts)), make_boilerplate())
        body = "".join(parts)
        if self._chance(0.3):
            body = self._region("main", body, own_tag=False)
        trailer = self._some(
            self._footer, self._comments, share=0.15 * self._name_share
        )
        return self._region("main", title + body + trailer)

    def _passage(self, tag: str) -> str:
        draw = self._random.random()
        make_text = self._main_text
        max_words = self._paragraph_words
        if draw < 0.1:
            return _render_element(
                self._random.choice(["h2", "h3"]), make_text(7)
            ) + _render_element(tag, make_text(max_words))
        paragraph = _render_element(tag, make_text(max_words))
        if draw < 0.17:
            return paragraph + _render_element(
                "ul", self._many(lambda: _render_element("li", make_text(15)))
            )
        if draw < 0.22:
            return paragraph + _render_element(
                "blockquote", _render_element("p", make_text(max_words))
            )
        if draw < 0.26:
            return paragraph + _render_element(
                self._random.choice(["pre", "blockquote"]), make_text(max_words)
            )
        if draw < 0.29:
            rows = self._many(lambda: f"<tr><td>{make_text(4)}<td>{make_text(4)}")
            return paragraph + _render_element("table", rows)
        return paragraph + make_text(max_words) if draw < 0.33 else paragraph

    def _menu(self) -> str:
        return self._region("menu", self._links(2))

    def _header(self) -> str:
        site_name = _render_element(
            self._random.choice(["h1", "div", "a", "p"]), self._filler(3)
        )
        return self._region(
            "header", site_name + self._some(lambda: self._blurb(12), self._menu)
        )

    def _footer(self) -> str:
        return self._region(
            "footer", self._some(lambda: self._links(2)) + self._blurb(30)
        )

    def _side(self) -> str:
        heading = self._some(lambda: _render_element("h3", self._filler(3)), share=0.6)
        teasers = self._many(
            lambda: _render_element("div", self._link(7) + self._blurb(30))
        )
        content = self._random.choice(
            [self._links(8), self._links(8) + self._blurb(60), teasers]
        )
        return self._region("side", heading + content)

    def _notice(self) -> str:
        return self._region(
            "notice", self._blurb(40) + self._some(lambda: self._link(2))
        )

    def _advert(self) -> str:
        return self._region(
            "advert", self._random.choice([self._blurb, self._link])(20)
        )

    def _form(self) -> str:
        return _render_element("form", self._blurb(15) + "<input>")

    def _comments(self) -> str:
        tag = self._random.choice(["div", "li", "article"])
        max_words = self._random.choice([15, 50, 110])
        author_tag = self._random.choice(["a", "b", "div", "h4"])
        thread = self._many(
            lambda: _render_element(
                tag,
                f"{_render_element(author_tag, self._filler(3))}<p>{self._filler(max_words)}</p>",
            )
        )
        heading = self._some(lambda: _render_element("h3", self._filler(2)), share=0.6)
        thread = _render_element("ol", thread) if tag == "li" else thread
        return self._region("comments", heading + thread)

    def _region(self, region_type: str, content: str, own_tag: bool = True) -> str:
        if own_tag and region_type in _SEMANTIC_TAGS and self._chance(self._tag_share):
            return _render_element(_SEMANTIC_TAGS[region_type], content)
        css_class = self._random.choice(
            HINT_KEYWORDS[region_type].split()
        ) * self._chance(self._name_share)
        if css_class and self._chance(0.15):
            css_class += "-" + self._random.choice(HINT_KEYWORDS["main"].split())
        return f'<div class="{css_class}">{content}</div>'

    def _wrapped(self, content: str) -> str:
        for _ in range(self._random.choice([0, 0, 1, 2])):
            css_class = self._random.choice(
                ["", "", "", "content", "with-sidebar", "nav-open", "form"]
            )
            content = f'<div class="{css_class * self._chance(self._name_share)}">{content}</div>'
        return content

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._many(lambda: self._link(max_words) + " | ")
        return _render_element(
            "ul", self._many(lambda: _render_element("li", self._link(max_words)))
        )

    def _link(self, max_words: int) -> str:
        return _render_element("a", self._filler(max_words))

    def _blurb(self, max_words: int) -> str:
        return _render_element(
            self._random.choice(["p", "span"]), self._filler(max_words)
        )

    def _main_text(self, max_words: int) -> str:
        text = self._filler(max_words)
        self.main_blocks.append(text)
        first_word, _, rest = text.partition(" ")
        return (
            f"<a>{first_word}</a> {rest}"
            if len(rest) > 20 and self._chance(0.2)
            else text
        )

    def _filler(self, max_words: int) -> str:
        n_words = self._random.randint(1, max_words)
        punctuation = self._random.choices(["", ".", ","], [14, 1, 1], k=n_words)
        words = [
            f"{self._random.getrandbits(self._random.randint(8, 32)):x}{mark}"
            for mark in punctuation
        ]
        return " ".join(words) + "." * (max_words > 7 and self._chance(0.7))

    def _some(self, *factories, share: float = 0.4) -> str:
        return "".join(factory() for factory in factories if self._chance(share))

    def _many(self, factory) -> str:
        return "".join(factory() for _ in range(self._random.randint(1, 6)))

    def _chance(self, share: float) -> bool:
        return self._random.random() < share


def _render_element(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag}>"
