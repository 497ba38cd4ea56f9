"""Synthetic labelled pages built from common web layouts, for training when no hand-labelled pages are available.

The text is filler; the model only sees structure, names and lengths. Sections are marked up with semantic tags, class
names or neither, so the model also learns to classify content from link density and text length alone.
"""

import random
from collections.abc import Iterator

from mendline.llm.tree_model import BLOCK_SEPARATOR

# Maps each page section to its semantic tag and a commonly used CSS class.
_MARKUP = {
    "article": ("article", "post"),
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "aside": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "notice": ("dialog", "cookie-notice"),
    "advert": (None, "ad"),
    "comments": (None, "comments"),
}
_NESTED_TAG_PAIRS = [("ul", "li"), ("ol", "li"), ("tr", "td"), ("blockquote", "p")]


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``count`` synthetic pages as ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    for _ in range(count):
        builder = _SyntheticPageBuilder(rng)
        yield builder.html(), BLOCK_SEPARATOR.join(builder.main_blocks)


class _SyntheticPageBuilder:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(["tags", "classes", "bare"])
        self._typical_words = rng.choice(
            [40, 90] if self._style == "bare" else [3, 12, 40, 90]
        )
        self.main_blocks: list[str] = []

    def html(self) -> str:
        if self._often(0.1):
            return (
                self._article()
                if self._often(0.4)
                else self._content(self._chance.choice(["p", "body"]), 20)
            )
        if self._style != "bare" and self._often(0.05):
            return "".join(map(self._part, self._chance.sample(list(_MARKUP)[1:], 3)))
        before = self._some("header", "menu", "notice", "advert")
        after = self._some("aside", "form", "advert", "footer")
        middle = (
            self._article()
            + (self._teasers() if self._often(0.2) else "")
            + self._some("aside", "comments")
        )
        if self._often(0.4):
            middle = _render_element("main" if self._style == "tags" else "div", middle)
        body = before + middle + after
        return _render_element(
            "html",
            _render_element(
                "body", _render_element("div", body) if self._often(0.3) else body
            ),
        )

    def _article(self) -> str:
        title = self._content("h1", 8) if self._often(0.8) else ""
        blocks = []
        paragraph_tag = "p" if self._often(0.8) else "div"
        for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8])):
            blocks.append(
                self._content(
                    paragraph_tag,
                    4 if blocks and self._often(0.2) else self._typical_words,
                )
            )
            if self._often(0.3):
                blocks.append(self._insert())
            if self._style != "bare" and self._often(0.15):
                blocks.append(self._part(self._chance.choice(list(_MARKUP)[2:])))
            if self._style != "bare" and self._often(0.1):
                _, css_class = _MARKUP[
                    self._chance.choice(["advert", "notice", "aside", "comments"])
                ]
                blocks.append(
                    _render_element("p", self._words(12), f' class="{css_class}"')
                )
        body = "".join(blocks)
        wrapper_tag = self._chance.choice(["div", "section"])
        if self._often(0.4):
            step = len(blocks) if self._style == "bare" or self._often(0.5) else 2
            body = "".join(
                _render_element(wrapper_tag, "".join(blocks[i : i + step]))
                for i in range(0, len(blocks), step)
            )
        if self._style == "bare" or self._often(0.2):
            return (
                _render_element("div", title + body)
                if self._often(0.7)
                else title + body
            )
        return self._marked(
            "article",
            (self._marked("header", title) if self._often(0.3) else title) + body,
        )

    def _teasers(self) -> str:
        """Render teasers for other articles (linked title and excerpt), using the same markup as a real article."""
        titles = (
            _render_element("h3", f'<a href="#">{self._words(4)}</a>')
            for _ in range(self._chance.randint(2, 4))
        )
        teasers = [
            title + _render_element("p", self._words(min(self._typical_words, 10)))
            for title in titles
        ]
        wrapped = (
            (
                _render_element("div", teaser)
                if self._style == "bare"
                else self._marked("article", teaser)
            )
            for teaser in teasers
        )
        return _render_element(
            self._chance.choice(["div", "section"]),
            _render_element("h2", self._words(2)) + "".join(wrapped),
        )

    def _insert(self) -> str:
        outer_tag, inner_tag = self._chance.choice([*_NESTED_TAG_PAIRS, (None, None)])
        if outer_tag is None:
            return self._content(
                self._chance.choice(["h2", "h3", "pre", "blockquote", "figure"]), 6
            )
        items = _render_element(
            outer_tag,
            "".join(
                self._content(inner_tag, 6) for _ in range(self._chance.randint(1, 3))
            ),
        )
        return _render_element("table", items) if outer_tag == "tr" else items

    def _content(self, tag: str, mean_words: int) -> str:
        text = self._words(mean_words)
        link_text = self._words(3) if self._often(0.2) else ""
        self.main_blocks.append(f"{text} {link_text}".strip())
        return _render_element(tag, f'{text} <a href="#">{link_text}</a>')

    def _some(self, *sections: str) -> str:
        return "".join(
            self._part(section, named=self._often(0.8))
            for section in sections
            if self._often(0.55)
        )

    def _part(self, section: str, named: bool = True) -> str:
        named &= self._style != "bare"
        if section == "comments":
            tag = self._chance.choice(["div", "li", "article" if named else "div"])
            count = self._chance.randint(1, 4)
            inner_html = "".join(
                _render_element(
                    tag, self._words(1) + _render_element("p", self._words(30))
                )
                for _ in range(count)
            )
        elif section == "menu" or self._often(0.4):
            links = [
                f'<a href="#">{self._words(2)}</a>'
                for _ in range(self._chance.randint(2, 4))
            ]
            items = "".join(_render_element("li", link) for link in links)
            inner_html = (
                _render_element("ul", items) if self._often(0.6) else " ".join(links)
            )
        else:
            words = self._words(self._chance.choice([6, 50 if named else 25]))
            inner_html = _render_element("p", words) if self._often(0.5) else words
        if self._often(0.3):
            inner_html = (
                _render_element(
                    "h1" if section == "header" else self._chance.choice(["h2", "h3"]),
                    self._words(2),
                )
                + inner_html
            )
        return (
            self._marked(section, inner_html)
            if named
            else _render_element(self._chance.choice(["div", "div", "td"]), inner_html)
        )

    def _marked(self, section: str, inner_html: str) -> str:
        tag, css_class = _MARKUP[section]
        if self._style == "tags" and tag:
            return _render_element(tag, inner_html)
        return _render_element(
            self._chance.choice(["div", "div", "section"]),
            inner_html,
            f' class="{css_class}"',
        )

    def _words(self, mean_words: int) -> str:
        return " ".join(
            f"w{self._chance.randrange(10_000)}"
            for _ in range(self._chance.randint(1, 2 * mean_words))
        )

    def _often(self, probability: float) -> bool:
        return self._chance.random() < probability


def _render_element(tag: str, inner_html: str, attributes: str = "") -> str:
    return f"<{tag}{attributes}>{inner_html}</{tag}>"
