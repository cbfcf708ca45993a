"""Synthetic training data for the default block classifier: common page layouts with dummy words.

The features cover word counts, links and position rather than the words themselves, so the tree
learns only the layouts. For better accuracy on your own crawl, label a few hundred of its pages.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from signupsieve.llm.main_text import BLOCK_SEPARATOR

# Markup styles that sites use for page sections: semantic tags, class names, plain divs, or no
# wrapper element.
_STYLES = ("tags", "names", "bare", "flat")


class _PageBuilder:
    """Build one synthetic page and record its main text blocks."""

    def __init__(self, seed: int):
        self.main_blocks: list[str] = []
        self._random = random.Random(seed)
        self._style = _STYLES[seed % len(_STYLES)]

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(f"w{self._random.randrange(10_000)}" for _ in range(count))

    def _sometimes(self, probability: float, markup: str) -> str:
        return markup if self._random.random() < probability else ""

    def _part(
        self, tag: str, css_class: str, content: str, is_semantic: bool = True
    ) -> str:
        if self._style == "flat":
            return f"<hr>{content}<hr>"
        if self._style == "bare" or not is_semantic:
            return f"<div>{content}</div>"
        if self._style == "tags" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{css_class}">{content}</div>'

    def _furniture(
        self, probability: float, tag: str, css_class: str, content: str
    ) -> str:
        """Render a boilerplate section outside the article with the given probability.

        Some sections get no semantic markup, as happens even on well-structured sites.
        """
        return self._sometimes(
            probability,
            self._part(tag, css_class, content, self._random.random() < 0.75),
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        if self._random.random() < 0.4:
            return " | ".join(links)
        return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"

    def _remark(self, min_words: int, max_words: int) -> str:
        tag = self._random.choice(["p", "div"])
        max_words = max_words * self._random.choice([1, 1, 1, 4])
        return f"<{tag}>{self._words(min_words, max_words)} {self._sometimes(0.3, self._link(3))}</{tag}>"

    def _main_block(
        self, tag: str, min_words: int, max_words: int, link_words: int = 0
    ) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(link_words, link_words)
        self.main_blocks.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _passage(self, tag: str) -> str:
        factories = [
            lambda: self._main_block(tag, 12, self._random.choice([60, 120, 300])),
            lambda: self._main_block(tag, 1, 12),
            lambda: self._main_block(tag, 4, 40, link_words=self._random.randint(1, 6)),
            lambda: self._main_block(self._random.choice(["h2", "h3"]), 1, 9),
            lambda: self._main_block(self._random.choice(["blockquote", "pre"]), 3, 50),
            lambda: f"<ul>{self._main_block('li', 1, 15)}{self._main_block('li', 1, 15)}</ul>",
            lambda: f"<table><tr>{self._main_block('td', 1, 9)}</tr></table>",
        ]
        return self._random.choices(factories, [10, 4, 3, 2, 1, 1, 0.5])[0]()

    def _comments(self) -> str:
        comments = [self._remark(2, 60) for _ in range(self._random.randint(1, 4))]
        if self._random.random() < 0.7:
            template = "<div><div>{} {}</div>{}</div>"
            comments = [
                template.format(self._link(2), self._words(1, 3), text)
                for text in comments
            ]
        return self._sometimes(0.6, f"<h3>{self._words(1, 3)}</h3>") + "".join(comments)

    def _form(self) -> str:
        return f"<form>{self._remark(2, 25)}<label>{self._words(1, 3)}</label><input></form>"

    def _article(self) -> str:
        is_semantic = self._style in ("tags", "names")
        header = [self._main_block("h1", 1, 14)] if self._random.random() < 0.8 else []
        if header and is_semantic and self._random.random() < 0.3:
            header = [self._part("header", "header", header[0] + self._remark(2, 8))]
        elif header and self._random.random() < 0.15:
            header = [f"<div>{header[0]}</div>"]
        tag = self._random.choices(["p", "div"], [4, 1])[0]
        body = [
            self._passage(tag) for _ in range(self._random.choice([1, 3, 5, 8, 12, 16]))
        ]
        boilerplate = [
            (
                0.2,
                self._part("div", "share", self._links(6), self._random.random() < 0.5),
            )
        ]
        boilerplate.append((0.1, self._form()))
        if is_semantic:
            boilerplate.append(
                (0.3, self._part("aside", "advert", self._remark(3, 30)))
            )
            boilerplate.append((0.1, self._part("div", "comments", self._comments())))
        for probability, section in boilerplate:
            body.insert(
                self._random.randint(1, len(body)),
                self._sometimes(probability, section),
            )
        if is_semantic and self._random.random() < 0.4:
            body.insert(len(body) // 2, "</section><section>")
            body = ["<section>", *body, "</section>"]
        elif self._style != "flat" and self._random.random() < 0.3:
            body = ["<div>", *body, "</div>"]
        return self._part(
            "article", "post", "".join(header + body), self._random.random() < 0.85
        )

    def markup(self) -> str:
        heading = f"<h3>{self._words(1, 4)}</h3>"
        sidebar = heading + self._sometimes(0.6, self._remark(5, 50)) + self._links(9)
        site_tag = self._random.choice(["div", "h1"])
        tagline = self._sometimes(0.5, self._remark(2, 12))
        masthead = f"<{site_tag}>{self._link(3)}</{site_tag}>{tagline}"
        before = [
            self._furniture(0.6, "header", "masthead", masthead),
            self._sometimes(0.15, f"<header><h1>{self._words(1, 4)}</h1></header>"),
            self._furniture(0.9, "nav", "menu", self._links(2)),
        ]
        after = [self._furniture(0.4, "div", "comments", self._comments())]
        for section in (
            self._furniture(0.5, "aside", "sidebar", sidebar),
            self._furniture(0.4, "div", "cookie-notice", self._remark(8, 40)),
            self._furniture(0.5, "div", "advert", self._remark(2, 25)),
            self._sometimes(0.3, self._form()),
        ):
            self._random.choice([before, after]).append(section)
        footer = self._sometimes(0.5, self._links(3)) + self._remark(3, 30)
        after.append(self._furniture(0.9, "footer", "footer", footer))
        top, bottom = (
            self._sometimes(0.9, "".join(sections)) for sections in (before, after)
        )
        return f"<html><body>{top}{self._article()}{bottom}</body></html>"


def generate_labelled_pages(
    spark: SparkSession, seeds: Sequence[int] = range(560)
) -> DataFrame:
    """Generate one deterministic synthetic page per seed, with its ``html`` and main ``text``."""
    pages = [_PageBuilder(seed) for seed in seeds]
    markup = [page.markup() for page in pages]
    texts = [BLOCK_SEPARATOR.join(page.main_blocks) for page in pages]
    return spark.createDataFrame(pa.table({"html": markup, "text": texts}))
