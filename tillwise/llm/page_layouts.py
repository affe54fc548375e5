"""Synthetic training pages in common website layouts, for use when no labelled data is available.

All words, names and notices are fictitious. Layouts range from semantic HTML5 to nested ``div`` and table
markup without descriptive class names, so that a model has to learn from text and position as well as from tags.
"""

from collections.abc import Callable, Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.html_blocks import BOILERPLATE_KEYWORDS
from tillwise.llm.rows import map_rows

_SYLLABLES = "ba de fi go ku la me ni or pa re si tu ve wo an".split()
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_ARTICLE_NAMES = ["content", "post", "entry-content", "article-body", "story", "main"]


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 800, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``(html, main_text)`` pages. The output is deterministic for a given seed."""

    def make_page(row: dict) -> Iterator[dict]:
        generator = _PageGenerator(Random(f"{seed}/{row['id']}"))
        yield {"html": generator.page(), "main_text": "\n".join(generator.main_text)}

    return map_rows(
        spark.range(n_pages, numPartitions=1 + n_pages // 200),
        make_page,
        "html string, main_text string",
    )


class _PageGenerator:
    """Generates one random page and records its content blocks in ``main_text``."""

    def __init__(self, rng: Random):
        self.random, self.main_text = rng, []
        self.style = rng.choice(["semantic", "semantic", "named", "named", "bare"])
        self.is_terse = rng.random() < 0.3

    def page(self) -> str:
        column = self.some(self.menu, self.advert) + (
            self.article() if self.chance(0.94) else ""
        )
        column += self.some(self.related, self.comments, self.advert, self.form)
        if self.chance(0.6):
            column = self.wrap(
                "main",
                self.random.choice(["main", "content", "column", "primary"]),
                column,
            )
        cells = self.random.sample([column, self.some(self.sidebar)], 2)
        if self.style == "bare" and self.chance(0.3):
            content_area = f"<table><tr><td>{'<td>'.join(cells)}</table>"
        else:
            content_area = (
                f"<div>{''.join(cells)}</div>" if self.chance(0.5) else "".join(cells)
            )
        body = (
            self.some(self.notice, self.header, self.menu, self.advert) + content_area
        )
        body += self.some(self.footer, self.notice)
        wrapper = self.random.choice(
            [
                "{}",
                "{}",
                "{}",
                "{}",
                "<div>{}</div>",
                "<div>{}</div>",
                "<form>{}</form>",
            ]
        )
        if self.style != "bare" and self.chance(0.08):
            wrapper = f'<div class="{self.random.choice(["sidebar", "header", "nav", "ad"])}-layout">{{}}</div>'
        return f"<html><body>{wrapper.format(body)}</body></html>"

    def article(self) -> str:
        header = (
            self.kept("h1", self.words(1, 10) + self.random.choice(["", "", "."]))
            if self.chance(0.85)
            else ""
        )
        if self.style != "bare":
            header += (
                self.clutter("byline", self.words(2, 6)) if self.chance(0.3) else ""
            )
            header = (
                self.wrap("header", "entry-header", header)
                if self.chance(0.3)
                else header
            )
        sections = [self.section() for _ in range(self.random.choice([1, 1, 2, 4]))]
        wrap_sections = self.chance(0.1 if self.style == "bare" else 0.3)
        body = "".join(
            self.wrap("section", "part", section) if wrap_sections else section
            for section in sections
        )
        body = (
            self.wrap("div", self.random.choice(_ARTICLE_NAMES), body)
            if self.chance(0.3)
            else body
        )
        if self.style != "bare" and self.chance(0.3):
            body += self.some(self.related, self.footer, self.comments)
        tag = self.random.choice(["article", "article", "article", "main"])
        css_class = self.random.choice(_ARTICLE_NAMES)
        if self.chance(0.05):
            return header + body
        return (
            header + self.wrap(tag, css_class, body)
            if self.chance(0.1)
            else self.wrap(tag, css_class, header + body)
        )

    def section(self) -> str:
        parts = (
            [self.kept(self.random.choice(["h2", "h3", "h4"]), self.words(1, 7))]
            if self.chance(0.4)
            else []
        )
        tag = "div" if self.chance(0.15) else "p"
        for _ in range(self.random.randint(1, 6)):
            parts.append(self.kept(tag, self.prose()))
            if self.chance(0.15):
                parts.append(self.inset())
            if self.chance(0.08):
                builders = (
                    []
                    if self.style == "bare"
                    else [self.advert, self.sidebar, self.notice, self.form]
                )
                parts.append(self.random.choice([self.related, *builders])())
        return "".join(parts)

    def inset(self) -> str:
        outer_tag, inner_tag = self.random.choice(
            [
                ("ul", "li"),
                ("ol", "li"),
                ("table", "td"),
                ("dl", "dd"),
                ("blockquote", "p"),
                ("figure", "figcaption"),
            ]
            + [("div", "pre"), ("div", "blockquote")]
        )
        items = "".join(
            self.kept(inner_tag, self.words(1, 14))
            for _ in range(self.random.randint(1, 4))
        )
        return f"<{outer_tag}>{items}</{outer_tag}>"

    def menu(self) -> str:
        return self.clutter("menu", self.links(1, 2))

    def header(self) -> str:
        template = self.random.choice(
            ["<h1><a href=/>{}</a></h1>", "<div>{}</div>", "<p>{}</p>", "<h1>{}</h1>"]
        )
        template = template.replace("h1", "div") if self.style == "bare" else template
        return self.clutter(
            "header", template.format(self.words(1, 4)) + self.some(self.menu)
        )

    def footer(self) -> str:
        line = self.random.choice(
            [f"© {self.words(1, 12)}", f"{self.words(2, 9)}. All rights reserved."]
        )
        return self.clutter(
            "footer",
            self.some(self.menu)
            + self.loose(line if self.chance(0.7) else self.remark()),
        )

    def sidebar(self) -> str:
        about = self.loose(self.remark()) if self.chance(0.6) else ""
        links = self.links(1, 6) if self.chance(0.7) else ""
        return self.clutter("sidebar", f"<h3>{self.words(1, 3)}</h3>{about}{links}")

    def notice(self) -> str:
        return self.clutter(
            "notice",
            self.loose(self.random.choice(["We use cookies. ", ""]) + self.remark()),
        )

    def advert(self) -> str:
        template = self.random.choice(
            ["Advertisement", "Sponsored: {}", "<a href=/>{}</a>", "{}"]
        )
        return self.clutter("advert", self.loose(template.format(self.remark())))

    def form(self) -> str:
        return f"<form>{self.loose(self.remark())}<label>{self.words(1, 3)}</label><input></form>"

    def related(self) -> str:
        heading = f"<h3>{self.words(1, 3)}</h3>" if self.chance(0.6) else ""
        return self.clutter("related", heading + self.links(1, 9))

    def comments(self) -> str:
        def make_comment() -> str:
            author = self.random.choice(
                ["<div>{}</div>", "<a href=/>{}</a>", "<h4>{}</h4>", ""]
            )
            body = f"{author.format(self.words(1, 2))}<p>{self.remark() if self.style == 'bare' else self.prose()}</p>"
            return (
                self.clutter("comments", body)
                if self.chance(0.6)
                else self.wrap("article", "item", body)
            )

        heading = self.random.choice(
            ["<h2>Comments</h2>", f"<h3>{self.words(1, 2)}</h3>", ""]
        )
        return self.clutter(
            "comments",
            heading + "".join(make_comment() for _ in range(self.random.randint(1, 5))),
        )

    def kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        words = text.split()
        if len(words) > 2 and self.chance(0.25):
            words[0] = f"<a href=/>{words[0]}"
            words[self.random.randint(0, min(6, len(words) // 2))] += "</a>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def clutter(self, kind: str, html: str) -> str:
        if self.chance(0.1) and kind not in ("byline", "comments"):
            return (
                f"<div>{html}</div>"
                if "<a " in html or not self.main_text
                else self.wrap("aside", "side", html)
            )
        return self.wrap(
            _SEMANTIC_TAGS.get(kind, "div"),
            self.random.choice(BOILERPLATE_KEYWORDS[kind].split()),
            html,
        )

    def wrap(self, tag: str, css_class: str, html: str) -> str:
        if self.style == "semantic" and tag != "div":
            return f"<{tag}>{html}</{tag}>"
        return f'<div class="{"" if self.style == "bare" else css_class}">{html}</div>'

    def links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a href=/>{self.words(min_words, max_words)}</a>"
            for _ in range(self.random.randint(2, 6))
        ]
        ul_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self.random.choice(
            [
                ul_html,
                ul_html,
                self.loose(" | ".join(links)),
                "".join(map(self.loose, links)),
            ]
        )

    def loose(self, text: str) -> str:
        return self.random.choice(["<p>{}</p>", "<div>{}</div>", "{} "]).format(text)

    def prose(self) -> str:
        text = (
            self.words(1, 8)
            if self.chance(0.5 if self.is_terse else 0.08)
            else self.words(8, 90)
        )
        return text + ("." if self.chance(0.6 if self.is_terse else 0.9) else "")

    def remark(self) -> str:
        return self.words(3, 25) + self.random.choice([".", ".", ""])

    def words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(
            map(
                "".join,
                zip(*(self.random.choices(_SYLLABLES, k=count) for _ in range(2))),
            )
        )

    def some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.chance(0.55))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
