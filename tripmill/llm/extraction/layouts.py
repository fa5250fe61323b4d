"""Generate synthetic labelled pages as training data when no hand-labelled pages are available.

The features do not depend on vocabulary, so placeholder text is sufficient. Pages vary as real web
pages do: in which sections they contain, the position and length of those sections, and whether
semantic tags or class names identify them.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.extraction.dom import ATTRIBUTE_TOKENS, LABEL_ATTRIBUTE

N_LAYOUTS = 2000

_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="0"'
_SEMANTIC_TAGS = {
    "masthead": "header",
    "menu": "nav",
    "sidebar": "aside",
    "colophon": "footer",
    "comments": "section",
}


def labelled_layouts(
    spark: SparkSession, n_pages: int = N_LAYOUTS, seed: int = 0
) -> DataFrame:
    """Generate ``page_id`` and ``html`` rows with the main content labelled by ``data-main``."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                Layout(f"{seed}/{page_id}").page()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch({"page_id": batch["id"], "html": pages})

    return spark.range(n_pages).mapInArrow(generate_pages, "page_id long, html string")


class Layout(random.Random):
    """Seeded random generator for a single synthetic HTML page."""

    def __init__(self, seed: str):
        super().__init__(seed)
        self.tags_tell = self.choice([0, 0, 0.7, 1, 1])
        self.names_tell = self.choice([0, 0.6, 1, 1])
        self.paragraph_tag = self.choice(["p"] * 8 + ["div", "br"])
        self.paragraph_words = self.choice([8, 25, 40, 60, 120])
        self.busyness = self.choice([0.4, 1, 1.5])

    def page(self) -> str:
        headline, site = self.words(8), self.words(2)
        title = self.choice([headline, headline, f"{headline} | {site}", site, ""])
        middle = (
            self.in_table(headline) if self.chance(0.1) else self.in_boxes(headline)
        )
        top = self.some(
            self.notice, lambda: self.masthead(site), self.menu, self.advert, share=0.6
        )
        end = self.some(self.advert, self.signup, self.notice, self.comments, share=0.2)
        end += self.some(self.colophon, share=2) + self.some(
            self.notice, self.hidden, share=0.15
        )
        return f"<html><head><title>{title}</title></head><body>{self.wrapped(top + middle + end)}"

    def in_boxes(self, headline: str) -> str:
        middle = self.article(headline, bare_share=0.08)
        middle += self.some(self.advert, self.teasers, self.comments, self.comments)
        if self.chance(0.5):
            middle = self.box(
                "content", self.some(self.menu, self.advert) + middle, "main"
            )
        left = self.some(self.sidebar)
        right = self.some(self.sidebar, self.sidebar)
        return self.wrapped(left + middle + right)

    def in_table(self, headline: str) -> str:
        def cell() -> str:
            return f"<td>{self.choice([self.links, self.prose, self.sidebar, self.advert])()}</td>"

        def row() -> str:
            return f"<tr>{self.choice([cell(), f'<td>{self.words(8)}</td>'])}</tr>"

        middle = f"<td>{self.article(headline, bare_share=0.7)}{self.some(self.comments)}</td>"
        top, left, right, bottom = (
            self.some(part, share=0.6) for part in (row, cell, cell, row)
        )
        return f"<table>{top}<tr>{left}{middle}{right}</tr>{bottom}</table>"

    def article(self, headline: str, bare_share: float) -> str:
        """Build an article, omitting its block-level container with probability ``bare_share``."""
        tag = self.choice(["h1"] * 7 + ["h2", "h2", ""])
        heading = (
            f"<{tag}{self.name('headline', 0.3)}{_MAIN}>{headline}</{tag}>"
            if tag
            else ""
        )
        heading += self.some(self.byline, share=0.3 * self.names_tell)
        if self.chance(0.15):
            heading = self.box("masthead", heading)
        blocks = [self.paragraph()]
        rich_block_rate = self.choice([0, 0.25])
        boilerplate_rate = self.choice([0, 0.03, 0.1])
        for _ in range(int(self.lognormvariate(1.4, 1.1)) % 80):
            blocks.append(
                self.rich_block() if self.chance(rich_block_rate) else self.paragraph()
            )
            blocks.append(self.insert() if self.chance(boilerplate_rate) else "")
        if self.chance(0.12):
            tag = self.choice(["section", "div"])
            chunks = ("".join(blocks[i : i + 6]) for i in range(0, len(blocks), 6))
            blocks = [f"<{tag}>{chunk}</{tag}>" for chunk in chunks]
        body = "".join(blocks)
        if self.chance(0.35):
            body = self.wrapped(self.box("content", body))
        body += self.some(self.insert, self.comments, share=0.25 * self.names_tell)
        outer_heading, inner_heading = (
            (heading, "") if self.chance(0.1) else ("", heading)
        )
        if self.chance(bare_share):
            return f"<span{_MAIN}>{heading}{body}</span>"
        return outer_heading + self.box(
            "content", inner_heading + body, "article", _MAIN
        )

    def paragraph(self) -> str:
        text = self.words(self.paragraph_words if self.chance(0.85) else 3)
        if self.chance(0.15):
            text += f" {self.link()} {self.words(10)}"
        tag = self.paragraph_tag
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def rich_block(self) -> str:
        rows = self.several(
            lambda: f"<tr><td>{self.words(2)}</td><td>{self.words(4)}</td></tr>"
        )
        return self.choice(
            [
                f"<h2>{self.words(5)}</h2>{self.paragraph()}",
                f"<h3>{self.words(12)}</h3>",
                f"<ul>{self.several(lambda: f'<li>{self.words(15)}</li>')}</ul>",
                f"<blockquote><p>{self.words(30)}</p></blockquote>",
                f"<pre>{self.words(20)}</pre>",
                f"<table>{rows}</table>",
                f"<figure><img><figcaption>{self.words(10)}</figcaption></figure>",
            ]
        )

    def insert(self) -> str:
        """Build in-article boilerplate, whose markup must distinguish it from the main content."""
        kind = self.choice(
            ["advert", "advert", "sidebar", "notice", "signup", "byline"]
        )
        text = self.choice([self.words(20), self.prose(), self.links()])
        tag = self.choice(["aside", "footer", "nav", "form"])
        tag_with_class = (
            f"{self.choice(['div', 'div', 'section'])} class={self.token(kind)}"
        )
        return self.choice(
            [
                *[f"<{tag_with_class}{_NOT_MAIN}>{text}</{tag_with_class.split()[0]}>"]
                * 3,
                f"<p class={self.token(kind)}{_NOT_MAIN}>{self.words(15)}</p>",
                f"<{tag}{_NOT_MAIN}>{text}</{tag}>",
                f"<div{_NOT_MAIN}>{self.heading()}{self.links()}</div>",
                self.choice([self.signup, self.hidden])(),
            ]
        )

    def masthead(self, site: str) -> str:
        tag = self.choice(["h1", "div", "div", "p"])
        site_title = self.choice([site, f'<a href="/">{site}</a>'])
        extra_html = self.some(
            self.menu, self.signup, lambda: f"<p>{self.words(10)}</p>"
        )
        return self.box("masthead", f"<{tag}>{site_title}</{tag}>{extra_html}")

    def menu(self) -> str:
        return self.box("menu", self.links())

    def advert(self) -> str:
        return self.box(
            "advert", self.choice([self.words(14), self.link(10), self.prose()])
        )

    def notice(self) -> str:
        text = self.choice([self.words(25), self.prose()])
        return self.box(
            "notice", text + self.choice(["", "<button>x</button>", self.link()])
        )

    def hidden(self) -> str:
        tag = self.choice(["div", "p"])
        return f'<{tag} style="display:none"{_NOT_MAIN}>{self.words(25)}</{tag}>'

    def signup(self) -> str:
        text = self.choice([self.prose(), f"<label>{self.words(4)}</label>"])
        return f"<form{self.name('signup')}{_NOT_MAIN}>{text}<input><button>x</button></form>"

    def byline(self) -> str:
        tag = self.choice(["div", "p"])
        text = f"{self.words(3)} {self.some(self.link)}"
        return f"<{tag} class={self.token('byline')}{_NOT_MAIN}>{text}</{tag}>"

    def sidebar(self) -> str:
        inner_html = self.choice([self.links, self.prose, self.teasers])()
        extra_html = self.some(self.advert, self.signup, self.links, self.prose)
        return self.box("sidebar", self.heading() + inner_html + extra_html)

    def teasers(self) -> str:
        tag = "article" if self.chance(0.4 * self.tags_tell) else "div"
        items = self.several(
            lambda: f"<{tag}><h3>{self.link(7)}</h3><p>{self.words(20)}</{tag}>"
        )
        return self.box("sidebar", self.heading() + items, "section")

    def comments(self) -> str:
        tag = (
            "article"
            if self.chance(0.3 * self.tags_tell)
            else self.choice(["div", "div", "li"])
        )
        item_attr = self.name("comments", 0.7)
        body_attr = self.name("content", 0.4)
        author_formats = [
            "<div>{}</div>",
            "<b>{}</b>",
            '<p><a href="/">{}</a></p>',
            "<h4>{}</h4>",
        ]
        author_format = self.choice(author_formats + [""] * 3)
        body_format = self.choice(["{}", f"<div{body_attr}>{{}}</div>"])

        def build_comment() -> str:
            inner_html = author_format.format(self.words(2)) + body_format.format(
                self.prose()
            )
            return f"<{tag}{item_attr}>{inner_html}</{tag}>"

        items = self.several(build_comment)
        comment_list = f"<ol>{items}</ol>" if tag == "li" else items
        return self.box(
            "comments",
            self.heading() + comment_list + self.some(self.signup),
            label=_NOT_MAIN,
        )

    def colophon(self) -> str:
        return self.box(
            "colophon",
            self.choice([self.words(14), self.prose()]) + self.some(self.links),
        )

    def box(self, kind: str, inner_html: str, tag: str = "", label: str = "") -> str:
        tag = (
            (tag or _SEMANTIC_TAGS.get(kind, "div"))
            if self.chance(self.tags_tell)
            else "div"
        )
        attr = self.name(kind, 1 if tag in ("div", "section") else 0.4)
        return f"<{tag}{attr}{label}>{inner_html}</{tag}>"

    def wrapped(self, inner_html: str) -> str:
        """Nest the HTML in zero or more non-semantic wrappers, whose class names may mislead."""
        while self.chance(0.35):
            name = (
                self.token(self.choice(list(ATTRIBUTE_TOKENS)))
                if self.chance(0.15)
                else "row"
            )
            tag = "form" if self.chance(0.04) else "div"
            misleading_wrapper = f'<{tag} class="with-{name}">{inner_html}</{tag}>'
            inner_html = (
                misleading_wrapper
                if "<h1" in inner_html
                else f"<div>{inner_html}</div>"
            )
        return inner_html

    def name(self, kind: str, share: float = 1) -> str:
        if self.chance(self.names_tell * share):
            return f' {self.choice(["class", "id"])}="{self.token(kind)}"'
        return self.choice(["", f' class="x{self.randrange(1000)}"'])

    def token(self, kind: str) -> str:
        return self.choice(ATTRIBUTE_TOKENS[kind].split())

    def heading(self) -> str:
        return self.choice(["", f"<h3>{self.words(2)}</h3>"])

    def prose(self) -> str:
        n_words = self.choice([15, self.paragraph_words])
        return "".join(
            f"<p>{self.words(n_words)}</p>" for _ in range(self.choice([1, 1, 1, 2, 4]))
        )

    def links(self) -> str:
        n_words = self.choice([1, 2, 8])
        if self.chance(0.3):
            return self.several(lambda: f"{self.link(n_words)} | ")
        return f"<ul>{self.several(lambda: f'<li>{self.link(n_words)}</li>')}</ul>"

    def link(self, n_words: int = 2) -> str:
        return f'<a href="/">{self.words(n_words)}</a>'

    def words(self, approx_count: int) -> str:
        word = "".join(self.choices("aeioulmnrst", k=self.randint(3, 7)))
        return " ".join(
            [word] * max(1, round(approx_count * self.lognormvariate(-0.2, 0.7)))
        )

    def several(self, builder) -> str:
        return "".join(builder() for _ in range(self.randint(1, 6)))

    def some(self, *builders, share: float = 0.3) -> str:
        return "".join(
            builder() for builder in builders if self.chance(share * self.busyness)
        )

    def chance(self, probability: float) -> bool:
        return self.random() < probability
