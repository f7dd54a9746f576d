"""Generate synthetic labelled pages from common layouts, to train an extractor without manual annotation.

The words are random. The training signal is where main content and boilerplate typically appear, on sites that
use semantic tags, descriptive class names, or neither.
"""

import random
from string import ascii_lowercase

from apexwatch.llm.html_blocks import ROLE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_pages(num_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate synthetic pages as ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 9))) for _ in range(500)
    ]
    return [_SiteGenerator(rng, words).page() for _ in range(num_pages)]


class _SiteGenerator:
    """Generates a page in a randomly chosen markup style and records its lines of main text."""

    def __init__(self, rng: random.Random, words: list[str]):
        self.chance, self.words = rng, words
        self.markup = rng.choices(["semantic", "named", "plain"], [5, 4, 2])[0]
        self.lines: list[str] = []

    def page(self) -> tuple[str, str]:
        boilerplate = [self.sidebar, self.advert, self.form, self.notice]
        after_article = self.some([self.comments, self.sidebar, self.form], 0.4)
        middle = (
            self.some([self.menu, self.advert], 0.2) + self.article() + after_article
        )
        if self.chance.random() < 0.4:
            middle = (
                f"<main>{middle}</main>"
                if self.markup == "semantic"
                else self.part("content", middle)
            )
        top = self.some([self.header, self.menu], 0.8) + self.some(boilerplate, 0.3)
        bottom = self.some(boilerplate, 0.3) + self.some([self.footer], 0.9)
        return f"<html><body>{top}{middle}{bottom}</body></html>", "\n".join(self.lines)

    def article(self) -> str:
        title = (
            self.main("h1", self.phrase(1, 12)) if self.chance.random() < 0.85 else ""
        )
        if title and self.markup != "plain" and self.chance.random() < 0.25:
            title = self.part("header", title)
        boilerplate = (
            [self.advert, self.sidebar, self.form, self.notice, self.menu]
            if self.markup != "plain"
            else []
        )
        tag = self.chance.choices(["p", "div"], [6, 1])[0]
        num_passages = self.chance.choice([1, 2, 4, 8, 14])
        body = "".join(
            self.passage(tag) + self.some(boilerplate, 0.03)
            for _ in range(num_passages)
        )
        if self.chance.random() < 0.25:
            body = self.part("content", body)
        ending = (
            self.some([self.footer, self.comments], 0.15)
            if self.markup != "plain"
            else ""
        )
        if self.markup == "semantic":
            return "<{0}>{1}</{0}>".format(
                self.chance.choices(["article", "main"], [5, 1])[0],
                title + body + ending,
            )
        return self.part("content", title + body + ending)

    def passage(self, paragraph_tag: str) -> str:
        kind = self.chance.choices(
            ["paragraph", "section", "list", "table", "quote"], [14, 2, 1, 1, 1]
        )[0]
        if kind == "section":
            heading = self.main(self.chance.choice(["h2", "h3"]), self.phrase(1, 8))
            return self.chance.choice(["<section>{}</section>", "{}"]).format(
                heading + self.main("p", self.prose())
            )
        if kind == "list":
            return f"<ul>{''.join(self.main('li', self.phrase(1, 14)) for _ in range(3))}</ul>"
        if kind == "table":
            cells = "".join(
                self.main(self.chance.choice(["td", "th"]), self.phrase(1, 4))
                for _ in range(3)
            )
            return f"<table><tr>{cells}</tr></table>"
        return self.main(
            (
                self.chance.choice(["blockquote", "pre"])
                if kind == "quote"
                else paragraph_tag
            ),
            self.prose(),
        )

    def main(self, tag: str, text: str) -> str:
        self.lines.append(text)
        first_word, space, rest = text.partition(" ")
        first_word = (
            self.link(first_word) if self.chance.random() < 0.15 else first_word
        )
        return f"<{tag}>{first_word}{space}{rest}</{tag}>"

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def header(self) -> str:
        site_name = "<{0}>{1}</{0}>".format(
            self.chance.choice(["h1", "div", "p"]), self.phrase(1, 4)
        )
        return self.part(
            "header",
            site_name
            + self.some([self.menu, lambda: f"<p>{self.phrase(3, 10)}</p>"], 0.4),
        )

    def footer(self) -> str:
        return self.part(
            "footer",
            self.some([self.menu], 0.3)
            + self.remark(self.chance.choice(["&copy; ", ""])),
        )

    def sidebar(self) -> str:
        heading = self.some([lambda: f"<h3>{self.phrase(1, 3)}</h3>"], 0.6)
        return self.part(
            "sidebar",
            heading + self.some([lambda: self.links(9), self.remark, self.remark], 0.6),
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.chance.choice([self.remark(), self.link(self.phrase(2, 9))])
        )

    def notice(self) -> str:
        return self.part("notice", self.remark())

    def form(self) -> str:
        return self.part(
            "form",
            self.some([self.remark], 0.5)
            + f"<label>{self.phrase(1, 4)}</label><input>",
        )

    def comments(self) -> str:
        template = self.chance.choice(
            ["<div>{}</div>", "<li>{}</li>", "{}", self.part("content", "{}")]
        )
        template = (
            "<article>{}</article>"
            if self.markup == "semantic" and self.chance.random() < 0.3
            else template
        )
        author_template = self.chance.choice(["", "<div>{}</div>", "<h4>{}</h4>"])
        texts = [
            f"{author_template.format(self.phrase(1, 3))}<p>{self.prose()}</p>"
            for _ in range(self.chance.randint(1, 5))
        ]
        heading = self.some([lambda: f"<h2>{self.phrase(1, 2)}</h2>"], 0.5)
        return self.part("comments", heading + "".join(map(template.format, texts)))

    def part(self, role: str, inner_html: str) -> str:
        if (
            self.markup == "semantic"
            and role in _SEMANTIC_TAGS
            and self.chance.random() < 0.75
        ):
            return "<{0}>{1}</{0}>".format(_SEMANTIC_TAGS[role], inner_html)
        css_class = (
            "c"
            if self.markup == "plain"
            else self.chance.choice(ROLE_WORDS[role].split())
        )
        return '<{0} class="{1}">{2}</{0}>'.format(
            self.chance.choices(["div", "section"], [4, 1])[0], css_class, inner_html
        )

    def some(self, builders: list, probability: float) -> str:
        return "".join(
            builder() for builder in builders if self.chance.random() < probability
        )

    def remark(self, prefix: str = "") -> str:
        text = prefix + self.phrase(3, 25) + self.chance.choice([".", ""])
        return self.chance.choice([f"<p>{text}</p>", text])

    def links(self, max_words: int) -> str:
        links = [
            self.link(self.phrase(1, max_words))
            for _ in range(self.chance.randint(2, 6))
        ]
        return self.chance.choice(
            [" | ".join(links), f"<ul><li>{'</li><li>'.join(links)}</li></ul>"]
        )

    def link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def prose(self) -> str:
        return (
            self.phrase(1, self.chance.choice([6, 40, 60, 150]))
            + self.chance.choices([".", ""], [4, 1])[0]
        )

    def phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.chance.choices(self.words, k=self.chance.randint(min_words, max_words))
        ).capitalize()
