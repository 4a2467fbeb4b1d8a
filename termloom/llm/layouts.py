"""Generate labelled synthetic HTML pages from common web layouts and placeholder text.

The pages bootstrap the content model before any labelled pages from the corpus are available.
Each page uses one of three markup styles: semantic tags, descriptive class names, or no semantic hints.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from termloom.llm.dom import HINT_WORDS, LABEL_ATTRIBUTE

SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
ARTICLE_CLASSES = [
    "content",
    "post",
    "entry-content",
    "article-body",
    "story",
    "main",
    "text",
]
AS_CONTENT = f' {LABEL_ATTRIBUTE}="content"'
AS_BOILERPLATE = f' {LABEL_ATTRIBUTE}="boilerplate"'


def generate_synthetic_pages(count: int, seed: int = 0) -> list[str]:
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.style = rng.choice(["tags", "tags", "classes", "classes", "bare"])
        # Some pages that use semantic tags omit class hints on components that have no semantic tag.
        self.names_parts = (
            self.style == "classes" or self.style == "tags" and self.chance(0.65)
        )

    def page(self) -> str:
        body = self.article() if self.chance(0.08) else self.surrounded_article()
        return (
            body
            if self.chance(0.15)
            else f"<html><title>{self.words(2, 8)}</title><body>{body}</body></html>"
        )

    def surrounded_article(self) -> str:
        before = self.some(
            self.notice,
            0.3,
            self.header,
            0.7,
            self.menu,
            0.7,
            self.advert,
            0.3,
            self.hidden,
            0.05,
        )
        after = self.some(
            self.advert, 0.2, self.form, 0.2, self.footer, 0.9, self.notice, 0.15
        )
        main_column = self.some(self.menu, 0.15, self.advert, 0.1, self.notice, 0.05)
        main_column += self.some(self.article, 0.9 if self.names_parts else 1)
        main_column += self.some(
            self.related, 0.3, self.advert, 0.1, self.comments, 0.5, self.form, 0.1
        )
        columns = [self.wrapped(main_column, "main"), self.some(self.sidebar, 0.6)]
        self.random.shuffle(columns)
        body = self.wrapped(
            before + self.wrapped("".join(columns), "row") + after, "page"
        )
        return f"<form>{body}</form>" if self.chance(0.05) else body

    def article(self) -> str:
        paragraph_tag = self.random.choice(["p"] * 5 + ["div", "div", ""])
        num_blocks = self.random.choice([0, 1, 1, 2, 3, 5, 8, 12]) + (
            self.style == "bare"
        )
        boilerplate_rate = self.random.choice([0, 0.1, 0.1, 0.6])
        blocks = [
            self.block(paragraph_tag) + self.some(self.insert, boilerplate_rate)
            for _ in range(num_blocks)
        ]
        if self.chance(0.25):
            tag, group_size = self.random.choice(
                ["section", "div"]
            ), self.random.randint(1, 4)
            blocks = [
                f"<{tag}>{''.join(blocks[i : i + group_size])}</{tag}>"
                for i in range(0, num_blocks, group_size)
            ]
        level = self.random.choice(["h1"] * 4 + ["h2"])
        title = self.link() if self.chance(0.12) else self.words(1, 14)
        headline = (
            f"<{level}>{title}</{level}>" if self.chance(0.75) or not num_blocks else ""
        )
        has_hint = self.style == "tags" or self.style == "classes" and self.chance(0.8)
        outer_headline = ""
        if headline.startswith("<h1") and has_hint and self.chance(0.2):
            headline = self.one_of(
                headline, "<header>{}</header>", '<div class="entry-header">{}</div>'
            )
        elif headline.startswith("<h1") and num_blocks and self.chance(0.15):
            outer_headline = f"<h1{AS_CONTENT}>{title}</h1>"
            headline = ""
        inner_html = (
            headline
            + self.wrapped("".join(blocks), "body", 0.3)
            + self.some(self.insert, 0.2)
        )
        if self.style == "tags":
            tag = self.random.choice(["article", "article", "main"])
            return f"{outer_headline}<{tag}{AS_CONTENT}>{inner_html}</{tag}>"
        if self.style == "bare" and self.chance(0.25):
            top_row, bottom_row = (
                self.some(lambda: f"<tr><td>{self.line(20)}", 0.6) for _ in range(2)
            )
            return f"<table>{top_row}<tr><td>{self.links()}</td><td{AS_CONTENT}>{inner_html}</td>{bottom_row}</table>"
        class_name = self.random.choice(ARTICLE_CLASSES) if has_hint else "box"
        return (
            f'{outer_headline}<div class="{class_name}"{AS_CONTENT}>{inner_html}</div>'
        )

    def block(self, paragraph_tag: str) -> str:
        kind = self.random.choice(
            ["text"] * 12
            + ["short", "short", "h2", "h3", "list", "quote", "table", "other"]
        )
        if kind in ("text", "short"):
            text = (
                self.prose()
                if kind == "text"
                else f"{self.words(1, 6)} {self.some(self.link, 0.25)}"
            )
            return (
                f"<{paragraph_tag}>{text}</{paragraph_tag}>"
                if paragraph_tag
                else f"{text}<br><br>"
            )
        if kind == "list":
            tag, item_tag = self.random.choice(
                [("ul", "li"), ("ol", "li"), ("dl", "dd"), ("dl", "dt")]
            )
            return f"<{tag}>{self.several(2, 6, lambda: f'<{item_tag}>{self.words(1, 25)}</{item_tag}>')}</{tag}>"
        if kind == "quote":
            return self.one_of(
                self.prose(),
                "<blockquote>{}</blockquote>",
                "<blockquote><p>{}</blockquote>",
            )
        if kind == "table":
            rows = self.several(
                2, 4, lambda: f"<tr><th>{self.words(1, 3)}<td>{self.words(1, 12)}"
            )
            return self.one_of(
                rows, "<table>{}</table>", "<table><tbody>{}</tbody></table>"
            )
        if kind == "other":
            return self.one_of(
                self.words(3, 30), "<pre>{}</pre>", "<figure><figcaption>{}</figure>"
            )
        return f"<{kind}>{self.words(1, 9)}</{kind}>"

    def insert(self) -> str:
        """Generate in-article boilerplate. Without class hints, only link lists are distinguishable from content."""
        generators = [
            self.advert,
            self.advert,
            self.related,
            self.sidebar,
            self.form,
            self.notice,
            self.comments,
        ]
        generators += [self.footer, self.menu, self.hidden]
        generate = self.random.choice(generators) if self.names_parts else self.related
        return generate().replace(">", f"{AS_BOILERPLATE}>", 1)

    def header(self) -> str:
        template = self.random.choice(
            [
                "<h1>{}</h1>",
                '<h1><a href="/">{}</a></h1>',
                "<div>{}</div>",
                '<a href="/">{}</a>',
            ]
        )
        return self.part(
            "header",
            template.format(self.words(1, 4))
            + self.some(self.line, 0.4, self.menu, 0.4),
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def notice(self) -> str:
        return self.part(
            "notice",
            self.line(40)
            + self.some(lambda: f"<button>{self.words(1, 2)}</button>", 0.5),
        )

    def advert(self) -> str:
        return self.part("advert", self.line(40) + self.some(self.link, 0.4))

    def hidden(self) -> str:
        return f"<div hidden>{self.line(60)}</div>"

    def form(self) -> str:
        controls = f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        return f"<form>{self.some(lambda: self.line(30), 0.6)}{controls}</form>"

    def related(self) -> str:
        return self.part("related", self.some(self.heading, 0.5) + self.links())

    def sidebar(self) -> str:
        def generate_widget() -> str:
            return self.some(self.heading, 0.6) + self.random.choice(
                [self.links(), self.line(60)]
            )

        return self.part("sidebar", self.several(1, 3, generate_widget))

    def footer(self) -> str:
        return self.part("footer", self.some(self.links, 0.4) + self.line(30))

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.style == "tags" else "div"]
        )
        class_attr = ' class="comment"' if self.names_parts and self.chance(0.7) else ""
        generate_author = self.random.choice(
            [self.link, lambda: f"<div>{self.words(1, 5)}</div>", str]
        )
        items = self.several(
            1,
            6,
            lambda: f"<{tag}{class_attr}>{generate_author()}<p>{self.words(3, 90)}</p></{tag}>",
        )
        return self.part(
            "comments",
            self.some(self.heading, 0.6)
            + (f"<ol>{items}</ol>" if tag == "li" else items),
        )

    def part(self, hint: str, inner_html: str) -> str:
        if self.style == "tags" and hint in SEMANTIC_TAGS:
            return f"<{SEMANTIC_TAGS[hint]}>{inner_html}</{SEMANTIC_TAGS[hint]}>"
        class_name = (
            self.random.choice(HINT_WORDS[hint].split()) if self.names_parts else "box"
        )
        tag = self.random.choice(
            ["div", "div", "div", "section", "div" if "<" in inner_html else "p"]
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def wrapped(
        self, inner_html: str, class_name: str, probability: float = 0.5
    ) -> str:
        if not self.chance(probability):
            return inner_html
        if class_name == "main" and self.style == "tags":
            return f"<main>{inner_html}</main>"
        return f'<div class="{"box" if self.style == "bare" else class_name}">{inner_html}</div>'

    def prose(self) -> str:
        advert = (
            f'<span class="ad"{AS_BOILERPLATE}>{self.words(1, 8)}</span>'
            if self.chance(0.02)
            else ""
        )
        return f"{self.words(4, 70)} {self.some(self.link, 0.3)}{advert} {self.words(1, 40)}"

    def links(self) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(2, 7, lambda: f'<li>{self.link()}</li>')}</ul>"
        return self.several(2, 7, lambda: f"{self.link()} | ")

    def link(self) -> str:
        return f'<a href="/">{self.words(1, 6)}</a>'

    def heading(self) -> str:
        level = self.random.choice(["h2", "h3", "h4"])
        return f"<{level}>{self.words(1, 3)}</{level}>"

    def line(self, max_words: int = 10) -> str:
        return self.one_of(self.words(2, max_words), "<p>{}</p>", "{}")

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(["lorem"] * self.random.randint(min_words, max_words))

    def one_of(self, inner_html: str, *templates: str) -> str:
        return self.random.choice(templates).format(inner_html)

    def several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def some(self, *generators_and_probabilities: Callable[[], str] | float) -> str:
        """Call each generator with the probability given by the next argument and concatenate the results."""
        pairs = zip(
            generators_and_probabilities[::2], generators_and_probabilities[1::2]
        )
        return "".join(
            generate() for generate, probability in pairs if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
