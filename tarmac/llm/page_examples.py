"""Generate synthetic labelled pages for an unlabelled crawl by placing articles in randomized layouts.

Labels come from how a page was generated, not from its markup. A layout may use semantic tags or plain divs,
and descriptive, meaningless or misleading class names, so a model has to learn how reliable each signal is.
"""

import random
import string
from collections.abc import Iterator

from tarmac.llm.html_blocks import BOILERPLATE_WORDS, MAIN_CONTENT_WORDS

_FRAME_WORDS = sorted(BOILERPLATE_WORDS)
_MAIN_WORDS = sorted(MAIN_CONTENT_WORDS)


def generate_labelled_pages(count: int, seed: int) -> Iterator[tuple[str, str]]:
    """Yield (HTML, ground-truth main text) pairs."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(3_000)
    ]
    for _ in range(count):
        site = _SyntheticSite(rng, vocabulary)
        yield site.page(), "\n\n".join(site.truth)


class _SyntheticSite:
    """Single-page generator with random markup conventions. `truth` collects the article text as it is generated."""

    def __init__(self, rng: random.Random, vocabulary: list[str]) -> None:
        self.draw = rng
        self.vocabulary = vocabulary
        self.truth = []
        self.semantic, self.named = self.chance(0.5), self.chance(0.6)
        self.tabular = not self.semantic and self.chance(0.2)
        self.stop = "." if self.chance(0.85) else ""

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.draw.random())
        return " ".join(self.draw.choices(self.vocabulary, k=count))

    def ending(self) -> str:
        return self.draw.choice([self.stop, ""])

    def some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def repeated(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.draw.randint(min_count, max_count))
        )

    def box(self, content: str, tag: str = "div", name: str = "") -> str:
        """Wrap content in an element. The tag and class name follow site conventions, but are sometimes dropped."""
        name = name if self.named and self.chance(0.9) else ""
        if self.tabular:
            return f"<table><tr><td class='{name}'>{content}</td></tr></table>"
        tag = tag if self.semantic and self.chance(0.9) else "div"
        return f"<{tag} class='{name}'>{content}</{tag}>"

    def frame_name(self, exact_probability: float = 0.7) -> str:
        word = self.draw.choice(_FRAME_WORDS)
        return word if self.chance(exact_probability) else f"{word}-x"

    def frame(self, content: str, tag: str = "div") -> str:
        return self.box(content, tag, self.frame_name())

    def link(self, min_words: int = 1, max_words: int = 3) -> str:
        return f"<a href=x>{self.words(min_words, max_words)}</a>"

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.4):
            return self.box(
                self.repeated(
                    lambda: self.link(1, max_words) + self.draw.choice([" | ", " "]),
                    2,
                    7,
                )
            )
        return f"<ul>{self.repeated(lambda: f'<li>{self.link(1, max_words)}</li>', 2, 7)}</ul>"

    def line(self, min_words: int = 2, max_words: int = 8) -> str:
        tag = self.draw.choice(["p", "div"])
        return f"<{tag}>{self.words(min_words, max_words)} {self.some(0.3, self.link)}</{tag}>"

    def blurb(self, max_words: int = 40) -> str:
        return (
            f"<p>{self.words(5, max_words)}{self.stop} {self.some(0.3, self.link)}</p>"
        )

    def heading(self) -> str:
        level = self.draw.randint(2, 4)
        return f"<h{level}>{self.words(1, 4)}</h{level}>"

    def menu(self) -> str:
        return self.frame(self.links(), "nav")

    def masthead(self) -> str:
        logo = self.draw.choice(
            [f"<h1>{self.link()}</h1>", self.words(1, 3), self.blurb(20)]
        )
        return self.frame(logo + self.some(0.4, self.line, self.menu), "header")

    def notice(self) -> str:
        return self.frame(
            self.draw.choice(
                [
                    self.words(3, 40) + self.stop,
                    self.blurb(),
                    self.line() + self.blurb(),
                ]
            )
        )

    def form(self) -> str:
        return (
            f"<form>{self.some(0.5, self.heading, self.blurb)}{self.line(1, 12)}</form>"
        )

    def teasers(self) -> str:
        def build_teaser() -> str:
            title = f"<h3>{self.link(3, 9)}</h3>" * has_title
            return self.box(title + self.blurb(35), "article", name)

        has_title = self.chance(0.8)
        name = self.draw.choice(["", "", "post"])
        content = self.some(0.5, self.heading) + self.repeated(build_teaser, 1, 4)
        return self.frame(content, "aside") if self.chance(0.6) else self.box(content)

    def sidebar(self) -> str:
        def build_widget() -> str:
            build_body = self.draw.choice(
                [self.blurb, self.form, self.links, lambda: self.links(9)]
            )
            return self.box(self.some(0.7, self.heading) + build_body())

        return self.frame(self.repeated(build_widget, 1, 3), "aside")

    def comments(self) -> str:
        def build_comment() -> str:
            body = f"<div>{self.words(2, 6)}</div>" * has_author + self.repeated(
                lambda: self.blurb(70), 1, 2
            )
            body += f"<div>{self.link()}</div>" * has_reply_link
            return f"<li>{body}</li>" if is_list else self.box(body, "article", name)

        has_author = self.chance(0.6) or not self.named
        has_reply_link = self.chance(0.5)
        is_list = self.chance(0.4)
        name = self.draw.choice(["", "comment"])
        thread = self.repeated(build_comment, 1, self.draw.choice([3, 3, 3, 6, 6, 20]))
        if is_list and self.named and self.chance(0.5):
            return f"<ol class={self.frame_name(0.3)}>{thread}</ol>"
        thread = self.some(0.5, self.heading) + (
            f"<ol>{thread}</ol>" if is_list else thread
        )
        return self.box(thread, "section", self.frame_name(0.5))

    def footer(self) -> str:
        small_print = self.draw.choice(
            [self.line(3, 15), self.blurb(), self.words(3, 40) + self.stop]
        )
        return self.frame(self.some(0.4, self.links) + small_print, "footer")

    def told(
        self, tag: str, min_words: int, max_words: int, punctuation: str = ""
    ) -> str:
        """Generate an article block and append its text to the ground truth."""
        text = self.words(min_words, max_words)
        link_text = self.words(1, 4) if tag == "p" and self.chance(0.2) else ""
        self.truth.append(f"{text} {link_text}".strip() + punctuation)
        return f"<{tag}>{text}{f' <a href=x>{link_text}</a>' * bool(link_text)}{punctuation}</{tag}>"

    def passage(self, tag: str) -> str:
        random_value = self.draw.random()
        if random_value < 0.72:
            return self.told(tag, 10, 130, self.stop)
        if random_value < 0.82:
            return self.told(tag, 1, 8, self.ending())
        if random_value < 0.88:
            return f"<ul>{self.repeated(lambda: self.told('li', 1, 20), 2, 6)}</ul>"
        if random_value < 0.91:
            rows = self.repeated(
                lambda: f"<tr>{self.told('td', 1, 3)}{self.told('td', 1, 5)}</tr>", 2, 4
            )
            return f"<table>{rows}</table>"
        if random_value < 0.96:
            return self.told(
                self.draw.choice(["blockquote", "pre", "figcaption"]), 3, 40
            )
        return self.told("h2", 1, 7) + self.told(tag, 10, 130, self.stop)

    def inset(self) -> str:
        """Generate in-article boilerplate that is identifiable by its markup or its links."""
        if self.named and self.chance(0.7):
            tag, content = self.draw.choice(
                [
                    ("div", self.blurb()),
                    ("div", self.words(1, 30)),
                    ("p", self.words(1, 30)),
                ]
            )
            return f"<{tag} class={self.frame_name(0.9)}>{content}{self.stop * (tag == 'p')}</{tag}>"
        if self.semantic and self.chance(0.5):
            return f"<aside>{self.some(0.5, self.heading)}{self.blurb()}</aside>"
        return self.form() if self.chance(0.3) else self.frame(self.links(7))

    def section(self, tag: str) -> str:
        name = self.frame_name(0) if self.chance(0.4) else ""
        intro = self.some(
            0.8 if self.semantic or not name else 1, lambda: self.told("h2", 1, 7)
        )
        intro += self.told(tag, 10, 130, self.stop)
        return self.box(
            intro + self.repeated(lambda: self.passage(tag), 0, 3), "section", name
        )

    def article(self) -> str:
        tag = "p" if self.chance(0.88) else "div"
        title_tag = "h1" if self.chance(0.85) else "h2"
        is_brief = self.semantic and self.chance(0.35)
        title = self.some(
            0.5 if is_brief else 0.8,
            lambda: self.told(title_tag, 1, 14, self.stop * self.chance(0.2)),
        )
        if is_brief:
            max_words = self.draw.choice([3, 40])
            return f"<article>{title}{self.repeated(lambda: self.told(tag, 1, max_words, self.ending()), 1, 2)}</article>"
        body = self.told(tag, 10, 130, self.stop)
        body += self.repeated(
            lambda: self.passage(tag) + self.some(0.08, self.inset),
            1,
            self.draw.choice([3, 9]),
        )
        if self.chance(0.25):
            body += self.repeated(lambda: self.section(tag), 1, 3)
        if self.chance(0.3):
            body = self.box(body, name=self.draw.choice(_MAIN_WORDS))
        body += self.some(0.2, self.inset) + self.some(0.25 * self.named, self.comments)
        name = self.draw.choice(
            [*_MAIN_WORDS, *[""] * 6]
        ) + f" {self.frame_name(0)}" * self.chance(0.1)
        return self.box(title + body, self.draw.choice(["article"] * 5 + ["div"]), name)

    def wrapped(self, content: str) -> str:
        """Randomly wrap content in a layout element, which may have a misleading boilerplate class name."""
        return (
            self.box(content, name=self.frame_name(0.3) * self.chance(0.3))
            if self.chance(0.4)
            else content
        )

    def page(self) -> str:
        if self.chance(0.2):
            build_stub = self.draw.choice(
                [self.menu, self.form, *[lambda: self.box(self.line(1, 6))] * 3]
            )
            return self.some(0.3, self.menu) + (
                self.some(0.6, self.article) or build_stub()
            )
        content = self.some(0.97, self.article) + self.some(
            0.3, self.teasers, self.comments
        )
        if self.chance(0.4):
            content = self.box(
                self.some(0.15, self.menu) + content,
                "main",
                self.draw.choice(_MAIN_WORDS),
            )
        middle = self.wrapped(
            self.some(0.2, self.sidebar) + content + self.some(0.4, self.sidebar)
        )
        top = (
            self.some(0.7, self.masthead, self.menu)
            + self.some(0.35, self.notice)
            + self.some(0.1, self.teasers)
        )
        bottom = self.some(0.15, self.form, self.notice) + self.some(0.9, self.footer)
        body = self.wrapped(top + middle + bottom)
        return (
            f"<body><form>{body}</form></body>"
            if self.chance(0.08)
            else f"<body>{body}</body>"
        )
