"""Generate training examples for the block labeller without manual annotation.

Pages that wrap their content in ``<article>`` or ``<main>`` are labelled from their markup. A crawl
sample may cover few templates, so its paragraphs are also placed in synthetic layouts with known
labels. Many of these omit semantic tags and class names, forcing the model to learn from context.
"""

import random
from collections.abc import Sequence
from html import escape

import numpy as np

from changefold.llm.html_blocks import FEATURE_FLAGS, ROLE_WORDS, Block, parse_blocks

Example = tuple[list[Block], np.ndarray]

_BOILERPLATE_ROLES = [role for role in ROLE_WORDS if role != "content"]
# The semantic HTML tag for each role that has one.
_TAG_BY_ROLE = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form",
}
_BOILERPLATE_TAGS = [*_TAG_BY_ROLE.values(), "button", "label", "menu"]
_BOILERPLATE_MASK = sum(
    FEATURE_FLAGS[name]
    for name in _BOILERPLATE_TAGS + [f".{r}" for r in _BOILERPLATE_ROLES]
)
_HEADER_MASK = FEATURE_FLAGS["header"] | FEATURE_FLAGS[".header"]
# Site styles, as the probabilities that an element uses its role's (semantic tag, class name).
_STYLES = [(1, 1), (1, 0.3), (0.5, 1), (0, 1), (0.3, 0.5), (0, 0)]
# Private Use Area character that prefixes main text during layout generation.
_MAIN_TEXT_MARKER = chr(0xE000)


def label_from_markup(blocks: list[Block]) -> Example | None:
    """Label the article's headline and non-boilerplate blocks as main text, or return None."""
    for container in (FEATURE_FLAGS["article"], FEATURE_FLAGS["main"]):
        labels = [
            bool(block.path & container)
            and not block.path
            & _BOILERPLATE_MASK
            & ~(_HEADER_MASK if block.own & FEATURE_FLAGS["h1"] else 0)
            for block in blocks
        ]
        if any(labels):
            return blocks, np.array(labels)
    return None


class LayoutGenerator:
    """Generate synthetic pages from the given paragraphs, using a fixed seed."""

    def __init__(self, paragraphs: Sequence[list[bytes]]):
        self._paragraphs = paragraphs or [[b"text"]]
        self._random = random.Random(0)
        self._tagged = self._named = 0.0

    def example(self) -> Example:
        blocks = parse_blocks(self._page())
        labels = [block.words[0] == _MAIN_TEXT_MARKER.encode() for block in blocks]
        unmarked_blocks = [
            b._replace(words=b.words[int(is_main) :])
            for b, is_main in zip(blocks, labels)
        ]
        return unmarked_blocks, np.array(labels)

    def _page(self) -> str:
        self._tagged, self._named = self._pick(*_STYLES)
        content = self._article()
        if self._chance(0.4):
            top = self._some("menu", "advert", "notice", share=0.2, is_marked=True)
            bottom = self._some("sidebar", "comment", "form", share=0.4, is_marked=True)
            content = self._box("content", top + content + bottom, tag="main")
        before = self._some(
            "notice", "header", "menu", "advert", "sidebar", "form", share=0.45
        )
        after = self._some(
            "advert", "form", "comment", "sidebar", "menu", "hidden", share=0.3
        )
        body = before + content + after
        if self._chance(0.15):
            body = f"<table><tr><td>{before}<td>{content}<td>{after}</table>"
        body += self._some("footer", share=0.85) + self._some("notice", share=0.2)
        opening_tags = "<body>" * self._chance(0.8) + "<div>" * self._pick(0, 0, 1, 3)
        return opening_tags + (content if self._chance(0.06) else body)

    def _article(self) -> str:
        use_semantic_tags = self._chance(self._tagged)
        headline = self._leaf(self._pick("h1", "h1", "h2"), 1, 12, _MAIN_TEXT_MARKER)
        if use_semantic_tags and self._chance(0.2):
            byline = self._many("p", 0, 1, 2, 8)
            headline = (
                f"<header>{self._leaf('h1', 1, 12, _MAIN_TEXT_MARKER)}{byline}</header>"
            )
        parts = [headline] if self._chance(0.85) else []
        embedded_roles = [role for role in _BOILERPLATE_ROLES if role != "header"]
        for _ in range(self._pick(1, 1, 2, 3, 5, 8, 12)):
            parts += [
                self._passage(),
                self._some(*embedded_roles, share=0.02, is_marked=True),
            ]
        parts.append(self._some("footer", "form", "comment", share=0.1, is_marked=True))
        body = "".join(parts[:1] if self._chance(0.04) else parts)
        if use_semantic_tags:
            tag = "article" if self._chance(0.75) else "main"
            return self._element(tag, "content", body, self._chance(0.3))
        return body if self._chance(0.15) else self._box("content", body)

    def _passage(self) -> str:
        if self._chance(0.63):
            return self._leaf("p", 1, 200, _MAIN_TEXT_MARKER)
        kind = self._pick("heading", "list", "table", "group", "group", "link", "other")
        if kind == "heading":
            heading = self._leaf(
                self._pick("h2", "h2", "h3", "h4", "h5", "h6"), 1, 8, _MAIN_TEXT_MARKER
            )
            return heading + self._passage()
        if kind == "list":
            outer_tag, item_tag = self._pick(
                "ul li", "ul li", "ol li", "dl dd", "dl dt"
            ).split()
            return f"<{outer_tag}>{self._many(item_tag, 1, 5, 1, 20, _MAIN_TEXT_MARKER)}</{outer_tag}>"
        if kind == "table":
            rows = (
                f"<tr>{self._many(cell_tag, 1, 3, 1, 12, _MAIN_TEXT_MARKER)}"
                for cell_tag in ("th", "td")
            )
            return f"<table>{self._many('caption', 0, 1, 1, 8, _MAIN_TEXT_MARKER)}{''.join(rows)}</table>"
        if kind == "group":
            outer_tag = self._pick("blockquote", "section", "div", "figure", "details")
            return f"<{outer_tag}>{self._passage()}{self._passage()}</{outer_tag}>"
        if kind == "link":
            return f"<p>{_MAIN_TEXT_MARKER} {self._text(1, 30)} <a>{self._text(1, 8)}</a></p>"
        tag = self._pick("blockquote", "div", "figcaption", "pre", "summary", "center")
        return self._leaf(tag, 1, 200, _MAIN_TEXT_MARKER)

    def _furniture(self, role: str, is_marked: bool) -> str:
        heading = self._many(self._pick("h2", "h3", "h4"), 0, 1, 1, 4)
        if role == "menu":
            content = self._links(1, 2)
        elif role == "header":
            content = self._leaf(self._pick("h1", "div", "p"), 1, 4) + self._links(1, 2)
        elif role == "sidebar":
            content = heading + self._links(1, 10)
        elif role == "footer":
            content = (
                self._pick("", self._links(1, 2)) + f"<p>&copy; {self._text(2, 12)}</p>"
            )
        elif role == "form":
            content = f"{heading}{self._many('label', 0, 2, 1, 6)}{self._leaf('button', 1, 2)}"
        else:
            content = ""
        # Prose-like boilerplate can only be identified by its tag or class name.
        if not content or self._chance(0.4):
            if not (is_marked or self._tagged or self._named):
                return ""
            is_marked = True
            content = self._pick(self._text(2, 80), heading + self._prose(role))
        return self._box(role, content, _TAG_BY_ROLE.get(role), is_marked)

    def _prose(self, role: str) -> str:
        tag = self._pick(
            "span", "span", "div", "article", "li", "blockquote", "section"
        )
        entries = (
            self._many("p", 1, 2, 2, 120) for _ in range(self._random.randint(1, 3))
        )
        return "".join(
            self._element(tag, role, entry, self._chance(0.4)) for entry in entries
        )

    def _some(self, *roles: str, share: float, is_marked: bool = False) -> str:
        sampled_roles = [role for role in roles if self._chance(share)]
        self._random.shuffle(sampled_roles)
        return "".join(self._furniture(role, is_marked) for role in sampled_roles)

    def _box(
        self, role: str, content: str, tag: str | None = None, is_marked: bool = False
    ) -> str:
        if tag and self._chance(self._tagged):
            return self._element(tag, role, content, self._chance(self._named / 3))
        generic_tag = self._pick(
            "div", "div", "section", "div" if "<" in content else "p"
        )
        return self._element(
            generic_tag, role, content, is_marked or self._chance(self._named)
        )

    def _element(self, tag: str, role: str, content: str, add_class: bool) -> str:
        class_attribute = f" class={ROLE_WORDS[role].split()[0]}" if add_class else ""
        return f"<{tag}{class_attribute}>{content}</{tag}>"

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a>{self._text(min_words, max_words)}</a> "
            for _ in range(self._random.randint(1, 6))
        ]
        item_tag = self._pick("li", "li", "span", "div", "p")
        items = "".join(f"<{item_tag}>{link}</{item_tag}>" for link in links)
        return f"<ul>{items}</ul>" if item_tag == "li" else items

    def _many(
        self, tag: str, min_count: int, max_count: int, *leaf_args: int | str
    ) -> str:
        return "".join(
            self._leaf(tag, *leaf_args)
            for _ in range(self._random.randint(min_count, max_count))
        )

    def _leaf(self, tag: str, min_words: int, max_words: int, marker: str = "") -> str:
        return f"<{tag}>{marker} {self._text(min_words, max_words)}</{tag}>"

    def _text(self, min_words: int, max_words: int) -> str:
        """Sample text with a log-uniformly distributed word count."""
        count = round(min_words * (max_words / min_words) ** self._random.random())
        words = []
        while len(words) < count:
            words += self._random.choice(self._paragraphs)[: count - len(words)]
        return escape(b" ".join(words).decode().replace(_MAIN_TEXT_MARKER, "?"))

    def _pick[T](self, *choices: T) -> T:
        return self._random.choice(choices)

    def _chance(self, share: float) -> bool:
        return self._random.random() < share
