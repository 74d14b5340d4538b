"""Generate labelled block sequences for the block labeller from unannotated pages.

Pages that mark their article with a landmark element provide weak labels. Their text is then reused in synthetic
layouts with different boilerplate and with renamed or missing landmarks, so that the model generalises to pages
without semantic markup.
"""

from __future__ import annotations

import html
from collections.abc import Sequence
from random import Random

from pulsegrid.llm.html_blocks import LANDMARKS, Block, extract_leaf_blocks

Example = tuple[list[Block], list[bool]]

# Maps each kind of boilerplate to its semantic tag and common class names.
BOILERPLATE = {
    "menu": (
        "nav",
        "menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "header": ("header", "header masthead topbar banner logo"),
    "footer": ("footer", "footer foot copyright legal colophon contentinfo"),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended popular trending rail complementary",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal dialog disclaimer paywall hidden",
    ),
    "advert": ("div", "ad ads advert advertisement sponsor sponsored promo"),
    "form": ("form", "newsletter subscribe signup login search form"),
    "sharing": ("div", "share sharing social tags"),
    "comments": ("section", "comments comment replies reply discussion responses"),
}
ARTICLE_NAMES = "article content post entry story main text body prose".split()
NEUTRAL_NAMES = "wrapper wrap container page row col inner box block grid layout site section item".split()
WRAPPER_NAMES = "has-sidebar no-sidebar with-comments nav-closed fixed-header ad-free form-page modal-host".split()

_BOILERPLATE_TOKENS = frozenset(
    {"nav", "header", "footer", "aside", "dialog", "form", "button", "select"}
    | {f".{name}" for _, names in BOILERPLATE.values() for name in names.split()}
)
_HEADER_TOKENS = frozenset({"header", ".header"})

# Private-use sentinel character that marks main text in a synthetic page. It is stripped after block extraction.
_MARK = "\ue000"


def label_by_landmarks(blocks: list[Block]) -> Example | None:
    """Label non-boilerplate blocks inside the article landmark as main text. Return None if there are none."""
    for landmark in LANDMARKS:
        labels = [
            landmark in block.element.path and not _is_boilerplate(block)
            for block in blocks
        ]
        if any(labels):
            return blocks, labels
    return None


def _is_boilerplate(block: Block) -> bool:
    """Check the block's path for boilerplate tokens. Header tokens are ignored for ``h1`` to keep the headline."""
    tokens = _BOILERPLATE_TOKENS.intersection(block.element.path)
    return bool(tokens - _HEADER_TOKENS if block.element.tag == "h1" else tokens)


class SyntheticLayoutGenerator:
    """Generates random page layouts, sampling both main text and boilerplate text from the same paragraphs."""

    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs, self._random = paragraphs, rng
        self._tag_chance = self._name_chance = 0.0

    def example(self) -> Example:
        rng = self._random
        self._tag_chance, self._name_chance = rng.choice([0, 0, 0.5, 1]), rng.choice(
            [0, 0.7, 1, 1]
        )
        inner_html = self._article() + self._some(
            sharing=0.2, sidebar=0.2, comments=0.5, form=0.2
        )
        body = self._wrap(
            self._some(menu=0.2, advert=0.2) + inner_html,
            "main",
            ARTICLE_NAMES,
            chance=0.4,
        )
        body = self._wrap(
            self._some(sidebar=0.25, advert=0.3)
            + body
            + self._some(sidebar=0.4, advert=0.2),
            chance=0.4,
        )
        body = self._wrap(
            body, "form", WRAPPER_NAMES, chance=0.2 * ("<h1>" in inner_html)
        )
        header = self._some(notice=0.3, header=0.6, menu=0.7, form=0.15)
        rows = (
            [body]
            if rng.random() < 0.1
            else [header, body, self._some(footer=0.9, notice=0.2)]
        )
        page = (
            f"<table><tr><td>{'</td></tr><tr><td>'.join(rows)}</table>"
            if rng.random() < 0.1
            else "".join(rows)
        )
        blocks = extract_leaf_blocks(
            f"<html><body>{self._wrap(page, chance=0.3)}"
            if rng.random() < 0.9
            else page
        )
        labels = [_MARK in block.text for block in blocks]
        return [
            block._replace(text=block.text.replace(_MARK, "")) for block in blocks
        ], labels

    def _article(self) -> str:
        rng = self._random
        headline = self._wrap(
            f"<h1>{_MARK}{self._words(2, 12)}</h1>",
            "header",
            ["header", "title"],
            chance=0.25,
        )
        parts = [headline] if rng.random() < 0.8 else []
        tag = rng.choice(["p", "p", "p", "p", "div"])
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14, 24])):
            parts.append(f"<{tag}>{self._prose()}</{tag}>")
            if rng.random() < 0.25:
                parts.append(self._wrap(self._insert(), "section", chance=0.2))
            if self._name_chance == 1:
                parts.append(
                    self._some(
                        advert=0.05, sidebar=0.03, sharing=0.02, form=0.02, notice=0.02
                    )
                )
        if self._name_chance == 1:
            parts.append(self._some(sharing=0.15, footer=0.15, comments=0.2))
        inner_html = parts[0] + self._wrap(
            "".join(parts[1:]), names=ARTICLE_NAMES, chance=0.3
        )
        return self._wrap(inner_html, "article", ARTICLE_NAMES, chance=0.9)

    def _insert(self) -> str:
        """Generate non-paragraph main content: a subheading, list, table, quote or preformatted block."""
        count = self._random.randint(2, 5)
        match self._random.choice(
            ["h2", "h2", "h3", "ul", "ol", "table", "blockquote", "pre"]
        ):
            case "ul" | "ol" as tag:
                inner_html = "".join(
                    f"<li>{_MARK}{self._words(1, 20)}" for _ in range(count)
                )
            case "table" as tag:
                inner_html = "".join(
                    f"<tr><td>{_MARK}{self._words(1, 4)}<td>{_MARK}{count}"
                    for _ in range(count)
                )
            case "h2" | "h3" as tag:
                inner_html = _MARK + self._words(1, 8)
            case tag:
                inner_html = self._prose()
        return f"<{tag}>{inner_html}</{tag}>"

    def _some(self, **chances: float) -> str:
        selected = (
            (kind, *BOILERPLATE[kind])
            for kind, chance in chances.items()
            if self._random.random() < chance
        )
        return "".join(
            self._wrap(self._furniture(kind), tag, names.split())
            for kind, tag, names in selected
        )

    def _furniture(self, kind: str) -> str:
        rng = self._random
        heading = rng.choice(["", "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]).format(
            self._words(1, 4)
        )
        text = rng.choice(["{}", "<p>{}</p>"]).format(
            self._words(3, 60 if self._name_chance == 1 else 20)
        )
        match kind:
            case "menu" | "sharing":
                return self._links(1, 2)
            case "header":
                site_name = rng.choice(
                    ["<h1>{}</h1>", "<div>{}</div>", "<a href=x>{}</a>"]
                ).format(self._words(1, 4))
                return site_name + rng.choice(
                    ["", f"<p>{self._words(3, 10)}</p>", self._links(1, 2)]
                )
            case "footer":
                return (
                    rng.choice(["", self._links(1, 3)])
                    + rng.choice(["", "&copy; "])
                    + text
                )
            case "sidebar":
                return heading + rng.choice(
                    [self._links(2, 10), text, text + self._links(2, 10)]
                )
            case "form":
                return f"{heading}{text}<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
            case "comments" if self._name_chance == 1 and rng.random() < 0.3:
                return heading + "".join(
                    f"<p>{self._words(10, 200)}</p>" for _ in range(rng.randint(1, 8))
                )
            case "comments":
                return heading + "".join(
                    self._comment() for _ in range(rng.randint(1, 6))
                )
        return text + rng.choice(
            ["", "", " <a href=x>{}</a>", "<button>{}</button>"]
        ).format(self._words(1, 3))

    def _comment(self) -> str:
        has_class_names = self._name_chance == 1
        author_template = self._random.choice(
            [
                "<div>{}</div>",
                "<a href=x>{}</a>",
                "<h4>{}</h4>",
                *[""] * has_class_names,
            ]
        )
        inner_html = f"{author_template.format(self._words(1, 3))}<p>{self._words(3, 120 if has_class_names else 40)}</p>"
        return self._wrap(
            inner_html, "article" if has_class_names else "div", ["comment", "item"]
        )

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a href=x>{self._words(min_words, max_words)}</a>"
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._random.random() < 0.7
            else " | ".join(links)
        )

    def _prose(self) -> str:
        link = (
            f" <a href=x>{self._words(1, 4)}</a> {self._words(3, 15)}"
            if self._random.random() < 0.15
            else ""
        )
        return _MARK + self._words(100, 400) + link

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return html.escape(
            " ".join(self._random.choice(self._paragraphs).split(" ", count)[:count])
        )

    def _wrap(
        self,
        inner_html: str,
        tag: str = "div",
        names: Sequence[str] = NEUTRAL_NAMES,
        chance: float = 1.0,
    ) -> str:
        """Wrap HTML in an element with probability ``chance``, using semantic tags and classes at this page's rates."""
        rng = self._random
        if rng.random() >= chance:
            return inner_html
        tag = (
            tag
            if rng.random() < self._tag_chance
            else rng.choice(["div"] * 8 + ["section", "td"])
        )
        classes = [rng.choice(NEUTRAL_NAMES)] if rng.random() < 0.3 else []
        if rng.random() < self._name_chance * (
            1 if tag in ("div", "section", "td") else 0.4
        ):
            classes.append(rng.choice(names))
        element = f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'
        return f"<table><tr>{element}</table>" if tag == "td" else element
