"""Split an HTML page into leaf blocks: runs of inline text, each with the path of its enclosing elements.

Like a browser, the parser tolerates malformed markup such as unclosed paragraphs and unmatched end tags. It does
not classify content, other than skipping comments, scripts, styles and similar non-text elements.

An element that wraps nearly the whole page, such as a ``form`` or one with a class like ``has-sidebar``, describes
the page rather than a section of it. Paths therefore distinguish these wrappers (*frames*) from their descendants.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Tags grouped by how they affect text flow. As in a browser, all other tags are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol optgroup option "
    "p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = (
    "iframe",
    "noscript",
    "script",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
)
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
LANDMARKS = ("article", "main")

# Without a headline or landmark, a wrapper must contain all of the page's text and at least this many characters.
_WRAPPER_CHARS = 500

# Maximum number of distinct tag and name tokens in a block's path, ordered from the innermost element outwards.
_MAX_PATH_TOKENS = 256

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({'|'.join(_NON_TEXT_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S*)""",
    re.IGNORECASE,
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none|aria-hidden=["']?true""",
    re.IGNORECASE,
)
_LAYOUT_CLASS = re.compile(r"overflow-[\w-]*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A block-level element. ``path`` holds the tags and dot-prefixed name tokens of the element and its ancestors."""

    tag: str
    number: int
    parent: int
    path: tuple[str, ...]
    n_chars: int = 0
    has_headline: bool = False
    has_landmark: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(page: str | None) -> list[Block]:
    """Return non-empty blocks in document order, decoding entities and collapsing whitespace and ``<br>``."""
    blocks: list[Block] = []
    tree = _Tree()
    texts, link_chars, in_link = [], 0, False
    # split() yields the text before each match, then its four groups. Append an end tag to flush the trailing text.
    parts = _MARKUP.split(page or "") + [None, "/", "html", ""]
    for text, slash, tag, attributes in zip(*(parts[i::5] for i in (0, 2, 3, 4))):
        if text:
            texts.append(html.unescape(text))
            link_chars += in_link * len(texts[-1].strip())
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif tag == "br":
            texts.append(" ")
        elif tag in _BLOCK_TAGS:
            if texts and (block_text := " ".join("".join(texts).split())):
                blocks.append(
                    Block(
                        block_text,
                        min(link_chars / len(block_text), 1.0),
                        tree.stack[-1],
                    )
                )
                tree.stack[-1].n_chars += len(block_text)
            texts, link_chars = [], 0
            if slash:
                tree.close(tag)
            elif tag != "hr" and not attributes.endswith("/"):
                tree.open(tag, attributes)
    tree.complete_paths()
    return blocks


class _Tree:
    """Tracks a page's block-level elements in document order, along with the stack of open elements."""

    def __init__(self) -> None:
        self.stack = [Element("", 0, 0, ())]
        self._elements = self.stack.copy()
        self._open_tags = Counter()

    def open(self, tag: str, attributes: str) -> None:
        while self.stack[-1].tag in ("p", "head", *_CLOSED_BY.get(tag, ())):
            self._pop()
        element = Element(
            tag,
            len(self._elements),
            self.stack[-1].number,
            _element_tokens(tag, attributes),
        )
        self._elements.append(element)
        self.stack.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def complete_paths(self) -> None:
        """Aggregate subtree statistics bottom-up, then extend each element's path with its ancestors' tokens."""
        root, *elements = self._elements
        for element in reversed(elements):
            parent = self._elements[element.parent]
            parent.n_chars += element.n_chars
            parent.has_headline |= element.has_headline or element.tag == "h1"
            parent.has_landmark |= element.has_landmark or element.tag in LANDMARKS
        for element in elements:
            tokens = (
                _contextual_path_tokens(element, root.n_chars)
                + self._elements[element.parent].path
            )
            element.path = tuple(dict.fromkeys(tokens))[:_MAX_PATH_TOKENS]

    def _pop(self) -> str:
        tag = self.stack.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _element_tokens(tag: str, attributes: str) -> tuple[str, ...]:
    """Return the tag and name tokens. Names on ``html`` and ``body`` describe the whole page, so they are skipped."""
    if not attributes or tag in ("html", "body"):
        return (tag,)
    words = _NAME_PART.findall(
        _LAYOUT_CLASS.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
    )
    return (
        tag,
        *(f".{word.lower()}" for word in words),
        *([".hidden"] if _HIDDEN_ATTRIBUTE.search(attributes) else []),
    )


def _contextual_path_tokens(element: Element, page_chars: int) -> tuple[str, ...]:
    """Return the element's path tokens, adjusted if it is a page wrapper.

    A wrapper around all the text cannot distinguish between blocks, so its tokens are dropped. A wrapper around
    the headline and most of the text has its tokens prefixed with ``frame``. Landmark tags are always preserved.
    """
    if element.tag in ("html", "body", "p") or 2 * element.n_chars <= page_chars:
        return element.path
    landmark_tokens = element.path[: element.tag in LANDMARKS]
    if element.n_chars == page_chars and (
        element.has_headline or element.has_landmark or page_chars >= _WRAPPER_CHARS
    ):
        return landmark_tokens
    return (
        landmark_tokens + tuple(f"frame {token}" for token in element.path)
        if element.has_headline
        else element.path
    )
