"""Leaf blocks of an HTML page: the texts between block elements, with the elements around them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# A comment, a declaration, or a tag with its slash, name and attributes. Quoted values may hold ">".
_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S,
)
_NAMED = re.compile(r"(?:^|[\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose content is no text of the page; it ends at the element's own end tag only.
UNREAD = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg", "math", "object"}
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in UNREAD}
EMPTY = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol optgroup option p pre section select"
    " summary table tbody td tfoot th thead tr ul".split()
)
# An element that may lack its end tag ends where one of these begins, unless a container lies between.
_CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, BLOCKS),
}


@dataclass(slots=True, eq=False)
class Element:
    """An open element: what it stands in, its tag, its features, its innermost block tag, and whether it lies in a link."""

    parent: Element | None
    tag: str
    features: tuple[str, ...] = ()
    block: str = ""
    linked: bool = False


class Block(NamedTuple):
    """A text with white space made single, its innermost element, and how many of its characters are links."""

    text: str
    element: Element
    linked: int

    def features(self) -> Iterator[str]:
        """Features of all elements around the text."""
        element: Element | None = self.element
        while element:
            yield from element.features
            element = element.parent


def _element(tag: str, attributes: str) -> tuple[str, ...]:
    """Features of an element: its tag, and the words in its class, id and role."""
    names = " ".join("".join(found) for found in _NAMED.findall(attributes)) if attributes else ""
    return _features(tag, names) if len(names) < 200 else _features.__wrapped__(tag, names)


@lru_cache(maxsize=1 << 14)
def _features(tag: str, names: str) -> tuple[str, ...]:
    words = {w.lower() for w in _WORD.findall(names)}
    # The start of a longer word stands for its other forms.
    return (f"<{tag}>", *sorted(words | {w[:5] + "-" for w in words if len(w) > 5}))


def blocks(html: str) -> Iterator[Block]:
    """The non-empty leaf blocks of a page, in order.

    Character references are decoded. Tags that are missing, crossed or broken never
    lose text: an end tag without its element only ends a block, and a ``<`` that begins
    no tag is text. Comments, scripts, styles and other unread elements are left out.
    """
    here = Element(None, "")
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0

    def block() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            yield Block(text, here, min(linked, len(text)))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if here.linked else 0

    def close(names: set[str], within: set[str]) -> None:
        """Close the innermost element of ``names``, unless one of ``within`` lies inside it."""
        nonlocal here
        if any(open_tags[name] for name in names):
            inner = here
            while inner.tag not in names and inner.tag not in within and inner.parent:
                inner = inner.parent
            while inner.tag in names:
                open_tags[here.tag] -= 1
                here, last = here.parent, here
                if last is inner:
                    break

    while tag := _TAG.search(html, at):
        add(html[at : tag.start()])
        at = tag.end()
        slash, name, attributes = tag.group(1, 2, 3) if tag[2] else tag.group(4, 5, 6)
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            pieces.append("\n")
            continue
        if name in BLOCKS:
            yield from block()
        if slash:
            close({name}, set() if name in BLOCKS else BLOCKS)
        elif name in UNREAD:
            if not attributes.endswith("/") or name not in ("svg", "math"):
                end = _ENDS[name].search(html, at)
                at = end.end() if end else len(html)
        elif name not in EMPTY:
            if name in BLOCKS:
                close({"p"}, BLOCKS - {"p"})
            if name in _CLOSED_BY:
                close(*_CLOSED_BY[name])
            if name in BLOCKS:
                here = Element(here, name, _element(name, attributes), name, here.linked)
                open_tags[name] += 1
            elif name == "a":
                here = Element(here, name, (), here.block, True)
                open_tags[name] += 1
    add(html[at:])
    yield from block()
