"""Text blocks of web pages, each with the elements that enclose it.

Follows the habits of real pages: end tags may be missing, scripts may hold tags, and pages may
break off anywhere. Elements are known by a hash of their path, the names and classes from the page
down to them, which is the same on all pages built alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

#: Elements that run on inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
#: Elements that never belong to an article.
ASIDE = frozenset("aside button dialog footer form head menu nav object select svg template".split()) | RAW
#: Words in a class, id or role that mark what stands beside an article.
BESIDE = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                   "contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice notices "
                   "popup promo promotion related replies share sharing sidebar social sponsor sponsored subscribe "
                   "widget".split())
#: Elements that hold an article by their meaning.
MAIN = frozenset(("article", "main"))
#: Elements that end an open one of the same kind before them.
ITEMS = {"li": "li", "dt": "dl", "dd": "dl", "tr": "tr", "td": "cell", "th": "cell", "option": "option"}

#: Elements open inside one another; deeper ones count as part of the last, as in browsers.
DEPTH = 512

_PART = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*+>|[^<]++|<""",
                   re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@lru_cache(1 << 16)
def path_hash(parent: int, label: str) -> int:
    return int.from_bytes(blake2b(f"{parent} {label}".encode(), digest_size=8).digest(), "little", signed=True)


@lru_cache(1 << 12)
def _label(name: str, attributes: str) -> tuple[str, bool]:
    """What names an element in a path, and whether it stands beside the article."""
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(attributes)}
    words = {w.lower() for text in named.values() for w in re.findall("[A-Za-z]+", text)}
    return f"{name} {named.get('class', '')}", name in ASIDE or not words.isdisjoint(BESIDE)


@dataclass
class Element:
    """An open element: ``beside`` the article, or ``main``, inside one named as such."""

    name: str
    path: int = 0
    parents: tuple[int, ...] = ()
    beside: bool = False
    main: bool = False


@dataclass
class Page:
    """The text blocks of a page as (element, text, characters inside links), and its elements."""

    blocks: list[tuple[Element, str, int]] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def read_page(html: str | None) -> Page:
    page, stack = Page(), [Element("")]
    page.elements.append(stack[0])
    parts: list[str] = []
    linked, in_link = 0, False

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            page.blocks.append((stack[-1], text, linked))
        parts.clear()
        linked = 0

    html, at = html or "", 0
    while (part := _PART.match(html, at)) is not None:
        at = part.end()
        name = part[2].lower() if part[2] else ""
        if not name:
            if part[0][0] != "<" or part[0] == "<":
                text = unescape(part[0])
                parts.append(text)
                linked += len(text) if in_link else 0
            continue
        if name == "a":
            in_link = not part[1]
        if part[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth or name not in INLINE:
                end_block()
            if depth:
                del stack[depth:]
            continue
        label, beside = _label(name, part[3])
        if name in INLINE and not beside:
            continue
        end_block()
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        kind = ITEMS.get(name)
        if stack[-1].name == "p" or (kind and ITEMS.get(stack[-1].name) == kind):
            stack.pop()
        if len(stack) > DEPTH:
            continue
        above = stack[-1]
        main = above.main or name in MAIN
        element = Element(name, path_hash(above.path, label), (*above.parents, above.path),
                          above.beside or beside or (name == "header" and not main), main)
        stack.append(element)
        page.elements.append(element)
    end_block()
    return page
