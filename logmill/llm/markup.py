"""Blocks of text in HTML pages, with the elements around them; lenient with markup left open or cut off."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field

# Elements without content, inside a line of text, never part of a text, and read up to their end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
DROPPED = frozenset(
    "applet aside audio button canvas datalist dialog footer form head iframe map math menu nav noembed noframes noscript object"
    " picture script select style svg template textarea title video xmp".split()
)
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
ARTICLES = frozenset(["article", "main"])
CONTAINERS = frozenset("article body center div main ol section table tbody td tr ul".split())

# Words in class names and ids that tell what an element is for, if it is no part of the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored sponsors promo promotion"
    " nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toolbar topbar masthead"
    " sidebar sidebars aside related recommended footer footers copyright colophon"
    " cookie cookies consent gdpr notice notices notification notifications popup modal overlay"
    " comment comments commentlist disqus respond reply replies discussion"
    " share sharing social newsletter subscribe subscription signup login search form".split()
)
_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
_STATES = re.compile(r"(?:^(?:no|has|is|with|without)-)|(?:-(?:open|closed|enabled|disabled|on|off)$)")

#: An element of a list or table ends the open one before it, up to the list or table itself.
_ENDS = {
    **dict.fromkeys(["li"], (frozenset(["li"]), frozenset(["ul", "ol", "menu"]))),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(["td", "th"], (frozenset(["td", "th"]), frozenset(["tr", "table"]))),
    **dict.fromkeys(["tr"], (frozenset(["tr"]), frozenset(["table"]))),
    **dict.fromkeys(["tbody", "thead", "tfoot"], (frozenset(["tbody", "thead", "tfoot"]), frozenset(["table"]))),
}
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|aria-hidden)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+(?=[\s/]|\Z)""", re.I)
_DIGITS = re.compile(r"\d+")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """The elements of a page in order, each with its parent's number, and its blocks of text.

    An element's role is a hash of the tags, classes and ids from the top of the page down to it, without digits.
    """

    tags: list[str] = field(default_factory=lambda: [""])
    roles: list[int] = field(default_factory=lambda: [0])
    parents: list[int] = field(default_factory=lambda: [0])
    #: Whether the element, or one around it, isn't part of an article by its tag, class, id or role.
    dropped: list[bool] = field(default_factory=lambda: [False])
    #: The outermost article around the element, or 0.
    article: list[int] = field(default_factory=lambda: [0])
    #: ``(element, text, characters in links)`` in page order.
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def open(self, tag: str, attributes: str, parent: int) -> int:
        dropped = self.dropped[parent] or tag in DROPPED or (tag == "header" and not self.article[parent])
        name = tag
        for attribute, *values in _ATTRIBUTE.findall(attributes):
            attribute, value = attribute.lower(), "".join(values)
            name += f" {attribute}={value}"
            if tag in ("html", "body"):
                continue
            if attribute in ("class", "id"):
                dropped = dropped or any(self._marked(n, parent) for n in value.split())
            else:
                dropped = dropped or attribute == "hidden" or value == "true" or value in _ROLES
        data = _DIGITS.sub("", name).encode("utf-8", "replace")
        own = zlib.crc32(data) << 31 ^ zlib.adler32(data)
        self.tags.append(tag)
        self.roles.append((self.roles[parent] * 0x5851F42D4C957F2D + own + 1) % (1 << 63))
        self.parents.append(parent)
        self.dropped.append(dropped)
        number = len(self.tags) - 1
        self.article.append(self.article[parent] or (number if tag in ARTICLES and not dropped else 0))
        return number

    def _marked(self, name: str, parent: int) -> bool:
        if _STATES.search(name):
            return False
        words = {w.lower() for w in _WORDS.findall(name)}
        return bool(words & MARKS) or ("header" in words and not self.article[parent])


def parse(text: str) -> Page:
    """The blocks of a page: text between tags other than inline ones, with runs of white space as one space."""
    page, stack, pieces, links = Page(), [0], [], 0
    end, linked = 0, 0

    def close_block() -> None:
        nonlocal links
        if pieces:
            block = " ".join("".join(pieces).split())
            if block:
                owner = next(e for e in reversed(stack) if page.tags[e] not in INLINE)
                page.blocks.append((owner, block, links))
            pieces.clear()
            links = 0

    def close_to(place: int) -> None:
        nonlocal linked
        linked -= sum(page.tags[e] == "a" for e in stack[place:])
        del stack[place:]

    def add(piece: str) -> None:
        nonlocal links
        if piece and not page.dropped[stack[-1]]:
            piece = html.unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            if linked:
                links += len(piece)

    match = _TAG.search(text)
    while match:
        add(text[end : match.start()])
        end = match.end()
        tag = (match[2] or "").lower()
        if not tag:  # a comment or declaration
            pass
        elif match[1]:
            if tag not in INLINE:
                close_block()
            for place in range(len(stack) - 1, 0, -1):
                name = page.tags[stack[place]]
                if name == tag:
                    close_to(place)
                    break
                if (tag in INLINE and name not in INLINE) or (name in ("td", "th", "table") and tag not in _ENDS and tag != "table"):
                    break
        elif tag == "br":
            add(" ")
        else:
            if tag not in INLINE:
                close_block()
                closed, limit = _ENDS.get(tag, (("p",), ("td", "th", "table", "button")))
                for place in range(len(stack) - 1, 0, -1):
                    name = page.tags[stack[place]]
                    if name in closed:
                        close_to(place)
                        break
                    if name in limit or (tag not in _ENDS and name not in INLINE):
                        break
            if tag not in VOID:
                linked += tag == "a"
                stack.append(page.open(tag, match[3], stack[-1]))
                if tag in RAW:
                    stop = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(text, end)
                    end = stop.start() if stop else len(text)
        match = _TAG.search(text, end)
    add(text[end:])
    close_block()
    return page
