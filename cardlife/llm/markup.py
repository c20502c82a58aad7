"""Text blocks of web pages with the path of elements that holds each."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

#: Elements that never hold running text, besides scripts and styles. One without an end tag is
#: read like any other, so that the rest of the page stays.
UNREAD = frozenset("title noscript template textarea select svg iframe object".split())
#: Elements inside a line of text: they don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark meter q ruby rt rp s "
    "samp small span strike strong sub sup time tt u var wbr "
    "math maction annotation annotation-xml menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom "
    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtext mtr munder munderover semantics".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the first kind ends an open one of the second, where its end tag was left out.
_ENDS = {
    "li": {"li", "p"},
    "dt": {"dt", "dd", "p"},
    "dd": {"dt", "dd", "p"},
    "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
    "option": {"option"},
}
_ENDS_PARAGRAPH = {"p"}
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+)>|<[!?][^>]*+>""",
    re.DOTALL | re.IGNORECASE,
)
_END_TAGS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.IGNORECASE) for tag in UNREAD}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int


@lru_cache(maxsize=1 << 14)
def _element(tag: str, attributes: str) -> str:
    """The tag and the words of its class, id and role, such as ``div.side.bar``."""
    names = " ".join("".join(groups) for groups in _NAMES.findall(attributes)).lower()
    return ".".join([tag, *_WORD.findall(names)])


def read_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order: character references decoded, white space made single spaces.

    Inline elements belong to the block around them; a line break counts as white space. End tags
    may be missing. ``linked`` counts characters inside links.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, link_start, size = 0, -1, 0

    def close_block() -> None:
        nonlocal linked, link_start, size
        if parts:
            if link_start >= 0:
                linked += size - link_start
            raw = "".join(parts)
            text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
            if text:
                blocks.append(Block(text, tuple(name for _, name in stack), linked))
            parts.clear()
        linked, size = 0, 0
        link_start = 0 if link_start >= 0 else -1

    at = 0
    unended: set[str] = set()
    tags = _TAG.finditer(page)
    while found := next(tags, None):
        if found.start() > at:
            parts.append(page[at : found.start()])
            size += found.start() - at
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in ("br", "mtd"):
            parts.append(" ")
        elif tag in UNREAD:
            if not found[2] and not found[4].endswith("/") and tag not in unended:
                if end := _END_TAGS[tag].search(page, at):
                    at = end.end()
                    tags = _TAG.finditer(page, at)
                else:
                    unended.add(tag)
        elif tag == "a":
            if found[2]:
                linked += size - link_start if link_start >= 0 else 0
                link_start = -1
            elif link_start < 0:
                link_start = size
        elif tag not in INLINE:
            close_block()
            if found[2]:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
            elif tag not in VOID:
                ended = _ENDS.get(tag, _ENDS_PARAGRAPH)
                while stack and stack[-1][0] in ended:
                    stack.pop()
                stack.append((tag, _element(tag, found[4])))
    parts.append(page[at:])
    size += len(page) - at
    close_block()
    return blocks
