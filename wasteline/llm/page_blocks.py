"""Text blocks of a web page, each with the open elements around it."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that stay within a line of text. All others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content, and those whose content is never shown as text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template title textarea select option datalist svg math iframe object canvas audio video".split())
#: Elements that end an open one of their own kind, unless one of the others has begun since.
SIBLINGS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "thead": ("thead tbody", "table"), "tbody": ("thead tbody", "table"),
}
SIBLINGS = {tag: (frozenset(own.split()), frozenset(around.split())) for tag, (own, around) in SIBLINGS.items()}
NAMES = re.compile(r"[a-z]+")
#: Innermost elements that describe a block.
DEPTH = 24


class Block(NamedTuple):
    text: str
    #: Tags, and the words of their classes, ids and roles, from the outside to the inside.
    path: tuple[tuple[str, ...], ...]
    link_chars: int


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.link_chars = self.links = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, tuple(names for _, names in self.open[-DEPTH:]), self.link_chars))
        self.parts, self.link_chars = [], 0

    def close_to(self, place: int) -> None:
        """Closes the element at a place of the stack and all within it."""
        closed = [tag for tag, _ in self.open[place:]]
        if not INLINE.issuperset(closed):
            self.end_block()
        self.links -= closed.count("a")
        self.unseen -= sum(tag in UNSEEN for tag in closed)
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and tag != "br":
            own, around = SIBLINGS.get(tag, (frozenset(["p"]), frozenset(["table", "button"])))
            for place in range(len(self.open) - 1, max(-1, len(self.open) - 1 - DEPTH), -1):
                if self.open[place][0] in around:
                    break
                if self.open[place][0] in own:
                    self.close_to(place)
                    break
            self.end_block()
        if tag not in VOID:
            words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop"))
            hidden = ["hidden"] if any(k == "hidden" for k, _ in attrs) else []
            self.open.append((tag, (f"<{tag}>", *NAMES.findall(words.lower()), *hidden)))
            self.links += tag == "a"
            self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                return self.close_to(place)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """All blocks of text that a page shows, in order, with references decoded and white space made single.

    Line breaks inside a block count as white space. Null and pages without text have no blocks.
    """
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
