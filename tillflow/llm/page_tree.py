"""Web pages as trees of block elements, with features of each block."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var".split()
)
UNSEEN = frozenset(
    "head title script style template noscript iframe object svg select datalist annotation annotation-xml".split()
)
# Drawings and formulas stand within a line, with all their elements; only there does "/>" close an element.
FOREIGN = frozenset("svg math".split())
# A new element of the first kind ends an open one of the second, unless one of the third lies between.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select"), "body": ("head", ""),
}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Block:
    """A block element: its parent's number, tag, names (from class, id and role), and text in stretches."""

    parent: int
    tag: str
    names: list[str] = field(default_factory=list)
    label: int | None = None
    letters: int = 0
    linked: int = 0


class PageTree(HTMLParser):
    """Reads a page into ``blocks`` (parents first) and ``texts``: pairs of block number and text, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks, self.texts = [Block(-1, "page")], []
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.pieces: list[str] = []
        self.links = self.unseen = self.foreign = 0
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        """End the current stretch of text."""
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.texts.append((self.open[-1][1], text))
            self.pieces = []

    def end(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        if self.open[-1][1] != self.open[place - 1][1]:
            self.flush()
        for tag, _ in self.open[place:]:
            self.links -= tag == "a"
            self.unseen -= tag in UNSEEN
            self.foreign -= tag in FOREIGN
        del self.open[place:]

    def last_open(self, tags, until=()) -> int:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] in tags:
                return place
            if self.open[place][0] in until:
                return 0
        return 0

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.pieces.append(" ")
            if tag == "hr":
                self.flush()
            return
        if tag in INLINE or tag in FOREIGN or self.foreign:
            self.links += tag == "a"
            self.unseen += tag in UNSEEN
            self.foreign += tag in FOREIGN
            self.open.append((tag, self.open[-1][1]))
            return
        ended, until = IMPLIED_ENDS.get(tag, ("p", "table button"))
        if place := self.last_open(ended.split(), until.split()):
            self.end(place)
        self.flush()
        values = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "data-main")}
        label = values.pop("data-main", None)
        names = [n.lower() for v in values.values() for n in NAME_PART.findall(v)]
        self.blocks.append(Block(self.open[-1][1], tag, names, None if label is None else int(label)))
        self.open.append((tag, len(self.blocks) - 1))
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.foreign and tag not in VOID:
            self.end(len(self.open) - 1)

    def handle_endtag(self, tag):
        if place := self.last_open((tag,)):
            self.end(place)

    def handle_data(self, data):
        if not self.unseen:
            self.pieces.append(data)
            block = self.blocks[self.open[-1][1]]
            block.letters += len(data)
            block.linked += len(data) if self.links else 0


def features(block: Block) -> list[str]:
    """What the model sees of a block: tag, names, amount of text and share of links."""
    size = min(block.letters.bit_length(), 10) // 2
    linked = "none" if not block.letters else "links" if 2 * block.linked > block.letters else "text"
    return ["bias", f"tag {block.tag}", f"size {size}", f"kind {linked}", *{f"name {n}" for n in block.names}]
