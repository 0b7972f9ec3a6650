"""Leaf blocks of a web page: runs of text between block-level tags, with where they stand."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"script", "style", "template", "noscript", "iframe", "object", "svg", "canvas"}
# An opening tag on the left ends an open element on the right.
IMPLIED_END = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dd", "dt", "p"}, "dd": {"dd", "dt", "p"}, "tr": {"tr", "td", "th", "p"},
               "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
               **{t: {"p"} for t in ("article", "aside", "blockquote", "div", "footer", "form", "h1", "h2", "h3", "h4", "h5",
                                     "h6", "header", "main", "nav", "ol", "pre", "section", "table", "ul")}}
NAMES = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # open tags, outermost first
    names: frozenset[str]  # words in their classes, ids and roles
    linked: int  # characters inside links


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.hidden = 0

    def finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            outer = [o for o in self.open if o[0] not in INLINE]
            names = frozenset().union(*(n for _, n in outer))
            self.blocks.append(Block(text, tuple(t for t, _ in outer), names, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.finish()
        if tag in VOID:
            return
        if tag in IMPLIED_END:
            # Only what stands inside the nearest list, table or section can end.
            while self.open and (self.open[-1][0] in IMPLIED_END[tag] or self._ends_below(tag)):
                self._close()
        words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "aria-label")).lower()
        self.open.append((tag, frozenset(NAMES.findall(words))))
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def _ends_below(self, tag: str) -> bool:
        """Whether only inline elements stand between the end and an element that ``tag`` ends."""
        for name, _ in reversed(self.open):
            if name in IMPLIED_END[tag]:
                return True
            if name not in INLINE:
                return False
        return False

    def _close(self) -> None:
        tag, _ = self.open.pop()
        self.links -= tag == "a"
        self.hidden -= tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish()
        if any(t == tag for t, _ in self.open):
            while self.open[-1][0] != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0


def leaf_blocks(html: str | None) -> list[Block]:
    """The page's blocks in order, without empty ones and without scripts and styles.

    Character references are decoded and white space within a block becomes one
    space. Tags left open are closed as browsers do.
    """
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.finish()
    return reader.blocks
