"""HTML pages as trees of elements and text blocks, read in one pass that forgives broken markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Elements that run inside a line of text; every other one starts a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s"
    " samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is no text of the page, up to their end tag.
HIDDEN = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title"
    " video xmp".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# A new block ends an open paragraph; list items and table parts end their kind up to the list or table around.
ENDS = {
    "li": ("li", frozenset({"ul", "ol", "menu"})),
    "dt": ("dt dd", frozenset({"dl"})),
    "dd": ("dt dd", frozenset({"dl"})),
    "tr": ("tr td th", frozenset({"table"})),
    "td": ("td th", frozenset({"tr", "table"})),
    "th": ("td th", frozenset({"tr", "table"})),
}
MOST_LEVELS = 512  # deeper elements become part of the one around them, as in browsers

NAME = re.compile(r"[a-zA-Z][^\s/>]*")
TAG_END = re.compile(r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+>""")
HINTS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
UNSEEN = re.compile(r"""(?:^|\s)hidden(?=[\s=>/]|$)|display\s*:\s*none""", re.IGNORECASE)
MARK = re.compile(r"""\sdata-main\s*=\s*["']?(yes|no)""")
HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class PageTree:
    """Nodes in page order: parents come before their children, and node 0 is the page.

    ``texts`` holds a text block per node, or None for elements.  ``marks``
    holds the ``data-main`` attribute of elements that have one.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    levels: list[int] = field(default_factory=lambda: [0])
    features: list[tuple[str, ...]] = field(default_factory=lambda: [("page",)])
    texts: list[str | None] = field(default_factory=lambda: [None])
    marks: dict[int, str] = field(default_factory=dict)

    def add(self, parent: int, features: tuple[str, ...], text: str | None) -> int:
        self.parents.append(parent)
        self.levels.append(self.levels[parent] + 1)
        self.features.append(features)
        self.texts.append(text)
        return len(self.parents) - 1


@lru_cache(maxsize=50_000)
def tag_features(name: str, attributes: str) -> tuple[str, ...]:
    """The tag's name, apart for tags without class, id and role, and those words, whole and by their first letters."""
    hints = [w.lower() for value in HINTS.findall(attributes) for w in HINT_WORD.findall(value)]
    found = {f"tag {name}" if hints else f"bare {name}", *(f"hint {w}" for w in hints), *(f"hint {w[:n]}-" for w in hints for n in (3, 5) if len(w) > n)}
    if UNSEEN.search(attributes):
        found.add("unseen")
    return tuple(sorted(found))


def size_class(words: int) -> int:
    """0 for no words, then one class for every doubling."""
    return min(words.bit_length(), 8)


def text_features(text: str, linked: int) -> tuple[str, ...]:
    """How long a text block is, and how much of it is links."""
    words = size_class(text.count(" ") + 1)
    share = min(3 * linked // len(text), 3)
    return (f"words {words}", f"links {share}", "©" if "©" in text else "text")


class _Builder:
    """Open elements and the text block being read."""

    def __init__(self) -> None:
        self.tree = PageTree()
        self.open: list[tuple[str, int]] = [("", 0)]
        self.names: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False

    def text(self, piece: str) -> None:
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            self.pieces.append(piece)
            if self.in_link:
                self.linked += len(piece)

    def end_block(self) -> None:
        """Store the text read so far as a block of the innermost element."""
        text = " ".join("".join(self.pieces).split()) if self.pieces else ""
        if text:
            self.tree.add(self.open[-1][1], text_features(text, self.linked), text)
        self.pieces, self.linked = [], 0

    def close(self, names: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of one of ``names``, unless one of ``within`` is met first."""
        wanted = names.split()
        if not any(self.names[n] for n in wanted):
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in wanted:
                self.end_block()
                for gone, _ in self.open[at:]:
                    self.names[gone] -= 1
                del self.open[at:]
                return
            if name in within:
                return

    def start(self, name: str, attributes: str) -> None:
        self.end_block()
        self.in_link = False
        if name in ENDS:
            own, within = ENDS[name]
            for _ in own.split():
                self.close(own, within)
        elif self.open[-1][0] == "p":
            self.close("p")
        if name in EMPTY:
            return
        parent = self.open[-1][1]
        deep = self.tree.levels[parent] >= MOST_LEVELS
        node = parent if deep else self.tree.add(parent, tag_features(name, attributes), None)
        if "data-main" in attributes and (mark := MARK.search(attributes)):
            self.tree.marks[node] = mark[1]
        self.open.append((name, node))
        self.names[name] += 1


def parse_page(html: str) -> PageTree:
    """The tree of a page.  Character references are decoded; white space inside a block becomes one blank.

    Markup that is cut off ends the page, as in browsers.
    """
    build, at = _Builder(), 0
    while (tag := html.find("<", at)) >= 0:
        build.text(html[at:tag])
        mark = html[tag + 1 : tag + 2]
        if html.startswith("<!--", tag):
            at = html.find("-->", tag + 2) + 3
            if at < 3:
                break
            continue
        closes = mark == "/"
        named = NAME.match(html, tag + 1 + closes)
        if not named and mark not in ("!", "?", "/"):
            build.text("<")
            at = tag + 1
            continue
        end = TAG_END.match(html, named.end() if named else tag + 1)
        if not end:
            at = len(html)
            break
        at = end.end()
        if not named:
            continue
        name = named[0].lower()
        if name in HIDDEN:
            if not closes:
                over = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = over.start() if over else len(html)
        elif name == "a":
            build.in_link = not closes
        elif name in INLINE:
            continue
        elif name == "br":
            build.text(" ")
        elif closes:
            build.close(name)
            build.in_link = False
        else:
            build.start(name, end[0])
    else:
        build.text(html[at:])
    build.end_block()
    return build.tree
