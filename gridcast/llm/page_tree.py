"""Web pages as trees of blocks and texts, with what each node looks like."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
# Elements whose text is never shown as text of the page.
HIDDEN = set("head title script style noscript template svg math iframe object canvas audio video button select option datalist textarea".split())
HEAD = set("head title script style noscript template base link meta".split())
# A start tag ends these open elements, unless one of the second set stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"body"}),
}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")  # where a page was cut off
NAMING = ("class", "id", "role")
LABEL = "data-main"


class PageTree(HTMLParser):
    """Nodes in page order; a parent comes before its children, and node 0 is the page.

    Elements that start a block and runs of text are nodes; other elements
    only join or link text. Missing end tags are filled in as browsers do.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.labels = [-1], ["page"], [[]], [None]
        self.texts: list[list[str] | None] = [None]
        self.linked = [0]
        self.stack: list[tuple[str, int, bool]] = [("page", 0, False)]
        self.open: Counter = Counter()
        self.leaf: int | None = None
        self.link = 0  # how many elements were open where the current link began
        self.feed(UNFINISHED_TAG.sub("", html))
        self.close()
        self.texts = [None if t is None else " ".join("".join(t).split()) for t in self.texts]

    def _add(self, tag: str, text: list[str] | None, names: list[str], label: str | None) -> int:
        for values, value in ((self.parents, self.stack[-1][1]), (self.tags, tag), (self.texts, text), (self.names, names),
                              (self.linked, 0), (self.labels, label)):
            values.append(value)
        return len(self.tags) - 1

    def _end_at(self, place: int) -> None:
        for tag, _, _ in self.stack[place:]:
            self.open[tag] -= 1
        del self.stack[place:]
        self.leaf = None
        if place < self.link:
            self.link = 0

    def _end_open(self, tags: set[str], within: set[str] | tuple = ()) -> None:
        if any(self.open[tag] for tag in tags):
            for place in range(len(self.stack) - 1, 0, -1):
                if self.stack[place][0] in tags:
                    return self._end_at(place)
                if self.stack[place][0] in within:
                    return None

    def handle_starttag(self, tag, attrs):
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag not in HEAD and tag != "html":
            self._end_open({"head"})
        if tag == "br" and self.leaf is not None:
            self.texts[self.leaf].append(" ")
        elif tag == "hr":
            self.leaf = None
        elif tag == "a":
            self.link = len(self.stack)
        elif tag in BLOCKS or tag in HIDDEN:
            hidden = self.stack[-1][2] or tag in HIDDEN
            if tag in BLOCKS:
                self._end_open({"p"}, {"td", "th", "caption", "button"})
                found = dict(attrs)
                names = [p.lower() for name in NAMING for p in NAME_PARTS.findall(found.get(name) or "")]
                node = self._add(tag, None, names, found.get(LABEL))
                self.leaf = None
            else:
                node = self.stack[-1][1]
            self.stack.append((tag, node, hidden))
            self.open[tag] += 1

    def parse_marked_section(self, i, report=1):
        return self.rawdata.find(">", i) + 1 or -1  # browsers take <![...> as a comment, whatever it holds

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # only void elements end at once in HTML

    def handle_endtag(self, tag):
        if tag == "a":
            self.link = 0
        elif self.open[tag]:
            leaf = self.leaf
            self._end_open({tag})
            if tag in HIDDEN:
                self.leaf = leaf  # a button or script within a text doesn't split it

    def handle_data(self, data):
        if self.stack[-1][2]:
            return
        if self.leaf is None:
            if data.isspace():
                return
            self.leaf = self._add("", [], [], None)
        self.texts[self.leaf].append(data)
        if self.link:
            self.linked[self.leaf] += len(data.strip())


def _level(share: float) -> int:
    return sum(share > limit for limit in (0.02, 0.1, 0.3, 0.6, 0.95))


def looks(tree: PageTree) -> list[list[str]]:
    """What each node looks like, as short names: its tag, its class names, and how much text and links it holds."""
    count = len(tree.tags)
    size = [len(text or "") for text in tree.texts]
    links, sentences = list(tree.linked), [int((text or "")[-1:] in tuple(".!?…。؟।")) for text in tree.texts]
    sentences = [s if s and tree.tags[i] == "" else 0 for i, s in enumerate(sentences)]
    for i in range(count - 1, 0, -1):
        for values in (size, links, sentences):
            values[tree.parents[i]] += values[i]
    found = []
    for i in range(count):
        linked = f"links {_level(links[i] / max(1, size[i]))}"
        if tree.texts[i] is None:
            found.append([f"tag {tree.tags[i]}", f"share {_level(size[i] / max(1, size[0]))}", f"block {linked}",
                          f"sentences {min(4, sentences[i].bit_length())}", *{f"name {name}" for name in tree.names[i]}])
        else:
            found.append([f"in {tree.tags[tree.parents[i]]}", f"length {min(9, size[i].bit_length())}", linked, f"sentence {sentences[i]}"])
    return found
