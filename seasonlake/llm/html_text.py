"""Main text of web pages by scoring the page's tree.

Every paragraph earns points for its length and its commas, less the share of
its text that is links. Its container gets them whole, containers further up a
falling part. The container with the most points holds the article, or the
<article> or <main> around it does, and everything inside belongs to it, however
short. Beside it a part stays if it has many points itself, is built like the
article's own branch (the next section of the same sort), or holds the page's
only main heading; boxes that earn little, such as adverts, go. So do parts that
are mostly links.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
styles and reader comments never count, whether marked by their element or by
a usual class or id. A class or id that most of the text stands under marks the
page's layout, not a part to leave out. Inline markup left open does no harm, since only block
elements form the tree.

Defined cases: null or empty html gives an empty text; a page without any
article text too; a page cut off in the middle is read as far as it goes; an
element whose end tag is missing hides nothing behind it, except that code runs
on to the next block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that start a block of their own; all others are inline and don't interrupt a paragraph.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header"
    " hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never article text.
OUTSIDE = frozenset("aside dialog footer form header head menu nav search".split())
#: Elements whose content isn't markup, or isn't shown: skipped up to their end tag.
OPAQUE = frozenset("button canvas iframe math noscript object script select style svg template textarea title".split())
CODE = frozenset(("script", "style"))
#: Words in a class or id that mark something other than the article.
UNWANTED = re.compile(
    r"(?i)(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|notices?"
    r"|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|(?<!elementor-)widget)(?=$|[_-])"
)
#: Names that tell what a container has or lacks, not what it is.
LAYOUT = re.compile(r"(?i)(?:^|[_-])(?:has|no|with|without|hide|show)[_-]|[_-](?:open|closed|enabled|disabled)$")
#: Reader comments are often longer than the article, so their share of the text says nothing.
COMMENTS = re.compile(r"(?i)(?:^|[_-])(?:comments?|disqus|replies|reply|respond)(?=$|[_-])")
#: Starting one of these ends an open one of the same kind.
SELF_CLOSING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

ATTRIBUTES = r"""((?:[^'"<>]++|"[^"<]*+"|'[^'<]*+'|['"])*+)>"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*){ATTRIBUTES}", re.S)
TAGS_OF = {name: re.compile(rf"(?i)<(/?){name}(?=[\s/>]){ATTRIBUTES}") for name in OPAQUE}
BLOCK_TAG = re.compile(rf"(?i)</?(?:{'|'.join(sorted(BLOCKS))})(?=[\s/>])")
NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
COMMA = re.compile("[,،，、]")
CLASS = re.compile(r"""(?i)\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

#: Parts beside the article with a greater share of links are lists of links.
MAX_LINK_SHARE = 0.5
#: Parts beside the article need this share of its points, and at least so many: three paragraphs or so.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10.0
#: A name with more than this share of the page's points sets nothing apart: the first holds if the page's main heading or part is under it too.
LAYOUT_SHARES = (0.5, 0.9)


class Node:
    """A block element; ``marks`` are the unwanted names that it and the elements around it carry."""

    __slots__ = ("name", "parent", "outside", "marks", "attributes", "depth")

    def __init__(self, name: str, parent: Node | None, outside: bool, marks: frozenset[str], attributes: str = "") -> None:
        self.name, self.parent, self.outside, self.marks, self.attributes = name, parent, outside, marks, attributes
        self.depth = parent.depth + 1 if parent else 0

    def sort(self) -> tuple[str, str]:
        """What parts of one sort have in common: the element and its class, whatever numbers that holds."""
        named = CLASS.search(self.attributes)
        return self.name, re.sub(r"\d+", "", named[1] or named[2] or named[3] or "").strip() if named else ""


def ends_of(html: str, name: str) -> dict[int, int]:
    """Where the elements of an opaque kind end, by where they start; those without an end tag are left out."""
    begun: list[int] = []
    ends: dict[int, int] = {}
    for tag in TAGS_OF[name].finditer(html):
        if tag[1]:
            if begun:
                ends[begun.pop()] = tag.end()
        elif not tag[2].endswith("/") and not (begun and name in CODE):  # tags inside code are part of it
            begun.append(tag.start())
    return ends


class Page:
    """The block tree of a page and its paragraphs in order: container, element, text, share of links."""

    def __init__(self, html: str) -> None:
        self.paragraphs: list[tuple[Node, Node, str, float]] = []
        self.node = self.root = Node("", None, False, frozenset())
        self.open: Counter[str] = Counter()
        self.leading: set[str] = set()
        self.headed = False
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        at = 0
        ends: dict[str, dict[int, int]] = {}
        while tag := TAG.search(html, at):
            self.text(html[at : tag.start()])
            at = tag.end()
            if tag[2]:
                name = tag[2].lower()
                if name in OPAQUE and not tag[1]:
                    if name not in ends:
                        ends[name] = ends_of(html, name)
                    if tag.start() in ends[name]:
                        at = ends[name][tag.start()]
                    elif name in CODE and not tag[3].endswith("/"):
                        block = BLOCK_TAG.search(html, at)
                        at = block.start() if block else len(html)
                else:
                    self.tag(name, bool(tag[1]), tag[3])
        self.text(html[at:])
        self.flush()

    def text(self, raw: str) -> None:
        if raw:
            self.parts.append(raw)
            if self.in_link:
                self.linked += len(raw.strip())

    def flush(self) -> None:
        """End the current paragraph."""
        if self.parts:
            text = " ".join(unescape("".join(self.parts)).split())
            if text and not self.node.outside:
                own = self.node.name in HEADINGS or self.node.name in ("p", "pre")
                self.paragraphs.append((self.node.parent if own and self.node.parent else self.node, self.node, text, min(1.0, self.linked / len(text))))
            self.parts = []
        self.linked = 0

    def close(self, *names: str, within: tuple[str, ...] = ()) -> None:
        if not any(self.open[name] for name in names):
            return
        node = self.node
        while node.name not in names:
            if node.name in within:
                return
            node = node.parent
        self.leave(node)

    def leave(self, node: Node) -> None:
        """End a node and all that is open in it."""
        while self.node is not node.parent:
            self.open[self.node.name] -= 1
            self.node = self.node.parent

    def tag(self, name: str, ends: bool, attributes: str) -> None:
        if name == "a":
            self.in_link = not ends
        if name == "br":
            self.parts.append(" ")
        if name not in BLOCKS:
            return
        self.flush()
        self.in_link = False
        if ends:
            self.close(name)
            return
        if self.node.name == "p" or self.node.name in HEADINGS:
            self.leave(self.node)
        if name in SELF_CLOSING:
            self.close(*SELF_CLOSING[name], within=("ul", "ol", "dl", "table"))
        if name != "hr":
            marks = self.node.marks
            if attributes and name not in ("html", "body", "article", "main"):
                names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).split()
                marks = marks.union(n for n in names if UNWANTED.search(n) and not LAYOUT.search(n))
            self.node = Node(name, self.node, self.node.outside or name in OUTSIDE, marks, attributes)
            self.open[name] += 1
            if name == "main" or (name == "h1" and not self.headed):
                self.leading |= marks
                self.headed = self.headed or name == "h1"

    def wanted(self) -> list[tuple[Node, Node, str, float]]:
        """The paragraphs that no name sets apart from the article."""
        comments = {m for _, element, _, _ in self.paragraphs for m in element.marks if COMMENTS.search(m)} - self.leading
        rest = [p for p in self.paragraphs if comments.isdisjoint(p[1].marks)]
        total, under = 0.0, dict.fromkeys((m for p in rest for m in p[1].marks), 0.0)
        for _, element, text, links in rest:
            points = worth(text, links)
            total += points
            for mark in element.marks:
                under[mark] += points
        apart = {m for m, points in under.items() if points <= total * LAYOUT_SHARES[m not in self.leading]}
        return [p for p in rest if apart.isdisjoint(p[1].marks)]


def worth(text: str, links: float) -> float:
    return (1 + len(COMMA.findall(text)) + min(len(text) / 100, 3)) * (1 - links)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, two line ends between them."""
    paragraphs = Page(html or "").wanted()
    points: dict[Node, float] = {}
    size: dict[Node, int] = {}
    linked: dict[Node, float] = {}
    for container, _, text, links in paragraphs:
        node = container
        while node and node not in points:
            points[node], size[node], linked[node] = 0.0, 0, 0.0
            node = node.parent
        points[container] += worth(text, links)
        size[container] += len(text)
        linked[container] += len(text) * links
    if not points:
        return ""
    inner_first = sorted(points, key=lambda n: -n.depth)
    for node in inner_first[:-1]:  # all but the root pass on what they have
        points[node.parent] += points[node] / 2
        size[node.parent] += size[node]
        linked[node.parent] += linked[node]
    best = max(points, key=points.__getitem__)
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    for name in ("main", "article"):  # an article is one piece, however it is divided inside
        best = next((n for n in reversed(around) if n.name == name), best)
    place = around.index(best)
    branch = dict(zip(around[place + 1 :], around[place:]))  # by container above the article, the child that leads to it
    enough = max(SIBLING_POINTS, SIBLING_SHARE * points[best])
    heading = next((container for container, element, _, _ in paragraphs if element.name == "h1"), None)
    titled: set[Node] = set()
    while heading and heading is not best and heading not in branch:
        titled.add(heading)
        heading = heading.parent
    if heading is best:
        titled.clear()

    belongs: set[Node] = set()  # what the article, or a part that stays beside it, holds
    for node in reversed(inner_first):
        if node in branch:
            continue
        beside = node.parent in branch and node.sort() == branch[node.parent].sort()
        if node is best or node.parent in belongs or (
            linked[node] <= MAX_LINK_SHARE * size[node] and (points[node] >= enough or beside or node in titled)
        ):
            belongs.add(node)

    kept: list[str] = []
    follows = False
    for node, element, text, links in reversed(paragraphs):  # a heading goes with what follows it
        follows = node in belongs or (follows if element.name in HEADINGS else node in branch and links <= MAX_LINK_SHARE)
        if follows:
            kept.append(text)
    return "\n\n".join(reversed(kept))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(h.as_py()) for h in batch.column(2)]
            sizes = pa.array([len(t) for t in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(texts, f"page_id {kind}, url string, text string, n_chars long")
