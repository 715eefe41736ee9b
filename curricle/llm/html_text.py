"""Main text of web pages, by composite text density.

A page becomes a tree of its elements. Each element's density is its characters
outside links per tag, lowered by the share of characters inside links; the density
sum of an element adds up those of its children. The element with the largest sum
holds the article's core. An article or main element around it is taken whole. Else the
article is the highest element around the core that adds text to it: text of its own, a
headline before the core, or a block at least as dense as the least dense element on the
path from the core up to the page. Elements that are never part
of an article (menus, footers, forms, adverts, comments ...) are left out before with
all that they hold, by tag name or where class, id or role names such a part. Headings
and blocks that hold most of an article's text are not left out for their names.

Defined cases: null and empty pages have an empty text; text outside any element
counts; unclosed and stray tags are mended like browsers do for paragraphs, lists
and tables; repeated rows are read each.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text is never shown in these; their content runs to the closing tag.
RAW = "script|style|noscript|template|textarea|title|iframe|svg|select|object|annotation-xml|annotation"
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr math semantics menclose merror mfrac mi mmultiscripts mn mo mover "
                   "mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split())
SIDE_TAGS = frozenset("nav footer aside button dialog menu".split())
# Names of side parts: those that no article's text has, and those that a block with an article's text may have.
# TOPIC_WORDS are of the first kind, but an article can have a section about them.
TOPIC_WORDS = re.compile(r"ads?|advert\w*|cookies?|consent|footer")
NEVER_WORDS = re.compile(TOPIC_WORDS.pattern + r"|comments?|disqus|replies|respond")
SIDE_WORDS = re.compile(
    NEVER_WORDS.pattern + r"|signup|optin|paywall|sponsor\w*|promo\w*|banner|notice|alert|popup|modal|newsletter|subscribe|sidebar|side|widget"
    r"|related|recommend\w*|share|social|menu|nav|navbar|navigation|breadcrumbs?|masthead|toolbar|pagination|pager|login|search")
# Words that say nothing of a part's content, and those that don't when joined with a side word, as in "related-posts".
LAYOUT_WORDS = frozenset("area bar block box bottom center clearfix col column container fixed group hidden inner item items left "
                         "lg list md outer panel right row section sm sticky top unit visible wrap wrapper x xs".split())
JOINED_WORDS = LAYOUT_WORDS | frozenset("article articles button buttons content entry form global header icons links main media "
                                        "page post posts primary secondary site slot stories text title".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What a new tag of the same family closes.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
# Attributes as browsers read them: quotes only count right after "=", and what is not closed runs to the page's end.
# Nothing is tried twice, so the time for a page is proportional to its length.
VALUE = r"\s*+=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+)"
ATTRIBUTES = rf"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:{VALUE})?+)*+"
PARTS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{RAW})(?=[\s/>]|\Z){ATTRIBUTES}(?:>|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|</(?![a-zA-Z])[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)", re.S | re.I)
RAW_NAME = re.compile(rf"<({RAW})(?=[\s/>]|\Z)", re.I)
ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+)({VALUE})?+")
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)


def attributes(text: str) -> dict[str, str]:
    """Attributes by name in small letters; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(text):
        value = (m[2] or "").lstrip().removeprefix("=").strip()
        if value[:1] in ("'", '"'):
            value = value[1:].removesuffix(value[0])
        found.setdefault(m[1].lower(), html.unescape(value))
    return found


class Node:
    """An element: ``items`` are its texts and child elements in page order."""

    __slots__ = ("tag", "parent", "items", "side", "chars", "link_chars", "tags", "density", "total", "headline",
                 "doubt", "scope", "size", "titled")

    def __init__(self, tag: str, parent: Node | None, side: bool):
        self.tag, self.parent, self.side, self.items = tag, parent, side, []
        self.chars = self.link_chars = self.tags = 0
        self.density = self.total = 0.0
        self.headline = self.titled = self.doubt = False
        self.scope = self if tag in ARTICLE or not parent else parent.scope
        self.size = 0


def page_parts(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """The page's texts and tags; contents of elements whose text is never shown are left out."""
    at = 0
    while m := PARTS.search(page, at):
        yield page[at: m.start()], m if m[2] else None
        at = m.end()
        if raw := RAW_NAME.match(page, m.start()):
            end = closing_tag(raw[1].lower()).search(page, at)
            at = end.end() if end else len(page)
    yield page[at:], None


@lru_cache
def closing_tag(name: str) -> re.Pattern:
    return re.compile(rf"</{name}(?=[\s/>]|\Z)[^>]*+(?:>|\Z)", re.I)


def parse(page: str) -> list[Node]:
    """All elements, parents before children; the first is the page."""
    root = Node("", None, False)
    nodes, now, open_tags = [root], root, Counter()
    for text, m in page_parts(page):
        if text:
            now.items.append(text)
        if not m:
            continue
        tag = m[2].lower()
        if m[1]:
            if open_tags[tag]:
                while now.tag != tag:
                    open_tags[now.tag] -= 1
                    now = now.parent
                open_tags[tag] -= 1
                now = now.parent
            continue
        if tag not in INLINE:
            while now.parent and (now.tag in INLINE or now.tag == "p" or now.tag in CLOSES.get(tag, ())):
                last = now.tag in CLOSES.get(tag, ())
                open_tags[now.tag] -= 1
                now = now.parent
                if last:
                    break
        node = Node(tag, now, now.side or tag in SIDE_TAGS or tag == "header" and now.scope is root)
        if not node.side and m[3]:
            judge_names(node, attributes(m[3]), root)
        node.doubt = node.doubt or tag == "form"
        now.items.append(node)
        nodes.append(node)
        if tag not in VOID and not m[3].endswith("/"):
            now = node
            open_tags[tag] += 1
    return nodes


def judge_names(node: Node, attrs: dict[str, str], root: Node) -> None:
    """Marks hidden elements, and those whose class, id or role names a side part."""
    tag, scope = node.tag, node.parent.scope
    if attrs.get("hidden", "until-found").lower() != "until-found" or HIDDEN_STYLE.search(attrs.get("style", "")):
        node.side = True
    elif tag not in HEADINGS and tag not in ("html", "body") and (tag not in ARTICLE or scope is not root):
        strict = scope is not root or tag == "section"
        # In an article, a section's id tells what it is about.
        topic = tag == "section" and scope is not root and TOPIC_WORDS.fullmatch(attrs.get("id", "").lower())
        names = [attrs.get(k, "").lower() for k in ("class", "role", *["id"] * (not topic))]
        marks = {side_name(name, strict) for name in names if name}
        node.side, node.doubt = "never" in marks, "side" in marks


@lru_cache(10_000)
def side_name(name: str, strict: bool) -> str:
    """What a class, id or role says of its element: "never" or "side" for side parts, else nothing.

    The whole name has to be one of a side part. If not ``strict``, it is enough that one
    of several classes ends in such a word, as in "theme-sidebar", but not "has-sidebar".
    """
    parts = [re.findall(r"[^\W\d_]+", x) for x in name.split()]
    sides = [[w for w in part if SIDE_WORDS.fullmatch(w)] for part in parts]
    if any(sides) and all(all(w in side or w in (JOINED_WORDS if side else LAYOUT_WORDS) for w in part)
                          for part, side in zip(parts, sides)):
        return "never" if any(NEVER_WORDS.fullmatch(w) for side in sides for w in side) else "side"
    for part in () if strict else parts:
        while part and part[-1] in JOINED_WORDS:
            part.pop()
        if part and SIDE_WORDS.fullmatch(part[-1]) and part[0] not in ("has", "with", "no", "without"):
            return "side"
    return ""


def settle_doubts(nodes: list[Node]) -> None:
    """Marks elements named like side parts, but not those that hold most of the text outside links.

    Outside article and main elements, where sidebars can be longer than the article, such an
    element is spared only if it also holds the page's title or main part, or all text.
    """
    for node in reversed(nodes):
        if not node.side and node.tag != "a":
            node.size += sum(len(x.strip()) for x in node.items if isinstance(x, str))
            node.titled = node.titled or node.tag in ("h1", "main")
            if up := node.parent:
                up.size += node.size
                up.titled = up.titled or node.titled
    for node in nodes[1:]:
        scope = node.parent.scope
        most = 2 * node.size > scope.size and (scope.parent or node.titled or node.tag == "form" or node.size == scope.size)
        node.side = node.side or node.parent.side or node.doubt and not most


def main_node(nodes: list[Node]) -> Node:
    settle_doubts(nodes)
    for node in reversed(nodes):
        if node.side:
            continue
        node.chars += sum(len(x.strip()) for x in node.items if isinstance(x, str))
        if node.tag == "a":
            node.link_chars = node.chars
        node.density = ((node.chars - node.link_chars) / max(node.tags, 1)
                        * (1 - node.link_chars / max(node.chars, 1)))
        if node.tag in INLINE or not node.total:
            node.total = max(node.total, node.density)
        node.headline = node.headline or node.tag in HEADINGS and node.chars > node.link_chars
        if up := node.parent:
            up.headline = up.headline or node.headline
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.tags += node.tags + 1
            up.total += node.density
    blocks = [n for n in nodes if not n.side and n.tag not in INLINE and n.tag not in ("p", "li")]
    best = max(blocks, key=lambda n: n.total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    if whole := [n for n in path if n.tag in ARTICLE]:
        return whole[-1]
    for branch, node in zip(path, path[1:]):
        if adds_text(node, branch, threshold):
            best = node
    return best


def adds_text(node: Node, branch: Node, threshold: float) -> bool:
    """Whether an element has article text beside ``branch``: text of its own, a headline before it or a dense block.

    Blocks of links alone that stand before all such text are menus, and are marked so if there is any.
    """
    menus, found, before = [], False, True
    for x in node.items:
        if x is branch:
            before = False
        elif isinstance(x, str):
            found = found or any(c.isalnum() for c in html.unescape(x))
        elif not x.side and x.chars > x.link_chars:
            found = found or x.tag in INLINE or x.density >= threshold or before and x.headline
        elif before and not found and x.chars and not x.side:
            menus.append(x)
    for x in menus if found else ():
        x.side = True
    return found


def blocks_of(node: Node) -> list[str]:
    """Texts of the blocks under an element, in page order, with single blanks."""
    blocks, run = [], []

    def end() -> None:
        if text := " ".join(html.unescape("".join(run)).split()):
            blocks.append(text)
        run.clear()

    todo: list = [node]
    while todo:
        x = todo.pop()
        if x is None:
            end()
        elif isinstance(x, str):
            run.append(x)
        elif x.tag == "br":
            run.append(" ")
        elif x.tag == "mtd" and not x.side:
            run.append(" ")
            todo.extend(reversed(x.items))
        elif not x.side or x is node:
            if x.tag not in INLINE:
                end()
                todo.append(None)
            todo.extend(reversed(x.items))
    end()
    return blocks


def main_text(page: str | None) -> str:
    return "\n".join(blocks_of(main_node(parse(page)))) if page else ""


def extract_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns ``keep``, ``text`` and its length ``n_chars`` for every page."""
    schema = pages.select(*keep).schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=schema.names)

    return pages.select(F.col(html_col).alias("page_html"), *keep).mapInArrow(run, schema)
