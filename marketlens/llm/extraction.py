"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  Their trees are aligned with that
of a sample page by simple tree matching.  Nodes whose text is the same on
most pages are template, and those whose text varies are slots.  Each page's
text is read from its articles, or on hosts whose text is mostly elsewhere,
from the smallest element that holds all slots.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import slices
from marketlens.sources.stored import materialize

# Elements whose text no reader sees as text, or that hold controls.
HIDDEN = "script|style|title|noscript|template|svg|iframe|object|select|textarea|button"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)>""",
    re.DOTALL | re.IGNORECASE,
)
# Elements that start a new block of text; all others are formatting within a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# What an opening tag closes, and the elements that keep it from reaching further up.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})} | {
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})
}
VOID = frozenset(("hr",))
CONTAINERS = frozenset("article main section div td body html".split())
CHROME_TAGS = frozenset(("nav", "footer", "aside", "form", "menu", "dialog"))
# Words in an element's class, id or role that mark menus, notices, adverts and readers' comments.
CHROME_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted related "
    "replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MARKS = re.compile(r"""(?:\s|^)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN_MARK = re.compile(r"""(?:\s|^)hidden(?:\s|=|/|$)""", re.IGNORECASE)
ARTICLES = ("article", "main")
SHARED = 0.5
# Stands for all articles of a page where nodes of the sample are numbered.
IN_ARTICLES = -2


class Node:
    """An element: ``kids`` holds its elements and pieces of text in page order."""

    __slots__ = ("tag", "chrome", "kids", "up")

    def __init__(self, tag: str, chrome: bool = False, up: Node | None = None):
        self.tag, self.chrome, self.up = tag, chrome, up
        self.kids: list[Node | str] = []

    def elements(self) -> list[Node]:
        return [kid for kid in self.kids if isinstance(kid, Node)]


@lru_cache(maxsize=4096)
def _marked(attributes: str) -> tuple[bool, bool]:
    """Whether attributes mark page chrome, and whether they mark a header."""
    words = {w for m in MARKS.finditer(attributes) for w in re.split(r"[^a-z]+", m[1].lower())}
    return bool(words & CHROME_WORDS or HIDDEN_MARK.search(attributes)), bool(words & {"header", "masthead"})


def parse(page: str) -> Node:
    """The tree of a page's block elements.  Missing end tags are supplied and stray ones ignored."""
    root = node = Node("html")
    # How many elements of each tag are open.
    inside = Counter(("html",))
    at = 0

    def leave(last: Node) -> Node:
        """Close the open elements up to ``last`` and return the one around it."""
        inner = node
        while inner is not last.up and inner is not root:
            inside[inner.tag] -= 1
            inner = inner.up
        return inner

    for token in TOKEN.finditer(page):
        if token.start() > at:
            node.kids.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            node.kids.append(" ")
        if tag not in BLOCKS:
            continue
        if token[2]:
            if inside[tag]:
                last = node
                while last.tag != tag:
                    last = last.up
                node = leave(last)
            continue
        if tag in ("html", "body") and node is root:
            continue
        closes, stops = CLOSES.get(tag, ({"p"}, BLOCKS - {"p"}))
        up: Node | None = node if any(inside[t] for t in closes) else None
        while up and up.tag not in closes and up.tag not in stops:
            up = up.up
        if up and up.tag in closes:
            node = leave(up)
        attributes = token[4]
        chrome, header = _marked(attributes) if attributes.strip() else (False, False)
        header = (header or tag == "header") and not (inside["article"] or inside["main"])
        child = Node(tag, chrome or header or tag in CHROME_TAGS, node)
        node.kids.append(child)
        if tag not in VOID:
            node = child
            inside[tag] += 1
    if at < len(page):
        # A tag cut off by the end of the page is no text.
        node.kids.append(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", page[at:]))
    return root


def blocks(node: Node) -> list[tuple[Node, str]]:
    """(element, text) of each block below ``node`` outside page chrome, in page order."""
    found: list[tuple[Node, str]] = []

    def close(owner: Node, pieces: list[str]) -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((owner, text))

    todo: list[tuple[Node, Iterator[Node | str], list[str]]] = [(node, iter(node.kids), [])]
    while todo:
        owner, kids, pieces = todo[-1]
        for kid in kids:
            if isinstance(kid, str):
                pieces.append(kid)
                continue
            close(owner, pieces)
            pieces.clear()
            if not kid.chrome:
                todo.append((kid, iter(kid.kids), []))
                break
        else:
            close(owner, pieces)
            todo.pop()
    return found


def articles(root: Node) -> list[Node]:
    """The outermost articles outside page chrome, in page order."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.tag in ARTICLES:
            found.append(node)
        else:
            todo += [kid for kid in reversed(node.elements()) if not kid.chrome]
    return found


def align(one: Node, other: Node) -> dict[Node, Node]:
    """Pairs of nodes of two trees in the largest match that keeps tags, levels and order (simple tree matching)."""

    def alike(a: Node, b: Node) -> bool:
        return a.tag == b.tag and a.chrome == b.chrome

    # All pairs that can match, from the roots down; their scores are then worked out from the leaves up.
    order = [(one, other)] if alike(one, other) else []
    for a, b in order:
        right = b.elements()
        order += [(x, y) for x in a.elements() for y in right if alike(x, y)]
    score: dict[tuple[Node, Node], int] = {}
    tables: dict[tuple[Node, Node], list[list[int]]] = {}
    for a, b in reversed(order):
        left, right = a.elements(), b.elements()
        score[a, b] = 1
        if left and right:
            table = [[0] * (len(right) + 1)]
            for x in left:
                above, row = table[-1], [0]
                for j, y in enumerate(right):
                    row.append(max(above[j + 1], row[j], above[j] + score.get((x, y), 0)))
                table.append(row)
            tables[a, b] = table
            score[a, b] += table[-1][-1]

    pairs: dict[Node, Node] = {}
    todo = order[:1]
    while todo:
        a, b = todo.pop()
        pairs[a] = b
        table = tables.get((a, b))
        if not table:
            continue
        left, right = a.elements(), b.elements()
        i, j = len(left), len(right)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((left[i], right[j]))
    return pairs


class Sample:
    """A host's sample page, with its nodes numbered in page order."""

    def __init__(self, page: str):
        self.root = parse(page)
        self.nodes: list[Node] = []
        todo = [self.root]
        while todo:
            node = todo.pop()
            self.nodes.append(node)
            todo += reversed(node.elements())
        self.number = {node: k for k, node in enumerate(self.nodes)}
        self.text = defaultdict(str)
        for node, text in blocks(self.root):
            self.text[self.number[node]] += text + "\n"


@lru_cache(maxsize=512)
def _sample(page: str) -> Sample:
    return Sample(page)


def votes(page: str, sample: Sample) -> dict[int, tuple[int, int]]:
    """For each node of the sample that a page's text aligns with, and for all articles: (same text, characters)."""
    root = parse(page)
    pairs = align(root, sample.root)
    texts: dict[Node, str] = defaultdict(str)
    for node, text in blocks(root):
        texts[node] += text + "\n"
    found: dict[int, tuple[int, int]] = {}
    for node, text in texts.items():
        up: Node | None = node
        while up and up not in pairs:  # a paragraph more than the sample has counts for the element that holds it
            up = up.up
        if up:
            number = sample.number[pairs[up]]
            same, size = found.get(number, (1, 0))
            found[number] = (int(same and up is node and sample.text[number] == text), size + len(text))
    found[IN_ARTICLES] = (0, sum(len(text) + 1 for article in articles(root) for _, text in blocks(article)))
    return found


def wrapper(sample: Sample, pages: int, stats: dict[int, tuple[int, int]]) -> tuple[int, frozenset[int]]:
    """The content slot and the template nodes of a host, from each node's (pages with the same text, characters).

    The slot is ``IN_ARTICLES`` if articles hold more than half as much text
    as varies, and else the smallest container that holds all varying text.
    With one page seen, all text counts as varying.
    """
    template = frozenset(k for k, (same, _) in stats.items() if pages > 2 and same > SHARED * pages)
    mass: dict[Node, int] = defaultdict(int)
    for number, (_, size) in stats.items():
        node: Node | None = sample.nodes[number] if number != IN_ARTICLES else None
        while node and number not in template:
            mass[node] += size
            node = node.up
    slot = sample.root
    if 2 * stats.get(IN_ARTICLES, (0, 0))[1] > mass[slot]:
        return IN_ARTICLES, template
    while True:
        inner = [n for n in slot.elements() if n.tag in CONTAINERS and mass[n] == mass[sample.root] > 0]
        if not inner:
            return sample.number[slot], template
        slot = inner[0]


def main_text(page: str, sample: Sample, slot: int, template: frozenset[int]) -> str:
    """The text of a page's content slot, block by block.

    Articles are taken whole, all of a page in order.  In a slot of any other
    kind, blocks that the template repeats are left out.  A page that the
    sample does not match is read from its own articles, or else whole.
    """
    root = parse(page)
    pairs = align(root, sample.root)
    wanted = sample.nodes[slot] if slot != IN_ARTICLES else None
    own = next((node for node, match in pairs.items() if match is wanted), None)
    whole = articles(root) if own is None else []
    if whole:
        return "\n\n".join(text for article in whole for _, text in blocks(article))
    kept = []
    for node, text in blocks(own or root):
        number = sample.number[pairs[node]] if node in pairs else None
        if number not in template or sample.text[number].strip("\n") != text:
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars, one row per page.  Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line.  Null, empty and textless pages give
    an empty text.  Pages without a host share one template.  The sample is
    each host's shortest page of some length, and all pages of a host vote on
    what is template.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    hosted = pages.withColumn("host", host)
    # A short sample keeps the alignment cheap, but one under 1000 characters may lack most of the template.
    size = F.length("html")
    shortest = F.struct(size < 1000, F.abs(size - 1000), F.col("page_id"))
    samples = materialize(hosted.groupBy("host").agg(F.min_by("html", shortest).alias("sample")), "samples")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0, 0])
            for part in slices(batch, "html"):
                for name, page, sample in zip(*(part.column(c).to_pylist() for c in ("host", "html", "sample"))):
                    total[name, -1][0] += 1
                    for node, (same, size) in votes(page, _sample(sample)).items():
                        sums = total[name, node]
                        sums[0], sums[1], sums[2] = sums[0] + 1, sums[1] + same, sums[2] + size
            rows = [(name, node, *sums) for (name, node), sums in total.items()]
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
                ["host", "node", "pages", "same", "size"],
            )

    voted = hosted.select("host", "html").join(samples, "host").mapInArrow(
        vote, "host string, node int, pages bigint, same bigint, size bigint"
    )
    # One row per node of a sample, so a host's list is as long as its sample page.
    nodes = voted.groupBy("host", "node").agg(*[F.sum(c).alias(c) for c in ("pages", "same", "size")])
    stats = nodes.groupBy("host").agg(F.collect_list(F.struct("node", "pages", "same", "size")).alias("stats"))
    wrappers = materialize(samples.join(stats, "host"), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, frozenset[int]]] = {}
        for batch in batches:
            for part in slices(batch, "html"):
                texts = []
                names, htmls, found = (part.column(c) for c in ("host", "html", "sample"))
                for k, (name, page, sample) in enumerate(zip(names.to_pylist(), htmls.to_pylist(), found.to_pylist())):
                    if name not in known:
                        rows = {row["node"]: row for row in part.column("stats")[k].as_py()}
                        pages_seen = rows.pop(-1)["pages"]
                        sizes = {node: (row["same"], row["size"]) for node, row in rows.items()}
                        known[name] = wrapper(_sample(sample), pages_seen, sizes)
                    texts.append(main_text(page, _sample(sample), *known[name]))
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    texts = hosted.join(wrappers, "host").mapInArrow(read, "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
