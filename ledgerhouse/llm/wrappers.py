"""Main text of web pages by wrapper induction: what the pages of a host share is its template.

Each page becomes a tree of its block elements, in which rows of like elements are one node; the tree's
outline is the page's layout. Every layout of a host is aligned with the host's most common one by simple
tree matching. A text that most pages of the host have in the same slot belongs to the template, and so does
a slot that is mostly links; slots whose text varies are content. Slots that the markup itself names as menu,
footer, advert, comments or the like never count as content, however much they vary, and where a page marks
its article, only the article does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import join_frequent, saved

#: Distinct pages of a host that must share a text in one slot, besides being more than half of them.
LEAST = 3
#: Elements nested deeper than this belong to their ancestor at this depth.
DEEPEST = 60
SLICE = 200

#: Elements whose whole content is dropped before tags are read.
RAW = "script|style|textarea|title|noscript|template|svg|iframe|object|select|button|datalist|canvas|audio|video"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)""", re.S | re.I)
ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

PROSE = set("p h1 h2 h3 h4 h5 h6 li blockquote pre dd dt tr caption figcaption".split())
BLOCKS = PROSE | set("html head body article main section div header footer nav aside form fieldset address dialog menu ul ol dl "
                     "table thead tbody tfoot figure details summary hr center".split())
#: An opening tag ends an open element of these kinds, if no element of the last set lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"})}
SPACES = {"br", "td", "th", "img", "input", "wbr"} - {"wbr"}

#: Elements, roles, and words in classes and ids that name parts of a page other than its text.
PARTS = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu", "menubar",
         "toolbar", "tablist"}
WORDS = set("ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsored promo promotion banner breadcrumb "
            "breadcrumbs comment comments commentlist disqus respond reply replies cookie cookies consent gdpr notice notices alert footer "
            "masthead menu menubar nav navbar navigation pager pagination popup modal overlay related recommended recommendations share "
            "sharing social sidebar widget newsletter subscribe subscription signup login search toolbar".split())
REMARKS = {"comment", "comments", "reply", "replies"}
#: With these, a class tells what surrounds or lacks such a part.
ABOUT = {"has", "no", "not", "with", "without"}


def names_part(tag: str, attributes: str) -> bool:
    """Whether an element's name, role, class or id says that it isn't part of the text."""
    found = {m[0].lower(): m[1] or m[2] or m[3] for m in ATTRIBUTE.findall(attributes)} if len(attributes) > 1 else {}
    if "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", ""):
        return True
    names = f"{found.get('class', '')} {found.get('id', '')}".split()
    split = [set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) for name in names]
    if tag in ("html", "body"):
        return False
    if tag in ("article", "main"):
        return any(words & REMARKS and not words & ABOUT for words in split)
    return tag in PARTS or found.get("role") in ROLES or any(words & WORDS and not words & ABOUT for words in split)


class Page:
    """The block tree of one page: labels and parents of its nodes, and the texts of its blocks."""

    def __init__(self, html: str):
        self.labels, self.parents, self.kids, self.part = ["page"], [-1], [{}], [False]
        self.last, self.again, self.prose = [None], [False], [False]
        self.articles: dict[str, set[int]] = {"article": set(), "main": set()}
        self.blocks: list[tuple[int, str, int, int]] = []
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.held: list[str] = []
        self.linked = 0
        self.read(html)
        self.judge()

    def flush(self) -> None:
        """End the current block of text."""
        if self.held:
            text = " ".join("".join(self.held).split())
            if text:
                self.blocks.append((self.open[-1][1], text, self.linked, len(text)))
            self.held = []
        self.linked = 0

    def enter(self, tag: str, attributes: str) -> None:
        """Open a block element: a new node, or that of a like element next to it."""
        above = self.open[-1][1]
        if len(self.open) > DEEPEST:
            self.open.append((tag, above))
            return
        label = tag
        if len(attributes) > 1:
            classes = [m[1] or m[2] or m[3] for m in ATTRIBUTE.findall(attributes) if m[0].lower() == "class"]
            label = ".".join([tag, *sorted(re.sub(r"[\d;:]+", "", " ".join(classes)).split())])
        part = names_part(tag, attributes)
        if tag == "header" and not any(t in ("article", "main") for t, _ in self.open):
            part = True
        key = (label, part)
        node = self.kids[above].get(key)
        if node is not None and (self.again[above] or (self.last[above] == key and (tag in PROSE or label != tag))):
            self.again[node] = True
        else:
            node = self.kids[above][key] = len(self.labels)
            self.labels.append(label)
            self.parents.append(above)
            for column, value in ((self.kids, {}), (self.part, part), (self.last, None), (self.again, False), (self.prose, tag in PROSE)):
                column.append(value)
        self.last[above] = key
        if tag in self.articles and not part:
            self.articles[tag].add(node)
        self.open.append((tag, node))

    def leave(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def read(self, html: str) -> None:
        at, link, muted = 0, False, None
        for match in TOKEN.finditer(html):
            begin = match.start()
            if begin > at and not muted:
                piece = html[at:begin]
                if "&" in piece:
                    piece = unescape(piece)
                self.held.append(piece)
                if link:
                    self.linked += len(piece)
            at = match.end()
            tag = match[3]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in BLOCKS:
                self.flush()
                muted = None
                if match[2]:
                    self.leave({tag})
                    continue
                if self.open[-1][0] == "p":
                    self.open.pop()
                if tag in ENDS:
                    self.leave(*ENDS[tag])
                if tag == "body":
                    self.leave({"head"})
                if tag != "hr":
                    self.enter(tag, match[4])
            elif tag in SPACES:
                self.held.append(" ")
            elif match[2]:
                link = link and tag != "a"
                muted = None if muted == tag else muted
            else:
                link = link or tag == "a"
                if not muted and len(match[4]) > 1 and tag != "a" and names_part(tag, match[4]):
                    muted = tag
        if at < len(html) and not muted:
            self.held.append(unescape(html[at:]))
        self.flush()

    def judge(self) -> None:
        """Settle each node: no text (x), article (a), or for the host's other pages to decide (o)."""
        holds = set()
        for node in self.articles["article"] | self.articles["main"]:
            above = self.parents[node]
            while above >= 0:
                holds.add(above)
                above = self.parents[above]
        part: list[bool] = []
        for node, above in enumerate(self.parents):
            own = self.part[node] and (node not in holds or self.labels[node].split(".")[0] in ("nav", "footer", "aside"))
            part.append(own or (above >= 0 and part[above]))
        marked = next((found for kind in ("article", "main") if (found := {n for n in self.articles[kind] if not part[n]})), None)
        inside: list[bool] = []
        self.marks = []
        for node, above in enumerate(self.parents):
            inside.append(marked is not None and (node in marked or (above >= 0 and inside[above])))
            out = part[node] or (marked is not None and not inside[node])
            # In a marked article, only boxes with a class of their own can belong to the template.
            boxed = not self.prose[node] and "." in self.labels[node] and node not in (marked or ())
            self.marks.append("x" if out else "a" if inside[node] and not boxed else "o")

    def layout(self) -> str:
        """The outline of the tree: parent, mark and label of each node."""
        return ";".join(f"{above}{mark}{label}" for above, mark, label in zip(self.parents, self.marks, self.labels))

    def texts(self) -> list[dict]:
        """The blocks that may be content, in page order."""
        return [{"slot": slot, "open": self.marks[slot] == "o", "linked": min(linked, size), "text": text}
                for slot, text, linked, size in self.blocks if self.marks[slot] != "x"]


def tree(layout: str) -> tuple[list[str], list[list[int]]]:
    """Labels and children of the nodes of a layout."""
    nodes = [re.match(r"(-?\d+)[xao](.*)", node, re.S).groups() for node in layout.split(";")]
    children: list[list[int]] = [[] for _ in nodes]
    for i, (above, _) in enumerate(nodes[1:], 1):
        children[int(above)].append(i)
    return [label for _, label in nodes], children


def align(layout: str, model: str) -> dict[int, int]:
    """Simple tree matching: the most nodes of ``layout`` that pair with nodes of ``model`` in order, below paired parents."""
    (labels, kids), (others, other_kids) = tree(layout), tree(model)
    scores: dict[tuple[int, int], tuple[int, list]] = {}

    def shape(names: list[str], below: list[list[int]]) -> list[int]:
        """A number for each subtree, equal for equal ones."""
        made = [0] * len(names)
        for i in range(len(names) - 1, -1, -1):
            made[i] = shapes.setdefault((names[i], *(made[k] for k in below[i])), len(shapes))
        return made

    shapes: dict[tuple, int] = {}
    left, right = shape(labels, kids), shape(others, other_kids)

    def score(a: int, b: int) -> int:
        if labels[a] != others[b]:
            return 0
        if (a, b) in scores:
            return scores[a, b][0]
        x, y = kids[a], other_kids[b]
        # Equal subtrees at both ends pair as they are; the table is only needed between them.
        head = 0
        while head < min(len(x), len(y)) and left[x[head]] == right[y[head]]:
            head += 1
        tail = 0
        while tail < min(len(x), len(y)) - head and left[x[-1 - tail]] == right[y[-1 - tail]]:
            tail += 1
        pairs = list(zip(x[:head], y[:head])) + (list(zip(x[-tail:], y[-tail:])) if tail else [])
        total = 1 + sum(score(i, j) for i, j in pairs)
        x, y = x[head:len(x) - tail], y[head:len(y) - tail]
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i, p in enumerate(x):
            for j, q in enumerate(y):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + score(p, q))
        i, j = len(x), len(y)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((x[i], y[j]))
        scores[a, b] = total + best[-1][-1], pairs
        return scores[a, b][0]

    score(0, 0)
    found, todo = {}, [(0, 0)]
    while todo:
        a, b = todo.pop()
        found[a] = b
        todo += scores[a, b][1]
    return found


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``row`` (page_id and url), host, layout and the blocks that may be content of every page."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = batch.iloc[at:at + SLICE]
                found = [Page(html) for html in rows.html]
                yield pd.DataFrame({"row": rows.row, "layout": [p.layout() for p in found], "blocks": [p.texts() for p in found]})

    rows = pages.select(F.struct("page_id", "url").alias("row"), F.coalesce("html", F.lit("")).alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInPandas(parse, f"row {kind}, layout string, blocks array<struct<slot:int,open:boolean,linked:int,text:string>>")
    host = F.lower(F.regexp_extract("row.url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return found.withColumn("host", F.nullif(host, F.lit("")))


def host_templates(parsed: DataFrame) -> DataFrame:
    """For every host and layout with open slots its pages ``n`` and the template's texts ``drop``: slot and a hash of the text, or null for all.

    Copies of a page count once. Slots that have no partner in the host's most common layout are judged among the pages of
    their own layout.
    """
    layouts = saved(parsed.groupBy("host", "layout").agg(F.count("*").alias("n")), "layouts")
    models = layouts.groupBy("host").agg(F.max_by("layout", F.struct("n", "layout")).alias("model"))

    def partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = align(row.layout, row.model)
                yield pd.DataFrame({"host": row.host, "layout": row.layout, "slot": list(found), "partner": list(found.values())})

    aligned = layouts.join(models, "host").select("host", "layout", "model").mapInPandas(
        partners, "host string, layout string, slot int, partner int")
    texts = F.transform(F.filter("blocks", lambda b: b["open"]), lambda b: F.struct(
        b["slot"].alias("slot"), F.xxhash64(b["text"]).alias("text"), b["linked"].alias("linked"), F.length(b["text"]).alias("size")))
    pages = parsed.select("host", "layout", texts.alias("texts"), F.xxhash64(F.transform("blocks", lambda b: b["text"])).alias("page"))
    pages = pages.dropDuplicates(["host", "layout", "page"])
    rows = pages.select("host", "layout", "page", F.inline("texts")).groupBy("host", "layout", "slot", "text").agg(
        F.count_distinct("page").alias("pages"), F.sum("linked").alias("linked"), F.sum("size").alias("size"))
    own = F.xxhash64("layout", "slot")
    rows = saved(rows.join(aligned, ["host", "layout", "slot"], "left").withColumn("place", F.coalesce(F.col("partner").cast("long"), own)), "slots")
    every = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    shared = rows.groupBy("host", "place", "text").agg(F.sum("pages").alias("pages")).join(every, "host").filter(
        (F.col("pages") >= LEAST) & (2 * F.col("pages") > F.col("all_pages"))).select("host", "place", "text", F.lit(True).alias("shared"))
    menus = rows.groupBy("host", "place").agg((2 * F.sum("linked") > F.sum("size")).alias("menu")).filter("menu")
    drop = (rows.join(shared, ["host", "place", "text"], "left").join(menus, ["host", "place"], "left").filter("shared or menu")
            .groupBy("host", "layout").agg(F.collect_set(F.struct("slot", F.when(F.col("menu").isNull(), F.col("text")).alias("text"))).alias("drop")))
    return saved(layouts.join(drop, ["host", "layout"], "left"), "templates")


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text, its blocks in page order with a line each.

    Takes page_id, url and html; other columns are ignored. Character references are decoded and white space is
    single. A null or empty page has an empty text. A page whose url is null or names no host is judged by its own
    markup alone. Repeated rows and null ids stay; an empty table gives none.
    """
    parsed = saved(parsed_pages(pages), "parsed-pages")
    undecided = F.col("host").isNotNull() & F.exists("blocks", lambda b: b["open"])
    joined = join_frequent(parsed.filter(undecided), host_templates(parsed.filter(undecided)), ["host", "layout"], "n")
    dropped = lambda b: F.coalesce(F.exists("drop", lambda d: (d["slot"] == b["slot"]) & (
        d["text"].isNull() | (d["text"] == F.xxhash64(b["text"])))), F.lit(False))
    content = F.filter("blocks", lambda b: ~(b["open"] & dropped(b)))
    settled = parsed.filter(~F.coalesce(undecided, F.lit(False))).select("row", "blocks")
    return settled.unionByName(joined.select("row", content.alias("blocks"))).select(
        "row.*", F.array_join(F.transform("blocks", lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages of the folder."""
    return main_texts(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
