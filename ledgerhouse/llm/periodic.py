"""Periodic runs: stretches of a text in which the same words come round again and again.

The words of a text are numbered, and two suffix trees, of the text and of its reversal, answer
how far any two places agree onwards and backwards. Every run repeats a Lyndon word that is the
longest one starting at some place, in the usual or the inverted order of words, so these words
are the only candidates; each is extended both ways as far as its period holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.common import WORD

#: Fewest words of a run, and fewest times that its period fits into it.
LEAST, COPIES = 6, 4
SLICE = 500


class SuffixTree:
    """Ukkonen's tree of ``codes`` (whole numbers above 0), closed by the code 0.

    The tree is walked once in each wanted order and then given up: an Euler tour cut down to the
    leaves, with the depth at which neighbouring leaves part, answers ``agree`` in constant time.
    """

    def __init__(self, codes: list[int]):
        self.codes = codes = [*codes, 0]
        n = len(codes)
        start, end, link, kids = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for i, code in enumerate(codes):
            waiting += 1
            fresh = 0
            while waiting:
                if not length:
                    edge = i
                first = codes[edge]
                child = kids[node].get(first)
                if child is None:
                    kids[node][first] = len(start)
                    link[fresh] = node
                    fresh = 0
                else:
                    at, span = start[child], end[child] - start[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if codes[at + length] == code:
                        length += 1
                        link[fresh] = node
                        break
                    # The edge parts here: a new inner node takes its upper half.
                    kids[node][first] = middle = len(start)
                    start.append(at)
                    end.append(at + length)
                    link.append(0)
                    kids.append({codes[at + length]: child, code: middle + 1})
                    start[child] += length
                    link[fresh] = middle
                    fresh = middle
                start.append(i)
                end.append(n)
                link.append(0)
                kids.append(None)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.start, self.end, self.kids = start, end, kids

    def leaves(self, inverted: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and how many codes each shares with the one before; a prefix always comes first."""
        start, end, kids, n = self.start, self.end, self.kids, len(self.codes)
        order, shared, low = [], [], 0
        stack = [(0, 0)]
        while stack:
            node, above = stack.pop()
            low = min(low, above)
            children = kids[node]
            depth = above + end[node] - start[node]
            if children is None:
                order.append(n - depth)
                shared.append(low)
                low = n
                continue
            codes = sorted(children, reverse=not inverted)
            if inverted and codes[0] == 0:
                codes = codes[1:] + codes[:1]
            stack += [(children[c], depth) for c in codes]
        return np.array(order), np.array(shared)

    def close(self) -> np.ndarray:
        """Prepare ``agree``, give up the tree, and return the rank of every suffix."""
        order, shared = self.leaves()
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [shared.astype(np.int32)]
        width = 1
        while 2 * width <= len(order):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))
            width *= 2
        del self.start, self.end, self.kids, self.codes
        return self.rank

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes the suffixes at ``a`` and ``b`` (never equal) share from their start."""
        left, right = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((right - left).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self.least[k][left[here]], self.least[k][right[here] - (1 << int(k))])
        return found


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For every suffix but the closing one, the next suffix to its right that comes before it."""
    found, open_ = [0] * len(rank), []
    for i, r in enumerate(rank.tolist()):
        while open_ and open_[-1][1] > r:
            found[open_.pop()[0]] = i
        open_.append((i, r))
    return np.array(found[:-1])


def all_runs(codes: list[int], least: int = LEAST, copies: int = COPIES) -> np.ndarray:
    """Start, length and period of every run of ``codes`` (above 0), by start, then period.

    ``copies`` is 2 at least: a shorter stretch has no period to speak of.
    """
    n = len(codes)
    onwards, back = SuffixTree(codes), SuffixTree(codes[::-1])
    turned = np.empty(n + 1, np.int64)
    turned[onwards.leaves(inverted=True)[0]] = np.arange(n + 1)
    ends = [next_smaller(onwards.close()), next_smaller(turned)]
    back.close()
    a, b = np.tile(np.arange(n), 2), np.concatenate(ends)
    period = b - a
    right, left = onwards.agree(a, b), back.agree(n - a, n - b)
    length = left + period + right
    keep = length >= np.maximum(least, copies * period)
    return np.unique(np.stack([a - left, period, length], 1)[keep], axis=0)[:, [0, 2, 1]]


def stretches(codes: np.ndarray, least: int, copies: int) -> Iterator[tuple[int, int]]:
    """The stretches that can hold runs, as start and end.

    A word of a run occurs at least ``copies`` times in it, so rarer words divide the text; what is
    left between them is divided again in the same way.
    """
    todo = [(0, len(codes))]
    while todo:
        start, end = todo.pop()
        if end - start < least:
            continue
        _, own, counts = np.unique(codes[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[own] < copies)
        if len(rare):
            cuts = np.concatenate([[-1], rare, [end - start]])
            wide = np.flatnonzero(np.diff(cuts) > least)
            todo += [(start + int(cuts[i]) + 1, start + int(cuts[i + 1])) for i in wide]
        else:
            yield start, end


def text_runs(words: list[str], least: int = LEAST, copies: int = COPIES) -> np.ndarray:
    """Start, length and period of every run of ``words``, by start, then period."""
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64)
    found = [all_runs(codes[a:b].tolist(), least, copies) + [a, 0, 0] for a, b in stretches(codes, least, copies)]
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words without those that a run contains after its first period, joined by blanks."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return " ".join(words)


def periodic_runs(docs: DataFrame, least: int = LEAST, copies: int = COPIES) -> DataFrame:
    """The runs of every text, and the text with each run cut to its first period.

    Takes doc_id and text, other columns are ignored. A run is a stretch of at least ``least`` words
    in which words a period apart are equal, that holds its smallest period ``copies`` times or more
    and that no neighbouring word extends. Returns doc_id, runs (array of start, length and period,
    in words, by start, then period) and collapsed (the words that are left, joined by blanks). A null
    text has no words; a null doc_id and repeated rows are kept as they are; an empty table gives none.
    """
    split = re.compile(WORD).findall

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = batch.iloc[at:at + SLICE]
                runs, rest = [], []
                for text in rows.text:
                    words = split(text)
                    found = text_runs(words, least, copies)
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                    rest.append(collapsed(words, found))
                yield pd.DataFrame({"row": rows.row, "runs": runs, "collapsed": rest})

    # The id travels in a struct, so that a null one stays a whole number.
    rows = docs.select(F.struct("doc_id").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    found = rows.mapInPandas(find, f"row struct<doc_id:{kind}>, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return found.select("row.doc_id", "runs", "collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one of the smaller period;
    exponent_milli is a thousand times its length over its period, rounded down.
    """
    first = F.array_sort("runs", lambda a, b: F.when(a["length"] > b["length"], -1).when(a["length"] < b["length"], 1)
                         .when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1)
                         .when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("top", F.get(first, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
