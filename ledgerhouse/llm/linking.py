"""Group rows that links connect, and compare the rows of large groups in bounded blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.common import saved

#: Most rows of a group in one chunk; a task compares two chunks at most.
CHUNK = 20_000


def blocked(rows: DataFrame, key: str, member: str, chunk: int = CHUNK) -> DataFrame:
    """Add ``block`` so that any two rows of one ``key`` share a block of at most two chunks.

    Groups of a single row are left out. ``rows`` is read twice.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1")
    chunks = F.ceil(F.col("_n") / F.lit(chunk)).cast("int")
    own = F.pmod(F.xxhash64(member, F.lit("chunk")), chunks).cast("int")
    other = F.explode(F.sequence(F.lit(0), chunks - 1))
    return (rows.join(sizes, key).withColumn("_own", own).withColumn("_other", other)
            .filter((F.col("_n") <= chunk) | (F.col("_own") != F.col("_other")))
            .withColumn("block", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_n", "_own", "_other"))


class Forest:
    """Groups within one block, kept as labels: only a link between two groups is worth keeping."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def others(self, i: int) -> np.ndarray:
        """The rows after ``i`` that aren't yet in its group."""
        return np.flatnonzero(self.label[i + 1:] != self.label[i]) + i + 1

    def link(self, i: int, found: np.ndarray) -> np.ndarray:
        """Join the groups of ``found`` to that of ``i``; returns one of ``found`` for each group that joined."""
        labels, first = np.unique(self.label[found], return_index=True)
        self.label[np.isin(self.label, labels)] = self.label[i]
        return found[first]


def components(links: DataFrame) -> DataFrame:
    """The groups that ``links`` (columns a and b, never null) connect: node and root, the least node of its group.

    Each round joins every node's larger neighbours to its least neighbour, then its smaller
    ones; the groups become stars in a number of rounds that grows with the logarithm of
    their size. Links stay on the executors.
    """
    a, b = F.col("a"), F.col("b")
    stars = saved(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written first, so that the join can split a node with very many links.
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "links")
        large = both.filter(b > a).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = saved(large, "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").filter(b != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = saved(small.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
