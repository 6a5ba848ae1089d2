"""Near duplicates by SimHash fingerprints, compared through a table of pivot distances.

Fingerprints that differ in few bits agree in whole blocks of bits, so only fingerprints with
two equal blocks of six meet. For each fingerprint the Hamming distances to a set of
reference fingerprints are known beforehand; two fingerprints can't be near if these differ by more than the
allowed distance for any reference. The pairs that remain are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import partitions, read_documents, saved, whole_groups
from ledgerhouse.llm.linking import Forest, blocked, components

SHINGLE = 4
DISTANCE = 4
BLOCKS = 6
PIVOTS = np.random.default_rng(5).integers(0, 2 ** 64, 16, dtype=np.uint64)
#: Groups up to this size are compared together, position by position.
SMALL = 32


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles: each bit is the majority of the shingles' XXH64 hashes."""
    data = b" ".join(words := text.encode("utf-8", "replace").lower().split())
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(data[a:b], 42) for a, b in zip(starts, stops)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def near(prints: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray, most: int) -> np.ndarray:
    """Which pairs ``i``, ``j`` of fingerprints differ in ``most`` bits or fewer."""
    apart = np.abs(table[i] - table[j]).max(-1)
    passed = np.flatnonzero(apart <= most)
    i, j = (np.broadcast_to(x, apart.shape)[passed] for x in (i, j))
    out = np.zeros(len(apart), bool)
    out[passed] = np.bitwise_count(prints[i] ^ prints[j]) <= most
    return out


def block_links(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Links between near fingerprints of each block; for large blocks enough of them to connect the same rows."""
    prints = rows.print.to_numpy().view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.flatnonzero(np.r_[True, rows.block.to_numpy()[1:] != rows.block.to_numpy()[:-1]])
    sizes = np.diff(np.append(starts, len(rows)))
    found = []
    left = np.repeat(starts + sizes, sizes) * np.repeat(sizes <= SMALL, sizes)
    for step in range(1, SMALL):
        i = np.flatnonzero(np.arange(len(rows)) + step < left)
        if not len(i):
            break
        i = i[near(prints, table, i, i + step, most)]
        found.append(np.stack([i, i + step], 1))
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        forest = Forest(size)
        for i in range(size):
            others = forest.others(i)
            hits = others[near(prints, table, np.int64(start + i), start + others, most)] if len(others) else others
            if len(hits):
                found.append(start + np.stack([np.full(len(new := forest.link(i, hits)), i), new], 1))
    pairs = np.concatenate(found) if found else np.empty((0, 2), int)
    return pd.DataFrame({"a": rows.print.to_numpy()[pairs[:, 0]], "b": rows.print.to_numpy()[pairs[:, 1]]})


def near_links(prints: DataFrame, most: int = DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links a, b that connect all distinct fingerprints (column print) within ``most`` bits of each other.

    ``blocks`` - ``most`` blocks of bits are equal in any such pair, so each fingerprint is
    dealt out once for each choice of that many blocks.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen) for chosen in combinations(range(blocks), blocks - most)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    dealt = blocked(prints.select("print", F.explode(keys).alias("key")), "key", "print")
    ordered = dealt.select("block", "print").repartition(partitions(prints.sparkSession), "block").sortWithinPartitions("block")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "block"):
            yield block_links(rows, most)

    return ordered.mapInPandas(linked, "a long, b long")


def grouped(docs: DataFrame, shingle: int, most: int) -> DataFrame:
    """doc_id, content (a hash of the text), print, root (the group's least fingerprint) and component_id of every row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "content": b.content, "print": [fingerprint(t, shingle) for t in b.text]})

    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"),
                        F.xxhash64("text").alias("content"))
    rows = saved(texts.mapInPandas(hashed, "doc_id string, content long, print long")
                 .withColumn("doc_id", F.col("doc_id").cast("long")), "simhash")
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")
    groups = components(near_links(prints, most))
    named = prints.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(saved(named.join(names, "root").select("print", "root", "component_id"), "simhash"), "print")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most: int = DISTANCE) -> DataFrame:
    """Fingerprint every document and group those that links of at most ``most`` differing bits connect.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id of
    the group. Null and wordless texts have fingerprint zero and are linked like any other;
    rows with a null doc_id belong to groups but don't name them. Other columns are ignored.
    """
    return grouped(docs, shingle, most).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most: int = DISTANCE) -> DataFrame:
    """Keep one document of each group, with all of its columns: the one with the smallest doc_id.

    Where texts share that doc_id, or rows repeat it with the same text, only one row stays.
    A document with a null doc_id stays only if its whole group has none.
    """
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("content").alias("hash"))
    kept = grouped(docs, shingle, most).groupBy("root").agg(F.min(place).alias("first")).select("first.id", "first.hash")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"), F.xxhash64("text").alias("content"))
    stay = rows.join(kept, F.col("own").eqNullSafe(F.col("id")) & (F.col("content") == F.col("hash")), "left_semi")
    return stay.dropDuplicates(["own", "content"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicate documents of the folder."""
    return near_duplicates(read_documents(spark, folder))
