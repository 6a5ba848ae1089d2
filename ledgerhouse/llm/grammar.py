"""Token files compressed by a grammar: frequent pairs of ids become new symbols.

Documents are written in the order of doc_id as blocks. In each block, pass after pass, the
frequent pairs of neighbouring symbols are replaced by new symbols (Re-Pair, many pairs in one
pass). A block stores its rules, the number of ids that each new symbol stands for, and the
remaining symbols, so any stretch of ids can be decoded without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import partitions, read_documents, running_total, saved
from ledgerhouse.llm.tokens import encoder, tokenizer_file

END = 2
BLOCK = 2_000_000
#: Symbols have 16 bits: ids below FIRST, rules from there on.
FIRST, SYMBOLS = 50_000, 65_536
#: Fewest occurrences of a pair that is replaced, and the most pairs that one pass replaces.
LEAST, TOGETHER = 16, 5500
SLICE = 500


def compress(ids: np.ndarray, least: int = LEAST, together: int = TOGETHER) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols; rule i makes symbol FIRST + i) and the symbols that are left of ``ids``.

    Passes go on until no pair occurs ``least`` times or all symbols are in use.
    """
    if len(ids) and ids.max() >= FIRST:
        raise ValueError(f"token id {ids.max()} is beyond the {FIRST} that a block can hold")
    x = ids.astype(np.uint32)
    rules: list[np.ndarray] = []
    top = FIRST
    while len(x) > 1 and top < SYMBOLS:
        pairs = (x[:-1] << np.uint32(16)) | x[1:]
        ordered = np.sort(pairs)
        ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]), len(ordered) - 1)
        counts = np.diff(ends, prepend=-1)
        often = np.flatnonzero(counts >= least)
        room = min(together, SYMBOLS - top)
        # Equally frequent pairs are mixed: where they overlap, as in copied texts, a third of them can be replaced at once.
        mixed = ordered[ends[often]] * np.uint32(2654435769)
        often = often[np.lexsort((mixed, -counts[often]))[:room]]
        if not len(often):
            break
        frequent = ordered[ends[often]]
        # Where two pairs fall on one slot the more frequent stays; the other waits for the next pass.
        slots = np.full(1 << 20, len(frequent), np.uint16)
        slot = (frequent * np.uint32(2654435769)) >> np.uint32(12)
        slots[slot[::-1]] = np.arange(len(frequent), dtype=np.uint16)[::-1]
        rank = np.full(len(pairs) + 2, len(frequent), np.uint16)
        here = rank[1:-1]
        np.take(slots, (pairs * np.uint32(2654435769)) >> np.uint32(12), out=here, mode="clip")
        here[np.append(frequent, 0)[here] != pairs] = len(frequent)
        at = np.flatnonzero((here < rank[:-2]) & (here <= rank[2:]) & (here < len(frequent)))
        used = np.bincount(here[at], minlength=len(frequent)) > 0
        x[at] = top + (np.cumsum(used) - 1)[here[at]]
        x = np.delete(x, at + 1)
        frequent = frequent[used]
        rules.append(np.stack([frequent >> np.uint32(16), frequent & np.uint32(0xFFFF)], 1))
        top += len(frequent)
    return (np.concatenate(rules) if rules else np.empty((0, 2))).astype("<u2"), x.astype("<u2")


def lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    size = np.ones(FIRST + len(rules), np.int64)
    for i, (left, right) in enumerate(rules.tolist()):
        size[FIRST + i] = size[left] + size[right]
    return size


def expand(rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    x = symbols.astype(np.uint32)
    while len(at := np.flatnonzero(x >= FIRST)):
        made = rules[x[at] - FIRST]
        x = np.repeat(x, np.where(x >= FIRST, 2, 1))
        left = at + np.arange(len(at))
        x[left], x[left + 1] = made[:, 0], made[:, 1]
    return x


def decode(rules: np.ndarray, size: np.ndarray, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; only the symbols that cover them are expanded."""
    ends = np.cumsum(size[symbols])
    first, last = np.searchsorted(ends, [start, max(start, stop - 1)], side="right")
    before = ends[first - 1] if first else 0
    return expand(rules, symbols[first:last + 1])[start - before:stop - before]


BLOCKS = "part int, block int, doc_ids array<long>, n_tokens array<long>, total long, rules binary, sizes binary, symbols binary"


def write_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Encode all documents with the tokenizer file ``path`` and write them as compressed blocks.

    Returns the written table. An end id follows each document. Blocks are numbered within parts, and
    parts and blocks ascend with doc_id. A null text counts as empty, a null doc_id comes last.
    """

    def block(part: int, number: int, held: list[tuple[int, bytes]]) -> dict:
        rules, symbols = compress(np.frombuffer(b"".join(ids for _, ids in held), "<u4"))
        counts = [len(ids) // 4 for _, ids in held]
        return {"part": part, "block": number, "doc_ids": [i for i, _ in held], "n_tokens": counts, "total": sum(counts),
                "rules": rules.tobytes(), "sizes": lengths(rules)[FIRST:].astype("<u4").tobytes(), "symbols": symbols.tobytes()}

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, number, held, size = encoder(path, False), TaskContext.get().partitionId(), 0, [], 0
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = batch.iloc[at:at + SLICE]
                for doc_id, ids in zip(rows.doc_id.tolist(), encode(rows.text.tolist())):
                    held.append((doc_id, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= BLOCK:
                        yield pd.DataFrame([block(part, number, held)])
                        number, held, size = number + 1, [], 0
        if held:
            yield pd.DataFrame([block(part, number, held)])

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)).alias("doc_id")
    rows = docs.select(ids, F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInPandas(written, BLOCKS), "token-blocks")


def read_tokens(blocks: DataFrame) -> DataFrame:
    """Decode every document of written blocks: doc_id, start, n_tokens and ids_crc32 (of its ids as 32-bit integers)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = expand(np.frombuffer(row.rules, "<u2").reshape(-1, 2), np.frombuffer(row.symbols, "<u2")).astype("<u4").tobytes()
                ends = np.cumsum(row.n_tokens)
                begins = ends - row.n_tokens
                yield pd.DataFrame({"part": row.part, "block": row.block, "doc_id": row.doc_ids, "within": begins, "n_tokens": row.n_tokens,
                                    "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]})

    docs = blocks.select("part", "block", "doc_ids", "n_tokens", "rules", "symbols").mapInPandas(
        read, "part int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
    starts = running_total(blocks.select("part", "block", "total"), "total", "before", [], ["part"], ["block"])
    return docs.join(starts, ["part", "block"]).select(
        F.nullif("doc_id", F.lit(2 ** 63 - 1)).alias("doc_id"), (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents of the folder and read them back."""
    return read_tokens(write_tokens(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json")))
