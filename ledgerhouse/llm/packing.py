"""Pack documents into fixed-length sequences whose mixture of sources stays on target.

Each source is a queue of tokens. A window takes from every queue its share of the window,
by deficit round-robin: what a queue is owed but can't get in whole tokens is carried to its next turn.
A queue's turn therefore starts at a place that follows from its share alone, and every
document finds its pieces from the number of tokens before it in its queue. No task waits for
another, and deficits carry over partitions as well. When a queue runs dry, the others go on
in the same proportions to each other.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.common import read_documents, saved
from ledgerhouse.llm.tokens import encoder, tokenizer_file

SEQUENCE = 1024
#: Sequences in a window: each window holds every source in its target share.
WINDOW = 32
END = 0
SLICE = 500
#: Most rows of a table that is sent to every executor.
MOST_STARTS = 200_000


class Phase(NamedTuple):
    """A stretch of windows over which the same queues hold tokens."""

    start: int
    windows: int
    before: tuple[int, ...]
    takes: tuple[int, ...]


def schedule(totals: list[int], weights: list[float] | None = None, window: int = SEQUENCE * WINDOW) -> list[Phase]:
    """Phases that empty queues of ``totals`` tokens in proportion to ``weights`` (by default the totals)."""
    weights = [float(t) for t in totals] if weights is None else weights
    done, phases = [0] * len(totals), []
    while any(left := [t - d for t, d in zip(totals, done)]):
        fill = min((n / w for n, w in zip(left, weights) if n and w > 0), default=None)
        takes = [n if fill is None or (w > 0 and n / w <= fill) else min(n, int(w * fill)) for n, w in zip(left, weights)]
        phases.append(Phase(sum(done), max(1, -(-sum(takes) // window)), tuple(done), tuple(takes)))
        done = [d + t for d, t in zip(done, takes)]
    return phases


class Layout:
    """Where the tokens of each queue go in the packed stream."""

    def __init__(self, phases: list[Phase]):
        self.phases = phases
        self.turn = lru_cache(4096)(self._turn)

    def _turn(self, k: int, j: int) -> tuple[list[int], list[int]]:
        """Of window ``j`` of phase ``k``: where each queue's turn starts in its queue and in the stream."""
        phase = self.phases[k]
        begin = [t * j // phase.windows for t in phase.takes]
        sizes = [t * (j + 1) // phase.windows - b for t, b in zip(phase.takes, begin)]
        places = np.cumsum([phase.start + sum(begin), *sizes]).tolist()
        return begin, places

    def pieces(self, queue: int, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """Cut tokens ``start`` to ``stop`` of a queue: (start in the queue, length, place in the stream)."""
        k = bisect_right([p.before[queue] for p in self.phases], start) - 1
        while start < stop:
            phase = self.phases[k]
            take, at = phase.takes[queue], start - phase.before[queue]
            if at >= take:
                k += 1
                continue
            j = -(-(at + 1) * phase.windows // take) - 1
            begin, places = self.turn(k, j)
            place = places[queue] + at - begin[queue]
            length = min(stop - start, take * (j + 1) // phase.windows - at, SEQUENCE - place % SEQUENCE)
            yield start, length, place
            start += length


def tokenized(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, source, part, before (tokens of the source earlier in the part), n and ids (16 bits each)."""

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, queued = encoder(path, True), TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = batch.iloc[at:at + SLICE]
                ids = [np.append(np.frombuffer(x, "<u4"), END).astype("<u2").tobytes() for x in encode(rows.text.tolist())]
                before = []
                for source, own in zip(rows.source, ids):
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + len(own) // 2
                yield pd.DataFrame({"doc_id": rows.doc_id, "source": rows.source, "part": part, "before": before,
                                    "n": [len(x) // 2 for x in ids], "ids": ids})

    named = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("t"))  # null sorts last
    rows = docs.select(F.col("doc_id").cast("string"), named.alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encoded, "doc_id string, source string, part int, before long, n long, ids binary")


def pack(docs: DataFrame, path: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents, each followed by an end id, into sequences of ``SEQUENCE`` tokens.

    ``path`` names a byte-level tokenizer file with less than 65,536 ids; ``weights`` the share of
    each source in every window (by default its share of all tokens, so that all sources last to
    the end). Returns one row for each piece: doc_id, start (in its document), length, ids_crc32,
    doc_tokens, sequence_id, offset (in its sequence) and ids (little-endian, 16 bits each). Every token lies in exactly
    one piece and only the last sequence needs padding. A null text counts as empty, a null
    source as a source of its own, and repeated rows are all packed.
    """
    tokens = saved(tokenized(docs, path), "packing-tokens")
    sums = tokens.groupBy("source", "part").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("queued"))
    totals = {r.source: r.n for r in sums.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    queues = sorted(totals)
    shares = None if weights is None else [weights.get(q[1:] if q[0] == "s" else None, 0.0) for q in queues]
    phases = schedule([totals[q] for q in queues], shares)
    number = {q: i for i, q in enumerate(queues)}

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        layout = Layout(phases)
        for batch in batches:
            rows = []
            for doc_id, source, first, n, ids in zip(batch.doc_id, batch.source, batch.queued + batch.before, batch.n, batch.ids):
                wide = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
                for start, length, place in layout.pieces(number[source], first, first + n):
                    own = start - first
                    rows.append((doc_id, own, length, zlib.crc32(wide[4 * own:4 * (own + length)]), n, place // SEQUENCE,
                                 place % SEQUENCE, ids[2 * own:2 * (own + length)]))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    schema = ("doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "ids binary")
    # A row for each source and input partition; ids must not be shuffled for it.
    placed = tokens.join(F.broadcast(starts) if starts.count() <= MOST_STARTS else starts, ["source", "part"])
    return placed.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of the folder; one row for each piece, without its ids."""
    return pack(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json")).drop("ids")
