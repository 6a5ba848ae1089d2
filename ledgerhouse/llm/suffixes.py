"""Remove byte strings of a fixed length that occur earlier, by merging Burrows-Wheeler transforms.

Equal strings of ``LENGTH`` bytes hold the same anchor: their least hashed piece. Each run of
strings with one anchor is a snippet, so equal strings always meet among the snippets of an anchor, which
are far smaller than the corpus. Snippets that equal an earlier one as a whole are settled at once. The
others of an anchor are split into shards; each shard's suffixes are sorted into its Burrows-Wheeler
transform, and the transforms are merged by refining their interleaving one symbol of two bytes at a time. When
``LENGTH`` bytes are read, positions that were never separated begin with the same ``LENGTH`` bytes; all but the earliest
are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import partitions, read_documents, saved, whole_groups

LENGTH = 100
PIECE = 32
#: Bytes of snippets that are merged together, unless one anchor alone has more.
BLOCK = 400_000
#: Long texts are searched for anchors in stretches of so many bytes.
STRETCH = 4_000_000
U = np.uint64
CODES = np.random.default_rng(3).integers(0, 2 ** 64, 256, dtype=U)


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` bytes at each position, built up from halves."""
    h, size = CODES[data], 1
    while size < PIECE:
        h = h[:-size] * U(0x9E3779B97F4A7C15) + (h[size:] ^ (h[size:] >> U(29))) * U(0xBF58476D1CE4E5B9)
        h ^= h >> U(32)
        size *= 2
    return h


def runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: anchor hash, snippet hash, first start, number of starts."""
    h = piece_hashes(data)
    bits = U(23)
    ranked = (h >> bits << bits) | np.arange(len(h), dtype=U)  # of equal hashes the leftmost wins
    span, least = 1, ranked
    while span * 2 <= LENGTH - PIECE + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = LENGTH - PIECE + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    count = np.diff(np.append(first, len(least)))
    end = first + count + LENGTH - 1
    anchor = (least[first] & U((1 << 23) - 1)).astype(np.int64)
    snippet = (anchor - first).astype(U) * U(1000003) + count.astype(U)
    for at in (first, first + PIECE, first + 2 * PIECE, end - 3 * PIECE, end - 2 * PIECE, end - PIECE):
        snippet = (snippet ^ h[at]) * U(0x94D049BB133111EB)
        snippet ^= snippet >> U(31)
    return h[anchor].view(np.int64), snippet.view(np.int64), first, count


def order(data: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Positions sorted by the ``LENGTH`` symbols or more that they begin; ``following`` is each position's next."""
    rank, ahead, size = data.astype(np.uint64), following, 1
    while size < 8:  # eight bytes fit one number
        rank, ahead, size = rank << U(8 * size) | rank[ahead], ahead[ahead], size * 2
    while True:
        at = np.argsort(rank)
        if size >= LENGTH:
            return at
        ranked = rank[at]
        rank = np.empty_like(rank)
        rank[at] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]), dtype=np.uint64)
        bits = U(int(rank.max()).bit_length())
        second = rank[ahead]
        if bits > 21:
            rank, ahead, size = rank << bits | second, ahead[ahead], size * 2
        else:  # so do three ranks
            twice = ahead[ahead]
            rank, ahead, size = (rank << bits | second) << bits | rank[twice], ahead[twice], size * 3


def merged_classes(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position that begins ``LENGTH`` bytes of its snippet, and a number that equal such strings share.

    ``begin`` and ``sizes`` tell where the snippets lie in ``data``, ``shard`` each position's shard. Each shard's
    positions are sorted apart; only the order in which shards take turns is refined. Of each string one
    position takes part at a time: the one from which on its bytes have been read.
    """
    following = np.arange(1, len(data) + 1)
    following[begin + sizes - 1] = begin
    sorted_at = [own[order(data[own], np.searchsorted(own, following[own]))]
                 for own in (np.flatnonzero(shard == s) for s in range(int(shard.max()) + 1))]
    places = np.concatenate(sorted_at)
    turns = np.repeat(np.arange(len(sorted_at), dtype=np.uint8), [len(s) for s in sorted_at])
    within = (np.arange(len(data)) - np.repeat(begin, sizes)).astype(np.int16)[places]
    left = np.repeat(sizes, sizes).astype(np.int16)[places] - within
    pairs = data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]
    before = pairs[np.maximum(places - 2, 0)]

    def taking_part(depth: int) -> np.ndarray:
        return np.flatnonzero((within >= LENGTH - depth) & (left >= depth))

    first = taking_part(2)
    read, turn, group = pairs[places[first]], turns[first], np.zeros(len(first), np.int32)
    for depth in range(2, LENGTH + 1, 2):
        if depth > 2:
            read = np.empty(len(turn), np.uint16)
            read[np.argsort(turn, kind="stable")] = before[taking_part(depth - 2)]  # each shard gives its symbols in its own order
        moved = np.argsort(read, kind="stable")
        turn, read, group = turn[moved], read[moved], group[moved]
        group = np.cumsum(np.append(False, (read[1:] != read[:-1]) | (group[1:] != group[:-1])), dtype=np.int32)
    return places[taking_part(LENGTH)], group[np.argsort(turn, kind="stable")]


def repeats(snippets: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which snippets, and where in them, begin a string that an earlier ``doc`` and ``start`` has; ``doc`` is in order of age."""
    sizes = np.array([len(s) for s in snippets])
    data = np.frombuffer(b"".join(snippets), np.uint8)
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(snippets)), sizes)
    at, same = merged_classes(data, begin, sizes, (owner % 2).astype(np.uint8))
    shared = np.bincount(same)[same] > 1
    at, same = at[shared], same[shared]
    which = owner[at]
    within = at - begin[which]
    ordered = np.lexsort((start[which] + within, doc[which], same))
    late = ordered[1:][same[ordered[1:]] == same[ordered[:-1]]]
    return which[late], within[late]


KEY = ["doc_id", "content"]


def keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)).alias("doc_id"), F.xxhash64(text).alias("content"),
                       text.cast("binary").alias("data"))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the sorted ``keys`` stand there more than once."""
    same = keys[1:] == keys[:-1]
    return (np.append(same, False) | np.append(False, same))[:len(keys)]


def by_age(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The rows of each kind of snippet by age; which equal an earlier one, and which of these are the same place once more."""
    rows = rows.iloc[np.lexsort([rows[c] for c in ("start", "content", "doc_id", "snippet", "anchor")])]
    same = {c: np.append(False, np.diff(rows[c]) == 0) for c in ("anchor", "snippet", *KEY, "start")}
    again = same["anchor"] & same["snippet"]
    return rows, again, again & same["doc_id"] & same["content"] & same["start"]


def settled_early(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark snippets that equal an earlier one of the same task (n is negative) and scatter them.

    So a snippet that very many texts share is sent to its anchor about once per task.
    """
    kind = rows.anchor.to_numpy() ^ rows.snippet.to_numpy()
    at = np.argsort(kind)
    several = np.zeros(len(rows), bool)
    several[at[repeated(kind[at])]] = True
    if not several.any():
        return rows
    some, again, twin = by_age(rows[several])
    late = some[again & ~twin]
    late = late.assign(n=-late.n, anchor=late.doc_id * 1000003 + late.start)
    return pd.concat([rows[~several], some[~again], late])


def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All snippets of each text."""
    names = ["anchor", "snippet", "start", "n", "doc_id", "content"]
    for batch in batches:
        found, size = [], 0
        for doc_id, content, data in zip(batch.doc_id, batch.content, batch.data):
            data = np.frombuffer(data, np.uint8)
            for at in range(0, len(data) - LENGTH + 1, STRETCH):
                anchor, snippet, start, n = runs(data[at:at + STRETCH + LENGTH - 1])
                found.append((anchor, snippet, start + at, n, np.full(len(n), doc_id), np.full(len(n), content)))
                size += len(n)
                if size >= 200_000:
                    yield settled_early(pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found))))))
                    found, size = [], 0
        if found:
            yield settled_early(pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found))))))


def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of repeated anchors: snippets that equal an earlier one (open is false), and one of each kind where kinds differ."""
    columns = ["anchor", *KEY, "start", "n", "open"]
    for rows in whole_groups(batches, "anchor"):
        early = rows.n.to_numpy() < 0
        if early.any():
            yield rows[early].assign(n=-rows.n[early], open=False)[columns]
            rows = rows[~early]
        rows = rows[repeated(rows.anchor.to_numpy())]
        if rows.empty:
            continue
        rows, again, twin = by_age(rows)
        firsts, is_open = np.flatnonzero(~again), np.zeros(len(rows), bool)
        is_open[firsts[repeated(rows.anchor.to_numpy()[firsts])]] = True
        wanted = is_open | again & ~twin
        yield rows[wanted].assign(open=is_open[wanted])[columns]


def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated strings among the snippets of each anchor."""
    held, size = [], 0

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        age = rows.groupby(KEY, sort=True).ngroup().to_numpy()
        which, within = repeats(rows.bytes.tolist(), age, rows.start.to_numpy())
        hits = rows.iloc[which]
        return pd.DataFrame({"doc_id": hits.doc_id.to_numpy(), "content": hits.content.to_numpy(), "start": hits.start.to_numpy() + within, "n": 1})

    for rows in whole_groups(batches, "anchor"):
        rows = rows.drop_duplicates(["anchor", *KEY, "start"], ignore_index=True)
        sizes = rows.bytes.str.len().cumsum().to_numpy()
        last = np.append(rows.anchor.to_numpy()[1:] != rows.anchor.to_numpy()[:-1], True)
        begin = 0
        for end in np.flatnonzero(last) + 1:
            if end == len(rows) or sizes[end - 1] - (sizes[begin - 1] if begin else 0) >= BLOCK:
                held.append(rows.iloc[begin:end])
                size += sizes[end - 1] - (sizes[begin - 1] if begin else 0)
                begin = end
                if size >= BLOCK:
                    yield found(pd.concat(held, ignore_index=True))
                    held, size = [], 0
    if held:
        yield found(pd.concat(held, ignore_index=True))


def cut(data: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of ``data`` without the strings that begin in the given runs, the bytes and the spans removed."""
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + LENGTH - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of ``LENGTH`` bytes which also starts earlier.

    Earlier means a smaller doc_id, or an earlier place in the same text; strings are judged on the texts as
    given and don't cross them. Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept
    (the remaining bytes). A null text counts as empty and a null doc_id as the largest. Rows that repeat
    doc_id and text count as one document; other texts of one doc_id follow each other in a fixed order.
    """
    texts, parts = keyed(docs), partitions(docs.sparkSession)
    place = "doc_id long, content long, start long, n long"
    snippets = texts.mapInPandas(anchored, f"anchor long, snippet long, {place}")
    settled = saved(snippets.repartition(parts, "anchor").sortWithinPartitions("anchor")
                    .mapInPandas(settle, f"anchor long, {place}, open boolean"), "repeats")

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(r["anchor"], doc_id, content, r["start"], data[r["start"]:r["start"] + r["n"] + LENGTH - 1])
                    for doc_id, content, data, wanted in zip(batch.doc_id, batch.content, batch.data, batch.wanted) for r in wanted]
            yield pd.DataFrame(rows, columns=["anchor", *KEY, "start", "bytes"])

    wanted = settled.filter("open").groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted"))
    late = (texts.join(wanted, KEY).mapInPandas(extracted, "anchor long, doc_id long, content long, start long, bytes binary")
            .repartition(parts, "anchor").sortWithinPartitions("anchor", *KEY, "start").mapInPandas(compared, place))
    gone = settled.filter("not open").select(*KEY, "start", "n").union(late).groupBy(*KEY).agg(F.collect_list(F.struct("start", "n")).alias("gone"))

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, data, own in zip(batch.doc_id, batch.data, batch.gone):
                left, removed, spans = data, 0, 0
                if own is not None and len(own):
                    left, removed, spans = cut(data, np.array([r["start"] for r in own]), np.array([r["n"] for r in own]))
                rows.append((doc_id, len(data), removed, spans, hashlib.sha256(left).hexdigest(), left))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    out = texts.join(gone, KEY, "left").mapInPandas(
        kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(2 ** 63 - 1)))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated strings from all documents of the folder and report what is left."""
    return remove_repeats(read_documents(spark, folder)).drop("kept")
