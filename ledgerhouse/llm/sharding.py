"""Sharding by best-fit-decreasing bin packing.

Groups of equal texts stay together. Groups are placed from the largest to the smallest, each
into the shard with the least room that still holds it. Groups of one size are
interchangeable, so the packing runs over the counts of each size - at most the square root
of twice the total size many - and every row then finds its shard by its rank among the
groups of its size. The capacity is the smallest for which all groups fit, so the shards
come out nearly equal.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import bucket, read_documents, running_total, saved

SHARDS = 24
ROW_BYTES = 8
CELLS = 1024


def best_fit(sizes: list[tuple[int, int]], shards: int, capacity: int) -> list[tuple[int, int, int]] | None:
    """Place ``(size, count)`` classes, largest first, into ``shards`` bins of ``capacity``.

    Returns ``(size, rank below which it holds, shard)`` runs, or None if something doesn't fit.
    The bins are kept sorted by remaining room, so each step is a binary search.
    """
    room = [(capacity, shard) for shard in range(shards)]
    runs = []
    for size, count in sizes:
        placed = 0
        while placed < count:
            at = bisect_left(room, (size, -1))
            if at == len(room):
                return None
            left, shard = room.pop(at)
            take = min(count - placed, left // size)
            placed += take
            runs.append((size, placed, shard))
            insort(room, (left - take * size, shard))
    return runs


def tightest(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """The runs of ``best_fit`` under the smallest capacity that a binary search finds."""
    sizes = sorted(sizes, reverse=True)
    if not sizes:
        return []
    total = sum(size * count for size, count in sizes)
    low = max(sizes[0][0], -(-total // shards))
    high = low
    while (best := best_fit(sizes, shards, high)) is None:
        high += max(1, low // 16)
    while low < high:
        middle = (low + high) // 2
        runs = best_fit(sizes, shards, middle)
        if runs is None:
            low = middle + 1
        else:
            high, best = middle, runs
    return best


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``size`` (positive) and ``content`` (the group's key).

    A group stays whole unless it exceeds an even shard; then it is divided into parts of about
    a sixteenth of one. ``spread`` tells rows apart.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum("size")).first()[0] or 0
    even = max(1, total // shards)
    groups = rows.groupBy("content").agg(F.sum("size").alias("bytes"))
    # Fewer than ``shards`` groups can each exceed an even shard.
    large = groups.filter(F.col("bytes") > even).withColumn("pieces", F.ceil(F.col("bytes") * 16 / F.lit(even)))
    rows = (rows.join(F.broadcast(large.select("content", "pieces")), "content", "left")
            .withColumn("piece", F.pmod(F.xxhash64("doc_id", "spread"), F.coalesce("pieces", F.lit(1)))).drop("pieces"))
    units = (rows.groupBy("content", "piece").agg(F.sum("size").alias("bytes"))
             .withColumn("one", F.lit(1)).withColumn("cell", bucket(CELLS, "content", "piece")))
    runs = tightest([(r.bytes, r.n) for r in units.groupBy("bytes").agg(F.count("*").alias("n")).collect()], shards)
    by_size = (spark.createDataFrame(runs, "bytes long, below long, shard int").groupBy("bytes")
               .agg(F.sort_array(F.collect_list(F.struct("below", "shard"))).alias("runs")))
    ranked = running_total(units, "one", "rank", ["bytes"], ["cell"], ["content", "piece"])
    placed = ranked.join(by_size, "bytes").select(
        "content", "piece", F.filter("runs", lambda r: r["below"] > F.col("rank"))[0]["shard"].alias("shard"))
    return rows.join(placed, ["content", "piece"])


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus 8. Equal texts share a shard unless all of
    them together exceed an even shard; then they are divided over several. Returns doc_id,
    size, text_crc32, law (``bytes``: sizes decide), shard, slot (the place within the shard,
    from 0) and grown_shard (null: shards are laid out anew when their number changes). A null
    text counts as empty, repeated rows are placed one by one, other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("content"),
        F.monotonically_increasing_id().alias("spread")), "shard-sizes")
    placed = saved(shard_rows(rows, shards), "shards")
    cells = placed.withColumn("one", F.lit(1)).withColumn("cell", bucket(CELLS, "spread"))
    slots = running_total(cells, "one", "slot", ["shard"], ["cell"], ["spread"])
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard every document of the folder."""
    return shard_documents(read_documents(spark, folder))
