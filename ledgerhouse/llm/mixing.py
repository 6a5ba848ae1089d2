"""Mix sources to target sizes by systematic sampling.

Within a source every document has the same expected number of copies: the source's target
over its size. The expected copies are summed up along the source, one random offset is added,
and a document is taken once for each whole number that its stretch of the sum crosses. The
documents are ordered by size, so each stretch of similar sizes gives its share and the taken
size stays close to the target.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import WORD, bucket, read_documents, running_total, saved

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
SEED = 17
CELLS = 256


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST) -> dict[str | None, float]:
    """Split ``share`` of all sizes over the sources by weight, none above ``most`` times its own size.

    Sources take the weights in turn, in code point order, null last. What a source can't take
    is shared among the others by weight until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, out = share * sum(sizes.values()), list(order), {}
    while open_sources:
        each = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if each * weight[s] > most * sizes[s]]
        if not full:
            return out | {s: each * weight[s] for s in open_sources}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_sources = [s for s in open_sources if s not in out]
    return out


def sized(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, source, size (words, 0 for a null text) and the whole row as ``row`` or the named columns."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    return docs.select("doc_id", "source", words, *more)


def sample_copies(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
                  seed: int = SEED) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the row) to the rows of ``sized``.

    ``rows`` is read more than once. One row for each source passes through the driver. A null
    source is a source of its own. The same seed and rows give the same copies; repeated rows
    are drawn one by one. A source without words is left out.
    """
    spark = rows.sparkSession
    sizes = {r.source: r.n for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    goal = targets(sizes, weights, share, most)
    draw = random.Random(seed)
    plan = [(s is None, s or "", sizes[s], float(goal[s]), goal[s] / sizes[s] if sizes[s] else 0.0, draw.random())
            for s in sorted(sizes, key=lambda s: (s is None, s or ""))]
    table = spark.createDataFrame(plan, "unnamed boolean, name string, source_size long, target double, rate double, start double")
    ranked = running_total(
        rows.withColumns({"unnamed": F.col("source").isNull(), "name": F.coalesce("source", F.lit("")), "one": F.lit(1),
                          "class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"), "cell": bucket(CELLS, "doc_id")}),
        "one", "rank", ["unnamed", "name"], ["class", "cell"], ["size", "doc_id"])

    def crossed(rank):
        return F.floor(F.col("start") + rank * F.col("rate"))

    copies = (crossed(F.col("rank") + 1) - crossed(F.col("rank"))).cast("int")
    return (ranked.join(table, ["unnamed", "name"]).withColumn("copies", copies)
            .select(*rows.columns, "source_size", "target", "copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all of its columns."""
    taken = sample_copies(sized(docs.select("doc_id", "source", "text", F.struct("*").alias("row")), "row"), **options)
    return taken.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("row.*")


def mixing_report(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of each document.

    Returns doc_id, size, source_size, target (the source's) and taken: the words the mix takes
    from the document, repeats counted.
    """
    drawn = sample_copies(saved(sized(docs), "mix-sizes"), **options)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of the folder."""
    return mixing_report(read_documents(spark, folder))
