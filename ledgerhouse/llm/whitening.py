"""Whiten embeddings: turn them so that their main directions are uncorrelated and equally wide.

Equal vectors are grouped first. Means and covariances come from the distinct vectors, each weighted
once or by its number of rows; centred blocks are multiplied in the tasks and only their sums, as
large as the square of the dimension, reach the driver. Each distinct vector is whitened once and
joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import join_frequent, saved

#: Vectors are rounded down to multiples of one 256th.
SCALE = 256
#: Larger entries can't be summed exactly and count as not finite.
LARGEST = 2.0 ** 40


def whole_vectors(rows: DataFrame) -> DataFrame:
    """vec_id, x (the entries times ``SCALE``, rounded down) and a key of x; unusable vectors are left out."""
    c = F.col("embedding")
    usable = F.forall(c, lambda v: F.coalesce(F.abs(v.cast("double")) * SCALE < LARGEST, F.lit(False)))
    x = F.transform(c, lambda v: F.floor(v.cast("double") * SCALE))
    # Two hashes of 64 bits: the chance that two of 10**11 vectors share both is below 10**-16.
    return (rows.filter(c.isNotNull() & usable & (F.size(c) > 0)).select("vec_id", x.alias("x"))
            .withColumn("key", F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))))


def summed(distinct: DataFrame, size: int, part) -> np.ndarray:
    """The sum over all vectors of ``part``, which turns vectors and weights into an array of ``size`` numbers."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += part(np.stack(batch.x.to_numpy()), batch.weight.to_numpy())
        yield pd.DataFrame({"at": np.arange(size), "value": total})

    sums = distinct.select("x", "weight").mapInPandas(partial, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toPandas().value.to_numpy() if size else np.zeros(0)


def whiten(rows: DataFrame, components: int = 4, by_count: bool = False) -> DataFrame:
    """Project every vector on the main components of all, each scaled to variance one.

    Takes vec_id and embedding. Left out are null and empty vectors, those with entries that are null, not
    finite or beyond ``LARGEST``, and those of another length than most. Distinct vectors count once, or as
    often as they occur with ``by_count``. Returns for every row vec_id, n (the weights' sum), deviation (the
    exact squared distance of n * x from the sum of all vectors, null beyond a long), whitened (one value for
    each component, by falling variance), explained (the components' shares of the variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity at most). A
    component without variance is left out, so equal vectors have none. Repeated rows and null ids stay.
    """
    vectors = whole_vectors(rows)
    distinct = saved(vectors.groupBy("x").agg(F.first("key").alias("key"), F.count("*").alias("copies")), "whitening")
    distinct = distinct.withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("long"))
    lengths = distinct.groupBy(F.size("x").alias("d")).agg(F.sum("weight").alias("n"))
    most = lengths.orderBy(F.desc("n"), "d").first()
    d, n = (most.d, most.n) if most else (0, 0)
    distinct = distinct.filter(F.size("x") == d)

    # Entries are whole numbers, so that sums below 2**53 are exact in any order.
    sums = [int(s) for s in summed(distinct, d, lambda x, w: (x * w[:, None]).sum(0))]
    mean = np.array([s / n for s in sums])

    def product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return ((centred * w[:, None]).T @ centred).ravel()

    covariance = summed(distinct, d * d, product).reshape(d, d) / max(n, 1)
    values, directions = np.linalg.eigh(covariance) if d else (np.zeros(0), np.zeros((0, 0)))
    top = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * max(values.max(), 1e-300)]
    turn = directions[:, top] / np.sqrt(values[top])
    explained = (values[top] / np.trace(covariance)).tolist() if top else []

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.array([s % 2 ** 64 for s in sums], np.uint64).view(np.int64)
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch.x.to_numpy())
            # Whole numbers wrap around: the sum is exact whenever it fits into a long.
            away = x * n - total
            large = ((x - mean) ** 2).sum(1) * float(n) ** 2 >= 2.0 ** 63
            yield pd.DataFrame({"a": batch.a, "b": batch.b, "copies": batch.copies, "whitened": list((x - mean) @ turn),
                                "deviation": pd.Series((away * away).sum(1), dtype="Int64").mask(large)})

    whitened = saved(distinct.select("key.*", "copies", "x").mapInPandas(
        project, "a long, b long, copies long, deviation long, whitened array<double>"), "whitening")
    k = len(top)
    weight = F.col("copies") if by_count else F.lit(1)
    value = [F.col("whitened")[i] for i in range(k)]
    means = [F.sum(v * weight) / n for v in value]
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    checks = whitened.agg(*means, *(F.sum(value[i] * value[j] * weight) / n for i, j in pairs)).first() if k else ()
    error = max((abs(checks[k + at] - checks[i] * checks[j] - (i == j)) for at, (i, j) in enumerate(pairs)), default=None)

    keyed = vectors.filter(F.size("x") == d).select("vec_id", "key.*")
    found = join_frequent(keyed, whitened, ["a", "b"], "copies")
    return found.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings of the folder; one row for each vector and component."""
    found = whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"),
        "identity_error")
