"""Joins to tables that hold one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(rows: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``summary``, which holds one row per key, so that a very frequent key can be split.

    Adaptive execution splits a key only if both sides are shuffled right before the join. A
    grouped summary already lies where its keys belong and would be joined as it is; joining on
    a hash of the keys as well makes Spark deal out the (much smaller) summary once more.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    digest = F.xxhash64(*keys)
    return (rows.withColumn("__digest", digest).join(summary.withColumn("__digest", digest), [*keys, "__digest"], how)
            .drop("__digest"))
