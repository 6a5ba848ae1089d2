"""Helpers shared by the corpus operators: reading, saving, running totals, group streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.plans.common import materialize
from ledgerhouse.session import run_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Keys that more than one row in this many has are joined without a shuffle.
FREQUENT = 1000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps never recompute it."""
    return materialize(df.sparkSession, df, run_dir(df.sparkSession, job))


def partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions that the session asks for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket(count: int, *columns: str) -> Column:
    """A hash of ``columns`` from 0 to ``count`` - 1, the same in every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def running_total(df: DataFrame, value: str, name: str, by: list[str], cell: list[str], order: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before, within ``by``.

    Rows are ordered by ``cell``, then ``order``. Only the cells' totals meet in one place
    per ``by`` group; rows meet only those of their own cell, so a large group is spread
    over many tasks. ``by`` and ``cell`` must not be null. ``df`` is read twice.
    """
    totals = df.groupBy(*by, *cell).agg(F.sum(value).alias("_cell_total"))
    earlier = Window.partitionBy(*by).orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*by, *cell, F.coalesce(F.sum("_cell_total").over(earlier), F.lit(0)).alias("_cell_start"))
    within = Window.partitionBy(*by, *cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (rows.join(starts, [*by, *cell]).withColumn(name, F.col("_cell_start") + F.col("_within"))
            .drop("_cell_start", "_within"))


def join_frequent(rows: DataFrame, table: DataFrame, on: list[str], count: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which names each key once and in ``count`` how many rows have it.

    Keys of more than one row in ``FREQUENT`` are fewer than that many: they are sent to every task, so
    that no task has to take all rows of such a key. The other keys are shuffled. ``rows`` is read twice.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * FREQUENT > total
    marked = rows.join(F.broadcast(table.filter(often).withColumn("_often", F.lit(True))), on, "left")
    rest = marked.filter("_often is null").select(*rows.columns).join(table.filter(~often), on, "left")
    return marked.filter("_often").drop("_often").unionByName(rest)


def whole_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``key`` so that no group is cut; a frame may hold many groups."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        changes = (keys[1:] != keys[:-1]).nonzero()[0] + 1
        if held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        if len(changes):
            cut = changes[-1]
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = [batch.iloc[cut:]]
        else:
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)
