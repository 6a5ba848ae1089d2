"""Reconcile the two ledger copies while their rows arrive.

Both copies are read as one stream of appended files, and Spark's state store holds for every id the row of
each copy that has come so far. There is no watermark: however late the second row comes, the pair is
judged then. Each micro-batch emits the ids that changed. Agreeing rows are added to the store, and what is
known of each id is appended to a log whose newest row counts, so a batch writes as much as it brings and one that
is repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhouse.operators import reconcile as rec
from ledgerhouse.plans.common import materialize, remove_own_folder, work_dir
from ledgerhouse.sources.keyed import GrowingStore
from ledgerhouse.sources.schemas import LEDGER
from ledgerhouse.streaming.rollup_stream import start_with_store

SEEN = T.StructType([T.StructField("id", T.StringType()), T.StructField("status", T.StringType()),
                     T.StructField("source_load", T.TimestampNTZType()), T.StructField("target_load", T.TimestampNTZType())])


def paired(source: DataFrame, target: DataFrame) -> DataFrame:
    """``id`` and the row of each copy so far, as the structs ``s`` and ``t``."""
    row, none = F.struct(*LEDGER.fieldNames()), F.lit(None).cast(LEDGER)
    both = source.select("id", row.alias("s"), none.alias("t")).unionByName(target.select("id", none.alias("s"), row.alias("t")))
    return both.groupBy("id").agg(F.max("s").alias("s"), F.max("t").alias("t"))


def judged(pairs: DataFrame, tolerance) -> DataFrame:
    """``pairs`` with the status of each id: published, held, source_only or target_only."""
    one_sided = F.when(F.col("t").isNull(), "source_only").when(F.col("s").isNull(), "target_only")
    status = one_sided.when(rec.may_publish(tolerance), "published").otherwise("held")
    return pairs.select("id", "s", "t", *rec.comparison()).withColumn("status", status)


def stores(spark: SparkSession, out: str) -> tuple[GrowingStore, GrowingStore]:
    """The published rows and the log of seen ids under ``out``."""
    return GrowingStore(spark, f"{out}/store", LEDGER), GrowingStore(spark, f"{out}/seen", SEEN)


def reconcile_arriving(spark: SparkSession, source: tuple[str, str | None], target: tuple[str, str | None], out: str, tolerance=0.4,
                       files_per_batch: int | None = None) -> None:
    """Process every file of both copies present now, then stop; the next call goes on from there.

    ``source`` and ``target`` are a folder and, where others lie beside it, the file's name.
    """

    def arriving(place: tuple[str, str | None]) -> DataFrame:
        reader = spark.readStream.schema(LEDGER)
        for name, value in {"pathGlobFilter": place[1], "maxFilesPerTrigger": files_per_batch}.items():
            reader = reader.option(name, str(value)) if value else reader
        return reader.parquet(place[0])

    def record(changed: DataFrame, batch: int) -> None:
        session, work = changed.sparkSession, work_dir(out)
        published, seen = stores(session, out)
        try:
            # Written first, so that the state is read and updated once.
            now = materialize(session, judged(changed, tolerance), work)
            loaded = F.greatest("s.load_dttm", "t.load_dttm").alias("load_dttm")
            published.append(now.where("status = 'published'").select("s.id", "s.operation_type", "s.operation_date", "s.user_id", "s.amount", loaded))
            seen.record(now.select("id", "status", F.col("s.load_dttm").alias("source_load"), F.col("t.load_dttm").alias("target_load")), batch)
        finally:
            remove_own_folder(session, work)

    pairs = paired(arriving(source), arriving(target))
    writer = pairs.writeStream.outputMode("update").foreachBatch(record).option("checkpointLocation", f"{out}/checkpoint")
    query = start_with_store(spark, writer.trigger(availableNow=True))
    query.awaitTermination()


def outcomes(spark: SparkSession, out: str, wait: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """``id, status, overdue`` of every id seen so far, also while the stream runs.

    An id is overdue if its two rows were loaded more than ``wait`` apart or, as long as one is missing, if
    the latest row of all was loaded more than ``wait`` after its own.
    """
    seen = stores(spark, out)[1].read()
    latest = seen.agg(F.max(F.greatest("source_load", "target_load")).alias("latest"))
    first, last = F.least("source_load", "target_load"), F.greatest("source_load", "target_load")
    both = F.col("source_load").isNotNull() & F.col("target_load").isNotNull()
    until = F.when(both, last).otherwise(F.lit(latest.first()[0]).cast("timestamp_ntz"))
    return seen.select("id", "status", (until > first + F.lit(wait)).alias("overdue"))
