"""Keep the per-user rollup current as ledger files arrive.

The stream is a stateful aggregation: for every (user, period, grain) it keeps the exact
total of all rows that have arrived, in Spark's state store (RocksDB, on executors, with
its changes checkpointed to shared storage). There is no watermark, so a late row is never
dropped: it updates its old period's total. Each micro-batch emits only the keys whose
totals changed (update mode); ``foreachBatch`` merges those into the current rollup, whose new
version writes only the buckets of these users again.

Work per batch grows with the batch, not with the ledger: rows already aggregated are
never read again. Progress and state live in the checkpoint, so a restarted query resumes
after the last committed batch; a batch replayed after a failure emits the same totals and
the merge writes the same table, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerhouse.operators import rollup as ru
from ledgerhouse.sources.keyed import KeyedTable, buckets_for
from ledgerhouse.sources.schemas import LEDGER, ROLLUP

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def start_with_store(spark: SparkSession, writer: DataStreamWriter, state_store: str | None = ROCKSDB) -> StreamingQuery:
    """Start a query with this state store; the session's own setting stays as it was."""
    before = spark.conf.get(PROVIDER, None)
    if state_store:
        spark.conf.set(PROVIDER, state_store)
    try:
        # The query keeps a copy of the settings from when it starts.
        return writer.start()
    finally:
        if state_store:
            spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)


def running_totals(rows: DataFrame, grains: Sequence[str] = ru.DEFAULT_GRAINS) -> DataFrame:
    """Streaming totals per (user, period, grain) over all rows so far; NULL users are skipped."""
    return ru.period_totals(rows, grains, carry=["load_dttm"], extra_aggs=[F.max("load_dttm").alias("latest_load")])


def start_stream(spark: SparkSession, source_dir: str, rollup_path: str, checkpoint: str,
                 start_table: DataFrame | None = None, grains: Sequence[str] = ru.DEFAULT_GRAINS,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True, state_store: str | None = ROCKSDB,
                 broadcast_limit: int = ru.BROADCAST_LIMIT) -> StreamingQuery:
    """Start the streaming rollup over Parquet files in ``source_dir``.

    ``start_table`` seeds the rollup when ``rollup_path`` has no version yet. The state
    store provider is fixed in the checkpoint by the first run; RocksDB keeps state on disk,
    so the number of keys is not bounded by executor memory.
    """
    reader = spark.readStream.schema(LEDGER)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = KeyedTable(spark, rollup_path, ROLLUP, "user_id", ("type",))
    if not table.exists():
        start = start_table if start_table is not None else spark.createDataFrame([], ROLLUP)
        table.replace(start, buckets_for(start.count()))
    totals = running_totals(reader.parquet(source_dir), grains)

    def merge_batch(changed: DataFrame, epoch_id: int) -> None:
        # The batch is read several times below; keep it so the stateful step runs once.
        changed = changed.persist()
        try:
            stats = changed.agg(F.max("latest_load").alias("m"), F.count(F.lit(1)).alias("n")).collect()[0]
            if not stats["n"]:
                return
            updates = changed.select(*ru.KEYS, "total_amount")
            # The changed keys bound the batch's users.
            few = stats["n"] <= broadcast_limit
            KeyedTable(changed.sparkSession, rollup_path, ROLLUP, "user_id", ("type",)).update(
                changed, lambda current: ru.upsert_for_users(current, updates, changed, stats["m"], few))
        finally:
            changed.unpersist()

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_store(spark, writer, state_store)


def run_until_caught_up(spark: SparkSession, source_dir: str, rollup_path: str, checkpoint: str,
                        start_table: DataFrame | None = None, grains: Sequence[str] = ru.DEFAULT_GRAINS,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every file present now, then stop (the checkpoint lets the next run resume)."""
    q = start_stream(spark, source_dir, rollup_path, checkpoint, start_table, grains, file_glob,
                     max_files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
