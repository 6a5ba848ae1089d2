"""The ledger flow as a whole: reconcile, publish, correct and total, run after run."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhouse.functions.literals import as_datetime, ts_lit
from ledgerhouse.operators import reconcile as rec
from ledgerhouse.operators import rollup as ru
from ledgerhouse.operators import sequences
from ledgerhouse.plans.common import output_dir, work_dir
from ledgerhouse.plans.ledger import AS_OF, TOLERANCE, ledger_pair, require_unique_ids, write_stage
from ledgerhouse.plans.rollup import LOOK_BACK, hourly_runs
from ledgerhouse.sources.keyed import LEAST_BUCKETS, GrowingStore, buckets_for
from ledgerhouse.sources.raw import read_table, stream_location
from ledgerhouse.sources.schemas import LEDGER, ROLLUP
from ledgerhouse.sources.tables import append_segment, read_segments, write_bucketed
from ledgerhouse.streaming.reconcile_stream import outcomes, reconcile_arriving

#: What a published row takes from the ledger; a change in any of these makes it outdated.
PUBLISHED = ("operation_type", "operation_date", "user_id", "amount")
RUNS = "as_of timestamp_ntz"
#: Sums of published rows by user, day and run.
DAYS = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("operation_date", T.DateType()),
                     T.StructField("load_dttm", T.TimestampNTZType()), T.StructField("amount", T.DecimalType(30, 8))])


def candidates(result: DataFrame, as_of, tolerance) -> DataFrame:
    """Reconciled rows that agree, as store rows loaded at ``as_of``."""
    return rec.publishable(result, tolerance).select("id", *PUBLISHED, ts_lit(as_of).alias("load_dttm"))


def last_run(spark: SparkSession, out: str) -> dt.datetime | None:
    """Time of the latest run that was finished under ``out``."""
    runs = spark.createDataFrame([], RUNS).schema
    return read_segments(spark, f"{out}/runs", runs).agg(F.max("as_of")).first()[0]


def day_sums(published: DataFrame) -> DataFrame:
    """Per user, day and run the sum of what was published: all that totals of whole days need, however busy a user is."""
    return (published.where("user_id is not null").groupBy("user_id", F.to_date("operation_date").alias("operation_date"), "load_dttm")
            .agg(F.sum("amount").cast("decimal(30,8)").alias("amount")))


def run_totals(spark: SparkSession, out: str, buckets: int = LEAST_BUCKETS) -> tuple[GrowingStore, GrowingStore]:
    """The sums by day and the totals of all runs under ``out``, both in buckets by user."""
    return tuple(GrowingStore(spark, f"{out}/{name}", schema, ("user_id",), buckets) for name, schema in (("days", DAYS), ("rollup", ROLLUP)))


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """The rollup under ``out``: of each total the row of the latest run that restated it."""
    return (run_totals(spark, out)[1].rows().groupBy(*ru.KEYS)
            .agg(F.max_by("total_amount", "update_dttm").alias("total_amount"), F.max("update_dttm").alias("update_dttm")))


def refresh_under(spark: SparkSession, store: GrowingStore, out: str, as_of: dt.datetime, last: dt.datetime | None, look_back: dt.timedelta,
                  grains: Sequence[str]) -> None:
    """Restate all totals of users with rows published within ``look_back`` or since the ``last`` finished run.

    Published rows never change, so each is added up by day once, and the users' totals are made from these sums. They lie
    in buckets by user like the rollup, which only gets the restated rows: what is added to the store is shuffled, nothing else.
    """
    days, rollup = run_totals(spark, out, store.buckets)
    published = store.rows()
    days.record(day_sums(published if last is None else published.where(F.col("load_dttm") > ts_lit(last))), 0)
    # A run that stopped after this point has left sums that its repetition adds again.
    sums = days.rows().dropDuplicates(["user_id", "operation_date", "load_dttm"])
    recent = days.rows() if last is None else days.rows().where(F.col("load_dttm") >= ts_lit(min(last, as_of - look_back)))
    totals = ru.period_totals(sums.join(recent.select("user_id").distinct(), "user_id", "left_semi"), grains)
    rollup.record(totals.withColumn("update_dttm", ts_lit(as_of)), 0)


def run_ledger_flow(spark: SparkSession, source: DataFrame, target: DataFrame, out: str, as_of, look_back: dt.timedelta = LOOK_BACK,
                    grains: Sequence[str] = ru.DEFAULT_GRAINS, tolerance=TOLERANCE) -> None:
    """One run on what both copies had loaded by ``as_of``, going on from the last run under ``out``.

    It replaces the stage result, adds newly agreeing rows to the store, and restates the totals of users with
    newly published rows. A run is noted once all of this is done: finished runs aren't repeated, and one that
    stopped on its way can simply be run again, since no step counts anything twice. After a break longer than
    ``look_back`` the run looks back to the last finished one, so no published row is missed. Copies in as many buckets
    by id as the store are compared and published without a shuffle.
    """
    as_of, last = as_datetime(as_of), last_run(spark, out)
    if last is not None and as_of <= last:
        return
    source, target = (t.where(F.col("load_dttm") <= ts_lit(as_of)) for t in (source, target))
    require_unique_ids(source, target)
    store = ledger_store(spark, out, source)
    stage = write_stage(spark, rec.reconcile(source, target, as_of), out, buckets=store.buckets)
    store.append(candidates(stage, as_of, tolerance))
    refresh_under(spark, store, out, as_of, last, look_back, grains)
    append_segment(spark, f"{out}/runs", spark.createDataFrame([(as_of,)], RUNS))


def ledger_store(spark: SparkSession, out: str, ledger: DataFrame) -> GrowingStore:
    """The store under ``out``; a new one gets buckets for the rows of ``ledger``."""
    return GrowingStore(spark, f"{out}/store", LEDGER, buckets=buckets_for(ledger.count()))


def scheduled_ledger_runs(spark: SparkSession, folder: str, run_times: Sequence | None = None, look_back=LOOK_BACK,
                          grains=ru.DEFAULT_GRAINS, tolerance=TOLERANCE, out: str | None = None) -> DataFrame:
    """Hourly runs of the whole ledger flow from an empty store; returns the rollup after the last one.

    Both copies are dealt out by id once, as the store is, and not again in each run.
    """
    out = output_dir(spark, "ledger-schedule", out)
    source, target = ledger_pair(spark, folder)
    buckets, work = ledger_store(spark, out, source).buckets, work_dir(out)
    source, target = (write_bucketed(copy, f"{work}/{side}", f"ledger_{side}_{uuid.uuid4().hex[:12]}", "id", buckets, compression="zstd")
                      for side, copy in (("source", source), ("target", target)))
    for as_of in run_times or hourly_runs(AS_OF, 7):
        run_ledger_flow(spark, source, target, out, as_of, look_back, grains, tolerance)
    return read_totals(spark, out)


def correct_operational_store(spark: SparkSession, folder: str, as_of=AS_OF, tolerance=TOLERANCE, out: str | None = None) -> DataFrame:
    """The store after published rows took over what changed in the ledger since.

    Only rows on which both ledger copies agree today are corrected; they count as loaded at ``as_of``, so that the
    next rollup run restates their users.
    """
    out = output_dir(spark, "store-correction", out)
    delivered = read_table(spark, folder, "tb_operations_ods")
    store = GrowingStore(spark, f"{out}/store", LEDGER, buckets=buckets_for(delivered.count()))
    store.append(delivered)
    store.correct(candidates(rec.reconcile(*ledger_pair(spark, folder), as_of), as_of, tolerance), PUBLISHED)
    return store.read()


def stream_reconciliation(spark: SparkSession, folder: str, wait=dt.timedelta(hours=24), tolerance=TOLERANCE, out: str | None = None) -> DataFrame:
    """Reconcile both ledger copies as streams until caught up: every id's outcome, and whether its other copy is overdue."""
    out = output_dir(spark, "reconcile-stream", out)
    copies = (stream_location(spark, folder, t) for t in ("tb_operations_source", "tb_operations_target"))
    reconcile_arriving(spark, *copies, out, tolerance)
    return outcomes(spark, out, wait)


def reconciliation_gap_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Ids per band of amount gap between the copies, to choose the publishing tolerance from data."""
    return rec.gap_bands(*ledger_pair(spark, folder))


def withdrawals_soon_after_deposits(spark: SparkSession, folder: str, window=dt.timedelta(hours=24)) -> DataFrame:
    """Withdrawals made within ``window`` of a deposit by the same user, with the money that came in."""
    return sequences.after_recent_deposits(read_table(spark, folder, "tb_operations_source"), window)
