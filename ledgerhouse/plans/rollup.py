"""Rollup jobs: incremental refresh, full rebuild, checks, reports, scheduled and end-to-end runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators import rollup as ru
from ledgerhouse.operators.quality import null_and_length_counts
from ledgerhouse.plans.common import output_dir
from ledgerhouse.plans.ledger import run_reconciliation
from ledgerhouse.sources.keyed import KeyedTable, buckets_for
from ledgerhouse.sources.raw import read_table, stream_location
from ledgerhouse.sources.schemas import LEDGER, ROLLUP
from ledgerhouse.sources.tables import read_segments

AS_OF = "2021-02-07 00:00:00"
LOOK_BACK = dt.timedelta(hours=2)
ALL_GRAINS = ("DAY", "WEEK", "MONTH", "QUARTER", "YEAR")


def rollup_table(spark: SparkSession, path: str) -> KeyedTable:
    """The rollup at ``path``: in buckets by user, each divided by grain."""
    return KeyedTable(spark, path, ROLLUP, "user_id", ("type",))


def publish_rollup(spark: SparkSession, rows: DataFrame, out: str, about: int = 0) -> DataFrame:
    """Make ``rows`` (``about`` so many) the whole rollup under ``out`` and read it back."""
    table = rollup_table(spark, f"{out}/rollup")
    table.replace(rows, buckets_for(about))
    return table.read()


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed rollup version at ``path``."""
    return rollup_table(spark, path).read()


def refresh_under(spark: SparkSession, ledger: DataFrame, out: str, as_of, look_back: dt.timedelta, grains=ru.DEFAULT_GRAINS,
                  start: DataFrame | None = None) -> DataFrame:
    """One incremental run on the rollup under ``out``; returns the table after it.

    Only the buckets of touched users are written again. Where ``out`` has no rollup yet, the run begins
    with ``start`` (or none) and writes all of it.
    """
    table = rollup_table(spark, f"{out}/rollup")
    if not table.exists():
        start = spark.createDataFrame([], ROLLUP) if start is None else start
        return publish_rollup(spark, ru.refresh(ledger, start, as_of, look_back, grains), out, start.count())
    table.update(ru.touched_users(ledger, as_of, look_back), lambda current: ru.refresh(ledger, current, as_of, look_back, grains))
    return table.read()


def ledger_and_rollup(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The ledger and the current rollup table of ``folder``."""
    return read_table(spark, folder, "tb_operations_source"), read_table(spark, folder, "tb_operations_agg")


# --- queries -------------------------------------------------------------------------------

def refresh_operation_rollup(spark: SparkSession, folder: str, as_of=AS_OF, look_back=LOOK_BACK,
                             grains=ru.DEFAULT_GRAINS, out: str | None = None) -> DataFrame:
    """One incremental run merged into the last rollup under ``out``, or the delivered one."""
    return refresh_under(spark, read_table(spark, folder, "tb_operations_source"), output_dir(spark, "rollup", out), as_of, look_back,
                         grains, read_table(spark, folder, "tb_operations_agg"))


def rebuild_operation_rollup(spark: SparkSession, folder: str, as_of=AS_OF, grains=ru.DEFAULT_GRAINS,
                             out: str | None = None) -> DataFrame:
    """Full recomputation from the whole ledger, replacing the rollup."""
    out = output_dir(spark, "rollup-rebuild", out)
    ledger = read_table(spark, folder, "tb_operations_source")
    # A ledger row adds one rollup row for each grain at most.
    return publish_rollup(spark, ru.rebuild(ledger, as_of, grains), out, len(grains) * ledger.count())


def touched_history(spark: SparkSession, folder: str, as_of=AS_OF, look_back=LOOK_BACK) -> DataFrame:
    """Every ledger row of each user with a row loaded within the look-back."""
    return ru.touched_history(read_table(spark, folder, "tb_operations_source"), as_of, look_back)


def period_rollup_any_grain(spark: SparkSession, folder: str, grains=ALL_GRAINS) -> DataFrame:
    """Per-user totals and row counts for DAY, WEEK, MONTH, QUARTER and YEAR at once."""
    return ru.period_totals(read_table(spark, folder, "tb_operations_source"), grains, with_count=True)


def restated_periods(spark: SparkSession, folder: str, as_of=AS_OF, look_back=LOOK_BACK,
                     grains=ru.DEFAULT_GRAINS) -> DataFrame:
    """The rollup rows an incremental run would write, with old and new totals."""
    return ru.restated(*ledger_and_rollup(spark, folder), as_of, look_back, grains)


def hourly_runs(end=AS_OF, hours: int = 24) -> list[dt.datetime]:
    """Run times of ``hours`` hourly runs ending at ``end``."""
    last = dt.datetime.fromisoformat(str(end))
    return [last - dt.timedelta(hours=hours - i) for i in range(1, hours + 1)]


def scheduled_rollup_runs(spark: SparkSession, folder: str, end=AS_OF, hours: int = 24, look_back=LOOK_BACK,
                          out: str | None = None) -> DataFrame:
    """The rollup after a day of hourly runs, each seeing rows loaded by its own run time."""
    out = output_dir(spark, "rollup-schedule", out)
    ledger, current = ledger_and_rollup(spark, folder)
    table = ru.replay_schedule(ledger, current, hourly_runs(end, hours), look_back)
    return publish_rollup(spark, table, out, current.count())


def rollup_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Users and months whose MONTH total differs from the sum of their DAY totals."""
    return ru.month_day_mismatches(read_table(spark, folder, "tb_operations_agg"))


def rollup_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rollup keys that disagree with a full recomputation: missing, extra or stale."""
    return ru.drift(*ledger_and_rollup(spark, folder))


def check_rollup_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key, NULL, grain and alignment rules of the rollup table, one row per rule."""
    agg = read_table(spark, folder, "tb_operations_agg")
    dup = (agg.where(F.col("user_id").isNotNull() & F.col("operation_date").isNotNull() & F.col("type").isNotNull())
           .groupBy(*ru.KEYS).count().where(F.col("count") > 1)
           .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
           .select(F.lit("duplicate_key").alias("rule"), "violations"))
    any_null = F.col("user_id").isNull() | F.col("operation_date").isNull() | F.col("type").isNull()
    other = ~F.coalesce(F.col("type").isin("DAY", "MONTH"), F.lit(False))
    misaligned = (F.col("type") == "MONTH") & (F.dayofmonth("operation_date") != 1)
    rest = null_and_length_counts(agg, "tb_operations_agg", extra=[
        ("not_null", "user_id,operation_date,type", any_null),
        ("other_grain", "type", other),
        ("misaligned", "operation_date", misaligned)]).select("rule", "violations")
    return dup.unionByName(rest)


def reconciled_rollup(spark: SparkSession, folder: str, as_of=AS_OF, look_back=LOOK_BACK,
                      out: str | None = None) -> DataFrame:
    """Reconcile and publish to the store, then refresh the rollup from the store."""
    out = output_dir(spark, "ledger-flow", out)
    store = run_reconciliation(spark, folder, out, as_of)
    return refresh_under(spark, read_segments(spark, store, LEDGER), out, as_of, look_back, start=read_table(spark, folder, "tb_operations_agg"))


def stream_operation_rollup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the streaming rollup over the delivered ledger until caught up; return the final table."""
    from ledgerhouse.streaming.rollup_stream import run_until_caught_up

    out = output_dir(spark, "rollup-stream", out)
    start = read_table(spark, folder, "tb_operations_agg")
    source_dir, file_glob = stream_location(spark, folder, "tb_operations_source")
    run_until_caught_up(spark, source_dir, f"{out}/rollup", f"{out}/checkpoint", start, file_glob=file_glob)
    return read_rollup(spark, f"{out}/rollup")


def user_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger user and day: deposits, withdrawals, net and running balance over the whole ledger."""
    return ru.balance_history(read_table(spark, folder, "tb_operations_source"))
