"""Incremental rollup on hand-built rows, and its laws on the delivered ledger."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerhouse.operators import rollup as ru
from ledgerhouse.plans import rollup as jobs
from ledgerhouse.sources.raw import read_table
from ledgerhouse.sources.schemas import LEDGER, ROLLUP
from tests.conftest import data_root
from tests.helpers import rows_of_spark

T = dt.datetime
AS_OF = "2024-03-01 12:00:00"


def _scenario(spark):
    """Made-up ledger rows and a current rollup for the test."""
    D = Decimal
    ledger = spark.createDataFrame([
        ("1", "deposit", T(2024, 1, 31, 23, 59, 59), "u1", D(100), T(2024, 2, 1)),
        ("2", "withdrawal", T(2024, 2, 1), "u1", D(40), T(2024, 2, 1, 1)),
        ("3", "deposit", T(2024, 1, 31, 8), "u1", D(5), T(2024, 3, 1, 10)),       # late, on the bound
        ("4", "deposit", T(2024, 2, 10, 8), "u2", D(70), T(2024, 3, 1, 9, 59, 59)),  # just outside
        ("5", "deposit", T(2024, 2, 10, 8), None, D(9), T(2024, 3, 1, 11)),
    ], LEDGER)
    current = spark.createDataFrame([
        ("u1", dt.date(2024, 1, 31), "DAY", D(100), T(2024, 2, 1)),
        ("u2", dt.date(2024, 2, 10), "DAY", D(1), T(2024, 2, 11)),
    ], ROLLUP)
    return ledger, current


def test_refresh_hand_case(spark):
    ledger, current = _scenario(spark)
    out = {(r["user_id"], str(r["operation_date"]), r["type"]): (r["total_amount"], r["update_dttm"])
           for r in ru.refresh(ledger, current, AS_OF).collect()}
    stamp = T(2024, 3, 1, 12)
    assert out[("u1", "2024-01-31", "DAY")] == (Decimal(105), stamp)
    assert out[("u1", "2024-02-01", "DAY")] == (Decimal(40), stamp)
    assert out[("u1", "2024-01-01", "MONTH")] == (Decimal(105), stamp)
    assert out[("u1", "2024-02-01", "MONTH")] == (Decimal(40), stamp)
    assert out[("u2", "2024-02-10", "DAY")] == (Decimal(1), T(2024, 2, 11))
    assert len(out) == 5


def test_second_run_changes_nothing(spark, scratch):
    ledger, current = _scenario(spark)
    once = jobs.publish_rollup(spark, ru.refresh(ledger, current, AS_OF), scratch)
    twice = ru.refresh(ledger, once, AS_OF)
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_restated_periods_hand_case(spark):
    ledger, current = _scenario(spark)
    got = {(str(r["operation_date"]), r["type"]): r["change"] for r in ru.restated(ledger, current, AS_OF).collect()}
    assert got == {("2024-01-31", "DAY"): "changed", ("2024-02-01", "DAY"): "added",
                   ("2024-01-01", "MONTH"): "added", ("2024-02-01", "MONTH"): "added"}


def test_incremental_with_everyone_touched_equals_rebuild(spark):
    ledger = read_table(spark, f"{data_root()}/sf0.01", "tb_operations_source")
    empty = spark.createDataFrame([], ROLLUP)
    inc = ru.refresh(ledger, empty, "2021-02-07 00:00:00", look_back=dt.timedelta(days=3650))
    full = ru.rebuild(ledger, "2021-02-07 00:00:00")
    assert rows_of_spark(inc) == rows_of_spark(full)


def test_day_totals_add_up_to_month_and_year(spark):
    ledger = read_table(spark, f"{data_root()}/odd", "tb_operations_source")
    totals = ru.period_totals(ledger, ["DAY", "MONTH", "YEAR"])
    per = totals.groupBy("user_id", "type").agg(F.sum("total_amount").alias("s"))
    wide = per.groupBy("user_id").pivot("type", ["DAY", "MONTH", "YEAR"]).agg(F.first("s"))
    bad = wide.where(~F.col("DAY").eqNullSafe(F.col("MONTH")) | ~F.col("DAY").eqNullSafe(F.col("YEAR")))
    assert bad.count() == 0
    assert ru.month_day_mismatches(ru.rebuild(ledger, "2021-02-07 00:00:00")).count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    ledger, current = jobs.ledger_and_rollup(spark, f"{data_root()}/sf0.01")
    a = ru.refresh(ledger.repartition(1), current.repartition(1), "2021-02-07 00:00:00")
    b = ru.refresh(ledger.repartition(17), current.repartition(5), "2021-02-07 00:00:00")
    assert rows_of_spark(a) == rows_of_spark(b)


def test_schedule_replay_equals_running_each_refresh(spark, scratch):
    ledger, current = jobs.ledger_and_rollup(spark, f"{data_root()}/sf0.001")
    runs = jobs.hourly_runs("2021-02-07 00:00:00", 6)
    table = current
    for i, r in enumerate(runs):
        visible = ledger.where(F.col("load_dttm") <= F.lit(str(r)).cast("timestamp_ntz"))
        table = jobs.publish_rollup(spark, ru.refresh(visible, table, r), f"{scratch}/run{i}")
    replay = ru.replay_schedule(ledger, current, runs)
    assert rows_of_spark(table) == rows_of_spark(replay)


def test_drift_after_rebuild_is_empty(spark):
    ledger = read_table(spark, f"{data_root()}/sf0.01", "tb_operations_source")
    assert ru.drift(ledger, ru.rebuild(ledger, "2021-02-07 00:00:00")).count() == 0


def test_broadcast_and_aggregate_first_paths_agree(spark):
    ledger, current = jobs.ledger_and_rollup(spark, f"{data_root()}/odd")
    small = ru.refresh(ledger, current, "2021-02-07 00:00:00", broadcast_limit=10**9)
    large = ru.refresh(ledger, current, "2021-02-07 00:00:00", broadcast_limit=0)
    assert rows_of_spark(small) == rows_of_spark(large)
    runs = jobs.hourly_runs("2021-02-07 00:00:00", 4)
    assert rows_of_spark(ru.replay_schedule(ledger, current, runs, broadcast_limit=0)) == \
        rows_of_spark(ru.replay_schedule(ledger, current, runs, broadcast_limit=10**9))


def test_backfill_touches_every_user(spark):
    ledger, current = jobs.ledger_and_rollup(spark, f"{data_root()}/sf0.01")
    backfill = ru.refresh(ledger, current, "2021-02-07 00:00:00", look_back=None)
    wide = ru.refresh(ledger, current, "2021-02-07 00:00:00", look_back=dt.timedelta(days=3650))
    assert rows_of_spark(backfill) == rows_of_spark(wide)


def test_merge_paths_agree_and_are_idempotent_on_random_tables(spark):
    import random

    rng = random.Random(11)
    D = Decimal
    users = [f"u{i}" for i in range(12)]
    days = [dt.date(2021, 1, d) for d in range(1, 8)]
    cur_keys = {(rng.choice(users), rng.choice(days), rng.choice(["DAY", "MONTH", "WEEK"])) for _ in range(60)}
    current = spark.createDataFrame(
        [(u, d, g, None if rng.random() < 0.1 else D(rng.randint(-500, 500)), T(2021, 1, 1)) for u, d, g in cur_keys],
        ROLLUP)
    touched = users[:4]
    upd_keys = {(rng.choice(touched), rng.choice(days), rng.choice(["DAY", "MONTH"])) for _ in range(25)}
    updates = spark.createDataFrame(
        [(u, d, g, None if rng.random() < 0.1 else D(rng.randint(-500, 500))) for u, d, g in upd_keys],
        "user_id string, operation_date date, type string, total_amount decimal(30,8)")
    stamp = "2021-02-07 00:00:00"
    users_df = spark.createDataFrame([(u,) for u in touched], "user_id string")
    full = ru.upsert(current, updates, stamp)
    narrow = ru.upsert_for_users(current, updates, users_df, stamp)
    assert rows_of_spark(full) == rows_of_spark(narrow)
    assert rows_of_spark(ru.upsert(full, updates, stamp)) == rows_of_spark(full)


def test_restated_paths_agree(spark):
    ledger, current = jobs.ledger_and_rollup(spark, f"{data_root()}/odd")
    a = ru.restated(ledger, current, "2021-02-07 00:00:00", broadcast_limit=10**9)
    b = ru.restated(ledger, current, "2021-02-07 00:00:00", broadcast_limit=0)
    assert rows_of_spark(a) == rows_of_spark(b)
