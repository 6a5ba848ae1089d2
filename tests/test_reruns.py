"""Jobs that run again: replaced inputs, continued rollups, and merges that don't depend on sizes."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerhouse.functions.amounts import relative_difference
from ledgerhouse.operators import analytics
from ledgerhouse.operators import rollup as ru
from ledgerhouse.plans import account, rollup
from ledgerhouse.sources.schemas import LEDGER, ROLLUP, USERS

T = dt.datetime


def test_user_hub_follows_its_own_input_alone(spark, scratch):
    for uid in ("a", "b"):  # a file of the same size replaces the first
        spark.createDataFrame([(uid, T(2024, 1, 1), "x")], USERS).write.mode("overwrite").parquet(f"{scratch}/tb_users.parquet")
        assert [r.uid for r in account.load_user_hub(spark, scratch).collect()] == [uid]


def test_both_merges_keep_repeated_keys_of_other_users(spark):
    ledger = spark.createDataFrame([("1", "deposit", T(2021, 1, 5), "u", Decimal(5), T(2021, 2, 6, 23))], LEDGER)
    other = ("v", dt.date(2021, 1, 1), "DAY", Decimal(1), T(2021, 1, 1))
    current = spark.createDataFrame([other, other], ROLLUP)
    few, many = (ru.refresh(ledger, current, "2021-02-07 00:00:00", broadcast_limit=n).collect() for n in (10 ** 9, 0))
    assert sorted(few) == sorted(many) and len(few) == 4


def test_second_run_keeps_what_the_first_restated(spark, scratch):
    rows = [("1", "deposit", T(2021, 1, 5), "u", Decimal(5), T(2021, 2, 6, 12)), ("2", "deposit", T(2021, 1, 5), "v", Decimal(7), T(2021, 2, 6, 20))]
    spark.createDataFrame(rows, LEDGER).write.parquet(f"{scratch}/tb_operations_source.parquet")
    spark.createDataFrame([], ROLLUP).write.parquet(f"{scratch}/tb_operations_agg.parquet")
    for hour in (13, 21):
        out = rollup.refresh_operation_rollup(spark, scratch, as_of=f"2021-02-06 {hour}:00:00", out=f"{scratch}/out")
    assert {r.user_id for r in out.collect()} == {"u", "v"}


def test_stream_without_users_returns_the_starting_table(spark, scratch):
    spark.createDataFrame([("1", "deposit", T(2021, 1, 5), None, Decimal(5), T(2021, 2, 6))], LEDGER).write.parquet(
        f"{scratch}/tb_operations_source.parquet")
    spark.createDataFrame([("v", dt.date(2021, 1, 1), "DAY", Decimal(1), T(2021, 1, 1))], ROLLUP).write.parquet(
        f"{scratch}/tb_operations_agg.parquet")
    assert [r.user_id for r in rollup.stream_operation_rollup(spark, scratch).collect()] == ["v"]


@pytest.mark.parametrize("total, reached", [("1999.99999999", 0), ("2000.00000000", 1), ("2000.00000001", 1)])
def test_threshold_is_compared_exactly(spark, monkeypatch, total, reached):
    stats = spark.createDataFrame([("x", 2, 2, Decimal(total))], "country string, deposit_count int, amount_count int, total decimal(30,8)")
    monkeypatch.setattr(analytics, "user_deposit_stats", lambda vault, by: stats)
    assert analytics.deposit_segments({}).first().user_dep_more_1000_count == reached


def test_extreme_gap_stays_exact(spark):
    pair = spark.createDataFrame([(Decimal("0.00000001"), Decimal("-100000"))], "a decimal(20,8), b decimal(20,8)")
    assert pair.select(relative_difference("a", "b").alias("gap")).first().gap == Decimal("1000000000000100.0000")


def test_vault_counts_rows_once(spark):
    made = {t: spark.createDataFrame([], s) for t, s in account.VAULT.items()}
    made["h_users"] = spark.createDataFrame([(None, None, None, None)], account.VAULT["h_users"])
    made["l_user_login"] = spark.createDataFrame([("l", "no", "no", None, None)], account.VAULT["l_user_login"])
    found = {(r.table_name, r.rule): r.violations for r in account.check_vault(made).collect() if r.violations}
    assert found == {("h_users", "not_null"): 1, ("l_user_login", "orphan"): 1}
