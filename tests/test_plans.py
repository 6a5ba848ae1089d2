"""Plan shape: no Python evaluation or cartesian products, pushed filters, bounded top-k."""

from __future__ import annotations

import pytest

from ledgerhouse.operators import analytics, rollup as ru
from ledgerhouse.plans import account, ledger, rollup
from tests.conftest import data_root

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY = [account.funnel_times, account.deposit_segments, account.first_three_deposits, account.orphan_logins,
        account.events_after_registration, account.sequences_opening_with_deposit, account.orders_after_deposit,
        account.validate_account_sources, ledger.reconcile_ledgers_full, ledger.reconciliation_summary,
        ledger.reconciliation_breaks_by_day, ledger.ledger_field_diff, rollup.restated_periods,
        rollup.rollup_drift_report, rollup.period_rollup_any_grain, rollup.touched_history,
        rollup.user_balance_history, ledger.publish_run_report]


@pytest.mark.parametrize("job", LAZY, ids=lambda f: f.__name__)
def test_no_python_or_cartesian_operators(spark, job):
    plan = _plan(job(spark, f"{data_root()}/sf0.01"))
    for name in BANNED:
        assert name not in plan


def test_first_n_deposits_limits_before_the_shuffle(spark):
    v = account.current_vault(spark, f"{data_root()}/sf0.01")
    plan = analytics.first_n_deposits(v, 3)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_touched_users_filter_reaches_the_scan(spark):
    src = ledger.read_table(spark, f"{data_root()}/sf0.01", "tb_operations_source")
    plan = _plan(ru.touched_users(src, "2021-02-07 00:00:00"))
    assert "PushedFilters: [IsNotNull(load_dttm), GreaterThanOrEqual(load_dttm" in plan
    assert "ReadSchema: struct<user_id:string,load_dttm:timestamp_ntz>" in plan


def test_bucketed_copies_reconcile_without_a_shuffle(spark, scratch):
    from ledgerhouse.operators import reconcile as rec
    from ledgerhouse.sources.tables import write_bucketed

    src, tgt = ledger.ledger_pair(spark, f"{data_root()}/sf0.01")
    a = write_bucketed(src, f"{scratch}/a", "bucket_test_a", "id", 4)
    b = write_bucketed(tgt, f"{scratch}/b", "bucket_test_b", "id", 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = rec.reconcile(a, b, "2021-02-07 00:00:00")
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert df.count() == rec.reconcile(src, tgt, "2021-02-07 00:00:00").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_refresh_with_few_touched_users_shuffles_neither_ledger_rows_nor_the_rollup(spark):
    src, cur = rollup.ledger_and_rollup(spark, f"{data_root()}/sf0.01")
    lines = [ln.strip() for ln in _plan(ru.refresh(src, cur, "2021-02-07 00:00:00")).splitlines()]
    partial = next(i for i, ln in enumerate(lines) if "HashAggregate" in ln and "partial_sum" in ln)
    semi = next(i for i, ln in enumerate(lines) if i > partial and "BroadcastHashJoin" in ln and "LeftSemi" in ln)
    # Ledger rows are filtered by the broadcast, then pre-aggregated, and only then shuffled.
    assert not any("Exchange" in ln for ln in lines[partial + 1:semi])
    # Untouched users' rollup rows pass through a broadcast anti-join straight from the scan.
    anti = next(i for i, ln in enumerate(lines) if "BroadcastHashJoin" in ln and "LeftAnti" in ln)
    scan = next(i for i, ln in enumerate(lines) if i > anti and "FileScan" in ln)
    assert not any("Exchange" in ln for ln in lines[anti + 1:scan])
