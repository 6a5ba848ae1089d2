"""Vault load, customer analytics and sequence cleaning on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerhouse.operators import analytics, sequences, vault
from ledgerhouse.plans import account
from ledgerhouse.sources.schemas import LOGINS, OPERATIONS, ORDERS, USERS
from ledgerhouse.sources.tables import latest_snapshot, publish_snapshot

T = dt.datetime
AS_OF = "2024-04-01 00:00:00"


def _users(spark, rows):
    return spark.createDataFrame(rows, USERS)


@pytest.fixture()
def scenario(spark):
    """Four made-up users, their logins, deposits and orders (dates in 2024)."""
    users = _users(spark, [
        ("a", T(2024, 1, 2), "Cyprus"), ("b", T(2024, 2, 1, 23, 59), "Cyprus"),
        ("c", T(2024, 1, 1, 23, 59, 59), "Kenya"), ("d", T(2024, 3, 1, 9), "Kenya")])
    logins = spark.createDataFrame([("a", "a1", "real"), ("a", "a2", "real"), ("b", "b1", "real"),
                                    ("b", "b2", "demo"), ("c", "c1", "real"), ("d", "d1", "real")], LOGINS)
    D = Decimal
    ops = spark.createDataFrame([
        ("deposit", T(2024, 1, 4, 10), "a1", D("1500")), ("deposit", T(2024, 1, 5, 10), "a1", D("500")),
        ("deposit", T(2024, 1, 5, 10), "a2", D("1000")), ("deposit", T(2024, 1, 20, 10), "a2", D("1000")),
        ("deposit", T(2024, 2, 2, 0, 1), "b1", D("200")), ("deposit", T(2024, 2, 3, 9), "b2", D("400")),
        ("deposit", T(2024, 1, 10, 9), "c1", D("3000")), ("withdrawal", T(2024, 3, 2), "d1", D("50"))], OPERATIONS)
    orders = spark.createDataFrame([("a1", T(2024, 1, 9, 12)), ("b1", T(2024, 2, 1, 23, 59, 30))], ORDERS)
    v = vault.build_tables({"tb_users": users, "tb_logins": logins, "tb_operations": ops, "tb_orders": orders}, AS_OF)
    return v


def test_funnel_times(scenario):
    rows = analytics.funnel_times(scenario, AS_OF).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["country"] == "Cyprus" and r["user_count"] == 2
    assert r["reg_oper_date"] == pytest.approx(2.0)
    assert r["oper_reg_date"] == pytest.approx(4 / 3)


def test_funnel_gaps_keep_zero_and_negative_days(scenario):
    gaps = {r["login_hash_key"]: r for r in analytics.funnel_gaps(scenario, AS_OF).collect()}
    assert len(gaps) == 3
    by_days = sorted((r["reg_to_deposit_days"], r["deposit_to_order_days"], r["has_order"]) for r in gaps.values())
    assert by_days == [(1, -1, True), (2, 5, True), (3, 0, False)]


def test_deposit_segments_threshold_is_inclusive(scenario):
    rows = {r["country"]: (r["user_count"], r["user_dep_more_1000_count"])
            for r in analytics.deposit_segments(scenario).collect()}
    assert rows == {"Cyprus": (2, 1), "Kenya": (1, 1)}


def test_first_n_deposits_breaks_ties_by_login_key(spark, scenario):
    rows = analytics.first_n_deposits(scenario, 3).collect()
    assert len(rows) == 6
    a = sorted([r for r in rows if r["dep_number"] in (2, 3) and r["operation_date"] == T(2024, 1, 5, 10)],
               key=lambda r: r["dep_number"])
    assert len(a) == 2 and a[0]["login_hash_key"] < a[1]["login_hash_key"]


def test_user_mean_deposit(scenario):
    rows = {r["deposit_count"]: r["mean_amount"] for r in analytics.user_deposit_means(scenario).collect()}
    assert rows[4] == Decimal("1000.00000000")  # user a: 1500, 500, 1000, 1000


def test_screen_quarantines_and_accepts(spark):
    # Made-up users for the test.
    users = _users(spark, [
        ("u1", T(2024, 1, 1), "Kenya"), ("u1", T(2024, 1, 1), "Kenya"),  # exact repeat: once
        ("u2", T(2024, 1, 1), "Kenya"), ("u2", T(2024, 1, 2), "Peru"),   # conflicting versions
        ("u3", None, "Kenya"),                                             # null registration
        (None, T(2024, 1, 1), "Kenya"),                                    # null key
        ("u4", T(2024, 1, 1), "x" * 129)])                                 # too long country
    s = vault.screen(users, vault.RAW_RULES["tb_users"])
    rules = sorted((str(r["uid"]), str(r["__rule"])) for r in s.collect())
    assert rules == sorted([("u1", "None"), ("u2", "conflicting_key"), ("u2", "conflicting_key"),
                            ("u3", "null_registration_date"), ("None", "null_key"), ("u4", "too_long_country")])
    q = vault.rejected(s, "tb_users").collect()
    assert len(q) == 5 and all(r["table_name"] == "tb_users" for r in q)


def test_orphan_login_gets_hub_and_satellite_but_no_link(spark):
    users = _users(spark, [("u1", T(2024, 1, 1), "Kenya")])
    logins = spark.createDataFrame([("u1", "l1", "real"), ("ghost", "l2", "demo"), (None, "l3", "real"),
                                    ("u1", "l" * 37, "real")], LOGINS)
    ok = vault.accepted(vault.screen(logins, vault.RAW_RULES["tb_logins"]))
    v = vault.build_tables({"tb_users": users, "tb_logins": ok, "tb_operations": spark.createDataFrame([], OPERATIONS),
                            "tb_orders": spark.createDataFrame([], ORDERS)}, AS_OF)
    assert {r["login"] for r in v["h_logins"].collect()} == {"l1", "l2", "l3"}
    assert v["s_logins"].count() == 3 and v["l_user_login"].count() == 1
    orphans = {r["login"]: r["reason"] for r in vault.orphan_logins(ok, users).collect()}
    assert orphans == {"l2": "unknown_user", "l3": "null_user"}


def test_events_after_registration_drops_the_same_instant(spark):
    users = _users(spark, [("u", T(2024, 1, 1, 12), "Kenya")])
    logins = spark.createDataFrame([("u", "l", "real")], LOGINS)
    ops = spark.createDataFrame([("deposit", T(2024, 1, 1, 12), "l", Decimal(1)),
                                 ("deposit", T(2024, 1, 1, 12, 0, 1), "l", Decimal(2)),
                                 ("deposit", T(2024, 1, 1, 12, 0, 1), "l", Decimal(2)),
                                 ("deposit", T(2024, 1, 2), "unknown", Decimal(3))], OPERATIONS)
    got = sequences.operations_after_registration(ops, logins, users).collect()
    assert [r["amount"] for r in got] == [Decimal(2), Decimal(2)]


@pytest.mark.parametrize("kinds, kept", [
    (["deposit", "withdrawal"], 2),
    (["withdrawal", "deposit", "deposit"], 0),
    (["deposit|withdrawal"], 2),
    (["Deposit", "deposit"], 0),
])
def test_sequences_starting_with_deposit(spark, kinds, kept):
    rows, t = [], T(2024, 1, 1)
    for i, k in enumerate(kinds):
        for kind in k.split("|"):
            rows.append((kind, t + dt.timedelta(hours=i), "l", Decimal(1)))
    df = spark.createDataFrame(rows, OPERATIONS)
    assert sequences.sequences_starting_with(df).count() == kept


def test_collapse_keeps_smallest_non_null_amount(spark):
    df = spark.createDataFrame([("deposit", T(2024, 1, 1), "l", Decimal(7)), ("deposit", T(2024, 1, 1), "l", Decimal(3)),
                                ("deposit", T(2024, 1, 1), "l", None), ("deposit", T(2024, 1, 2), "l", None)], OPERATIONS)
    got = sorted((r["operation_date"], r["amount"]) for r in sequences.collapse_duplicates(df).collect())
    assert got == [(T(2024, 1, 1), Decimal(3)), (T(2024, 1, 2), None)]


def test_orders_after_first_deposit_or_registration(spark):
    users = _users(spark, [("u", T(2024, 1, 1), "Kenya")])
    logins = spark.createDataFrame([("u", "l", "real"), ("u", "m", "demo")], LOGINS)
    ops = spark.createDataFrame([("deposit", T(2024, 1, 2), "l", Decimal(1)), ("deposit", T(2024, 1, 6), "l", Decimal(1))],
                                OPERATIONS)
    orders = spark.createDataFrame([("l", T(2024, 1, d)) for d in (1, 2, 4, 8, 8)] + [("m", T(2023, 12, 31)),
                                                                                      ("m", T(2024, 1, 3))], ORDERS)
    got = sorted((r["login"], r["order_close_date"].day) for r in
                 sequences.orders_after_deposit(orders, ops, logins, users).collect())
    assert got == [("l", 4), ("l", 8), ("m", 3)]


def test_failed_vault_write_commits_nothing(spark, scratch):
    good = spark.range(3).select(F.col("id").alias("x"))
    first = publish_snapshot(spark, f"{scratch}/vault", {"h_users": good})
    bad = spark.range(3).select(F.expr("cast('not a number' as int)").alias("x"))  # fails under ANSI mode
    with pytest.raises(Exception):
        publish_snapshot(spark, f"{scratch}/vault", {"h_users": good, "h_logins": bad})
    assert latest_snapshot(spark, f"{scratch}/vault") == first


def test_build_vault_rejects_bad_rows_and_passes_checks(spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/odd"
    counts = {r["table_name"]: r["row_count"] for r in account.build_vault(spark, folder).collect()}
    assert set(counts) == set(vault.VAULT_TABLES)
    checks = account.validate_vault(spark, folder).collect()
    assert len(checks) == 28 and all(r["violations"] == 0 for r in checks)


def test_quarantine_summary_counts_rejected_rows(spark):
    from collections import Counter

    from tests.conftest import data_root

    folder = f"{data_root()}/odd"
    summary = {(r["table_name"], r["rule"]): r["rows"] for r in account.vault_quarantine_summary(spark, folder).collect()}
    brute = Counter()
    for table, df in account.screened_sources(account.raw_sources(spark, folder)).items():
        for r in vault.rejected(df, table).collect():
            brute[(r["table_name"], r["rule"])] += 1
    assert summary == dict(brute)
    assert summary.get(("tb_users", "conflicting_key"), 0) > 0


def test_check_constraints_counts_each_rule(spark):
    from ledgerhouse.operators import quality

    # Made-up rows breaking one rule each.
    users = _users(spark, [("u1", T(2024, 1, 1), "Kenya"), ("u1", T(2024, 1, 2), "Kenya"), ("u2", None, "Kenya")])
    logins = spark.createDataFrame([("u1", "l" * 37, "real"), ("u1", "ok", "demo")], LOGINS)
    got = {(r["table_name"], r["rule"], r["column"]): r["violations"] for r in
           quality.check_constraints(users, "tb_users", unique=["uid"], not_null=["uid", "registration_date"]).unionByName(
               quality.check_constraints(logins, "tb_logins", unique=["login"], max_len={"login": 36})).collect()}
    assert got == {("tb_users", "duplicate_key", "uid"): 1, ("tb_users", "not_null", "uid"): 0,
                   ("tb_users", "not_null", "registration_date"): 1, ("tb_logins", "duplicate_key", "login"): 0,
                   ("tb_logins", "too_long", "login"): 1}
