"""Generated tables obey the seed rules; fault injection hits the stated rates and bands."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerhouse.operators import generate as gen
from ledgerhouse.operators import reconcile as rec
from ledgerhouse.operators import sequences
from ledgerhouse.sources.raw import read_table
from tests.conftest import data_root
from tests.helpers import rows_of_spark

AS_OF = "2024-04-01 00:00:00"


def test_generated_account_tables_follow_the_rules(spark):
    users = gen.generate_users(spark, 400, AS_OF, 7)
    assert users.select("uid").distinct().count() == 400
    assert users.where(F.col("registration_date") > F.lit(AS_OF).cast("timestamp_ntz")).count() == 0
    assert set(r["country"] for r in users.select("country").distinct().collect()) <= set(gen.COUNTRIES)
    logins = gen.generate_logins(users, 7)
    per_user = logins.groupBy("user_uid").count()
    assert per_user.agg(F.max("count")).first()[0] <= 5
    assert logins.select("login").distinct().count() == logins.count()
    ops = sequences.clean_operations(gen.candidate_operations(users, logins, AS_OF, 7), logins, users)
    assert ops.groupBy("login", "operation_type", "operation_date").count().where("count > 1").count() == 0
    assert sequences.operations_after_registration(ops, logins, users).count() == ops.count()
    assert sequences.sequences_starting_with(ops).count() == ops.count()
    orders = gen.candidate_orders(logins, ops, AS_OF, 7)
    first_dep = sequences.first_event(ops, "login", "operation_date", F.col("operation_type") == "deposit", "d")
    early = orders.join(first_dep, "login").where(F.col("order_close_date") <= F.col("d"))
    assert early.count() == 0


def test_generation_does_not_depend_on_partitioning(spark):
    users = gen.generate_users(spark, 300, AS_OF, 11)
    a = gen.generate_logins(users.repartition(1), 11)
    b = gen.generate_logins(users.repartition(9), 11)
    assert rows_of_spark(a) == rows_of_spark(b)
    l1 = gen.generate_ledger(spark, 2000, "2020-12-10 20:00:00", "2021-02-06 20:00:00", AS_OF, 5)
    l2 = gen.generate_ledger(spark, 2000, "2020-12-10 20:00:00", "2021-02-06 20:00:00", AS_OF, 5).repartition(7)
    assert rows_of_spark(l1) == rows_of_spark(l2)


def test_drop_sample_rate_and_repeatability(spark):
    df = read_table(spark, f"{data_root()}/sf0.1", "tb_operations_target")
    n = df.count()
    kept = gen.drop_sample(df, "id", 42, 0.01)
    removed = n - kept.count()
    assert abs(removed - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert rows_of_spark(kept) == rows_of_spark(gen.drop_sample(df.repartition(5), "id", 42, 0.01))


def test_corrupt_sample_changes_only_by_band(spark):
    df = read_table(spark, f"{data_root()}/sf0.1", "tb_operations_target")
    n = df.count()
    bad = gen.corrupt_sample(df, "id", "2021-02-07 00:00:00", 42, 0.05)
    diffs = rec.reconcile_full(df, bad, "2021-02-07 00:00:00").where("status = 'differs'")
    pairs = rec.match_by_key(df, bad).where(
        "s.amount <> t.amount or s.operation_type <> t.operation_type or s.operation_date <> t.operation_date")
    assert diffs.count() == pairs.count() > 0
    a = F.col("s.amount")
    wrong = pairs.where(
        ((F.col("s.amount") != F.col("t.amount")) & ~(a < 500))
        | ((F.col("s.operation_type") != F.col("t.operation_type")) & ~(a.between(500, 1500) & (F.col("t.operation_type") == "trade")))
        | ((F.col("s.operation_date") != F.col("t.operation_date")) & ~a.between(1000, 3000)))
    assert wrong.count() == 0
    picked = df.where(gen.uniform_draw(F.col("id"), 42, "corrupt") < 0.05).count()
    assert abs(picked - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)


def test_bucket_count():
    assert [gen.bucket_count(n) for n in (0, 999_999, 9_000_000, 10**9)] == [1, 1, 9, 100]


def test_generated_ledger_pair_has_the_injected_faults(spark, scratch):
    from ledgerhouse.plans.ledger import generate_ledger_pair

    folder = f"{data_root()}/sf0.01"
    delivered = read_table(spark, folder, "tb_operations_source")
    pair = generate_ledger_pair(spark, folder, out=scratch)
    src = pair.where("side = 'source'").drop("side")
    tgt = pair.where("side = 'target'").drop("side")
    n = delivered.count()
    assert src.count() == n and src.select("id").distinct().count() == n
    lo, hi = delivered.agg(F.min("operation_date"), F.max("operation_date")).first()
    assert src.where((F.col("operation_date") < lo) | (F.col("operation_date") > hi)).count() == 0
    missing = rec.presence(src, tgt).where("side = 'source_only'").count()
    assert abs(missing - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert rec.presence(src, tgt).where("side = 'target_only'").count() == 0
    assert rec.field_differences(src, tgt).count() > 0


def test_country_shares_follow_the_chained_draws(spark):
    n = 20000
    users = gen.generate_users(spark, n, AS_OF, 3)
    counts = {r["country"]: r["count"] for r in users.groupBy("country").count().collect()}
    remaining = 1.0
    for i, name in enumerate(gen.COUNTRIES):
        p = remaining * ((i + 1) / 10 if i < len(gen.COUNTRIES) - 1 else 1.0)
        remaining -= p
        got = counts.get(name, 0)
        assert abs(got - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1, (name, got, n * p)
