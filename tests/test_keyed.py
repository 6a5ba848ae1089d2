"""Tables updated by key: only touched buckets are written, versions stay whole, corrections replace rows."""

import datetime as dt
import time
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerhouse.sources import tables
from ledgerhouse.sources.keyed import GrowingStore, KeyedTable, buckets_for
from ledgerhouse.sources.schemas import LEDGER, ROLLUP

D, T = dt.date, dt.datetime


def totals(users, amount=1):
    return [(u, D(2021, 1, 1), t, Decimal(amount), T(2021, 1, 2)) for u in users for t in ("DAY", "MONTH")]


def test_an_update_writes_only_the_buckets_of_its_keys(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ROLLUP, "user_id", ("type",))
    users = [f"u{i}" for i in range(200)]
    table.replace(spark.createDataFrame(totals(users), ROLLUP), 50)
    before = table.manifest()["folders"]
    changed = spark.createDataFrame(totals(["u7", "new"], 5), ROLLUP)

    def change(current):
        return current.join(changed.select("user_id").distinct(), "user_id", "left_anti").unionByName(changed)

    assert table.update(changed, change) == 2
    after = table.manifest()["folders"]
    assert sum(before.get(b) != f for b, f in after.items()) == 2
    found = {(r.user_id, r.type): r.total_amount for r in table.read().collect()}
    assert len(found) == 402 and found["u7", "DAY"] == found["new", "MONTH"] == 5 and found["u8", "DAY"] == 1
    near = table.read(changed.where("user_id = 'u7'"))
    assert near.where("user_id = 'u7'").count() == 2 and near.count() < 60
    assert table.update(changed.limit(0), change) == 0


def test_an_unfinished_version_is_never_read(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ROLLUP, "user_id")
    assert not table.exists() and table.read().count() == 0
    table.replace(spark.createDataFrame(totals(["a"]), ROLLUP))
    changed = spark.createDataFrame(totals(["a"], 9), ROLLUP)
    broken = changed.withColumn("total_amount", F.raise_error(F.lit("stop")).cast("decimal(30,8)"))
    try:
        table.update(changed, lambda current: broken)
    except Exception as error:
        assert "stop" in str(error)
    assert {r.total_amount for r in table.read().collect()} == {1}


def test_versions_stay_in_order_when_the_clock_is_set_back(spark, scratch, monkeypatch):
    rows = spark.range(1)
    tables.publish_snapshot(spark, f"{scratch}/t", rows)
    now = time.time()
    monkeypatch.setattr(tables.time, "time", lambda: now - 3600)
    second = tables.publish_snapshot(spark, f"{scratch}/t", rows)
    assert tables.latest_snapshot(spark, f"{scratch}/t") == second


def ledger(spark, *rows):
    return spark.createDataFrame([(i, "deposit", T(2021, 1, 1), u, a, T(2021, 1, 2)) for i, u, a in rows], LEDGER)


def test_a_store_adds_ids_once_and_takes_corrections(spark, scratch):
    store = GrowingStore(spark, f"{scratch}/s", LEDGER, buckets=4)
    first = ledger(spark, ("1", "u", Decimal(1)), ("2", None, None))
    for _ in range(2):
        store.append(first)
    again = GrowingStore(spark, f"{scratch}/s", LEDGER)
    assert again.buckets == 4 and again.rows().count() == 2
    news = ledger(spark, ("1", "u", Decimal(3)), ("2", None, None), ("3", "u", Decimal(7)))
    for _ in range(2):
        again.correct(news, ["user_id", "amount"])
    assert {(r.id, r.user_id, r.amount) for r in store.read().collect()} == {("1", "u", Decimal(3)), ("2", None, None)}
    store.correct(ledger(spark, ("1", "v", Decimal(3))), ["user_id", "amount"])
    assert store.rows().count() == 4 and {r.user_id for r in store.read().collect()} == {"v", None}


def test_appends_and_reads_leave_the_store_where_it_is(spark, scratch):
    store = GrowingStore(spark, f"{scratch}/s", LEDGER, buckets=8)
    store.append(ledger(spark, *((str(i), "u", Decimal(i)) for i in range(100))))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store.read()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        new = ledger(spark, ("x", "u", None)).join(store.rows().select("id"), "id", "left_anti")
        assert new._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bucket_counts_grow_with_the_table():
    assert buckets_for(0) == 8 and buckets_for(10 ** 9) == 2000
