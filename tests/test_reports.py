"""Exports in order, depositor scores, and streams that stop."""

import datetime as dt
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerhouse.operators import forecast
from ledgerhouse.plans import account, reports
from ledgerhouse.sources.raw import read_table
from ledgerhouse.sources.tables import latest_snapshot
from ledgerhouse.streaming import reconcile_stream as stream
from tests.conftest import data_root
from tests.helpers import rows_of_spark


def test_exports_are_numbered_in_reading_order(spark, scratch):
    folder = f"{data_root()}/odd"
    lines = reports.export_customer_reports(spark, folder, out=scratch).collect()
    version = latest_snapshot(spark, f"{scratch}/reports")
    text = lambda r: (r.country is None, (r.country or "").encode())
    orders = {"funnel_times": lambda r: (-r.user_count, *text(r)), "deposit_segments": lambda r: (-r.user_count, *text(r)),
              "first_three_deposits": lambda r: (r.user_hash_key, r.dep_number)}
    for name, order in orders.items():
        wanted = getattr(account, name)(spark, folder)
        written = reports.read_report(spark, version, name)
        rows = written.collect()
        assert rows == sorted(rows, key=order) and [r.line_no for r in rows] == list(range(1, len(rows) + 1))
        assert rows_of_spark(written.drop("line_no")) == rows_of_spark(wanted)
        assert sorted(r.line_no for r in lines if r.report == name) == [r.line_no for r in rows]


def test_lines_are_numbered_over_many_parts(spark, scratch):
    rows = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = reports.ordered(rows, [F.asc("v")], scratch).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.line_no - r.v for r in found} == {1} and len(found) == 5000


def test_scores_see_nothing_after_the_cut_off(spark, scratch):
    folder, cut = f"{data_root()}/sf0.01", F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    for name, column in (("tb_users", None), ("tb_logins", None), ("tb_operations", "operation_date"), ("tb_orders", "order_close_date")):
        rows = read_table(spark, folder, name)
        (rows.where(F.col(column) < cut) if column else rows).write.parquet(f"{scratch}/{name}.parquet")
    whole, early = ({r.user_hash_key: r.score for r in reports.next_month_depositors(spark, f).collect()} for f in (folder, scratch))
    assert whole.keys() == early.keys() and max(abs(whole[u] - early[u]) for u in whole) < 1e-6
    assert all(0 <= s <= 1 for s in whole.values())


def test_scores_rank_better_than_the_number_of_deposits(spark):
    folder = f"{data_root()}/sf0.1"
    scores = {r.user_hash_key: r.score for r in reports.next_month_depositors(spark, folder).collect()}
    vault = account.current_vault(spark, folder, names=("l_user_login", "s_operations"))
    rows = (vault["s_operations"].where("operation_type = 'deposit'").join(vault["l_user_login"].select("user_hash_key", "login_hash_key"), "login_hash_key")
            .groupBy("user_hash_key").agg(F.count_if(F.col("operation_date") < "2024-03-01").alias("before"),
                                          F.max((F.col("operation_date") >= "2024-03-01") & (F.col("operation_date") <= "2024-04-01")).alias("after")).collect())
    before, after = {r.user_hash_key: r.before for r in rows}, {r.user_hash_key for r in rows if r.after}

    def concordance(value):
        yes, no = ([value.get(u, 0) for u in scores if (u in after) == side] for side in (True, False))
        return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))

    assert concordance(scores) > concordance(before)


def test_scores_after_an_observed_write(spark, scratch):
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{scratch}/rows")
    assert seen.get["rows"] == 5
    users = spark.range(300).select(F.col("id").cast("string").alias("user_hash_key"), *(F.rand(k).alias(name) for k, name in enumerate(forecast.FEATURES)),
                                    (F.col("id") % 3 == 0).cast("int").alias("label")).localCheckpoint()
    scores = {r.user_hash_key: r.score for r in forecast.scored(users, users).collect()}
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(VectorAssembler(inputCols=list(forecast.FEATURES), outputCol="features").transform(users))
    for r in users.collect():
        assert abs(scores[r.user_hash_key] - model.predictProbability(Vectors.dense([r[f] for f in forecast.FEATURES]))[1]) < 1e-9


def test_reconciliation_goes_on_after_a_stop(spark, scratch):
    def rows(*ids, amount=1, hour=1):
        return spark.createDataFrame([(i, "deposit", dt.datetime(2021, 1, 1), "u", Decimal(amount), dt.datetime(2021, 1, 2, hour)) for i in ids], stream.LEDGER)

    def state():
        stream.reconcile_arriving(spark, (f"{scratch}/s", None), (f"{scratch}/t", None), f"{scratch}/out", files_per_batch=1)
        return {r.id: (r.status, r.overdue) for r in stream.outcomes(spark, f"{scratch}/out", dt.timedelta(hours=2)).collect()}

    rows("1", "2", "3").coalesce(1).write.parquet(f"{scratch}/s")
    rows("1").coalesce(1).write.parquet(f"{scratch}/t")
    assert state() == {"1": ("published", False), "2": ("source_only", False), "3": ("source_only", False)}
    rows("4", hour=9).coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    assert state()["2"] == ("source_only", True)
    rows("2", hour=3).coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    rows("3", amount=5, hour=9).coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    wanted = {"1": ("published", False), "2": ("published", False), "3": ("held", True), "4": ("target_only", False)}
    assert state() == wanted == state()
    store, _ = stream.stores(spark, f"{scratch}/out")
    assert sorted(r.id for r in store.rows().collect()) == ["1", "2"]
