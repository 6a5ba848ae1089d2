"""Reconciliation of two ledger copies on hand-built pairs, and its properties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerhouse.operators import reconcile as rec
from ledgerhouse.plans import ledger as jobs
from ledgerhouse.sources.schemas import LEDGER
from ledgerhouse.sources.tables import read_segments
from tests.conftest import data_root

T = dt.datetime(2021, 1, 10, 12)
AS_OF = "2021-02-07 00:00:00"
D = Decimal

# Made-up ledger pairs for the test.
# (case, source (type, date, amount, user), target, tolerance, diff fields, strict, tolerant)
CASES = [
    ("identical", ("deposit", T, "100", "u"), ("deposit", T, "100", "u"), "0.0000", [], True, True),
    ("near", ("deposit", T, "1000", "u"), ("deposit", T, "1001", "u"), "0.0999", ["amount"], False, True),
    ("edge", ("deposit", T, "1000", "u"), ("deposit", T, "996", "u"), "0.4000", ["amount"], False, False),
    ("far", ("deposit", T, "100", "u"), ("deposit", T, "2000", "u"), "95.0000", ["amount"], False, False),
    ("zero", ("deposit", T, "0", "u"), ("deposit", T, "50", "u"), "100.0000", ["amount"], False, False),
    ("negative", ("deposit", T, "-100", "u"), ("deposit", T, "-50", "u"), "-100.0000", ["amount"], False, False),
    ("signs", ("deposit", T, "-50", "u"), ("deposit", T, "100", "u"), "150.0000", ["amount"], False, False),
    ("one_null", ("deposit", T, "100", "u"), ("deposit", T, None, "u"), "0.0000", [], True, True),
    ("two_null", ("deposit", T, None, "u"), ("deposit", T, None, "u"), None, [], False, False),
    ("zeros", ("deposit", T, "0", "u"), ("deposit", T, "0", "u"), "0.0000", [], True, True),
    ("zero_neg", ("deposit", T, "0", "u"), ("deposit", T, "-5", "u"), None, ["amount"], False, False),
    ("retyped", ("deposit", T, "100", "u"), ("trade", T, "100", "u"), "0.0000", ["operation_type"], False, False),
    ("moved", ("deposit", T, "100", "u"), ("deposit", T + dt.timedelta(microseconds=1), "100", "u"), "0.0000",
     ["operation_date"], False, False),
    ("user", ("deposit", T, "100", "u"), ("deposit", T, "100", "v"), "0.0000", [], True, True),
]


def _side(spark, rows):
    data = [(i, t, d, u, None if a is None else D(a), T) for i, (t, d, a, u) in rows]
    return spark.createDataFrame(data, LEDGER)


@pytest.fixture()
def pair(spark):
    src = _side(spark, [(c[0], c[1]) for c in CASES] + [("source_only", ("deposit", T, "1", "u"))])
    tgt = _side(spark, [(c[0], c[2]) for c in CASES] + [("target_only", ("deposit", T, "1", "u"))])
    return src, tgt


def test_hand_cases(pair):
    src, tgt = pair
    got = {r["id"]: r for r in rec.reconcile(src, tgt, AS_OF).collect()}
    assert set(got) == {c[0] for c in CASES}
    strict = {r["id"] for r in rec.publishable(rec.reconcile(src, tgt, AS_OF)).collect()}
    tolerant = {r["id"] for r in rec.publishable(rec.reconcile(src, tgt, AS_OF), mode="tolerant").collect()}
    for case, _, _, tol, fields, s_ok, t_ok in CASES:
        r = got[case]
        assert r["tolerance"] == (None if tol is None else D(tol)), case
        set_fields = [f for f in ("operation_type", "operation_date", "amount") if r["diff"][f] is not None]
        assert set_fields == fields, case
        assert (case in strict) == s_ok, case
        assert (case in tolerant) == t_ok, case
        assert r["load_dttm"] == dt.datetime(2021, 2, 7)


def test_diff_holds_source_then_target(pair):
    src, tgt = pair
    r = {x["id"]: x for x in rec.reconcile(src, tgt, AS_OF).collect()}
    assert r["far"]["diff"]["amount"] == [D("100"), D("2000")]
    assert r["retyped"]["diff"]["operation_type"] == ["deposit", "trade"]


def test_null_safe_diff_counts_null_against_value(pair):
    src, tgt = pair
    r = {x["id"]: x for x in rec.reconcile(src, tgt, AS_OF, null_safe=True).collect()}
    assert r["one_null"]["diff"]["amount"] == [D("100"), None]
    assert r["two_null"]["diff"]["amount"] is None


def test_full_status_and_summary(pair):
    src, tgt = pair
    full = {r["id"]: r["status"] for r in rec.reconcile_full(src, tgt, AS_OF).collect()}
    assert full["source_only"] == "source_only" and full["target_only"] == "target_only"
    assert full["identical"] == "equal" and full["near"] == "differs"
    summary = {r["status"]: r for r in rec.outcome_summary(rec.reconcile_full(src, tgt, AS_OF)).collect()}
    assert summary["equal"]["ids"] == 5 and summary["equal"]["publishable"] == 4
    assert summary["differs"]["amount_diffs"] == 7 and summary["source_only"]["ids"] == 1


def test_reconciling_a_copy_with_itself_finds_nothing(spark):
    src = jobs.ledger_pair(spark, f"{data_root()}/sf0.01")[0]
    diffs = rec.field_differences(src, src).count()
    assert diffs == 0
    assert rec.presence(src, src).count() == 0


def test_run_is_idempotent_and_keeps_store_rows(spark, scratch):
    folder = f"{data_root()}/sf0.01"
    store = jobs.run_reconciliation(spark, folder, scratch)
    first = read_segments(spark, store, LEDGER)
    n1 = first.count()
    jobs.run_reconciliation(spark, folder, scratch)
    second = read_segments(spark, store, LEDGER)
    assert second.count() == n1
    assert second.select("id").distinct().count() == n1
    ods = jobs.read_table(spark, folder, "tb_operations_ods")
    assert ods.subtract(second).count() == 0


def test_duplicate_ids_fail_before_writing(spark):
    rows = _side(spark, [("x", ("deposit", T, "1", "u")), ("x", ("deposit", T, "2", "u"))])
    with pytest.raises(ValueError):
        jobs.require_unique_ids(rows, rows)


def test_run_report_agrees_with_the_publishing_job(spark, scratch):
    folder = f"{data_root()}/odd"
    report = {r["outcome"]: r["ids"] for r in jobs.publish_run_report(spark, folder).collect()}
    appended = jobs.publish_reconciled_operations(spark, folder, out=scratch).count()
    assert report["appended"] == appended
    src, tgt = jobs.ledger_pair(spark, folder)
    ids = src.select("id").union(tgt.select("id")).distinct().count()
    assert sum(report.values()) == ids


def test_reconciliation_finds_exactly_the_injected_faults(spark):
    from pyspark.sql import functions as F

    from ledgerhouse.operators import generate as gen

    base = jobs.read_table(spark, f"{data_root()}/sf0.1", "tb_operations_source")
    copy = gen.corrupt_sample(gen.drop_sample(base, "id", 7, 0.02), "id", AS_OF, 7, 0.05)
    found = {r["id"] for r in rec.field_differences(base, copy).collect()}
    altered = gen.corrupt_sample(base, "id", AS_OF, 7, 0.05)
    changed = rec.field_differences(base, altered).select("id")
    kept = gen.drop_sample(base, "id", 7, 0.02).select("id")
    expected = {r["id"] for r in changed.join(kept, "id", "left_semi").collect()}
    assert found == expected and len(found) > 0
    missing = {r["id"] for r in rec.presence(base, copy).where(F.col("side") == "source_only").collect()}
    dropped = {r["id"] for r in base.join(kept, "id", "left_anti").collect()}
    assert missing == dropped


def test_results_do_not_depend_on_shuffle_partitions(spark):
    from tests.helpers import rows_of_spark

    folder = f"{data_root()}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((rows_of_spark(jobs.reconcile_ledgers_full(spark, folder)),
                            rows_of_spark(jobs.reconciliation_summary(spark, folder))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_run_over_bucketed_catalog_copies_equals_file_run(spark, scratch):
    from ledgerhouse.sources.tables import write_bucketed
    from tests.helpers import rows_of_spark

    folder = f"{data_root()}/sf0.01"
    src, tgt = jobs.ledger_pair(spark, folder)
    write_bucketed(src, f"{scratch}/s", "run_test_source", "id", 4)
    write_bucketed(tgt, f"{scratch}/t", "run_test_target", "id", 4)
    a = jobs.reconciliation_run(spark, folder, out=f"{scratch}/a", source_table="run_test_source",
                                target_table="run_test_target")
    b = jobs.reconciliation_run(spark, folder, out=f"{scratch}/b")
    assert rows_of_spark(a) == rows_of_spark(b)
