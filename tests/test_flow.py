"""The ledger flow over several runs: stops, repeats, breaks and corrections. All rows are made up for the tests."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from ledgerhouse.operators import reconcile as rec
from ledgerhouse.operators import vault
from ledgerhouse.plans import account, flow
from ledgerhouse.sources.keyed import GrowingStore
from ledgerhouse.sources.raw import read_table
from ledgerhouse.sources.schemas import LEDGER
from ledgerhouse.sources.tables import write_bucketed
from tests.conftest import data_root
from tests.helpers import rows_of_spark

T = dt.datetime


def row(i, hour, user="u", amount=1):
    return (str(i), "deposit", T(2021, 2, 5), user, Decimal(amount), T(2021, 2, 6, hour))


@pytest.fixture()
def folder(spark, scratch):
    rows = [row(1, 1), row(2, 3), row(3, 9), row(4, 3, None), row(5, 2, "w")]
    spark.createDataFrame(rows, LEDGER).write.parquet(f"{scratch}/tb_operations_source.parquet")
    # The copy gets row 1 late and disagrees on row 5.
    copy = [row(1, 4), *rows[1:4], row(5, 2, "w", 9)]
    spark.createDataFrame(copy, LEDGER).write.parquet(f"{scratch}/tb_operations_target.parquet")
    return scratch


def run(spark, folder, *hours, out="out"):
    table = flow.scheduled_ledger_runs(spark, folder, [T(2021, 2, 6, h) for h in hours], out=f"{folder}/{out}")
    return {(r.user_id, r.type): (r.total_amount, r.update_dttm.hour) for r in table.collect()}


def store(spark, folder):
    return sorted((r.id, r.load_dttm.hour) for r in GrowingStore(spark, f"{folder}/out/store", LEDGER).rows().collect())


def test_runs_go_on_from_each_other(spark, folder):
    assert run(spark, folder, 3) == {("u", "DAY"): (1, 3), ("u", "MONTH"): (1, 3)}
    assert run(spark, folder, 4) == {("u", "DAY"): (2, 4), ("u", "MONTH"): (2, 4)}
    assert store(spark, folder) == [("1", 4), ("2", 3), ("4", 3)]
    assert run(spark, folder, 4, 3)["u", "DAY"] == (2, 4)
    # No run for six hours, longer than the look-back.
    assert run(spark, folder, 10)["u", "MONTH"] == (3, 10)
    assert store(spark, folder) == [("1", 4), ("2", 3), ("3", 10), ("4", 3)]


@pytest.mark.parametrize("step", ["write_stage", "refresh_under", "append_segment"])
def test_a_stopped_run_can_be_repeated(spark, folder, monkeypatch, step):
    run(spark, folder, 3)

    def stop(*args, **settings):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(flow, step, stop)
        with pytest.raises(RuntimeError):
            run(spark, folder, 4)
    assert run(spark, folder, 4) == {("u", "DAY"): (2, 4), ("u", "MONTH"): (2, 4)}
    assert store(spark, folder) == [("1", 4), ("2", 3), ("4", 3)]


def test_totals_are_whole_after_a_run_that_stopped_before_them(spark, folder, monkeypatch):
    run(spark, folder, 3)

    def stop(*args, **settings):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(flow.ru, "period_totals", stop)
        with pytest.raises(RuntimeError):
            run(spark, folder, 4)
    # Row 1 was published and added up by the run at 4, which nobody repeats.
    assert run(spark, folder, 9)["u", "DAY"] == (3, 9)


def test_copies_in_buckets_are_checked_compared_and_published_without_a_shuffle(spark, folder):
    out, tracker = f"{folder}/out", spark.sparkContext.statusTracker()
    copies = [write_bucketed(t, f"{folder}/copy{i}", f"flow_copy_{uuid.uuid4().hex[:8]}", "id", 4) for i, t in enumerate(flow.ledger_pair(spark, folder))]
    kept = GrowingStore(spark, f"{out}/store", LEDGER, buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "one run")
    try:
        flow.require_unique_ids(*copies)
        stage = flow.write_stage(spark, rec.reconcile(*copies, T(2021, 2, 6, 10)), out, buckets=4)
        kept.append(flow.candidates(stage, T(2021, 2, 6, 10), 0.4))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
    assert jobs and {len(job.stageIds) for job in jobs} == {1}
    assert store(spark, folder) == [(i, 10) for i in "1234"]


def test_a_second_correction_changes_nothing(spark, scratch):
    folder = f"{data_root()}/odd"
    once = rows_of_spark(flow.correct_operational_store(spark, folder, out=scratch))
    again = rows_of_spark(flow.correct_operational_store(spark, folder, "2021-03-01 00:00:00", out=scratch))
    assert once == again and once != rows_of_spark(read_table(spark, folder, "tb_operations_ods"))


@pytest.mark.parametrize("name", account.RAW_TABLES)
def test_sound_rows_are_the_accepted_ones(spark, name):
    rows, rules = read_table(spark, f"{data_root()}/odd", name), vault.RAW_RULES[name]
    assert rows_of_spark(vault.sound(rows, rules)) == rows_of_spark(vault.accepted(vault.screen(rows, rules)))


def test_the_funnel_scans_each_table_once(spark):
    report = account.funnel_times(spark, f"{data_root()}/sf0.01")
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 4
