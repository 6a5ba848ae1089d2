"""The streaming rollup equals the batch result, including after a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerhouse.operators import rollup as ru
from ledgerhouse.plans.rollup import read_rollup
from ledgerhouse.sources.raw import read_table
from ledgerhouse.streaming.rollup_stream import run_until_caught_up
from tests.conftest import data_root
from tests.helpers import rows_of_spark


def _keys_and_totals(df):
    return rows_of_spark(df.select("user_id", "operation_date", "type", "total_amount"))


def test_stream_with_restart_equals_batch(spark, scratch):
    folder = f"{data_root()}/sf0.01"
    ledger = read_table(spark, folder, "tb_operations_source")
    start = read_table(spark, folder, "tb_operations_agg")
    cut = F.lit("2021-02-01 00:00:00").cast("timestamp_ntz")
    inbox = f"{scratch}/inbox"
    ledger.where(F.col("load_dttm") < cut).write.parquet(f"{inbox}/part=1")
    rollup_path, checkpoint = f"{scratch}/rollup", f"{scratch}/checkpoint"
    run_until_caught_up(spark, inbox, rollup_path, checkpoint, start, max_files_per_trigger=1)
    after_first = read_rollup(spark, rollup_path)
    early = ledger.where(F.col("load_dttm") < cut)
    want_first = ru.upsert(start, ru.period_totals(early), "2021-01-01 00:00:00")
    assert _keys_and_totals(after_first) == _keys_and_totals(want_first)

    # A second file arrives while the job is stopped; the restart picks up only that file.
    ledger.where(F.col("load_dttm") >= cut).write.parquet(f"{inbox}/part=2")
    run_until_caught_up(spark, inbox, rollup_path, checkpoint, start, max_files_per_trigger=1)
    final = read_rollup(spark, rollup_path)
    want = ru.upsert(start, ru.period_totals(ledger), "2021-01-01 00:00:00")
    assert _keys_and_totals(final) == _keys_and_totals(want)

    # Running again with nothing new changes nothing.
    run_until_caught_up(spark, inbox, rollup_path, checkpoint, start)
    assert rows_of_spark(read_rollup(spark, rollup_path)) == rows_of_spark(final)


def test_registered_stream_job_equals_batch_definition(spark):
    from ledgerhouse.plans.rollup import stream_operation_rollup

    folder = f"{data_root()}/odd"
    ledger = read_table(spark, folder, "tb_operations_source")
    start = read_table(spark, folder, "tb_operations_agg")
    got = stream_operation_rollup(spark, folder)
    want = ru.upsert(start, ru.period_totals(ledger), "2021-01-01 00:00:00")
    assert _keys_and_totals(got) == _keys_and_totals(want)
