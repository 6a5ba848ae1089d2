"""The command-line runner finds jobs by name and saves their result."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerhouse.__main__ import find_job, main
from ledgerhouse.plans import account
from ledgerhouse.sources.tables import latest_snapshot, write_bucketed
from tests.conftest import data_root


def test_find_job():
    assert find_job("build_vault") is account.build_vault
    with pytest.raises(SystemExit):
        find_job("read_table")
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_main_saves_the_result(spark, scratch):
    out = f"{scratch}/first_orders"
    assert main(["first_order_per_login", f"{data_root()}/sf0.001", "--save", out]) == 0
    saved = spark.read.parquet(out)
    assert saved.count() == account.first_order_per_login(spark, f"{data_root()}/sf0.001").count()


def test_settings_reach_the_job(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    settings = ["--as-of", "2021-02-06 12:00:00", "--look-back", "1.5", "--grains", "WEEK", "--out", f"{scratch}/out"]
    assert main(["refresh_operation_rollup", folder, "--save", f"{scratch}/saved", *settings]) == 0
    noon = dt.datetime(2021, 2, 6, 12)
    assert {r.type for r in spark.read.parquet(f"{scratch}/saved").where(F.col("update_dttm") == F.lit(noon)).collect()} <= {"WEEK"}
    assert latest_snapshot(spark, f"{scratch}/out/rollup")
    with pytest.raises(SystemExit):
        main(["build_vault", folder, "--tolerance", "1"])


def test_files_follow_buckets_and_not_tasks(spark, scratch):
    write_bucketed(spark.range(0, 5000, 1, 6), f"{scratch}/t", f"few_files_{uuid.uuid4().hex[:8]}", "id", 4)
    assert len(list(Path(scratch, "t").glob("part-*"))) <= 4
