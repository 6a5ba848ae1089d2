"""A key that holds half of all rows is split over several tasks when rows meet a summary of their keys."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerhouse.operators import rollup as ru
from ledgerhouse.operators import sequences, vault
from ledgerhouse.sources.schemas import ROLLUP

#: Make the small test rows behave like large ones: nothing is broadcast, and no partitions are put together.
SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture()
def skewed(spark):
    """Operations of which half belong to one login and user."""
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    n = F.col("id")
    who = F.when(n % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), n % 997))
    yield spark.range(0, 60_000, 1, 8).select(
        n.cast("string").alias("id"), F.lit("deposit").alias("operation_type"),
        F.expr("timestamp_ntz'2021-02-01 00:00:00' + make_dt_interval(0, 0, 0, id)").alias("operation_date"),
        who.alias("login"), who.alias("user_id"), n.cast("decimal(20,8)").alias("amount"),
        F.expr("timestamp_ntz'2021-02-06 23:00:00'").alias("load_dttm"))
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def screened(df):
    rows = df.select("login", "operation_type", F.lit(F.expr("timestamp_ntz'2021-02-01 00:00:00'")).alias("operation_date"), "amount")
    return vault.screen(rows, vault.RAW_RULES["tb_operations"])


@pytest.mark.parametrize("job", [
    lambda df: sequences.sequences_starting_with(df),
    lambda df: sequences.events_after(df, df.groupBy("login").agg(F.min("operation_date").alias("registered"))),
    lambda df: ru.touched_history(df, "2021-02-07 00:00:00", broadcast_limit=0),
    lambda df: ru.replay_schedule(df, df.sparkSession.createDataFrame([], ROLLUP), ["2021-02-07 00:00:00"], broadcast_limit=0),
    screened,
], ids=["opening", "after", "history", "schedule", "screen"])
def test_frequent_key_is_split(skewed, job):
    assert "skew=true" in final_plan(job(skewed))
