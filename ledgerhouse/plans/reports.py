"""Reports and marts for analysts, sales and management, from the vault of the raw account tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.literals import as_datetime
from ledgerhouse.operators import analytics, forecast, marts
from ledgerhouse.plans.account import AS_OF, current_vault
from ledgerhouse.plans.common import materialize, output_dir, remove_own_folder, work_dir
from ledgerhouse.session import run_dir
from ledgerhouse.sources.tables import publish_snapshot


def user_account_mart(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One wide row per user for analysts: logins, deposits, withdrawals and orders; written as a table."""
    version = publish_snapshot(spark, f"{output_dir(spark, 'mart', out)}/user_accounts", marts.account_mart(current_vault(spark, folder)))
    return spark.read.parquet(f"{version}/data")


def deposit_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of registration: how many users deposit, and how much, in each later month."""
    return marts.retention_cohorts(current_vault(spark, folder, names=("l_user_login", "s_users", "s_operations")))


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: users who registered, opened a real account, deposited, and traded."""
    return marts.conversion(current_vault(spark, folder))


def monthly_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and country: new users, first-time and active depositors, money in and out, and trading users."""
    return marts.monthly_business(current_vault(spark, folder))


def ordered(report: DataFrame, order: list[Column], out: str) -> DataFrame:
    """``report`` in the given order, with ``line_no``, each row's place in it from 1.

    The sorted parts are written once. Each part's lines are then counted on from the parts before it, so only one
    count for each part meets in one place.
    """
    spark, at = report.sparkSession, F.monotonically_increasing_id()
    lines = materialize(spark, report.orderBy(*order).withColumns({"__part": F.shiftright(at, 33), "__at": at.bitwiseAND(2 ** 33 - 1)}), out)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("__part").count().select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    return lines.join(F.broadcast(starts), "__part").select((F.col("__start") + F.col("__at") + 1).alias("line_no"), *report.columns)


def read_report(spark: SparkSession, version: str, name: str) -> DataFrame:
    """A written report, in its reading order."""
    return spark.read.parquet(f"{version}/{name}").orderBy("line_no")


def export_customer_reports(spark: SparkSession, folder: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write the three customer reports in reading order; returns the lines of all three.

    Countries come with most users first (then by name, unnamed ones last), deposits by user in sequence. Each written
    report has all of its columns and its ``line_no``; ``read_report`` gives it back in order.
    """
    out, vault = output_dir(spark, "exports", out), current_vault(spark, folder, as_of)
    by_users = [F.desc("user_count"), F.asc_nulls_last("country")]
    reports = {
        "funnel_times": (analytics.funnel_times(vault, as_of), by_users),
        "deposit_segments": (analytics.deposit_segments(vault), by_users),
        "first_three_deposits": (analytics.first_n_deposits(vault), [F.asc("user_hash_key"), F.asc("dep_number")]),
    }
    work = work_dir(out)
    try:
        version = publish_snapshot(spark, f"{out}/reports", {name: ordered(rows, order, work) for name, (rows, order) in reports.items()})
    finally:
        remove_own_folder(spark, work)
    lines = [spark.read.parquet(f"{version}/{name}").withColumn("report", F.lit(name)) for name in reports]
    kinds = {"country": "string", "user_count": "bigint", "user_hash_key": "string", "dep_number": "int"}
    lines = [rows.select("report", F.col("line_no").cast("bigint"), *((F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
                                                                      for c, kind in kinds.items())) for rows in lines]
    return lines[0].unionByName(lines[1]).unionByName(lines[2])


def next_month_depositors(spark: SparkSession, folder: str, cut_off="2024-03-01 00:00:00", months: int = 3) -> DataFrame:
    """Score every user registered before ``cut_off`` by how likely they are to deposit in the month from then on.

    The model is learned from the ``months`` months before, each described by what was known when it began.
    """
    vault, cut = current_vault(spark, folder), as_datetime(cut_off)
    work = run_dir(spark, "depositors")
    known = materialize(spark, forecast.activity(vault, cut), work)
    starts = [F.add_months(F.lit(cut.date()), -k).cast("timestamp_ntz") for k in range(months + 1)]
    past = reduce(DataFrame.unionByName, (forecast.described(known, starts[k], starts[k - 1]) for k in range(1, months + 1)))
    return forecast.scored(materialize(spark, past, work), forecast.described(known, starts[0]))
