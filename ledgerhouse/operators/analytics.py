"""Customer analytics over the account vault.

* ``funnel_gaps`` / ``funnel_times`` - days from registration to first deposit and on to the
  first order, per real login of a recent user, and their means per country;
* ``user_deposit_means`` / ``deposit_segments`` - depositors per country and how many have a
  mean deposit at or above a threshold;
* ``first_n_deposits`` - each user's first n deposits across all their logins.

First events are reduced to one row per login before any join. Country groups are
aggregated partially before the shuffle, so a country holding a large share of users costs
no more than a small one; distinct user counts are planned as a two-level aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.amounts import exact_mean
from ledgerhouse.functions.literals import as_datetime

DEPOSIT = "deposit"


def first_deposits(s_operations: DataFrame) -> DataFrame:
    """``login_hash_key, first_deposit``: earliest deposit time per login."""
    return (s_operations.where(F.col("operation_type") == F.lit(DEPOSIT))
            .groupBy("login_hash_key").agg(F.min("operation_date").alias("first_deposit")))


def first_orders(s_orders: DataFrame) -> DataFrame:
    """``login_hash_key, first_order``: earliest order close time per login."""
    return s_orders.groupBy("login_hash_key").agg(F.min("order_close_date").alias("first_order"))


def cohort_start(as_of, days: int) -> dt.date:
    """Midnight of the date of ``as_of`` minus ``days`` days (inclusive lower bound)."""
    return as_datetime(as_of).date() - dt.timedelta(days=days)


def funnel_gaps(vault: dict[str, DataFrame], as_of, days: int = 90, by: str = "country") -> DataFrame:
    """Per real login with a deposit, of a user registered since the cohort start.

    ``reg_to_deposit_days`` is the calendar-day gap from registration to the first deposit,
    ``deposit_to_order_days`` from the first deposit to the first order (0 without an order);
    both may be negative.
    """
    start = cohort_start(as_of, days)
    users = (vault["s_users"].where(F.col("registration_date") >= F.lit(start.isoformat()).cast("timestamp_ntz"))
             .select("user_hash_key", "registration_date", by))
    real = vault["s_logins"].where(F.col("account_type") == F.lit("real")).select("login_hash_key")
    logins = vault["l_user_login"].select("user_hash_key", "login_hash_key").join(real, "login_hash_key", "left_semi")
    joined = (users.join(logins, "user_hash_key")
              .join(first_deposits(vault["s_operations"]), "login_hash_key")
              .join(first_orders(vault["s_orders"]), "login_hash_key", "left"))
    dep_day = F.to_date("first_deposit")
    return joined.select(
        "login_hash_key", "user_hash_key", by,
        F.datediff(dep_day, F.to_date("registration_date")).alias("reg_to_deposit_days"),
        F.coalesce(F.datediff(F.to_date("first_order"), dep_day), F.lit(0)).alias("deposit_to_order_days"),
        F.col("first_order").isNotNull().alias("has_order"))


def funnel_times(vault: dict[str, DataFrame], as_of, days: int = 90, by: str = "country") -> DataFrame:
    """Per ``by`` (a user attribute, country by default): mean of both day gaps over logins,
    and the number of distinct users."""
    gaps = funnel_gaps(vault, as_of, days, by)
    return gaps.groupBy(by).agg(
        F.avg("reg_to_deposit_days").cast("double").alias("reg_oper_date"),
        F.avg("deposit_to_order_days").cast("double").alias("oper_reg_date"),
        F.count_distinct("user_hash_key").cast("bigint").alias("user_count"))


def user_deposit_stats(vault: dict[str, DataFrame], by: str = "country") -> DataFrame:
    """Per depositing user: country, deposit rows, count and exact sum of non-NULL amounts."""
    deposits = vault["s_operations"].where(F.col("operation_type") == F.lit(DEPOSIT)).select("login_hash_key", "amount")
    # Reduce to one row per login first; only then join to users.
    per_login = deposits.groupBy("login_hash_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("amount").alias("n_amounts"), F.sum("amount").alias("total"))
    link = vault["l_user_login"].select("user_hash_key", "login_hash_key")
    per_user = per_login.join(link, "login_hash_key").groupBy("user_hash_key").agg(
        F.sum("n_rows").alias("deposit_count"), F.sum("n_amounts").alias("amount_count"),
        F.sum("total").alias("total"))
    users = vault["s_users"].select("user_hash_key", by)
    return per_user.join(users, "user_hash_key")


def user_deposit_means(vault: dict[str, DataFrame]) -> DataFrame:
    """``user_hash_key, country, deposit_count, mean_amount`` (exact, half away from zero)."""
    stats = user_deposit_stats(vault)
    return stats.select("user_hash_key", "country", F.col("deposit_count").cast("bigint"),
                        exact_mean("total", "amount_count").alias("mean_amount"))


def deposit_segments(vault: dict[str, DataFrame], threshold=1000, by: str = "country") -> DataFrame:
    """Per ``by`` (country by default): depositors, and those whose mean deposit is at least ``threshold``.

    The comparison ``sum >= threshold * count`` is exact; a user with no non-NULL amount
    has no mean and adds NULL, so a country of such users reports NULL.
    """
    stats = user_deposit_stats(vault, by)
    thr = F.lit(str(threshold)).cast("decimal(20,8)")
    flag = F.when(F.col("amount_count") > 0,
                  (F.col("total") >= thr * F.col("amount_count").cast("decimal(17,0)")).cast("int"))
    return stats.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("user_count"),
        F.sum(flag).cast("bigint").alias("user_dep_more_1000_count"))


def first_n_deposits(vault: dict[str, DataFrame], n: int = 3) -> DataFrame:
    """Each user's first ``n`` deposits over all linked logins, by time then login key.

    A user's first ``n`` deposits are among the first ``n`` of each of their logins, so the
    deposits are cut to ``n`` per login before the join to users, then to ``n`` per user.
    Both cuts are ``row_number() <= n``, planned as window group limits that keep at most
    ``n`` rows per key in each task before the shuffle, so neither a login nor a user with
    very many deposits moves them all to one task.
    """
    deposits = (vault["s_operations"].where(F.col("operation_type") == F.lit(DEPOSIT))
                .select("login_hash_key", "operation_date"))
    per_login = Window.partitionBy("login_hash_key").orderBy("operation_date")
    early = deposits.withColumn("__r", F.row_number().over(per_login)).where(F.col("__r") <= n).drop("__r")
    link = vault["l_user_login"].select("user_hash_key", "login_hash_key")
    rows = early.join(link, "login_hash_key")
    w = Window.partitionBy("user_hash_key").orderBy("operation_date", "login_hash_key")
    ranked = rows.withColumn("dep_number", F.row_number().over(w))
    return ranked.where(F.col("dep_number") <= n).select(
        "user_hash_key", "login_hash_key", "operation_date", F.col("dep_number").cast("int"))
