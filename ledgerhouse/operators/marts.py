"""Customer marts over the account vault: one row per user, cohort, country or month.

Operations and orders are first reduced to one row per login (and month where it matters), then joined to
users, so neither kind multiplies the other and a busy login sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.operators.analytics import first_deposits

Vault = dict[str, DataFrame]


def month_of(ts: str) -> Column:
    """First day of the month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def links(vault: Vault) -> DataFrame:
    """``user_hash_key, login_hash_key`` of every linked login."""
    return vault["l_user_login"].select("user_hash_key", "login_hash_key")


def account_mart(vault: Vault) -> DataFrame:
    """One row per user with counts, exact totals and first dates over all linked logins.

    Counts are 0 and totals and dates NULL where a user has nothing; rows with a NULL amount count but add nothing.
    """
    kind, money = F.col("operation_type"), []
    for name in ("deposit", "withdrawal"):
        money += [F.count_if(kind == name).alias(f"{name}_count"), F.sum(F.when(kind == name, F.col("amount"))).alias(f"{name}_total")]
    operations = vault["s_operations"].groupBy("login_hash_key").agg(
        *money, F.min(F.when(kind == "deposit", F.col("operation_date"))).alias("first_deposit_date"))
    orders = vault["s_orders"].groupBy("login_hash_key").agg(
        F.count(F.lit(1)).alias("order_count"), F.min("order_close_date").alias("first_order_date"))
    logins = (links(vault).join(vault["s_logins"].select("login_hash_key", "account_type"), "login_hash_key", "left")
              .join(operations, "login_hash_key", "left").join(orders, "login_hash_key", "left"))
    counts = ["deposit_count", "withdrawal_count", "order_count"]
    totals, dates = ["deposit_total", "withdrawal_total"], ["first_deposit_date", "first_order_date"]
    per_user = logins.groupBy("user_hash_key").agg(
        F.count(F.lit(1)).alias("login_count"), F.count_if(F.col("account_type") == "real").alias("real_login_count"),
        *(F.sum(c).alias(c) for c in counts), *(F.sum(c).cast("decimal(30,8)").alias(c) for c in totals), *(F.min(c).alias(c) for c in dates))
    users = vault["s_users"].select("user_hash_key", "country", "registration_date").join(per_user, "user_hash_key", "left")
    return users.na.fill(0, ["login_count", "real_login_count", *counts]).select(
        "user_hash_key", "country", "registration_date", "login_count", "real_login_count", "deposit_count", "deposit_total",
        "first_deposit_date", "withdrawal_count", "withdrawal_total", "order_count", "first_order_date")


def retention_cohorts(vault: Vault) -> DataFrame:
    """Per month of registration and month since: depositors and their deposits, beside the size of the cohort."""
    users = vault["s_users"].select("user_hash_key", month_of("registration_date").alias("cohort_month"))
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    monthly = (vault["s_operations"].where("operation_type = 'deposit'").groupBy("login_hash_key", month_of("operation_date").alias("month"))
               .agg(F.sum("amount").alias("total")).join(links(vault), "login_hash_key")
               .groupBy("user_hash_key", "month").agg(F.sum("total").alias("total")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = monthly.join(users, "user_hash_key").groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("depositors"), F.sum("total").cast("decimal(30,8)").alias("deposit_total"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_users", "depositors", "deposit_total")


def conversion(vault: Vault) -> DataFrame:
    """Per country how many users registered, have a real login, deposited on one, and traded after that login's first deposit."""
    orders = vault["s_orders"].groupBy("login_hash_key").agg(F.max("order_close_date").alias("last_order"))
    real = vault["s_logins"].where("account_type = 'real'").select("login_hash_key")
    logins = (links(vault).join(real, "login_hash_key", "left_semi").join(first_deposits(vault["s_operations"]), "login_hash_key", "left")
              .join(orders, "login_hash_key", "left"))
    reached = logins.groupBy("user_hash_key").agg(
        F.lit(1).alias("with_account"), F.max(F.col("first_deposit").isNotNull().cast("int")).alias("deposited"),
        F.max(F.coalesce(F.col("last_order") > F.col("first_deposit"), F.lit(False)).cast("int")).alias("traded"))
    stages = ["with_account", "deposited", "traded"]
    return vault["s_users"].select("user_hash_key", "country").join(reached, "user_hash_key", "left").groupBy("country").agg(
        F.count(F.lit(1)).alias("registered"), *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in stages))


def monthly_business(vault: Vault) -> DataFrame:
    """Per month and country: new users, first-time and active depositors, money in and out, and trading users."""
    users = vault["s_users"].select("user_hash_key", "country", month_of("registration_date").alias("registered"))
    kind = F.col("operation_type")
    money = (vault["s_operations"].where(kind.isin("deposit", "withdrawal")).groupBy("login_hash_key", month_of("operation_date").alias("month"))
             .agg(F.max((kind == "deposit").cast("int")).alias("deposited"), F.lit(0).alias("traded"),
                  *(F.sum(F.when(kind == k, F.col("amount"))).alias(f"{k}_total") for k in ("deposit", "withdrawal"))))
    orders = vault["s_orders"].groupBy("login_hash_key", month_of("order_close_date").alias("month")).agg(F.lit(0).alias("deposited"), F.lit(1).alias("traded"))
    per_user = money.unionByName(orders, allowMissingColumns=True).join(links(vault), "login_hash_key").groupBy("user_hash_key", "month").agg(
        F.max("deposited").alias("depositors"), F.max("traded").alias("traders"), F.sum("deposit_total").alias("deposit_total"),
        F.sum("withdrawal_total").alias("withdrawal_total"))
    first = per_user.where("depositors = 1").groupBy("user_hash_key").agg(F.min("month").alias("first"))
    active = (per_user.join(first, "user_hash_key", "left").join(users.select("user_hash_key", "country"), "user_hash_key")
              .withColumn("first_depositors", F.coalesce(F.col("month") == F.col("first"), F.lit(False)).cast("int")).drop("first"))
    new = users.select("country", F.col("registered").alias("month"), F.lit(1).alias("new_users"))
    counts, totals = ["new_users", "first_depositors", "depositors", "traders"], ["deposit_total", "withdrawal_total"]
    report = active.drop("user_hash_key").unionByName(new, allowMissingColumns=True).groupBy("month", "country").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts), *(F.sum(c).cast("decimal(30,8)").alias(c) for c in totals))
    return report.select("month", "country", "new_users", "first_depositors", "depositors", *totals, "traders")
