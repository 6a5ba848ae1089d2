"""Cleaning of raw candidate operations and orders.

These are the rules the seed step applies before data enters the warehouse:

* ``events_after``            - drop events not strictly later than the owner's registration;
* ``sequences_starting_with`` - drop a login's whole history unless it opens with a deposit;
* ``collapse_duplicates``     - one row per (login, type, time), keeping the smallest amount;
* ``events_after_bound``      - orders closed after the login's first deposit (or registration).

Every per-login summary is a grouped aggregate (partially aggregated before the shuffle) and
is joined back to the rows by ``join_summary``, so adaptive execution can split a login that
holds a large share of all rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import join_summary


def owner_registration(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Per login: the earliest non-NULL registration of the users owning it (``login, registered``)."""
    owners = logins.select("login", F.col("user_uid").alias("uid")).where(F.col("uid").isNotNull())
    regs = users.select("uid", "registration_date").where(F.col("registration_date").isNotNull())
    # Pre-aggregate users per uid so that repeated user rows do not multiply the join.
    regs = regs.groupBy("uid").agg(F.min("registration_date").alias("registration_date"))
    return (owners.join(regs, "uid")
            .groupBy("login").agg(F.min("registration_date").alias("registered")))


def events_after(events: DataFrame, anchors: DataFrame, key: str = "login", ts: str = "operation_date",
                 anchor_ts: str = "registered") -> DataFrame:
    """Rows of ``events`` strictly later than their key's anchor time.

    ``anchors`` holds one row per key. Rows without an anchor are dropped; the rows kept
    appear exactly as often as in the input.
    """
    joined = join_summary(events, anchors.select(key, F.col(anchor_ts).alias("__anchor")), key)
    return joined.where(F.col(ts) > F.col("__anchor")).select(*events.columns)


def operations_after_registration(operations: DataFrame, logins: DataFrame, users: DataFrame) -> DataFrame:
    """Operations strictly later than the registration of at least one owner of their login."""
    return events_after(operations, owner_registration(logins, users))


def sequences_starting_with(df: DataFrame, key: str = "login", ts: str = "operation_date",
                            kind: str = "operation_type", first: str = "deposit") -> DataFrame:
    """Keep all rows of a key whose earliest instant holds at least one ``first`` row.

    ``min(struct(ts, kind <> first))`` finds, per key, the earliest time and whether a
    ``first`` row is among the rows at that time (``false`` sorts before ``true``), in one
    partially aggregated pass. Text is compared exactly as stored.
    """
    opening = (df.groupBy(key)
               .agg(F.min(F.struct(F.col(ts).alias("t"), (F.col(kind) != F.lit(first)).alias("other"))).alias("o"))
               .where(~F.col("o.other"))
               .select(key))
    return join_summary(df, opening, key, "left_semi").select(*df.columns)


def collapse_duplicates(df: DataFrame, keys: Sequence[str] = ("login", "operation_type", "operation_date"),
                        value: str = "amount") -> DataFrame:
    """One row per key with the smallest non-NULL ``value`` (NULL if all are NULL)."""
    keys = list(keys)
    out = df.groupBy(*keys).agg(F.min(value).alias(value))
    return out.select(*df.columns)


def clean_operations(operations: DataFrame, logins: DataFrame, users: DataFrame) -> DataFrame:
    """The three cleaning steps in order: after registration, opening deposit, collapsed keys."""
    step1 = operations_after_registration(operations, logins, users)
    step2 = sequences_starting_with(step1)
    return collapse_duplicates(step2)


def first_event(df: DataFrame, key: str, ts: str, where=None, alias: str | None = None) -> DataFrame:
    """Earliest ``ts`` per ``key``, optionally over the rows matching ``where``."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(key).agg(F.min(ts).alias(alias or f"first_{ts}"))


def order_bounds(operations: DataFrame, logins: DataFrame, users: DataFrame) -> DataFrame:
    """Per login: its first deposit time, or else its owners' earliest registration."""
    first_dep = first_event(operations, "login", "operation_date",
                            F.col("operation_type") == F.lit("deposit"), "first_deposit")
    regs = owner_registration(logins, users)
    both = first_dep.join(regs, "login", "full")
    return both.select("login", F.coalesce("first_deposit", "registered").alias("bound")).where(
        F.col("bound").isNotNull())


def events_after_bound(orders: DataFrame, bounds: DataFrame, key: str = "login",
                       ts: str = "order_close_date") -> DataFrame:
    """Distinct ``(key, ts)`` rows of ``orders`` strictly later than the key's bound."""
    distinct_orders = orders.select(key, ts).distinct()
    joined = join_summary(distinct_orders, bounds.select(key, "bound"), key)
    return joined.where(F.col(ts) > F.col("bound")).select(key, ts)


def orders_after_deposit(orders: DataFrame, operations: DataFrame, logins: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct orders closed after the login's first deposit, or its owners' registration."""
    return events_after_bound(orders, order_bounds(operations, logins, users))


def after_recent_deposits(ledger: DataFrame, window: dt.timedelta) -> DataFrame:
    """Withdrawals whose user deposited within ``window`` before, with those deposits' count, exact total and latest time.

    A deposit exactly ``window`` earlier counts, one at the withdrawal's own time doesn't. Each withdrawal asks twice
    how much its user had deposited so far, now and at the window's start; the difference is what came in between.
    Users are divided by spans of time at least as long as the window, with deposits also seen in the next
    span, so that a very busy user isn't one task's work.
    """
    days = max(1, -(-window // dt.timedelta(days=1)))
    span = F.floor(F.datediff(F.to_date("operation_date"), F.lit(dt.date(1970, 1, 1))) / days)
    rows = ledger.where(F.col("user_id").isNotNull()).withColumn("span", span)
    own = F.struct("id", "operation_date", "amount")
    moments = F.array(F.struct(F.col("operation_date").alias("at"), F.lit(1).alias("sign")),
                      F.struct((F.col("operation_date") - F.lit(window)).alias("at"), F.lit(-1).alias("sign")))
    asked = rows.where("operation_type = 'withdrawal'").select("user_id", "span", own.alias("row"), F.inline(moments))
    deposits = rows.where("operation_type = 'deposit'").select(
        "user_id", F.explode(F.array(F.col("span"), F.col("span") + 1)).alias("span"), F.col("operation_date").alias("at"),
        F.lit(0).alias("sign"), F.col("operation_date").alias("deposited"), F.col("amount").alias("money"))
    # At one moment questions come first: they have a sign, deposits have none.
    so_far = Window.partitionBy("user_id", "span").orderBy("at", F.desc(F.abs("sign"))).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = asked.unionByName(deposits, allowMissingColumns=True).select(
        "user_id", "span", "row", "sign", F.count("deposited").over(so_far).alias("n"), F.count("money").over(so_far).alias("n_money"),
        F.coalesce(F.sum("money").over(so_far), F.lit(0)).alias("total"), F.max("deposited").over(so_far).alias("latest"))
    sign = F.col("sign")
    found = counted.where("sign <> 0").groupBy("user_id", "span", "row").agg(
        F.sum(sign * F.col("n")).alias("deposit_count"), F.sum(sign * F.col("n_money")).alias("n_money"),
        F.sum(F.when(sign > 0, F.col("total")).otherwise(-F.col("total"))).alias("total"), F.max("latest").alias("last_deposit_date"))
    return found.where("deposit_count > 0").select(
        "row.id", "user_id", "row.operation_date", "row.amount", "deposit_count",
        F.when(F.col("n_money") > 0, F.col("total")).cast("decimal(30,8)").alias("deposit_total"), "last_deposit_date")
