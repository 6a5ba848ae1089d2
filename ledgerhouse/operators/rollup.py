"""Per-user period totals of the ledger, kept current incrementally.

A run finds the users with a row loaded within the look-back, recomputes all of their
periods from their whole history (late rows restate old periods; there is no watermark),
and merges the new totals into the rollup by key. Other rows of the rollup are kept.

Plan shape, chosen for a large skewed ledger (one user may hold a big share of all rows):

* touched users come from a scan filtered on ``load_dttm`` (pushed into the Parquet reader);
* if they are provably at most ``broadcast_limit`` - the count of recently loaded rows, which
  needs no shuffle, bounds them - they are broadcast and the ledger is filtered before
  aggregation, with no shuffle of ledger rows;
* otherwise every user's totals are aggregated first (partial aggregation before the
  shuffle bounds what one user sends) and only the aggregates are joined to the users;
* all grains come from one aggregate over ``(user, period, grain)`` rows;
* with few touched users only their rows of the rollup are merged (a full outer join on the
  rollup key) and all other rows pass through a broadcast anti-join, so the rollup is not
  shuffled; with many, the whole rollup is merged in one full outer join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.literals import as_datetime, ts_lit
from ledgerhouse.functions.periods import period_start, validate_grains
from ledgerhouse.operators.joins import join_summary

KEYS = ["user_id", "operation_date", "type"]
ROLLUP_COLUMNS = ["user_id", "operation_date", "type", "total_amount", "update_dttm"]
DEFAULT_GRAINS = ("DAY", "MONTH")
DEFAULT_LOOK_BACK = dt.timedelta(hours=2)
# Most touched-user keys (36-character ids) broadcast to every task before falling back to
# a shuffle join; about 40 MB of hash relation.
BROADCAST_LIMIT = 500_000


def cutoff(as_of, look_back: dt.timedelta) -> dt.datetime:
    """Start of the look-back window ending at ``as_of``."""
    return as_datetime(as_of) - look_back


def touched_users(ledger: DataFrame, as_of, look_back: dt.timedelta = DEFAULT_LOOK_BACK) -> DataFrame:
    """Distinct non-NULL ``user_id`` with a row loaded at or after ``as_of - look_back``."""
    since = ts_lit(cutoff(as_of, look_back))
    return (ledger.where((F.col("load_dttm") >= since) & F.col("user_id").isNotNull())
            .select("user_id").distinct())


def _recent_rows(ledger: DataFrame, as_of, look_back: dt.timedelta) -> DataFrame:
    since = ts_lit(cutoff(as_of, look_back))
    return ledger.where((F.col("load_dttm") >= since) & F.col("user_id").isNotNull())


def touched_users_bounded(ledger: DataFrame, as_of, look_back: dt.timedelta, broadcast_limit: int) -> bool:
    """Whether the touched users are provably at most ``broadcast_limit``.

    The number of recently loaded rows bounds the number of distinct users among them, and
    counting rows needs no shuffle (the load-time filter is pushed into the scan), so the
    bound is cheap to prove even when it fails.
    """
    return _recent_rows(ledger, as_of, look_back).count() <= broadcast_limit


def touched_history(ledger: DataFrame, as_of, look_back: dt.timedelta = DEFAULT_LOOK_BACK,
                    broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Every row of each touched user, unchanged (rows with a NULL user never appear)."""
    users = touched_users(ledger, as_of, look_back)
    if touched_users_bounded(ledger, as_of, look_back, broadcast_limit):
        users = F.broadcast(users)
    return join_summary(ledger, users, "user_id", "left_semi").select(*ledger.columns)


def period_totals(rows: DataFrame, grains: Sequence[str] = DEFAULT_GRAINS, with_count: bool = False,
                  key: str = "user_id", ts: str = "operation_date", amount: str = "amount",
                  carry: Sequence[str] = (), extra_aggs: Sequence = ()) -> DataFrame:
    """``user_id, operation_date, type, total_amount[, row_count]`` for every grain at once.

    Each row is expanded to one (period, grain) pair per grain and summed in one aggregate.
    ``total_amount`` is the exact sum of non-NULL amounts (NULL if all are NULL); withdrawals
    add as stored. ``carry`` names input columns kept for ``extra_aggs``, which are added to
    the same aggregate.
    """
    grains = validate_grains(grains)
    pairs = F.array(*[F.struct(period_start(F.col(ts), g).alias("operation_date"), F.lit(g).alias("type"))
                      for g in grains])
    expanded = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("user_id"), F.col(amount).alias("amount"),
                                                         *carry, F.inline(pairs))
    aggs = [F.sum("amount").cast("decimal(30,8)").alias("total_amount")]
    if with_count:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return expanded.groupBy(*KEYS).agg(*aggs, *extra_aggs)


def distinct_keys(current: DataFrame) -> DataFrame:
    """The rollup with exact copies of a key collapsed to one row."""
    return current.dropDuplicates(KEYS)


def upsert(current: DataFrame, updates: DataFrame, stamp, keys: Sequence[str] = KEYS) -> DataFrame:
    """Replace the total of keys found in ``updates`` (refreshing ``update_dttm``), add new keys.

    Nothing is deleted. One full outer join on the key; the current side is de-duplicated
    on the same key, so it is shuffled only once.
    """
    keys = list(keys)
    cur = distinct_keys(current) if list(keys) == KEYS else current.dropDuplicates(keys)
    new = updates.select(*keys, F.col("total_amount").alias("__new_total"), F.lit(True).alias("__new"))
    j = cur.join(new, keys, "full")
    is_new = F.col("__new").isNotNull()
    return j.select(*keys,
                    F.when(is_new, F.col("__new_total")).otherwise(F.col("total_amount")).alias("total_amount"),
                    F.when(is_new, ts_lit(stamp)).otherwise(F.col("update_dttm")).alias("update_dttm"))


def refresh(ledger: DataFrame, current: DataFrame, as_of, look_back: dt.timedelta | None = DEFAULT_LOOK_BACK,
            grains: Sequence[str] = DEFAULT_GRAINS, broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """The whole rollup after one incremental run at ``as_of`` (``look_back=None``: every user).

    Only the touched users' rows take part in the merge; every other row is passed on as it
    is. When the touched users are provably few they are broadcast, and the rollup is not
    shuffled; either way the result is the same.
    """
    few = look_back is not None and touched_users_bounded(ledger, as_of, look_back, broadcast_limit)
    users = (ledger.where(F.col("user_id").isNotNull()) if look_back is None
             else touched_users(ledger, as_of, look_back)).select("user_id").distinct()
    if few:
        updates = period_totals(ledger.join(F.broadcast(users), "user_id", "left_semi"), grains)
    else:
        updates = period_totals(ledger, grains)
        updates = updates if look_back is None else updates.join(users, "user_id", "left_semi")
    return upsert_for_users(current, updates, users, as_of, few)


def upsert_for_users(current: DataFrame, updates: DataFrame, users: DataFrame, stamp, few: bool = True) -> DataFrame:
    """``upsert`` when every update belongs to one of ``users``; with ``few`` these are broadcast.

    Only those users' rows of ``current`` are merged; all other rows are passed on as they are.
    """
    users = users.select("user_id").distinct()
    users = F.broadcast(users) if few else users
    theirs = current.join(users, "user_id", "left_semi")
    others = current.join(users, "user_id", "left_anti").select(*ROLLUP_COLUMNS)
    return upsert(theirs, updates, stamp).unionByName(others)


def rebuild(ledger: DataFrame, as_of, grains: Sequence[str] = DEFAULT_GRAINS) -> DataFrame:
    """Full recomputation from the whole ledger, stamped ``as_of``; the old rollup is not read."""
    return period_totals(ledger, grains).select(*KEYS, "total_amount", ts_lit(as_of).alias("update_dttm"))


def restated(ledger: DataFrame, current: DataFrame, as_of, look_back: dt.timedelta = DEFAULT_LOOK_BACK,
             grains: Sequence[str] = DEFAULT_GRAINS, broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Rows a run would write, with the old total (if any), the new total and the kind of change.

    With few touched users the rollup is filtered to them by a broadcast before the join.
    """
    if look_back is not None and touched_users_bounded(ledger, as_of, look_back, broadcast_limit):
        users = F.broadcast(touched_users(ledger, as_of, look_back))
        new = period_totals(ledger.join(users, "user_id", "left_semi"), grains)
        current = current.join(users, "user_id", "left_semi")
    elif look_back is None:
        new = period_totals(ledger, grains)
    else:
        new = period_totals(ledger, grains).join(touched_users(ledger, as_of, look_back), "user_id", "left_semi")
    old = distinct_keys(current).select(*KEYS, F.col("total_amount").alias("old_total"), F.lit(True).alias("__had"))
    j = new.join(old, KEYS, "left")
    change = (F.when(F.col("__had").isNull(), F.lit("added"))
              .when(F.col("old_total").eqNullSafe(F.col("total_amount")), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return j.select(*KEYS, "old_total", F.col("total_amount").alias("new_total"), change.alias("change"))


def month_day_mismatches(current: DataFrame) -> DataFrame:
    """Users and months whose MONTH total differs (NULL-safely) from the sum of their DAY totals."""
    cur = distinct_keys(current)
    month = F.trunc(F.col("operation_date"), "month")
    months = (cur.where((F.col("type") == "MONTH") & (F.col("operation_date") == month))
              .groupBy("user_id", month.alias("month")).agg(F.sum("total_amount").cast("decimal(30,8)").alias("month_total")))
    days = (cur.where(F.col("type") == "DAY")
            .groupBy("user_id", month.alias("month"))
            .agg(F.sum("total_amount").alias("day_sum"), F.count(F.lit(1)).alias("day_rows")))
    j = months.join(days, ["user_id", "month"], "full")
    return j.where(~F.col("month_total").eqNullSafe(F.col("day_sum"))).select(
        "user_id", "month", "month_total", F.col("day_sum").cast("decimal(38,8)"),
        F.coalesce(F.col("day_rows"), F.lit(0)).cast("bigint").alias("day_rows"))


def drift(ledger: DataFrame, current: DataFrame, grains: Sequence[str] = DEFAULT_GRAINS) -> DataFrame:
    """Keys where the stored rollup and a full recomputation disagree: missing, extra or stale."""
    grains = validate_grains(grains)
    fresh = period_totals(ledger, grains).select(*KEYS, F.col("total_amount").alias("ledger_total"),
                                                 F.lit(True).alias("__in_ledger"))
    stored = (distinct_keys(current).where(F.col("type").isin(*grains))
              .select(*KEYS, F.col("total_amount").alias("stored_total"), F.lit(True).alias("__in_rollup")))
    j = stored.join(fresh, KEYS, "full")
    in_l, in_r = F.col("__in_ledger").isNotNull(), F.col("__in_rollup").isNotNull()
    status = (F.when(~in_r, F.lit("missing")).when(~in_l, F.lit("extra"))
              .when(~F.col("stored_total").eqNullSafe(F.col("ledger_total")), F.lit("stale")))
    return j.select(*KEYS, "stored_total", "ledger_total", status.alias("status")).where(F.col("status").isNotNull())


def replay_schedule(ledger: DataFrame, current: DataFrame, run_times: Sequence, look_back: dt.timedelta = DEFAULT_LOOK_BACK,
                    grains: Sequence[str] = DEFAULT_GRAINS, broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """The rollup after incremental runs at each of ``run_times`` in order, in one pass.

    Run ``r`` sees rows loaded at or before ``r`` and touches a user with a row loaded in
    ``[r - look_back, r]``. A later run touching a user rewrites every period the user had in
    an earlier run (it sees a superset of rows), so the result is: for each user, the totals
    over rows loaded by the last run that touched them, stamped with that run's time. The
    last run per row is found with array functions over the (short) list of run times, so
    no join against the schedule is needed.
    """
    times = sorted(as_datetime(t) for t in run_times)
    if not times:
        return current
    runs = F.array(*[ts_lit(t) for t in times])
    lb = F.lit(look_back)
    t = F.col("load_dttm")
    # Latest run that sees this row and whose look-back window contains its load time.
    last_run = F.array_max(F.filter(runs, lambda r: (r >= t) & ((r - lb) <= t)))
    per_user = (ledger.where(F.col("user_id").isNotNull()).select("user_id", last_run.alias("run"))
                .where(F.col("run").isNotNull()).groupBy("user_id").agg(F.max("run").alias("run")))
    # Rows loaded inside the schedule's windows bound the number of users it touches.
    in_windows = ledger.where(F.col("user_id").isNotNull() & (t >= ts_lit(times[0] - look_back)) & (t <= ts_lit(times[-1])))
    few = in_windows.count() <= broadcast_limit
    users = F.broadcast(per_user) if few else per_user
    visible = join_summary(ledger, users, "user_id").where(F.col("load_dttm") <= F.col("run"))
    totals = period_totals(visible, grains, carry=["run"], extra_aggs=[F.max("run").alias("__stamp")])
    new = totals.select(*KEYS, F.col("total_amount").alias("__new_total"), "__stamp")
    # Only the touched users' rollup rows are merged; the rest pass through as they are.
    j = distinct_keys(current.join(users, "user_id", "left_semi")).join(new, KEYS, "full")
    is_new = F.col("__stamp").isNotNull()
    merged = j.select(*KEYS,
                      F.when(is_new, F.col("__new_total")).otherwise(F.col("total_amount")).alias("total_amount"),
                      F.when(is_new, F.col("__stamp")).otherwise(F.col("update_dttm")).alias("update_dttm"))
    return merged.unionByName(current.join(users, "user_id", "left_anti").select(*ROLLUP_COLUMNS))


def balance_history(ledger: DataFrame) -> DataFrame:
    """Per user and calendar day with rows: deposits, withdrawals, the day's net and the running balance.

    Deposits add and withdrawals subtract (other types and NULL amounts are left out of the
    money columns). Rows are first reduced to one per user and day, partially aggregated
    before the shuffle, so the running-sum window holds at most one row per day of a user
    however many rows that user has.
    """
    amount = F.col("amount")
    kind = F.col("operation_type")
    daily = (ledger.where(F.col("user_id").isNotNull())
             .groupBy("user_id", F.to_date("operation_date").alias("operation_day"))
             .agg(F.coalesce(F.sum(F.when(kind == "deposit", amount)), F.lit(0)).cast("decimal(30,8)").alias("deposits"),
                  F.coalesce(F.sum(F.when(kind == "withdrawal", amount)), F.lit(0)).cast("decimal(30,8)").alias("withdrawals")))
    w = Window.partitionBy("user_id").orderBy("operation_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = (F.col("deposits") - F.col("withdrawals")).cast("decimal(30,8)")
    return daily.select("user_id", "operation_day", "deposits", "withdrawals", net.alias("net_amount"),
                        F.sum(net).over(w).cast("decimal(38,8)").alias("balance"))
