"""Seeded, distributed generation of test tables and fault injection.

Every random choice is ``uniform_draw(key, seed, salt)``: a hash of the row key, so a rerun
gives the same rows at any partitioning, and each choice has its own salt. Sizes and time
spans are parameters; jobs take them from existing tables so that the work grows with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.draws import uniform_draw
from ledgerhouse.functions.hashing import as_uuid_text, hash_key
from ledgerhouse.functions.literals import as_datetime, ts_lit

# Countries of generated users, tried in this order; each is taken with probability k/10
# (k = 1..9) by a fresh draw, and the last one otherwise. The spelling is kept as the
# seed data has it.
COUNTRIES = ["Canada", "Cyprus", "Egypt", "Georgia", "Indonesia", "Kenya", "Brazil", "France", "Australia",
             "Great Britan"]


def _draw(key: Column, seed: int, salt: str) -> Column:
    return uniform_draw(key, seed, salt)


def _round_half_up(x: Column) -> Column:
    return F.round(x, 0).cast("long")


def recent_time(as_of, key: Column, seed: int, salt: str, max_hours: int = 2500, max_seconds: int = 100) -> Column:
    """``as_of`` minus a whole number of hours (up to ``max_hours``) and seconds (up to ``max_seconds``)."""
    hours = _round_half_up(_draw(key, seed, salt + ":h") * max_hours)
    secs = _round_half_up(_draw(key, seed, salt + ":s") * max_seconds)
    return ts_lit(as_of) - F.make_dt_interval(F.lit(0), hours.cast("int"), F.lit(0), secs.cast("decimal(18,6)"))


def _money(key: Column, seed: int, salt: str) -> Column:
    """2000 * U with probability 40%, otherwise 2500 * U, to 8 decimals."""
    u = _draw(key, seed, salt + ":v")
    scale = F.when(_draw(key, seed, salt + ":band") > 0.6, F.lit(2000.0)).otherwise(F.lit(2500.0))
    return F.round(u * scale, 8).cast("decimal(20,8)")


def _kind(key: Column, seed: int, salt: str) -> Column:
    return F.when(_draw(key, seed, salt + ":type") > 0.6, F.lit("withdrawal")).otherwise(F.lit("deposit"))


def generate_users(spark: SparkSession, n: int, as_of, seed: int = 42) -> DataFrame:
    """``n`` users: id, a recent registration time, and a country chosen by chained draws."""
    k = F.col("id").cast("string")
    choice = None
    for i, name in enumerate(COUNTRIES[:-1]):
        cond = _draw(k, seed, f"country{i}") < F.lit((i + 1) / 10)
        choice = F.when(cond, F.lit(name)) if choice is None else choice.when(cond, F.lit(name))
    choice = choice.otherwise(F.lit(COUNTRIES[-1]))
    return spark.range(1, n + 1).select(
        as_uuid_text(F.md5(F.concat(F.lit(f"{seed}:user:"), k))).alias("uid"),
        recent_time(as_of, k, seed, "registered").alias("registration_date"),
        choice.alias("country"))


def generate_logins(users: DataFrame, seed: int = 42, candidates: int = 5) -> DataFrame:
    """Up to ``candidates`` logins per user; each is real or demo at even odds, and each
    (user, type) keeps its first ``round(candidates * U)`` candidates. All per-row, no shuffle."""
    uid = F.col("uid")
    slots = F.sequence(F.lit(1), F.lit(candidates))
    kinds = F.transform(slots, lambda s: F.when(
        _draw(F.concat(uid, F.lit(":"), s.cast("string")), seed, "account") < 0.5, F.lit("real")).otherwise(F.lit("demo")))
    base = users.where(uid.isNotNull()).select("uid").distinct().select(
        "uid", F.posexplode(kinds).alias("pos", "account_type"), kinds.alias("kinds"))
    # Position of this candidate among the user's candidates of the same type (1-based).
    rank = F.size(F.filter(F.slice(F.col("kinds"), 1, F.col("pos") + 1), lambda t: t == F.col("account_type")))
    keep = _round_half_up(_draw(F.concat(uid, F.lit(":"), F.col("account_type")), seed, "keep") * candidates)
    login = F.md5(F.concat(F.lit(f"{seed}:login:"), uid, F.lit(":"), F.col("pos").cast("string")))
    return base.where(rank <= keep).select(uid.alias("user_uid"), login.alias("login"), "account_type")


def candidate_operations(users: DataFrame, logins: DataFrame, as_of, seed: int = 42, per_login: int = 5) -> DataFrame:
    """``per_login`` candidate operations per real login of a known user, before cleaning."""
    real = logins.where(F.col("account_type") == F.lit("real")).select("user_uid", "login")
    known = users.where(F.col("uid").isNotNull()).select(F.col("uid").alias("user_uid")).distinct()
    rows = real.join(known, "user_uid", "left_semi").select(
        "login", F.explode(F.sequence(F.lit(1), F.lit(per_login))).alias("slot"))
    k = F.concat(F.col("login"), F.lit(":"), F.col("slot").cast("string"))
    return rows.select(_kind(k, seed, "op").alias("operation_type"),
                       recent_time(as_of, k, seed, "op").alias("operation_date"),
                       "login", _money(k, seed, "op").alias("amount"))


def candidate_orders(logins: DataFrame, operations: DataFrame, as_of, seed: int = 42, per_event: int = 5) -> DataFrame:
    """``per_event`` candidate orders per deposit (or per login without one), kept when later than
    that deposit (or than a fresh recent time); distinct per (login, close time)."""
    deposits = operations.where(F.col("operation_type") == F.lit("deposit")).select("login", "operation_date")
    base = logins.select("login").distinct().join(deposits, "login", "left")
    anchor_key = F.concat(F.col("login"), F.lit(":"), F.coalesce(F.col("operation_date").cast("string"), F.lit("-")))
    rows = base.select("login", "operation_date", anchor_key.alias("__a"),
                       F.explode(F.sequence(F.lit(1), F.lit(per_event))).alias("slot"))
    k = F.concat(F.col("__a"), F.lit(":"), F.col("slot").cast("string"))
    bound = F.coalesce(F.col("operation_date"), recent_time(as_of, k, seed, "order-bound"))
    close = recent_time(as_of, k, seed, "order")
    return (rows.select("login", close.alias("order_close_date"), bound.alias("__bound"))
            .where(F.col("order_close_date") > F.col("__bound")).select("login", "order_close_date").distinct())


def generate_ledger(spark: SparkSession, n: int, start, end, as_of, seed: int = 42) -> DataFrame:
    """``n`` ledger rows: ids, types, times uniform in ``[start, end]``, users drawn from ``n / 2`` ids."""
    start_dt, end_dt = as_datetime(start), as_datetime(end)
    span_us = int((end_dt - start_dt) / dt.timedelta(microseconds=1))
    k = F.col("id").cast("string")
    offset_us = F.floor(_draw(k, seed, "time") * span_us).cast("long")
    when = ts_lit(start_dt) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (offset_us / 1_000_000).cast("decimal(18,6)"))
    user = _round_half_up(_draw(k, seed, "user") * (n / 2)).cast("string")
    return spark.range(1, n + 1).select(
        as_uuid_text(F.md5(F.concat(F.lit(f"{seed}:id:"), k))).alias("id"),
        _kind(k, seed, "ledger").alias("operation_type"),
        when.alias("operation_date"),
        hash_key(user).alias("user_id"),
        _money(k, seed, "ledger").alias("amount"),
        ts_lit(as_of).alias("load_dttm"))


def bucket_count(rows: int, rows_per_bucket: int = 1_000_000, most: int = 100) -> int:
    """Hash buckets for a copy of ``rows`` rows: one per ``rows_per_bucket``, at least 1, at most ``most``."""
    return min(max(rows // rows_per_bucket, 1), most)


def files_per_bucket(rows: int, buckets: int, rows_per_file: int = 5_000_000) -> int:
    """Files for each of ``buckets`` buckets, so that none has many more than ``rows_per_file`` rows."""
    return max(1, -(-rows // (buckets * rows_per_file)))


def drop_sample(df: DataFrame, key: str = "id", seed: int = 42, rate: float = 0.01) -> DataFrame:
    """Remove each row independently with probability ``rate`` (a key-hash draw)."""
    return df.where(_draw(F.col(key), seed, "drop") >= F.lit(rate))


def corrupt_sample(df: DataFrame, key: str = "id", as_of="2021-02-07 00:00:00", seed: int = 42,
                   rate: float = 0.01) -> DataFrame:
    """Alter a ``rate`` sample by the old amount ``a``: ``a < 500`` scales it by U[0, 20);
    ``500 <= a <= 1500`` retypes to ``trade``; ``1000 <= a <= 3000`` moves the date to ``as_of``."""
    k = F.col(key)
    picked = _draw(k, seed, "corrupt") < F.lit(rate)
    a = F.col("amount")
    factor = (_draw(k, seed, "scale") * 20).cast("decimal(20,12)")
    scaled = F.round(a * factor, 8).cast("decimal(20,8)")
    out = []
    for c in df.columns:
        if c == "amount":
            out.append(F.when(picked & (a < 500), scaled).otherwise(a).alias(c))
        elif c == "operation_type":
            out.append(F.when(picked & a.between(500, 1500), F.lit("trade")).otherwise(F.col(c)).alias(c))
        elif c == "operation_date":
            out.append(F.when(picked & a.between(1000, 3000), ts_lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
