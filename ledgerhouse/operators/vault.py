"""Data Vault load: hubs of business keys, a link between them, and attribute satellites.

Keys are MD5 digests of business-key text shown as UUIDs (``functions.hash_key``). Every row
carries lineage: ``source`` is the raw table it came from and ``load_dttm`` (and
``update_dttm`` on satellites) the run's ``as_of``. Satellites keep no history; each build is
a full refresh.

Before loading, raw rows are screened (``screen``): exact repeats count once, and a row is
quarantined with a rule name if a key part is NULL, its key occurs with different other
values, or a column breaks a length or not-null rule of the vault. Only accepted rows load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.hashing import hash_key
from ledgerhouse.functions.literals import ts_lit
from ledgerhouse.operators.joins import join_summary


@dataclass(frozen=True)
class RawRules:
    """Key and value rules of one raw table as the vault accepts it."""

    table: str
    key: tuple[str, ...]
    max_len: dict = field(default_factory=dict)
    not_null: tuple[str, ...] = ()


# The four raw account tables: key columns, and the vault's length and not-null limits.
RAW_RULES = {
    "tb_users": RawRules("tb_users", ("uid",), {"country": 128}, ("registration_date",)),
    "tb_logins": RawRules("tb_logins", ("login",), {"login": 36, "account_type": 8}),
    "tb_operations": RawRules("tb_operations", ("login", "operation_type", "operation_date"), {"login": 36}),
    "tb_orders": RawRules("tb_orders", ("login", "order_close_date"), {"login": 36}),
}

SOURCE_PREFIX = "raw_data."
QUARANTINE_COLUMNS = ["table_name", "rule", "record"]


def screen(df: DataFrame, rules: RawRules) -> DataFrame:
    """Tag each distinct row with the first rule it breaks (``__rule``), or NULL if accepted.

    Exact repeats are removed first, with partial aggregation before the shuffle, so a
    group of copies holding a large share of the table sends at most one row per task.
    Versions per key are counted the same way and joined back on the key (NULL-safe, so
    rows with a NULL key part keep their tag); a key with very many distinct versions is
    then a skewed join partition, which adaptive execution splits, rather than one window
    partition that a single task must hold.
    """
    key = list(rules.key)
    cols = df.columns
    dedup = df.dropDuplicates()
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    # Rows with a NULL key part are quarantined whatever their version count; the rest are
    # joined to their key's count.
    if set(key) == set(cols):
        # The key is the whole row: after de-duplication no key can have two versions.
        tagged = dedup.select(*cols, F.lit(1).cast("bigint").alias("__versions"))
    else:
        complete = dedup.where(~null_key)
        versions = complete.groupBy(*key).agg(F.count(F.lit(1)).alias("__versions"))
        tagged = (join_summary(complete, versions, key).select(*cols, "__versions")
                  .unionByName(dedup.where(null_key).select(*cols, F.lit(None).cast("bigint").alias("__versions"))))
    rule: Column = F.when(null_key, F.lit("null_key")).when(F.col("__versions") > 1, F.lit("conflicting_key"))
    for c, n in rules.max_len.items():
        rule = rule.when(F.char_length(F.col(c)) > n, F.lit(f"too_long_{c}"))
    for c in rules.not_null:
        rule = rule.when(F.col(c).isNull(), F.lit(f"null_{c}"))
    return tagged.select(*cols, rule.alias("__rule"))


def accepted(screened: DataFrame) -> DataFrame:
    """The screened rows that break no rule, without the rule column."""
    return screened.where(F.col("__rule").isNull()).drop("__rule")


def sound(df: DataFrame, rules: RawRules) -> DataFrame:
    """The rows that ``accepted`` keeps of ``screen``, from one aggregate by key.

    For jobs that don't need the rejected rows: a key has one version if its least and greatest row are
    equal. All columns take part, so every use of a table has the same plan and Spark runs it once.
    """
    key, rest = list(rules.key), [c for c in df.columns if c not in rules.key]
    rows = df.where(reduce(and_, (F.col(c).isNotNull() for c in key)))
    if rest:
        row = F.struct(*rest)
        rows = rows.groupBy(*key).agg(F.min(row).alias("__row"), F.max(row).alias("__last"))
        rows = rows.where(F.col("__row").eqNullSafe(F.col("__last"))).select(*key, "__row.*").select(*df.columns)
    else:
        rows = rows.dropDuplicates()
    # Spark doesn't know that text keys aren't null any more; it would add a test to some uses of the table, whose plans
    # then differ.
    rows = rows.withColumns({c: F.coalesce(c, F.lit("")) for c, kind in df.dtypes if c in key and kind == "string"})
    for c, n in rules.max_len.items():
        rows = rows.where(F.coalesce(F.char_length(c) <= n, F.lit(True)))
    return rows.dropna(subset=list(rules.not_null)) if rules.not_null else rows


def rejected(screened: DataFrame, table: str) -> DataFrame:
    """Quarantine rows: the table, the rule, and the row as JSON text."""
    cols = [c for c in screened.columns if c != "__rule"]
    return screened.where(F.col("__rule").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("__rule").alias("rule"),
        F.to_json(F.struct(*cols), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("record"))


def _lineage(table: str, as_of, satellite: bool) -> list[Column]:
    cols = [F.lit(SOURCE_PREFIX + table).alias("source"), ts_lit(as_of).alias("load_dttm")]
    if satellite:
        cols.append(ts_lit(as_of).alias("update_dttm"))
    return cols


def load_hub(df: DataFrame, key: str, hash_name: str, table: str, as_of) -> DataFrame:
    """One row per business key: hash key, the key, ``load_dttm``, ``source``."""
    src, load = _lineage(table, as_of, False)
    return df.select(hash_key(key).alias(hash_name), F.col(key), load, src)


def load_link(logins: DataFrame, users: DataFrame, as_of, table: str = "tb_logins") -> DataFrame:
    """User-login link for logins whose ``user_uid`` is a known user; orphans get no row."""
    src, load = _lineage(table, as_of, False)
    known = logins.join(users.select(F.col("uid").alias("user_uid")), "user_uid", "left_semi")
    return known.select(
        hash_key("user_uid", "login").alias("l_hash_key"),
        hash_key("user_uid").alias("user_hash_key"),
        hash_key("login").alias("login_hash_key"),
        load, src)


def load_satellite(df: DataFrame, key: str, hash_name: str, attrs: list[str], table: str, as_of) -> DataFrame:
    """Attributes of each business key, with lineage; one row per row of ``df``."""
    return df.select(hash_key(key).alias(hash_name), *attrs, *_lineage(table, as_of, True))


def load_event_satellite(df: DataFrame, hub_keys: DataFrame, key: str, hash_name: str, attrs: list[str],
                         table: str, as_of) -> DataFrame:
    """Many rows per hub key (told apart by ``attrs``); rows whose key is not in the hub are left out."""
    present = df.join(hub_keys.select(key), key, "left_semi")
    return load_satellite(present, key, hash_name, attrs, table, as_of)


def build_tables(raw: dict[str, DataFrame], as_of, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Vault tables from accepted raw rows (see ``screen``): all seven, or those in ``names``.

    ``raw`` maps raw table names to their rows and needs only the inputs of the tables asked for.
    """
    makers = {
        "h_users": lambda: load_hub(raw["tb_users"], "uid", "user_hash_key", "tb_users", as_of),
        "h_logins": lambda: load_hub(raw["tb_logins"], "login", "login_hash_key", "tb_logins", as_of),
        "l_user_login": lambda: load_link(raw["tb_logins"], raw["tb_users"], as_of),
        "s_users": lambda: load_satellite(raw["tb_users"], "uid", "user_hash_key", ["registration_date", "country"],
                                          "tb_users", as_of),
        "s_logins": lambda: load_satellite(raw["tb_logins"], "login", "login_hash_key", ["account_type"], "tb_logins", as_of),
        "s_operations": lambda: load_event_satellite(raw["tb_operations"], raw["tb_logins"], "login", "login_hash_key",
                                                     ["operation_type", "operation_date", "amount"], "tb_operations", as_of),
        "s_orders": lambda: load_event_satellite(raw["tb_orders"], raw["tb_logins"], "login", "login_hash_key",
                                                 ["order_close_date"], "tb_orders", as_of),
    }
    return {name: makers[name]() for name in names or makers}


#: Raw tables that each vault table is loaded from.
VAULT_INPUTS = {
    "h_users": ("tb_users",),
    "h_logins": ("tb_logins",),
    "l_user_login": ("tb_logins", "tb_users"),
    "s_users": ("tb_users",),
    "s_logins": ("tb_logins",),
    "s_operations": ("tb_operations", "tb_logins"),
    "s_orders": ("tb_orders", "tb_logins"),
}
VAULT_TABLES = ("h_users", "h_logins", "l_user_login", "s_users", "s_logins", "s_operations", "s_orders")

# Key columns of each vault table, and the hub each link or satellite key must exist in.
VAULT_KEYS = {
    "h_users": ("user_hash_key",),
    "h_logins": ("login_hash_key",),
    "l_user_login": ("l_hash_key",),
    "s_users": ("user_hash_key",),
    "s_logins": ("login_hash_key",),
    "s_operations": ("login_hash_key", "operation_type", "operation_date"),
    "s_orders": ("login_hash_key", "order_close_date"),
}
VAULT_PARENTS = {
    "l_user_login": [("user_hash_key", "h_users"), ("login_hash_key", "h_logins")],
    "s_users": [("user_hash_key", "h_users")],
    "s_logins": [("login_hash_key", "h_logins")],
    "s_operations": [("login_hash_key", "h_logins")],
    "s_orders": [("login_hash_key", "h_logins")],
}
VAULT_NOT_NULL = {"h_users": ("uid",), "h_logins": ("login",), "s_users": ("registration_date",)}
VAULT_MAX_LEN = {"h_logins": {"login": 36}, "s_users": {"country": 128}, "s_logins": {"account_type": 8}}


def hash_keys(users: DataFrame, logins: DataFrame) -> DataFrame:
    """``kind, business_key, hash_key`` for every distinct user id and login."""
    u = users.select(F.lit("user").alias("kind"), F.col("uid").alias("business_key"))
    lg = logins.select(F.lit("login").alias("kind"), F.col("login").alias("business_key"))
    keys = u.unionByName(lg).where(F.col("business_key").isNotNull()).distinct()
    return keys.select("kind", "business_key", hash_key("business_key").alias("hash_key"))


def orphan_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted logins that get no link row, with the reason."""
    known = users.select(F.col("uid").alias("user_uid"), F.lit(True).alias("__known"))
    j = logins.select("login", "user_uid").join(known, "user_uid", "left")
    return j.where(F.col("__known").isNull()).select(
        "login", "user_uid",
        F.when(F.col("user_uid").isNull(), F.lit("null_user")).otherwise(F.lit("unknown_user")).alias("reason"))
