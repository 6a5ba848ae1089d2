"""Account-side jobs: screen raw tables, clean candidates, load the vault, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators import analytics, quality, sequences, vault
from ledgerhouse.plans.common import counts_frame, materialize, output_dir, remove_own_folder, work_dir
from ledgerhouse.sources.raw import read_table, read_tables
from ledgerhouse.sources.schemas import OPERATIONS, ORDERS, VAULT
from ledgerhouse.sources.tables import latest_snapshot, publish_snapshot, read_snapshot

AS_OF = "2024-04-01 00:00:00"
RAW_TABLES = ("tb_users", "tb_logins", "tb_operations", "tb_orders")


def raw_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw account tables of ``folder``, read with declared schemas."""
    return {t: read_table(spark, folder, t) for t in RAW_TABLES}


def screened_sources(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each raw table with every distinct row tagged by the first vault rule it breaks."""
    return {t: vault.screen(df, vault.RAW_RULES[t]) for t, df in raw.items()}


def quarantine_frame(screened: dict[str, DataFrame]) -> DataFrame:
    """The rejected rows of all four tables: table, rule and the row as JSON."""
    parts = [vault.rejected(df, t) for t, df in screened.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_vault(spark: SparkSession, raw: dict[str, DataFrame], out: str, as_of=AS_OF,
                row_counts: dict[str, int] | None = None) -> str:
    """Screen, load and publish the vault and its quarantine as one committed version.

    Screened rows are written once and read back, so the seven tables and the quarantine
    do not each repeat the screening shuffle. If any table fails to write, no version is
    committed and readers keep the previous vault.
    """
    work = work_dir(out)
    try:
        screened = {t: materialize(spark, df, work) for t, df in screened_sources(raw).items()}
        ok = {t: vault.accepted(df) for t, df in screened.items()}
        tables = vault.build_tables(ok, as_of)
        tables["quarantine"] = quarantine_frame(screened)
        return publish_snapshot(spark, f"{out}/vault", tables, row_counts=row_counts)
    finally:
        # The screened copies are only read while the vault is written.
        remove_own_folder(spark, work)


def read_vault(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    """The seven vault tables of a committed version, with declared schemas."""
    return {t: spark.read.schema(VAULT[t]).parquet(f"{version}/{t}") for t in vault.VAULT_TABLES}


def current_vault(spark: SparkSession, folder: str, as_of=AS_OF, names=vault.VAULT_TABLES) -> dict[str, DataFrame]:
    """The named vault tables, computed from the raw tables that they are loaded from."""
    needed = {t for name in names for t in vault.VAULT_INPUTS[name]}
    ok = {t: vault.sound(read_table(spark, folder, t), vault.RAW_RULES[t]) for t in needed}
    return vault.build_tables(ok, as_of, names)


#: What the reports on deposits read.
DEPOSIT_TABLES = ("h_users", "h_logins", "l_user_login", "s_users", "s_logins", "s_operations")


# --- queries -------------------------------------------------------------------------------

def build_vault(spark: SparkSession, folder: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Full refresh of the vault from the raw tables; returns each table's row count."""
    out = output_dir(spark, "vault", out)
    counts: dict[str, int] = {}
    write_vault(spark, raw_sources(spark, folder), out, as_of, counts)
    return counts_frame(spark, counts, vault.VAULT_TABLES)


def validate_vault(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Load the vault from the raw tables, write it, and check it for key, null, length and orphan violations."""
    version = write_vault(spark, raw_sources(spark, folder), output_dir(spark, "vault", None), as_of)
    return check_vault(read_vault(spark, version))


def check_vault(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rule, violations``: one row per table and rule, zeros included.

    Duplicate keys of all seven tables come from one grouped count, orphans from one
    anti-join against both hubs, NULL and length rules from one aggregate per table.
    """
    spark = tables["h_users"].sparkSession
    dups = quality.duplicate_key_counts([(t, tables[t], vault.VAULT_KEYS[t]) for t in vault.VAULT_TABLES])
    children = [(t, tables[t], col, hub) for t, refs in vault.VAULT_PARENTS.items() for col, hub in refs]
    hubs = {"h_users": (tables["h_users"], "user_hash_key"), "h_logins": (tables["h_logins"], "login_hash_key")}
    orphans = quality.orphan_counts(children, hubs)
    flags = None
    for name in vault.VAULT_TABLES:
        nn = list(vault.VAULT_KEYS[name]) + list(vault.VAULT_NOT_NULL.get(name, ()))
        nulls = [F.col(c).isNull().cast("int") for c in nn]
        too_long = F.lit(False)
        for c, n in vault.VAULT_MAX_LEN.get(name, {}).items():
            too_long = too_long | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
        part = tables[name].select(F.lit(name).alias("table_name"), F.greatest(*nulls, F.lit(0)).alias("nulls"),
                                   too_long.cast("int").alias("long"))
        flags = part if flags is None else flags.unionByName(part)
    rules = flags.groupBy("table_name").agg(F.sum("nulls").alias("not_null"), F.sum("long").alias("too_long"))
    long_form = rules.select("table_name", F.inline(F.array(
        F.struct(F.lit("not_null").alias("rule"), F.col("not_null").cast("bigint").alias("violations")),
        F.struct(F.lit("too_long").alias("rule"), F.col("too_long").cast("bigint").alias("violations")))))
    out = (dups.select("table_name", F.lit("duplicate_key").alias("rule"), "violations")
           .unionByName(long_form)
           .unionByName(orphans.select("table_name", F.lit("orphan").alias("rule"), "violations")))
    hubs_only = spark.createDataFrame([(t, "orphan", 0) for t in ("h_users", "h_logins")],
                                      "table_name string, rule string, violations bigint")
    return out.unionByName(hubs_only)


def validate_account_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Key, null and length violations of the four raw tables, every rule reported."""
    raw = raw_sources(spark, folder)
    keys = {"tb_users": ["uid"], "tb_logins": ["login"],
            "tb_operations": ["login", "operation_type", "operation_date"], "tb_orders": ["login", "order_close_date"]}
    dups = quality.duplicate_key_counts([(t, raw[t], k) for t, k in keys.items()]).select(
        "table_name", F.lit("duplicate_key").alias("rule"), "column", "violations")
    parts = [
        quality.null_and_length_counts(raw["tb_users"], "tb_users", ["uid", "registration_date"], {"country": 128}),
        quality.null_and_length_counts(raw["tb_logins"], "tb_logins", ["login"], {"login": 64, "account_type": 8}),
        quality.null_and_length_counts(raw["tb_operations"], "tb_operations",
                                       ["login", "operation_type", "operation_date"],
                                       {"operation_type": 36, "login": 36}),
        quality.null_and_length_counts(raw["tb_orders"], "tb_orders", ["login", "order_close_date"], {"login": 36}),
    ]
    out = dups
    for p in parts:
        out = out.unionByName(p)
    return out


def vault_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The surrogate key of every distinct user id and login, as the vault computes it."""
    return vault.hash_keys(read_table(spark, folder, "tb_users"), read_table(spark, folder, "tb_logins"))


def load_user_hub(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Hub of users: one row per accepted user id with its hash key and lineage."""
    return current_vault(spark, folder, as_of, ["h_users"])["h_users"]


def load_login_hub(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Hub of logins: one row per accepted login (at most 36 characters) with its hash key."""
    return current_vault(spark, folder, as_of, ["h_logins"])["h_logins"]


def load_user_login_link(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Link of users to logins, keyed by the hash of user id and login; orphans get no row."""
    return current_vault(spark, folder, as_of, ["l_user_login"])["l_user_login"]


def load_user_satellite(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Registration date and country per user hash key."""
    return current_vault(spark, folder, as_of, ["s_users"])["s_users"]


def load_login_satellite(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Account type per login hash key, whether or not the login has a known user."""
    return current_vault(spark, folder, as_of, ["s_logins"])["s_logins"]


def load_operation_satellite(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Accepted operations of known logins, many per login, told apart by type and time."""
    return current_vault(spark, folder, as_of, ["s_operations"])["s_operations"]


def load_order_satellite(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Distinct closed orders of known logins."""
    return current_vault(spark, folder, as_of, ["s_orders"])["s_orders"]


def orphan_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted logins with no link row because their user is NULL or not an accepted user."""
    users, logins = (vault.sound(read_table(spark, folder, t), vault.RAW_RULES[t]) for t in ("tb_users", "tb_logins"))
    return vault.orphan_logins(logins, users)


def funnel_times(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Per country: mean days from registration to first deposit and on to first order (recent users, real logins)."""
    return analytics.funnel_times(current_vault(spark, folder, as_of), as_of, days)


def login_funnel_gaps(spark: SparkSession, folder: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Per real login of a recent user with a deposit: the two day gaps the funnel averages."""
    return analytics.funnel_gaps(current_vault(spark, folder, as_of), as_of, days)


def deposit_segments(spark: SparkSession, folder: str, threshold=1000) -> DataFrame:
    """Per country: depositing users, and how many have a mean deposit of at least ``threshold``."""
    return analytics.deposit_segments(current_vault(spark, folder, names=DEPOSIT_TABLES), threshold)


def user_mean_deposit(spark: SparkSession, folder: str) -> DataFrame:
    """Per depositing user: country, number of deposits and exact mean deposit."""
    return analytics.user_deposit_means(current_vault(spark, folder, names=DEPOSIT_TABLES))


def first_three_deposits(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Each user's first ``n`` deposits across all of their logins, numbered from 1."""
    return analytics.first_n_deposits(current_vault(spark, folder, names=DEPOSIT_TABLES), n)


def first_deposit_per_login(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest deposit time of each login of the raw operations."""
    ops = read_table(spark, folder, "tb_operations")
    return sequences.first_event(ops, "login", "operation_date", F.col("operation_type") == F.lit("deposit"),
                                 "first_deposit_date")


def first_order_per_login(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest order close time of each login of the raw orders."""
    return sequences.first_event(read_table(spark, folder, "tb_orders"), "login", "order_close_date",
                                 alias="first_order_date")


def events_after_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Raw operations strictly later than their owner's registration, repeats kept."""
    return sequences.operations_after_registration(*read_tables(spark, folder, "tb_operations", "tb_logins", "tb_users"))


def sequences_opening_with_deposit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw operations of logins whose earliest instant holds a deposit; other logins' rows are dropped."""
    return sequences.sequences_starting_with(read_table(spark, folder, "tb_operations"))


def collapse_duplicate_operations(spark: SparkSession, folder: str) -> DataFrame:
    """One raw operation per (login, type, time), with the smallest amount."""
    return sequences.collapse_duplicates(read_table(spark, folder, "tb_operations"))


def orders_after_deposit(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw orders closed after the login's first deposit, or else after its owner's registration."""
    raw = raw_sources(spark, folder)
    return sequences.orders_after_deposit(raw["tb_orders"], raw["tb_operations"], raw["tb_logins"], raw["tb_users"])


def write_clean_sources(spark: SparkSession, raw: dict[str, DataFrame], out: str) -> tuple[DataFrame, DataFrame]:
    """Clean candidate operations and publish them, then orders against the cleaned operations.

    Each table is published as its own version; orders are computed from the operations
    as written, so the operations are computed and written once. Returns both as written.
    """
    ops = sequences.clean_operations(raw["tb_operations"], raw["tb_logins"], raw["tb_users"])
    publish_snapshot(spark, f"{out}/clean_operations", ops)
    ops = read_snapshot(spark, f"{out}/clean_operations", OPERATIONS)
    orders = sequences.orders_after_deposit(raw["tb_orders"], ops, raw["tb_logins"], raw["tb_users"])
    publish_snapshot(spark, f"{out}/clean_orders", orders)
    return ops, read_snapshot(spark, f"{out}/clean_orders", ORDERS)


def clean_account_sources(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cleaned operations (after registration, opening deposit, collapsed keys); orders are written too."""
    out = output_dir(spark, "clean", out)
    ops, _ = write_clean_sources(spark, raw_sources(spark, folder), out)
    return ops


def account_warehouse_run(spark: SparkSession, folder: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Clean, load the vault from the cleaned candidates, write the three reports; returns vault row counts."""
    out = output_dir(spark, "account", out)
    raw = raw_sources(spark, folder)
    cleaned = dict(raw)
    cleaned["tb_operations"], cleaned["tb_orders"] = write_clean_sources(spark, raw, out)
    counts: dict[str, int] = {}
    version = write_vault(spark, cleaned, out, as_of, counts)
    v = read_vault(spark, version)
    publish_snapshot(spark, f"{out}/reports", {
        "funnel_times": analytics.funnel_times(v, as_of),
        "deposit_segments": analytics.deposit_segments(v),
        "first_three_deposits": analytics.first_n_deposits(v),
    })
    return counts_frame(spark, counts, vault.VAULT_TABLES)


def vault_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and rule, how many distinct rows the vault load quarantined.

    Rules: null_key, conflicting_key, too_long_<column>, null_registration_date.
    """
    quarantine = quarantine_frame(screened_sources(raw_sources(spark, folder)))
    return quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
