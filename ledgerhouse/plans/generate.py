"""Generation jobs: seed account tables and a reconciliation pair, sized from delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.operators import generate as gen
from ledgerhouse.operators import sequences
from ledgerhouse.plans.common import counts_frame, output_dir
from ledgerhouse.sources.raw import read_table
from ledgerhouse.sources.tables import publish_snapshot, read_snapshot

AS_OF = "2024-04-01 00:00:00"


def clean_generated_operations(candidates: DataFrame, users: DataFrame, logins: DataFrame) -> DataFrame:
    """The seed cleaning: after registration, opening deposit, collapsed keys."""
    return sequences.clean_operations(candidates, logins, users)


def generate_logins(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Zero to five real or demo logins for each user of ``tb_users``."""
    return gen.generate_logins(read_table(spark, folder, "tb_users"), seed)


def generate_operations(spark: SparkSession, folder: str, as_of=AS_OF, seed: int = 42) -> DataFrame:
    """Five candidate operations per real login of ``tb_logins``, cleaned as the seed step does."""
    users, logins = read_table(spark, folder, "tb_users"), read_table(spark, folder, "tb_logins")
    return clean_generated_operations(gen.candidate_operations(users, logins, as_of, seed), users, logins)


def generate_orders(spark: SparkSession, folder: str, as_of=AS_OF, seed: int = 42) -> DataFrame:
    """Candidate orders for ``tb_logins`` against the deposits of ``tb_operations``."""
    logins, ops = read_table(spark, folder, "tb_logins"), read_table(spark, folder, "tb_operations")
    return gen.candidate_orders(logins, ops, as_of, seed)


def generate_account_sources(spark: SparkSession, folder: str, as_of=AS_OF, seed: int = 42,
                             users: int | None = None, out: str | None = None) -> DataFrame:
    """Seed all four raw account tables; by default as many users as ``tb_users`` holds.

    Each table is written before the next is generated from it, as the seed step commits
    each insert; returns the row count of each written table.
    """
    out = output_dir(spark, "account-seed", out)
    n = users if users is not None else read_table(spark, folder, "tb_users").count()
    path = f"{out}/seed"
    from ledgerhouse.sources.schemas import LOGINS, OPERATIONS, USERS

    counts: dict[str, int] = {}
    publish_snapshot(spark, f"{path}/users", {"tb_users": gen.generate_users(spark, n, as_of, seed)}, row_counts=counts)
    u = read_snapshot(spark, f"{path}/users", USERS, "tb_users")
    publish_snapshot(spark, f"{path}/logins", {"tb_logins": gen.generate_logins(u, seed)}, row_counts=counts)
    lg = read_snapshot(spark, f"{path}/logins", LOGINS, "tb_logins")
    ops = clean_generated_operations(gen.candidate_operations(u, lg, as_of, seed), u, lg)
    publish_snapshot(spark, f"{path}/operations", {"tb_operations": ops}, row_counts=counts)
    op = read_snapshot(spark, f"{path}/operations", OPERATIONS, "tb_operations")
    publish_snapshot(spark, f"{path}/orders", {"tb_orders": gen.candidate_orders(lg, op, as_of, seed)},
                     row_counts=counts)
    return counts_frame(spark, counts, ["tb_users", "tb_logins", "tb_operations", "tb_orders"])
