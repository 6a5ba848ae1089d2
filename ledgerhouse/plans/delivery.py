"""Load deliveries of the raw account tables into a vault that is kept from load to load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.literals import ts_lit
from ledgerhouse.operators import vault
from ledgerhouse.plans.account import quarantine_frame, raw_sources, screened_sources
from ledgerhouse.plans.common import materialize, output_dir, remove_own_folder, work_dir
from ledgerhouse.sources.keyed import GrowingStore, buckets_for
from ledgerhouse.sources.schemas import VAULT
from ledgerhouse.sources.tables import publish_snapshot

LOAD_TIMES = ("2024-03-01 00:00:00", "2024-04-01 00:00:00")
#: The date by which each raw table's rows are dealt to deliveries; logins have none and come with every delivery.
DATED = {"tb_users": "registration_date", "tb_operations": "operation_date", "tb_orders": "order_close_date"}


def kept_vault(spark: SparkSession, out: str, buckets: int = 8) -> dict[str, GrowingStore]:
    """The seven vault tables under ``out``; ``buckets`` counts for those that are new."""
    return {t: GrowingStore(spark, f"{out}/vault/{t}", VAULT[t], vault.VAULT_KEYS[t], buckets) for t in vault.VAULT_TABLES}


def load_delivery(spark: SparkSession, raw: dict[str, DataFrame], out: str, as_of) -> DataFrame:
    """Load one delivery into the vault under ``out``; returns ``table_name, load_dttm, added, updated``.

    A row enters its table if its key is new and its hub rows exist, whichever load brought them; a login whose user is
    unknown gets its link with the first delivery that has both. Known users take over a changed registration date or
    country and keep their ``load_dttm``. Rejected rows go to the quarantine of this load. Every step skips what is there
    already, so a load that stopped, or is done twice, leaves the same vault.
    """
    work = work_dir(out)
    try:
        screened = {t: materialize(spark, df, work) for t, df in screened_sources(raw).items()}
        publish_snapshot(spark, f"{out}/quarantine/{str(as_of).replace(':', '-').replace(' ', 'T')}", quarantine_frame(screened))
        rows = {t: vault.accepted(df) for t, df in screened.items()}
        tables = kept_vault(spark, out, buckets_for(max(df.count() for df in rows.values())))
        for hub in ("h_users", "h_logins"):
            tables[hub].append(vault.build_tables(rows, as_of, [hub])[hub])
        # Links and satellites look for their hub rows in the vault, not in the delivery.
        users, logins = tables["h_users"].rows(), tables["h_logins"].rows()
        tables["l_user_login"].append(vault.load_link(rows["tb_logins"], users, as_of))
        attributes = vault.build_tables(rows, as_of, ["s_users", "s_logins"])
        for name, satellite in attributes.items():
            tables[name].append(satellite)
        tables["s_users"].correct(attributes["s_users"], ["registration_date", "country"], keep=["source", "load_dttm"])
        events = vault.build_tables(rows | {"tb_logins": logins}, as_of, ["s_operations", "s_orders"])
        for name, satellite in events.items():
            tables[name].append(satellite)
    finally:
        remove_own_folder(spark, work)
    return load_report(tables, as_of)


def load_report(tables: dict[str, GrowingStore], as_of) -> DataFrame:
    """How many rows the load at ``as_of`` added to each vault table, and how many it updated."""
    now, parts = ts_lit(as_of), []
    for name, table in tables.items():
        updated = (F.col("revision") > 0) & (F.col("update_dttm") == now) if "update_dttm" in table.schema.fieldNames() else F.lit(False)
        parts.append(table.rows().agg(F.count_if((F.col("revision") == 0) & (F.col("load_dttm") == now)).alias("added"),
                                      F.count_if(updated).alias("updated"))
                     .select(F.lit(name).alias("table_name"), now.alias("load_dttm"), "added", "updated"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def deliveries(raw: dict[str, DataFrame], load_times: Sequence) -> list[dict[str, DataFrame]]:
    """The raw tables cut at ``load_times``: each delivery has the rows dated before its load and not delivered earlier.

    The last one has all that is left, undated rows too.
    """
    cuts = [None, *load_times[:-1], None]
    parts = []
    for start, end in zip(cuts, cuts[1:]):
        part = dict(raw)
        for table, column in DATED.items():
            date = F.col(column)
            late = F.lit(True) if start is None else F.coalesce(date >= ts_lit(start), F.lit(True))
            early = F.lit(True) if end is None else F.coalesce(date < ts_lit(end), F.lit(False))
            part[table] = raw[table].where(late & early)
        parts.append(part)
    return parts


def incremental_vault_load(spark: SparkSession, folder: str, load_times: Sequence = LOAD_TIMES, out: str | None = None) -> DataFrame:
    """Load the raw tables as one delivery after another; returns what each load added and updated."""
    out = output_dir(spark, "vault-loads", out)
    for raw, as_of in zip(deliveries(raw_sources(spark, folder), load_times), load_times):
        load_delivery(spark, raw, out, as_of)
    reports = [load_report(kept_vault(spark, out), as_of) for as_of in load_times]
    total = reports[0]
    for report in reports[1:]:
        total = total.unionByName(report)
    return total
