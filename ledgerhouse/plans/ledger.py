"""Ledger-side jobs: reconcile the two copies, publish agreeing rows, inject faults, sync the store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators import generate, quality, reconcile as rec
from ledgerhouse.plans.common import output_dir
from ledgerhouse.session import local_path
from ledgerhouse.sources import jdbc
from ledgerhouse.sources.raw import read_table
from ledgerhouse.sources.schemas import LEDGER, RESULT
from ledgerhouse.sources.tables import append_segment, commit, new_version, publish_snapshot, read_segments, read_snapshot, write_bucketed

AS_OF = "2021-02-07 00:00:00"
TOLERANCE = 0.4


def ledger_pair(spark: SparkSession, folder: str, source_table: str | None = None,
                target_table: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The ledger of record and its copy, read with declared schemas.

    ``source_table`` / ``target_table`` name catalog tables to use instead, for example
    copies bucketed by id into the same number of buckets, which join without a shuffle.
    """
    s = spark.table(source_table).select(*LEDGER.fieldNames()) if source_table else \
        read_table(spark, folder, "tb_operations_source")
    t = spark.table(target_table).select(*LEDGER.fieldNames()) if target_table else \
        read_table(spark, folder, "tb_operations_target")
    return s, t


def require_unique_ids(source: DataFrame, target: DataFrame, key: str = "id") -> None:
    """Fail before anything is written if an id repeats in either copy (one job for both).

    Copies that lie in buckets by id are counted where they lie.
    """
    repeated = [copy.groupBy(key).count().where(F.col("count") > 1).select(F.lit(side).alias("side"), key)
                for side, copy in (("source", source), ("target", target))]
    dup = repeated[0].unionByName(repeated[1]).limit(1).collect()
    if dup:
        raise ValueError(f"{dup[0]['side']} copy repeats {key} {dup[0][key]!r}")


def write_stage(spark: SparkSession, result: DataFrame, out: str, before_commit=None, buckets: int | None = None) -> DataFrame:
    """Replace the stage result table with ``result`` and return it as written, with ``buckets`` in so many by id."""
    if buckets:
        version = new_version(spark, f"{out}/stage")
        stage = write_bucketed(result, f"{version}/data", f"ledger_stage_{uuid.uuid4().hex[:12]}", "id", buckets, compression="zstd")
        commit(spark, version)
        return stage
    publish_snapshot(spark, f"{out}/stage", result, before_commit=before_commit)
    return read_snapshot(spark, f"{out}/stage", RESULT)


def seed_store(spark: SparkSession, folder: str, out: str) -> str:
    """Start this run's operational store from the delivered one."""
    store = f"{out}/ods"
    if not read_segments(spark, store, LEDGER).take(1):
        append_segment(spark, store, read_table(spark, folder, "tb_operations_ods"))
    return store


def publish(spark: SparkSession, result: DataFrame, store: str, as_of=AS_OF, tolerance=TOLERANCE,
            mode: str = "strict") -> DataFrame:
    """Append publishable rows not yet in the store as a new segment; return the rows appended."""
    current = read_segments(spark, store, LEDGER)
    new = rec.new_for_store(result, current, as_of, tolerance, mode)
    segment = append_segment(spark, store, new)
    return spark.read.schema(LEDGER).parquet(f"{segment}/data")


# --- queries -------------------------------------------------------------------------------

def match_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ids found in both copies, with every column of each side."""
    return rec.matched_pairs(*ledger_pair(spark, folder))


def ledger_amount_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Relative amount gap, in percent of the larger amount, for every id in both copies."""
    return rec.amount_gaps(*ledger_pair(spark, folder))


def ledger_field_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose compared fields differ, with the differing values and the field names."""
    return rec.field_differences(*ledger_pair(spark, folder))


def ledger_presence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ids found in only one copy, with the side and that row."""
    return rec.presence(*ledger_pair(spark, folder))


def reconcile_ledgers(spark: SparkSession, folder: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Compare the copies by id and write the result as the stage table (replacing it)."""
    out = output_dir(spark, "reconcile", out)
    s, t = ledger_pair(spark, folder)
    return write_stage(spark, rec.reconcile(s, t, as_of), out)


def reconcile_ledgers_null_safe(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Reconciliation in which a NULL against a value counts as a difference."""
    return rec.reconcile(*ledger_pair(spark, folder), as_of, null_safe=True)


def reconcile_ledgers_full(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Reconciliation over every id of either copy, with a status per id."""
    return rec.reconcile_full(*ledger_pair(spark, folder), as_of)


def reconciliation_summary(spark: SparkSession, folder: str, tolerance=TOLERANCE) -> DataFrame:
    """Ids per reconciliation status, with per-field difference counts and how many could be published."""
    return rec.outcome_summary(rec.reconcile_full(*ledger_pair(spark, folder), AS_OF), tolerance)


def reconciliation_breaks_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per business day of the ledger: its rows, those missing from the copy and those that differ."""
    return rec.breaks_by_day(*ledger_pair(spark, folder))


def publish_reconciled_operations(spark: SparkSession, folder: str, as_of=AS_OF, tolerance=TOLERANCE,
                                  out: str | None = None) -> DataFrame:
    """Rows appended to the store: agreeing rows whose id is not yet published."""
    out = output_dir(spark, "publish", out)
    s, t = ledger_pair(spark, folder)
    stage = write_stage(spark, rec.reconcile(s, t, as_of), out)
    return publish(spark, stage, seed_store(spark, folder, out), as_of, tolerance, "strict")


def publish_near_matches(spark: SparkSession, folder: str, as_of=AS_OF, tolerance=TOLERANCE,
                         out: str | None = None) -> DataFrame:
    """Rows appended when an amount-only difference below the tolerance is accepted too."""
    out = output_dir(spark, "publish-near", out)
    s, t = ledger_pair(spark, folder)
    stage = write_stage(spark, rec.reconcile(s, t, as_of), out)
    return publish(spark, stage, seed_store(spark, folder, out), as_of, tolerance, "tolerant")


def run_reconciliation(spark: SparkSession, folder: str, out: str, as_of=AS_OF, tolerance=TOLERANCE,
                       source_table: str | None = None, target_table: str | None = None) -> str:
    """Check ids, reconcile, write the stage table, publish to the store; returns the store path.

    The id check runs first, as its own partially aggregated count: if one id's copies held
    a large share of a copy, the join would multiply them, so the job must stop before it.
    """
    s, t = ledger_pair(spark, folder, source_table, target_table)
    require_unique_ids(s, t)
    stage = write_stage(spark, rec.reconcile(s, t, as_of), out)
    store = seed_store(spark, folder, out)
    publish(spark, stage, store, as_of, tolerance, "strict")
    return store


def reconciliation_run(spark: SparkSession, folder: str, as_of=AS_OF, tolerance=TOLERANCE,
                       out: str | None = None, source_table: str | None = None,
                       target_table: str | None = None) -> DataFrame:
    """The whole store after one reconciliation run (optionally over bucketed catalog copies)."""
    out = output_dir(spark, "reconciliation", out)
    store = run_reconciliation(spark, folder, out, as_of, tolerance, source_table, target_table)
    return read_segments(spark, store, LEDGER)


def check_ledger_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key, id-length and NULL counts of both copies and the store (repeated ids in one grouped count)."""
    names = ("tb_operations_source", "tb_operations_target", "tb_operations_ods")
    tables = {n: read_table(spark, folder, n) for n in names}
    out = quality.duplicate_key_counts([(n, tables[n], ["id"]) for n in names]).select(
        "table_name", F.lit("duplicate_key").alias("rule"), "column", "violations")
    for name in names:
        out = out.unionByName(quality.null_and_length_counts(
            tables[name], name, not_null=["id"], exact_len={"id": 36},
            extra=[("null_user", "user_id", F.col("user_id").isNull()),
                   ("null_amount", "amount", F.col("amount").isNull())]))
    return out


def replicate_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Copy the ledger into a table bucketed and sorted by id (one bucket per million rows, 1 to 100)."""
    out = output_dir(spark, "replica", out)
    source = read_table(spark, folder, "tb_operations_source")
    n = source.count()
    buckets = generate.bucket_count(n)
    return write_bucketed(source, f"{out}/replica", f"ledger_replica_{uuid.uuid4().hex[:12]}", "id", buckets,
                          generate.files_per_bucket(n, buckets))


def drop_ledger_sample(spark: SparkSession, folder: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """The copy with a repeatable random sample of rows removed (fault injection)."""
    return generate.drop_sample(read_table(spark, folder, "tb_operations_target"), "id", seed, rate)


def corrupt_ledger_sample(spark: SparkSession, folder: str, rate: float = 0.01, as_of=AS_OF,
                          seed: int = 42) -> DataFrame:
    """The copy with a repeatable random sample altered by amount band (fault injection)."""
    return generate.corrupt_sample(read_table(spark, folder, "tb_operations_target"), "id", as_of, seed, rate)


def generate_ledger_pair(spark: SparkSession, folder: str, seed: int = 42, rate: float = 0.01,
                         out: str | None = None) -> DataFrame:
    """A generated ledger the size and time span of the delivered one, and its faulty copy.

    The copy is written bucketed like the ledger, then a sample is deleted and another
    altered. Returns both, marked by ``side``.
    """
    out = output_dir(spark, "ledger-pair", out)
    src = read_table(spark, folder, "tb_operations_source")
    stats = src.agg(F.count(F.lit(1)).alias("n"), F.min("operation_date").alias("lo"),
                    F.max("operation_date").alias("hi")).collect()[0]
    n = int(stats["n"])
    if n == 0:
        empty = spark.createDataFrame([], LEDGER)
        return empty.select(F.lit("source").alias("side"), *empty.columns)
    ledger = generate.generate_ledger(spark, n, stats["lo"], stats["hi"], AS_OF, seed)
    buckets = generate.bucket_count(n)
    files = generate.files_per_bucket(n, buckets)
    suffix = uuid.uuid4().hex[:12]
    base = write_bucketed(ledger, f"{out}/source", f"generated_ledger_{suffix}", "id", buckets, files)
    copy = generate.corrupt_sample(generate.drop_sample(base, "id", seed, rate), "id", AS_OF, seed, rate)
    write_bucketed(copy, f"{out}/target", f"generated_replica_{suffix}", "id", buckets, files)
    s = spark.read.schema(LEDGER).parquet(f"{out}/source").select(F.lit("source").alias("side"), "*")
    t = spark.read.schema(LEDGER).parquet(f"{out}/target").select(F.lit("target").alias("side"), "*")
    return s.unionByName(t)


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def ods_database_sync(spark: SparkSession, folder: str, url: str | None = None, table: str = "ods_operations",
                      parts: int = 16, properties: dict | None = None) -> DataFrame:
    """Append the store's new ids to a database table and read the table back in key ranges.

    Without ``url`` an embedded Derby database is created in a new folder; it lives inside
    this Spark process, which suits local mode only.
    """
    props = dict(properties or {})
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the JDBC url of a database every executor can reach")
        out = output_dir(spark, "ods-db", None)
        url = f"jdbc:derby:{local_path(out)}/db;create=true"
        props.setdefault("driver", DERBY_DRIVER)
        system = spark.sparkContext._jvm.java.lang.System
        if system.getProperty("derby.stream.error.file") is None:
            # Keep the database's own log beside it rather than in the working directory.
            system.setProperty("derby.stream.error.file", f"{local_path(out)}/derby.log")
    ods = read_table(spark, folder, "tb_operations_ods")
    # Spark binds NULL text as CLOB for Derby, so nullable text columns are CLOB there.
    text_type = "CLOB" if url.startswith("jdbc:derby:") else "VARCHAR(255)"
    jdbc.append_new(spark, ods, url, table, "id", parts, props, text_type)
    return jdbc.read_table(spark, url, table, LEDGER, "id", parts, props)


def publish_run_report(spark: SparkSession, folder: str, as_of=AS_OF, tolerance=TOLERANCE) -> DataFrame:
    """How a strict publishing run against the delivered store would treat every ledger id."""
    s, t = ledger_pair(spark, folder)
    store = read_table(spark, folder, "tb_operations_ods")
    return rec.publish_outcomes(rec.reconcile_full(s, t, as_of), store, tolerance)
