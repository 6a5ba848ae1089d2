"""Versioned table writes, so that readers see a whole table or the previous one.

Plain Parquet has no transactions: overwriting a path deletes the old files before the new
ones exist, and a failed job can leave a half-written folder. Here every write goes to a
new version folder under the table path, and only after all of its parts are written is a
``_COMMITTED`` marker created. Readers take the newest committed version (snapshot tables)
or every committed segment (append-only tables). Folders of failed runs are never read.
Versions are never modified after commit, so any reader works on a consistent snapshot.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version(spark: SparkSession, path: str) -> str:
    """Path of a new version folder under ``path``, which sorts after all committed ones.

    Names start with the time, or follow the newest version if the clock lags behind it; the random
    suffix separates writers that start in the same millisecond.
    """
    names = _committed_children(spark, path)
    number = max(int(time.time() * 1000), int(names[-1][1:].split("-")[0]) + 1 if names else 0)
    return f"{path.rstrip('/')}/v{number:015d}-{uuid.uuid4().hex[:8]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, p = _fs(spark, path)
    data = fs.open(p)
    try:
        return bytes(data.readAllBytes()).decode()
    finally:
        data.close()


def _committed_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            name = status.getPath().getName()
            if name.startswith("v") and fs.exists(status.getPath().suffix("/" + MARKER)):
                names.append(name)
    return sorted(names)


def commit(spark: SparkSession, version_path: str) -> None:
    """Make a written version visible to readers."""
    fs, p = _fs(spark, version_path + "/" + MARKER)
    fs.create(p, True).close()


def _write(df: DataFrame, path: str, partition_by=None, observe: bool = False) -> int | None:
    """Write ``df`` as Parquet; with ``observe`` return its row count, counted during the write."""
    obs = None
    if observe:
        from pyspark.sql import Observation

        obs = Observation()
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return int(obs.get["rows"]) if obs is not None else None


def publish_snapshot(spark: SparkSession, path: str, tables: dict[str, DataFrame] | DataFrame,
                     partition_by: dict[str, object] | str | None = None,
                     row_counts: dict[str, int] | None = None, before_commit=None) -> str:
    """Write one new version holding ``tables`` (name -> DataFrame), then commit it.

    A single DataFrame is stored as table ``data``. If any write fails nothing is
    committed and readers keep seeing the previous version. If ``row_counts`` is given it
    receives each table's row count, observed while writing (no second pass).
    ``before_commit`` is called after the writes; if it raises, the version stays
    uncommitted and invisible.
    """
    if isinstance(tables, DataFrame):
        tables = {"data": tables}
        partition_by = {"data": partition_by} if partition_by else {}
    partition_by = partition_by or {}
    version = new_version(spark, path)
    for name, df in tables.items():
        n = _write(df, f"{version}/{name}", partition_by.get(name), observe=row_counts is not None)
        if row_counts is not None:
            row_counts[name] = n
    if before_commit is not None:
        before_commit()
    commit(spark, version)
    return version


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """Path of the newest committed version under ``path``, or None."""
    names = _committed_children(spark, path)
    return f"{path.rstrip('/')}/{names[-1]}" if names else None


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, table: str = "data") -> DataFrame:
    """The named table of the newest committed version; empty if there is none."""
    version = latest_snapshot(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{version}/{table}")


def append_segment(spark: SparkSession, path: str, df: DataFrame, partition_by=None) -> str:
    """Add ``df`` as a new committed segment of an append-only table."""
    segment = new_version(spark, path)
    _write(df, f"{segment}/data", partition_by)
    commit(spark, segment)
    return segment


def read_segments(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All committed segments of an append-only table; empty if there are none."""
    names = _committed_children(spark, path)
    if not names:
        return spark.createDataFrame([], schema)
    base = path.rstrip("/")
    return spark.read.schema(schema).parquet(*[f"{base}/{n}/data" for n in names])


def write_bucketed(df: DataFrame, path: str, table: str, key: str, buckets: int, files: int = 1, compression: str | None = None) -> DataFrame:
    """Write ``df`` as catalog table ``table`` at ``path``, hash-bucketed and sorted by ``key``.

    Two tables bucketed on the join key into the same number of buckets join without a
    shuffle; this is the layout a ledger copy keeps so that reconciliation pairs bucket i
    of one copy with bucket i of the other. Rows are dealt out by bucket first, so that each
    bucket has at most ``files`` files however many tasks ``df`` has. With one file for each, rows that
    already lie in such buckets, as after a join of two such tables, aren't shuffled.
    """
    bucket, file = F.pmod(F.hash(key), F.lit(buckets)), F.pmod(F.xxhash64(key), F.lit(files))
    dealt = df.repartition(buckets, key) if files == 1 else df.repartition(buckets * files, bucket, file)
    writer = dealt.write.mode("errorifexists").format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path)
    (writer.option("compression", compression) if compression else writer).saveAsTable(table)
    return df.sparkSession.table(table)
