"""Tables that are updated by key without being written again as a whole.

``KeyedTable`` keeps its rows in folders by a hash of one key column. Each version lists the folder
in which every bucket currently lies, so a run that touches few keys writes few buckets and the new
version points to the old folders for the rest. Readers see one version or the next, never a mix.

``GrowingStore`` is a catalog table bucketed by id that only grows: new ids are appended, and a
correction is a later row of the same id. Joins on the id leave the stored rows where they are.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhouse.sources.tables import commit, latest_snapshot, new_version, read_text, write_text

MANIFEST = "_BUCKETS"
#: Rows that a bucket is meant to hold, and the fewest buckets of a table.
BUCKET_ROWS, LEAST_BUCKETS = 500_000, 8


def buckets_for(rows: int) -> int:
    """How many buckets a table of about ``rows`` rows should have."""
    return max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS))


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with the columns of ``schema``, in buckets by ``key`` and folders by ``partition_by``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    partition_by: Sequence[str] = ()

    def manifest(self) -> dict | None:
        """The newest version's number of buckets and the folder of each bucket that has rows."""
        version = latest_snapshot(self.spark, self.path)
        return None if version is None else json.loads(read_text(self.spark, f"{version}/{MANIFEST}"))

    def exists(self) -> bool:
        return latest_snapshot(self.spark, self.path) is not None

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/data/{f}" for f in folders]
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    def _touched(self, manifest: dict, keys: DataFrame) -> list[int]:
        # At most one number for each bucket reaches the driver.
        return [r.b for r in keys.select(self.bucket(manifest["buckets"]).alias("b")).distinct().collect()]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """All rows; with ``keys`` at least those of these keys, from their buckets alone."""
        manifest = self.manifest() or {"buckets": 1, "folders": {}}
        folders = manifest["folders"]
        if keys is not None:
            folders = {str(b): folders[str(b)] for b in self._touched(manifest, keys) if str(b) in folders}
        return self._load(list(folders.values()))

    def _write(self, rows: DataFrame, buckets: int, tasks: int, kept: dict) -> None:
        version = new_version(self.spark, self.path)
        part = f"__version={version.rsplit('/', 1)[1]}"
        rows = rows.select(*self.schema.fieldNames(), self.bucket(buckets).alias("__bucket")).repartition(max(1, tasks), "__bucket")
        rows.write.mode("errorifexists").partitionBy("__bucket", *self.partition_by).parquet(f"{self.path}/data/{part}")
        written = {f.split("=", 1)[1]: f"{part}/{f}" for f in child_folders(self.spark, f"{self.path}/data/{part}")}
        write_text(self.spark, f"{version}/{MANIFEST}", json.dumps({"buckets": buckets, "folders": kept | written}))
        commit(self.spark, version)

    def replace(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Make ``rows`` the whole table."""
        manifest = self.manifest()
        buckets = buckets or (manifest["buckets"] if manifest else LEAST_BUCKETS)
        self._write(rows, buckets, buckets, {})

    def update(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> int:
        """Replace the buckets of ``keys`` by ``change`` of their rows; returns how many buckets were written.

        ``change`` gets all rows of these buckets, returns all that shall be there, and may add rows of ``keys`` alone.
        """
        manifest = self.manifest()
        touched = self._touched(manifest, keys)
        if touched:
            here = [manifest["folders"][str(b)] for b in touched if str(b) in manifest["folders"]]
            kept = {b: f for b, f in manifest["folders"].items() if int(b) not in set(touched)}
            self._write(change(self._load(here)), manifest["buckets"], len(touched), kept)
        return len(touched)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


class GrowingStore:
    """Rows by key at ``path``: appended once, corrected by later rows, never rewritten.

    ``revision`` counts the corrections of a key. The number of buckets is fixed when the store is made and kept in the
    folder's name, so that a later session finds it. An append that was cut off can simply be repeated: keys that
    are there already are left out.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str] = ("id",), buckets: int = LEAST_BUCKETS):
        self.spark, self.schema, self.key = spark, schema, list(key)
        made = [f for f in child_folders(spark, path) if f.startswith("buckets-")]
        self.buckets = int(made[0].split("-")[1]) if made else buckets
        location = f"{path.rstrip('/')}/buckets-{self.buckets}"
        self.table = f"store_{hashlib.md5(location.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        quoted = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}, revision int) USING parquet CLUSTERED BY ({', '.join(self.key)}) "
                  f"INTO {self.buckets} BUCKETS LOCATION '{quoted}'")
        # Another session may have added files since this one last read the table.
        spark.catalog.refreshTable(self.table)

    def rows(self) -> DataFrame:
        """Every stored row, corrected ones too."""
        return self.spark.table(self.table)

    def _newest(self) -> DataFrame:
        """Per key its newest row, as ``__row``, and revision; rows are compared where they lie."""
        others = [f for f in self.schema.fieldNames() if f not in self.key]
        return self.rows().groupBy(*self.key).agg(F.max_by(F.struct(*others), "revision").alias("__row"), F.max("revision").alias("revision"))

    def read(self) -> DataFrame:
        """The newest row of each key."""
        return self._newest().select(*self.key, "__row.*").select(*self.schema.fieldNames())

    def _add(self, rows: DataFrame) -> None:
        # Dealt out as the table is, so that each append adds one file to a bucket.
        rows.select(*self.schema.fieldNames(), "revision").repartition(self.buckets, *self.key).write.insertInto(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add the rows whose key isn't stored yet."""
        self._add(rows.join(self.rows().select(*self.key), self.key, "left_anti").withColumn("revision", F.lit(0)))

    def record(self, rows: DataFrame, revision: int) -> None:
        """Add ``rows`` (one for each key) as the newest of their keys; adding them again changes nothing."""
        self._add(rows.withColumn("revision", F.lit(revision).cast("int")))

    def correct(self, rows: DataFrame, compared: Sequence[str], keep: Sequence[str] = ()) -> None:
        """Replace stored rows that differ from ``rows`` (one for each key) in a ``compared`` column; two nulls are equal.

        The columns in ``keep`` stay as stored. Keys that aren't stored stay out.
        """
        both = rows.join(self._newest(), self.key)
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"__row.{c}")) for c in compared))
        self._add(both.where(~same).withColumns({c: F.col(f"__row.{c}") for c in keep} | {"revision": F.col("revision") + 1}))
