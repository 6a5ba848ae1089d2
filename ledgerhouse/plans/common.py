"""Helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.session import run_dir


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` if given, else a new run folder for ``job`` under the shared folder."""
    return out.rstrip("/") if out else run_dir(spark, job)


def work_dir(folder: str) -> str:
    """A new folder for one run's intermediates under ``folder``."""
    return f"{folder.rstrip('/')}/_work/{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once under ``folder`` (a run's own work folder) and read it back, cutting its lineage.

    Used where several outputs read the same expensive intermediate: they then scan the
    written files instead of recomputing it, and a lost executor costs a re-read, not a
    recomputation.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never a path that came from an argument or setting)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def counts_frame(spark: SparkSession, counts: dict[str, int], names=None) -> DataFrame:
    """``table_name, row_count`` from counts Spark observed while writing the tables."""
    names = list(names) if names is not None else list(counts)
    return spark.createDataFrame([(n, int(counts[n])) for n in names], "table_name string, row_count bigint")
