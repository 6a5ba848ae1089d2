"""Readers for the raw tables of a delivery folder, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of raw table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema (no inference)."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several raw tables of ``folder``, in order."""
    return [read_table(spark, folder, n) for n in names]


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where to point a file stream for raw table ``name``: (directory, file-name filter).

    A table stored as a Parquet directory is streamed from that directory; a single-file
    table from its folder, filtered to its file name (a stream needs a directory).
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return folder.rstrip("/"), p.getName()
