"""Key, null and length checks that replace database constraints.

Parquet tables accept duplicate keys and NULLs in key columns, so a job checks them before
loading or merging. Every check is one pass: null and length counts come from a single
global aggregate, duplicate keys from one grouped count (partially aggregated before the
shuffle, so a hot key costs no more than any other).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "rule", "column", "violations"]


def null_and_length_counts(df: DataFrame, table: str, not_null: Sequence[str] = (),
                           max_len: Mapping[str, int] | None = None,
                           exact_len: Mapping[str, int] | None = None,
                           extra: Sequence[tuple[str, str, object]] = ()) -> DataFrame:
    """One row per rule from a single aggregate over ``df``.

    ``extra`` holds (rule, column, boolean expression) triples counted the same way.
    """
    checks = [("not_null", c, F.col(c).isNull()) for c in not_null]
    checks += [("too_long", c, F.char_length(F.col(c)) > F.lit(n)) for c, n in (max_len or {}).items()]
    checks += [("too_long", c, F.char_length(F.col(c)) != F.lit(n)) for c, n in (exact_len or {}).items()]
    checks += list(extra)
    if not checks:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, column string, violations bigint")
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    structs = [F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column"), F.col(f"c{i}").alias("violations"))
               for i, (rule, col, _) in enumerate(checks)]
    return agg.select(F.inline(F.array(*structs))).select(F.lit(table).alias("table_name"), "rule", "column",
                                                         F.col("violations").cast("bigint"))


def duplicate_key_count(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Distinct key values held by more than one row; keys with a NULL part are skipped."""
    not_null = F.lit(True)
    for c in key:
        not_null = not_null & F.col(c).isNotNull()
    dup = (df.where(not_null).groupBy(*key).count().where(F.col("count") > 1)
           .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))
    return dup.select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                      F.lit(",".join(key)).alias("column"), "violations")


def check_constraints(df: DataFrame, table: str, unique: Sequence[str] | None = None,
                      not_null: Sequence[str] = (), max_len: Mapping[str, int] | None = None,
                      exact_len: Mapping[str, int] | None = None,
                      extra: Sequence[tuple[str, str, object]] = ()) -> DataFrame:
    """All rule counts of one table: ``table_name, rule, column, violations``, zeros included."""
    parts = []
    if unique:
        parts.append(duplicate_key_count(df, table, unique))
    parts.append(null_and_length_counts(df, table, not_null, max_len, exact_len, extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_text(cols: Sequence[str]):
    """Unambiguous text of a composite key: a JSON array of the parts cast to text."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))


def duplicate_key_counts(specs: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """``table_name, column, violations`` for many tables with a single grouped count.

    Each spec is (table name, DataFrame, key columns). Keys with a NULL part are skipped;
    every table gets a row, zero when it has no repeated key.
    """
    parts = []
    for table, df, key in specs:
        not_null = F.lit(True)
        for c in key:
            not_null = not_null & F.col(c).isNotNull()
        parts.append(df.where(not_null).select(F.lit(table).alias("table_name"), _key_text(key).alias("k")))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    dups = (keys.groupBy("table_name", "k").count().where(F.col("count") > 1)
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("violations")))
    spark = specs[0][1].sparkSession
    names = spark.createDataFrame([(t, ",".join(k)) for t, _, k in specs], "table_name string, column string")
    return names.join(dups, "table_name", "left").select(
        "table_name", "column", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def orphan_counts(children: Sequence[tuple[str, DataFrame, str, str]], parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``table_name, violations``: rows with a reference that is missing from its parent, for many tables at once.

    ``children`` holds (table name, DataFrame, reference column, parent name); ``parents``
    maps a parent name to (DataFrame, key column). All references are checked in one
    anti-join against the union of all parent keys. A NULL reference is an orphan.
    """
    own: dict[str, tuple[DataFrame, list]] = {}
    for table, df, col, parent in children:
        own.setdefault(table, (df, []))[1].append(F.struct(F.lit(parent).alias("parent"), F.col(col).cast("string").alias("k")))
    refs = None
    for table, (df, links) in own.items():
        rows = df.select(F.lit(table).alias("table_name"), F.monotonically_increasing_id().alias("row"), F.array(*links).alias("links"))
        part = rows.select("table_name", "row", F.inline("links"))
        refs = part if refs is None else refs.unionByName(part)
    keys = None
    for parent, (df, col) in parents.items():
        part = df.select(F.lit(parent).alias("parent"), F.col(col).cast("string").alias("k"))
        keys = part if keys is None else keys.unionByName(part)
    missing = refs.join(keys.distinct(), ["parent", "k"], "left_anti")
    counts = missing.groupBy("table_name").agg(F.count_distinct("row").alias("violations"))
    spark = children[0][1].sparkSession
    names = spark.createDataFrame(sorted({(t,) for t, _, _, _ in children}), "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
