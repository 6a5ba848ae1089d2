"""Reconciliation of two copies of the transaction ledger.

The copies are paired by ``id`` in one equi-join (ids are random UUIDs, so the join
partitions evenly; if both copies are bucketed by id in the same number of buckets the join
needs no shuffle). Each matched pair gets the relative amount gap (``tolerance``, percent of
the larger amount) and a typed ``diff`` struct holding ``[source, target]`` for each compared
field that differs. Rows that agree are published to the operational store, skipping ids
that are already there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.amounts import relative_difference
from ledgerhouse.functions.diffs import diff_is_empty, differing_fields, field_diff
from ledgerhouse.functions.literals import ts_lit
from ledgerhouse.sources.schemas import COMPARED, DIFF

LEDGER_COLUMNS = ["id", "operation_type", "operation_date", "user_id", "amount", "load_dttm"]
VALUE_COLUMNS = ["operation_type", "operation_date", "user_id", "amount", "load_dttm"]
STATUSES = ("source_only", "target_only", "equal", "differs")


def match_by_key(source: DataFrame, target: DataFrame, key: str = "id", how: str = "inner") -> DataFrame:
    """Join the copies on ``key``; columns stay reachable as ``s.<col>`` and ``t.<col>``."""
    s, t = source.alias("s"), target.alias("t")
    if how == "inner":
        return s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "inner")
    return s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), how)


def matched_pairs(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """One row per key in both copies with every column of each side as ``s_`` / ``t_``."""
    pairs = match_by_key(source, target, key)
    cols = [F.col(f"s.{key}").alias(key)]
    for c in [c for c in source.columns if c != key]:
        cols += [F.col(f"s.{c}").alias(f"s_{c}"), F.col(f"t.{c}").alias(f"t_{c}")]
    return pairs.select(*cols)


def _reconciled_columns(compared: Sequence[str], as_of, null_safe: bool, key: str = "id"):
    diff = field_diff(compared, "s", "t", null_safe=null_safe).cast(DIFF)
    return [
        F.col(f"s.{key}").alias(key),
        F.col("s.operation_type").alias("operation_type"),
        F.col("s.operation_date").alias("operation_date"),
        F.col("s.user_id").alias("user_id"),
        F.col("s.amount").alias("amount"),
        relative_difference(F.col("s.amount"), F.col("t.amount")).alias("tolerance"),
        diff.alias("diff"),
        ts_lit(as_of).alias("load_dttm"),
    ]


def reconcile(source: DataFrame, target: DataFrame, as_of, compared: Sequence[str] = COMPARED,
              null_safe: bool = False, key: str = "id") -> DataFrame:
    """Result rows for ids in both copies: source values, ``tolerance``, ``diff``, ``load_dttm``.

    A NULL against a value is no difference unless ``null_safe``; ``user_id`` and
    ``load_dttm`` are carried but not compared by default.
    """
    return match_by_key(source, target, key).select(*_reconciled_columns(compared, as_of, null_safe, key))


def comparison(compared: Sequence[str] = COMPARED) -> list[Column]:
    """``tolerance`` and ``diff`` of rows that hold both sides as ``s`` and ``t``."""
    return [relative_difference(F.col("s.amount"), F.col("t.amount")).alias("tolerance"), field_diff(compared, "s", "t").cast(DIFF).alias("diff")]


def amount_gaps(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """``id, source_amount, target_amount, tolerance`` for ids in both copies."""
    return match_by_key(source, target, key).select(
        F.col(f"s.{key}").alias(key), F.col("s.amount").alias("source_amount"),
        F.col("t.amount").alias("target_amount"),
        relative_difference(F.col("s.amount"), F.col("t.amount")).alias("tolerance"))


def field_differences(source: DataFrame, target: DataFrame, compared: Sequence[str] = COMPARED,
                      key: str = "id") -> DataFrame:
    """Ids whose compared fields differ, with the diff struct and the names of the fields."""
    diff = field_diff(compared, "s", "t").cast(DIFF)
    rows = match_by_key(source, target, key).select(F.col(f"s.{key}").alias(key), diff.alias("diff"))
    return rows.where(~diff_is_empty(F.col("diff"), compared)).select(
        key, "diff", differing_fields(F.col("diff"), compared).alias("differing_fields"))


def reconcile_full(source: DataFrame, target: DataFrame, as_of, compared: Sequence[str] = COMPARED,
                   key: str = "id") -> DataFrame:
    """Every id of either copy with a ``status``; one-sided ids carry their own values.

    A full outer join on the key shuffles each copy once, however many outcomes are read off.
    """
    s_side = source.select(*[F.col(c) for c in source.columns], F.lit(True).alias("__present")).alias("s")
    t_side = target.select(*[F.col(c) for c in target.columns], F.lit(True).alias("__present")).alias("t")
    j = s_side.join(t_side, F.col(f"s.{key}") == F.col(f"t.{key}"), "full")
    in_s, in_t = F.col("s.__present").isNotNull(), F.col("t.__present").isNotNull()
    both = in_s & in_t
    diff = F.when(both, field_diff(compared, "s", "t").cast(DIFF))
    agree = diff_is_empty(diff, compared)
    status = (F.when(~in_t, F.lit("source_only")).when(~in_s, F.lit("target_only"))
              .when(agree, F.lit("equal")).otherwise(F.lit("differs")))

    def pick(c):
        return F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)

    return j.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key),
        status.alias("status"),
        pick("operation_type"), pick("operation_date"), pick("user_id"), pick("amount"),
        F.when(both, relative_difference(F.col("s.amount"), F.col("t.amount"))).alias("tolerance"),
        diff.alias("diff"),
        ts_lit(as_of).alias("load_dttm"))


def presence(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Ids found in exactly one copy, with ``side`` and that row's values."""
    full = reconcile_full(source, target, "1970-01-01 00:00:00", key=key)
    return full.where(F.col("status").isin("source_only", "target_only")).select(
        key, F.col("status").alias("side"), "operation_type", "operation_date", "user_id", "amount")


def may_publish(tolerance=0.4, mode: str = "strict", compared: Sequence[str] = COMPARED) -> Column:
    """Whether a result row may be published.

    ``strict``: every diff field NULL and ``tolerance`` below the limit (so a near match
    never passes, since any amount difference is in the diff). ``tolerant``: the amount
    field may be set, the other fields must agree and ``|tolerance|`` is below the limit.
    """
    limit = F.lit(str(tolerance)).cast("decimal(20,4)")
    if mode == "strict":
        return diff_is_empty(F.col("diff"), compared) & F.col("tolerance").isNotNull() & (F.col("tolerance") < limit)
    if mode == "tolerant":
        others = [c for c in compared if c != "amount"]
        return (diff_is_empty(F.col("diff"), others) & F.col("tolerance").isNotNull()
                & (F.abs(F.col("tolerance")) < limit))
    raise ValueError(f"mode must be 'strict' or 'tolerant', not {mode!r}")


def publishable(result: DataFrame, tolerance=0.4, mode: str = "strict",
                compared: Sequence[str] = COMPARED) -> DataFrame:
    """The result rows that ``may_publish`` lets through."""
    return result.where(may_publish(tolerance, mode, compared))


def new_for_store(result: DataFrame, store: DataFrame, as_of, tolerance=0.4, mode: str = "strict",
                  key: str = "id") -> DataFrame:
    """Publishable rows whose id is not yet in the store, shaped as store rows loaded at ``as_of``."""
    rows = publishable(result, tolerance, mode).join(store.select(key), key, "left_anti")
    return rows.select(key, "operation_type", "operation_date", "user_id", "amount",
                       ts_lit(as_of).alias("load_dttm"))


def outcome_summary(full: DataFrame, tolerance=0.4) -> DataFrame:
    """Counts per status (all four, zeros included) from ``reconcile_full`` rows, in one pass."""
    limit = F.lit(str(tolerance)).cast("decimal(20,4)")
    can_publish = (F.col("status") == "equal") & F.col("tolerance").isNotNull() & (F.col("tolerance") < limit)
    aggs = []
    for st in STATUSES:
        is_st = F.col("status") == F.lit(st)
        aggs += [
            F.count_if(is_st).alias(f"{st}__ids"),
            F.count_if(is_st & F.col("diff.operation_type").isNotNull()).alias(f"{st}__type"),
            F.count_if(is_st & F.col("diff.operation_date").isNotNull()).alias(f"{st}__date"),
            F.count_if(is_st & F.col("diff.amount").isNotNull()).alias(f"{st}__amount"),
            F.count_if(is_st & can_publish).alias(f"{st}__pub"),
        ]
    one = full.agg(*aggs)
    rows = [F.struct(F.lit(st).alias("status"), F.col(f"{st}__ids").alias("ids"),
                     F.col(f"{st}__type").alias("type_diffs"), F.col(f"{st}__date").alias("date_diffs"),
                     F.col(f"{st}__amount").alias("amount_diffs"), F.col(f"{st}__pub").alias("publishable"))
            for st in STATUSES]
    out = one.select(F.inline(F.array(*rows)))
    return out.select("status", *[F.col(c).cast("bigint") for c in
                                  ("ids", "type_diffs", "date_diffs", "amount_diffs", "publishable")])


def breaks_by_day(source: DataFrame, target: DataFrame, compared: Sequence[str] = COMPARED,
                  key: str = "id") -> DataFrame:
    """Per calendar day of the source's ``operation_date``: source rows, missing, differing."""
    t = target.select(*[F.col(c) for c in target.columns], F.lit(True).alias("__present"))
    j = source.alias("s").join(t.alias("t"), F.col(f"s.{key}") == F.col(f"t.{key}"), "left")
    present = F.col("t.__present").isNotNull()
    diff = field_diff(compared, "s", "t")
    differs = present & ~diff_is_empty(diff, compared)
    return j.groupBy(F.to_date(F.col("s.operation_date")).alias("operation_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("source_rows"),
        F.count_if(~present).cast("bigint").alias("missing"),
        F.count_if(differs).cast("bigint").alias("differing"))


#: Bands of the amount gap, in percent: the upper bound of each, which it doesn't reach.
GAP_BANDS = {"under_0.1": "0.1", "under_0.4": "0.4", "under_1": "1"}


def gap_bands(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """``band, ids, no_other_diff``: matched ids per band of their amount gap, all bands included.

    ``no_other_diff`` counts those that only the amount can hold back. An id with one NULL amount is in one_null,
    one whose gap can't be stated (both NULL, or the larger is 0) in undefined.
    """
    a, b = F.col("s.amount"), F.col("t.amount")
    gap = F.abs(relative_difference(a, b))
    band = F.when(a.isNull() != b.isNull(), "one_null").when(a == b, "equal").when(gap.isNull(), "undefined")
    for name, limit in GAP_BANDS.items():
        band = band.when(gap < F.lit(limit).cast("decimal(20,4)"), name)
    others = [c for c in COMPARED if c != "amount"]
    rows = match_by_key(source, target, key).select(band.otherwise("at_least_1").alias("band"),
                                                    diff_is_empty(field_diff(COMPARED, "s", "t"), others).alias("alone"))
    names = ["one_null", "equal", "undefined", *GAP_BANDS, "at_least_1"]
    one = rows.agg(*(F.count_if(F.col("band") == n).alias(f"ids {n}") for n in names),
                   *(F.count_if((F.col("band") == n) & F.col("alone")).alias(f"alone {n}") for n in names))
    return one.select(F.inline(F.array(*(F.struct(F.lit(n).alias("band"), F.col(f"`ids {n}`").alias("ids"),
                                                  F.col(f"`alone {n}`").alias("no_other_diff")) for n in names))))


OUTCOMES = ("appended", "already_published", "held_field_diff", "held_amount_gap", "source_only", "target_only")


def publish_outcomes(full: DataFrame, store: DataFrame, tolerance=0.4, key: str = "id") -> DataFrame:
    """Where every id of either copy ends up in a strict publishing run: ``outcome, ids``.

    appended / already_published: agreeing rows whose id is new to the store, or already in
    it; held_field_diff: a compared field differs; held_amount_gap: no field differs but the
    gap is NULL or not below the tolerance; source_only / target_only: unmatched ids. All six
    outcomes are reported, zeros included, from one pass over the reconciled rows.
    """
    limit = F.lit(str(tolerance)).cast("decimal(20,4)")
    published = store.select(key, F.lit(True).alias("__stored")).dropDuplicates([key])
    rows = full.join(published, key, "left")
    stored = F.col("__stored").isNotNull()
    gap_ok = F.col("tolerance").isNotNull() & (F.col("tolerance") < limit)
    equal = F.col("status") == "equal"
    conds = {
        "appended": equal & gap_ok & ~stored,
        "already_published": equal & gap_ok & stored,
        "held_field_diff": F.col("status") == "differs",
        "held_amount_gap": equal & ~F.coalesce(gap_ok, F.lit(False)),
        "source_only": F.col("status") == "source_only",
        "target_only": F.col("status") == "target_only",
    }
    one = rows.agg(*[F.count_if(c).alias(name) for name, c in conds.items()])
    return one.select(F.inline(F.array(*[F.struct(F.lit(n).alias("outcome"), F.col(n).cast("bigint").alias("ids"))
                                         for n in OUTCOMES])))
