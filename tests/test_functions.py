"""Column expressions checked against exact Python arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerhouse.functions import hash_key, period_start, relative_difference, uniform_draw, validate_grains
from ledgerhouse.functions.amounts import exact_mean


def test_hash_key_is_md5_as_uuid(spark):
    df = spark.createDataFrame([("abc", "x"), (None, "y")], "a string, b string")
    got = df.select(hash_key("a").alias("h"), hash_key("a", "b").alias("link")).collect()
    assert got[0]["h"] == "90015098-3cd2-4fb0-d696-3f7d28e17f72"
    assert got[1]["h"] is None and got[1]["link"] is None
    import hashlib

    want = hashlib.md5(b"abcx").hexdigest()
    assert got[0]["link"].replace("-", "") == want


def _gap(a: Decimal | None, b: Decimal | None) -> Decimal | None:
    if a is None and b is None:
        return None
    if a is None or b is None or a == b:
        return Decimal("0.0000")
    lo, hi = min(a, b), max(a, b)
    if hi == 0:
        return None
    v = (Decimal(100) * (hi - lo) / hi)
    from decimal import localcontext

    with localcontext() as ctx:
        ctx.prec = 80
        v = Decimal(100) * (hi - lo) / hi
        mag = abs(v).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return mag if v >= 0 else -mag


# (source, target, expected tolerance) from hand-worked cases.
GAP_CASES = [
    ("100", "100", "0.0000"), ("1000", "1001", "0.0999"), ("1000", "996", "0.4000"),
    ("100", "2000", "95.0000"), ("0", "50", "100.0000"), ("-100", "-50", "-100.0000"),
    ("-50", "100", "150.0000"), ("100", None, "0.0000"), (None, None, None), ("0", "0", "0.0000"),
    ("0", "-5", None),
]


def test_relative_difference_hand_cases(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in GAP_CASES], "a string, b string").select(
        F.col("a").cast("decimal(20,8)").alias("a"), F.col("b").cast("decimal(20,8)").alias("b"))
    got = [r["g"] for r in df.select(relative_difference("a", "b").alias("g")).collect()]
    want = [None if e is None else Decimal(e) for _, _, e in GAP_CASES]
    assert got == want


def test_relative_difference_matches_exact_arithmetic(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        a = Decimal(rng.randint(-10**12, 10**12)) / Decimal(10**8)
        b = a * Decimal(rng.choice([1, 1.001, 0.996, 2, -1, 0.5])) if rng.random() < 0.7 else \
            Decimal(rng.randint(-10**12, 10**12)) / Decimal(10**8)
        pairs.append((str(a), str(b.quantize(Decimal("0.00000001")))))
    # Exact halves: the fourth decimal sits on .5 of a unit.
    pairs += [("1", "0.99999950"), ("2", "1.99999900"), ("-2", "-1.99999900")]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        F.col("a").cast("decimal(20,8)").alias("a"), F.col("b").cast("decimal(20,8)").alias("b"))
    rows = df.select("a", "b", relative_difference("a", "b").alias("g")).collect()
    for r in rows:
        assert r["g"] == _gap(r["a"], r["b"]), (r["a"], r["b"], r["g"])


def test_exact_mean_rounds_half_away_from_zero(spark):
    rng = random.Random(3)
    cases = [("1.00000001", 2), ("-1.00000001", 2), ("0.00000005", 10), ("10", 3), ("-10", 3), ("2", 0)]
    for _ in range(2000):
        cases.append((str(Decimal(rng.randint(-10**14, 10**14)) / Decimal(10**8)), rng.randint(1, 9999)))
    df = spark.createDataFrame(cases, "t string, n long").select(F.col("t").cast("decimal(30,8)").alias("t"), "n")
    for r in df.select("t", "n", exact_mean("t", "n").alias("m")).collect():
        if r["n"] == 0:
            assert r["m"] is None
            continue
        q = (abs(r["t"]) / r["n"]).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
        assert r["m"] == (q if r["t"] >= 0 else -q), (r["t"], r["n"], r["m"])


def test_period_start_for_each_grain(spark):
    df = spark.createDataFrame([("2021-02-07 23:59:59",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    row = df.select(*[period_start("t", g).alias(g) for g in ("DAY", "WEEK", "MONTH", "QUARTER", "YEAR")]).first()
    assert [str(x) for x in row] == ["2021-02-07", "2021-02-01", "2021-02-01", "2021-01-01", "2021-01-01"]
    with pytest.raises(ValueError):
        validate_grains(["DAY", "HOUR"])


def test_uniform_draw_does_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"))
    one = {r["k"]: r["u"] for r in base.coalesce(1).select("k", uniform_draw("k", 42, "x").alias("u")).collect()}
    many = {r["k"]: r["u"] for r in base.repartition(13).select("k", uniform_draw("k", 42, "x").alias("u")).collect()}
    assert one == many
    assert all(0 <= u < 1 for u in one.values())
    assert abs(sum(one.values()) / len(one) - 0.5) < 0.02


def test_hash_key_with_separator(spark):
    import hashlib

    df = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    plain = [r["h"] for r in df.select(hash_key("x", "y").alias("h")).collect()]
    sep = [r["h"] for r in df.select(hash_key("x", "y", sep="|").alias("h")).collect()]
    assert plain[0] == plain[1]  # no separator: the two keys collide, as the link key does by design
    assert sep[0] != sep[1]
    assert sep[0].replace("-", "") == hashlib.md5(b"ab|c").hexdigest()
