"""Whitened vectors against numpy on small tables."""

import math
import random

import numpy as np
import pytest

from ledgerhouse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, copies string, key int"


def vectors(n, d=5):
    draw = random.Random(8)
    rows = [[draw.gauss(0, 1 + i) for i in range(d)] for _ in range(n)]
    return rows + rows[:10] + [rows[0]] * 100


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_numpy(spark, by_count):
    rows = vectors(80)
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, [1e38] * 5, [1.0, 2.0]]
    table = [(i, v, "x", 1) for i, v in enumerate(rows + odd)] + [(None, rows[3], "x", 1), (3, rows[3], "x", 1)]
    found = whitening.whiten(spark.createDataFrame(table, SCHEMA), 3, by_count).collect()
    assert sorted(r.vec_id for r in found if r.vec_id is not None) == sorted([*range(len(rows)), 3])
    whole = np.floor(np.float32(rows).astype(float) * 256).astype(int)
    fit = np.concatenate([whole, whole[[3, 3]]]) if by_count else np.unique(whole, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    wanted = (whole - fit.mean(0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    signs = None
    for r in found:
        at = 3 if r.vec_id is None else r.vec_id
        signs = np.sign(np.array(r.whitened) * wanted[at]) if signs is None else signs
        assert r.n == len(fit) and np.allclose(np.array(r.whitened) * signs, wanted[at], atol=1e-9)
        assert r.deviation == sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(whole[at], fit.sum(0)))
        assert np.allclose(r.explained, values[::-1][:3] / values.sum()) and r.identity_error < 1e-9


def test_deviations_beyond_a_long_are_null(spark):
    rows = spark.createDataFrame([(1, [2.0 ** 30]), (2, [0.0]), (3, [1.0])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whitening.whiten(rows).collect()] == [None] * 3


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whitening.whiten(empty).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(same).collect()] == [(1, 0, [])] * 5
