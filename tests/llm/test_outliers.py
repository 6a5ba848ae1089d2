"""Robust outliers against numpy, and what the token files' grammar promises. All texts are made up for the tests."""

import math
import random

import numpy as np
import pytest

from ledgerhouse.llm import grammar, outliers


def texts():
    draw = random.Random(5)
    for i in range(160):
        words = ["".join(draw.choice("abcdefg") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(20, 90))]
        if i % 20 == 0:
            words = [w + "|#$%" * 3 for w in words]
        yield i, " ".join(words), "en" if i % 2 else "de", f"s{i % 3}"


def nearest(values, share):
    """The smallest value that at least ``share`` of all reach."""
    return np.sort(values)[max(0, math.ceil(share * len(values)) - 1)]


def estimate(x):
    """Center and shape of the rows that are nearest, until they settle."""
    floors = np.array(list(outliers.FLOORS.values())) ** 2
    low, center, high = ([nearest(column, p) for column in x.T] for p in (0.25, 0.5, 0.75))
    shape, last = np.diag(((np.array(high) - low) / 1.349) ** 2 + floors), None
    while True:
        far = np.einsum("ij,jk,ik->i", x - center, np.linalg.inv(shape), x - center)
        core = x[far <= nearest(far, outliers.CORE)]
        center, shape = core.mean(0), np.cov(core.T, bias=True) * outliers.SPREAD + np.diag(floors)
        spread = np.linalg.slogdet(shape)[1] / 2
        if last is not None and spread >= last - outliers.SETTLED:
            return center, np.linalg.inv(shape)
        last = spread


def test_verdicts_equal_numpy(spark):
    docs = spark.createDataFrame(list(texts()), "doc_id long, text string, lang string, source string")
    rows = [r for r in outliers.measured(docs).collect() if not r.base_failed]
    x = np.array([[r[s] for s in outliers.STATS] for r in rows])
    kept = {r.doc_id: r.kept for r in outliers.quality_verdicts(docs).collect()}
    wanted = {}
    for lang in ("en", "de"):  # a language and source has too few rows for an estimate of its own
        own = [i for i, r in enumerate(rows) if r.lang == lang]
        center, inverse = estimate(x[own])
        wanted |= {rows[i].doc_id: (x[i] - center) @ inverse @ (x[i] - center) <= outliers.LIMIT for i in own}
    assert {i: kept[i] for i in wanted} == wanted
    assert not any(kept[i] for i in range(0, 160, 20)) and sum(kept.values()) > 140


def test_passes_go_on_while_a_pair_is_frequent():
    ids = np.tile(np.arange(3, 1003, dtype="<u4"), 40)
    rules, symbols = grammar.compress(ids)
    assert len(symbols) <= 80 and (grammar.expand(rules, symbols) == ids).all()
    pairs = list(zip(symbols[:-1].tolist(), symbols[1:].tolist()))
    assert max(map(pairs.count, pairs)) < 2 * grammar.LEAST + 10


def test_ids_beyond_a_block_are_refused():
    with pytest.raises(ValueError):
        grammar.compress(np.array([1, grammar.FIRST], "<u4"))
