"""Periodic runs against a search of every period. All texts are made up for the tests."""

import hashlib
import random

import pytest

from ledgerhouse.llm import periodic


def every_run(words, least, copies):
    """All runs, by trying each period at each place."""
    n, found = len(words), []
    for p in range(1, n // copies + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            smaller = (q for q in range(1, p) if all(words[k] == words[k + q] for k in range(i, i + length - q)))
            if j > i and length >= max(least, copies * p) and next(smaller, None) is None:
                found.append((i, length, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least, copies", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_a_search_of_every_period(least, copies):
    draw = random.Random(3)
    for _ in range(400):
        words = [draw.choice("abc"[:draw.randint(1, 3)]) for _ in range(draw.randint(0, 40))]
        if words and draw.random() < 0.5:
            start, period = draw.randrange(len(words)), draw.randint(1, 6)
            words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, w in enumerate(words)]
        assert [tuple(r) for r in periodic.text_runs(words, least, copies).tolist()] == every_run(words, least, copies)


def test_odd_rows_and_digests(spark):
    texts = [None, "", " \n\t", "once", "go go go go go go", "x go on go on go on go on go y", "a b c " * 30_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[4], "clash"), (4, texts[4], "clash")]
    found = periodic.run_digests(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, text in enumerate(texts[:4]):
        assert by_id[i].n_runs == 0 and by_id[i].start is None and by_id[i].exponent_milli is None
        assert by_id[i].runs_sha256 == sha("") and by_id[i].collapsed_sha256 == sha(" ".join((text or "").split()))
    assert by_id[None][1:] == by_id[4][1:] == (1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("go"))
    assert by_id[5][1:] == (1, 1, 9, 2, 4500, sha("1,9,2\n"), sha("x go on y"))
    assert by_id[6][1:6] == (1, 0, 90_000, 3, 30_000_000)


def test_an_empty_table_gives_no_rows(spark):
    assert periodic.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
