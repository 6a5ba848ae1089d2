"""The corpus pipeline, stage by stage, on a small table. All texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """80 clean documents; then an exact copy, a near copy, one that quotes the first, a null, an empty and two short or repetitive texts."""
    texts = [words(120 + i % 50, i) for i in range(80)]
    quote = " ".join(texts[0].split()[20:85])
    texts += [texts[1], f"{texts[2]} end", f"{words(90, 90)} {quote} {words(80, 91)}", None, "", "too short", "again and again " * 30]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_acts_on_what_is_left(spark, folder):
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "corpus")
        assert docs.columns == given.columns
        left[name] = [(r.doc_id, r.text) for r in docs.collect()]
    texts = dict(map(tuple, given.select("doc_id", "text").collect()))
    assert {i for i, _ in left["quality rules"]} == set(range(83))
    assert sorted(i for i, _ in left["near duplicates"]) == [*range(80), 82]
    passages = dict(left["repeated passages"])
    assert passages.pop(82) == f"{words(90, 90)} {words(80, 91)}" and passages == {i: texts[i] for i in range(80)}
    assert {i for i, _ in left["mixture"]} <= set(range(83)) and len(left["mixture"]) > 80


def test_pieces_fill_sequences_without_gaps(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    places = sorted((r.sequence_id * 1024 + r.offset, r.length) for r in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))


def test_empty_table_gives_no_pieces(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
