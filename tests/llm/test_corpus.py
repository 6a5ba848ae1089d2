"""Corpus operators against brute force on small, odd tables. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerhouse.llm import fingerprints, grammar, mixing, outliers, packing, sharding, simhash, suffixes, toxicity
from ledgerhouse.llm.tokens import Encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"


def words(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8))) for _ in range(n))


def table():
    """Nulls, empty and long texts, exact copies, near copies, shared passages and columns with clashing names."""
    shared = words(60, 1)
    texts = [None, "", " \n ", words(30, 2), words(30, 2), words(3000, 3), words(120, 4), words(120, 4) + " end",
             f"{words(45, 5)}\n{shared}", f"{shared}\n{words(50, 6)}", f"{shared} more\n{words(50, 7)}", "same same " * 40,
             "Ünïcode wörds \U0001f600 " * 9, "one"]
    return [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, len(t or ""), "x", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return table()


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "t")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_edited_texts_borrow_from_the_successor(docs, rows):
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    texts = [r[1] or "" for r in rows]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    assert found[3].fingerprint == found[4].fingerprint and found[3].near_next == 1


def test_fingerprints_ignore_order_and_follow_edits():
    (both, turned, one), = [fingerprints.sums(["a b\nc d", "c d\na b", "a b"])]
    assert (both == turned).all() and (fingerprints.insert(one, "c d") == both).all() and (fingerprints.delete(both, "c d") == one).all()


def test_fingerprints_see_what_is_left_of_a_paragraph():
    text, other = words(80, 40), words(80, 41)
    half = " ".join(text.split()[:40] + other.split()[:40])
    own, edited, following = fingerprints.sums([text, half, other])
    near = fingerprints.likeness(np.array([own, own]), np.array([edited, following]))
    assert 0.3 < near[0] < 0.7 and near[1] < 0.25


def test_best_fit_takes_the_tightest_shard():
    def one_by_one(sizes, shards, capacity):
        room = [capacity] * shards
        for size in sorted(sizes, reverse=True):
            fits = [r for r in room if r >= size]
            if not fits:
                return None
            room[room.index(min(fits))] -= size
        return sorted(room)

    sizes = [random.Random(i).randint(1, 60) for i in range(200)]
    classes = sorted(((s, sizes.count(s)) for s in set(sizes)), reverse=True)
    for capacity in (1000, sum(sizes) // 6 + 5):
        runs, room, placed = sharding.best_fit(classes, 6, capacity), [capacity] * 6, {}
        for size, below, shard in runs or []:
            room[shard] -= size * (below - placed.get(size, 0))
            placed[size] = below
        assert (sorted(room) if runs else None) == one_by_one(sizes, 6, capacity)


def test_shards_hold_every_row_once(docs, rows):
    found = sharding.shard_documents(docs, 3).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    assert {r.text_crc32 for r in found if r.doc_id < 2} == {0} and found[0].law == "bytes"
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))


@pytest.mark.parametrize("block", [1, 400_000])
def test_repeated_strings_match_brute_force(docs, rows, monkeypatch, block):
    monkeypatch.setattr(suffixes, "BLOCK", block)
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        expected[doc_id] = (len(data), int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    found = suffixes.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected


def test_snippets_are_settled_before_they_are_sent():
    text = words(80, 50).encode()
    other = words(80, 51).encode()
    batch = pd.DataFrame({"doc_id": [4, 2, 3, 2], "content": [1, 1, 2, 1], "data": [text, text, other, text]})
    sent = pd.concat(suffixes.anchored([batch]))
    assert (sent[sent.n < 0].doc_id == 4).all() and not sent[sent.n > 0].duplicated(["anchor", "snippet"]).any()
    once = sent[(sent.n > 0) & (sent.doc_id == 2)]
    assert -sent.n[sent.n < 0].sum() == once.n.sum() == len(text) - 99
    assert list(pd.concat(suffixes.settle([sent.sort_values("anchor")])).doc_id.unique()) == [4]


def test_schedule_keeps_targets_until_a_queue_is_dry():
    layout = packing.Layout(packing.schedule([5000, 2000, 100], [1, 1, 0.5], 512))
    pieces = sorted((place, length, q) for q, n in enumerate([5000, 2000, 100]) for _, length, place in layout.pieces(q, 0, n))
    assert [p for p, _, _ in pieces] == [sum(n for _, n, _ in pieces[:i]) for i in range(len(pieces))]
    early = [sum(n for p, n, q in pieces if q == k and p < 3000) for k in (0, 1)]
    assert abs(early[0] - early[1]) < 512 and sum(n for _, n, _ in pieces) == 7100


def test_packed_pieces_hold_all_tokens(docs, rows):
    path = tokenizer_file("byte_bpe_50k.json")
    ids = dict(zip([r[0] for r in rows], Encoder(path, True).encode_all([r[1] or "" for r in rows])))
    found = packing.pack(docs, path).orderBy("doc_id", "start").collect()
    for doc_id, own in ids.items():
        own = np.append(own, 0).astype("<u2").tobytes()
        assert b"".join(bytes(r.ids) for r in found if r.doc_id == doc_id) == own
    places = sorted((r.sequence_id * 1024 + r.offset, r.length) for r in found)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))


def test_quality_counts_and_verdicts(docs, rows):
    for r in outliers.quality_verdicts(docs).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id][1] or "")
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert r.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found)) and not (r.base_failed and r.kept)
    assert outliers.keep_good(docs).columns == docs.columns


def test_simhash_groups_match_brute_force(spark):
    base = random.Random(1).getrandbits(63)
    prints = sorted({base ^ (1 << a) ^ (1 << b) for a in range(0, 60, 3) for b in range(0, 60, 7)} | {random.Random(i).getrandbits(63) for i in range(99)})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    found = {r.node: r.root for r in simhash.components(links).collect()}
    label = {p: p for p in prints}
    for _ in prints:
        new = {p: min(label[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
        if new == label:
            break
        label = new
    assert {p: found.get(p, p) for p in prints} == label


def test_near_duplicates_keep_one_of_each(docs):
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs.union(docs)).collect()}
    assert {0, 3, 6} <= kept and not {1, 2, 4} & kept
    assert simhash.fingerprint("One TWO\tthree") == int.from_bytes(xxhash.xxh64_digest(b"one two three", 42), "big", signed=True)


def test_mix_meets_targets(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("if(id % 3 = 0, null, concat('s', id % 3))").alias("source"), (F.col("id") % 90).alias("size"))
    found = mixing.sample_copies(rows).groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n")).collect()
    assert all(abs(r.n / r.t - 1) < 0.02 for r in found)
    assert mixing.targets({"a": 10, "b": 10, None: 10}) == {"a": 20, "b": pytest.approx(25 / 3), None: pytest.approx(50 / 3)}


def test_mixed_documents_keep_their_columns(docs):
    assert mixing.mix_documents(docs).columns == docs.columns


def test_grammar_round_trip(docs, rows):
    ids = np.random.default_rng(1).integers(0, 9, 5000).astype(np.uint32)
    rules, symbols = grammar.compress(ids)
    assert len(symbols) < 4000 and (grammar.expand(rules, symbols) == ids).all()
    assert (grammar.decode(rules, grammar.lengths(rules), symbols, 1234, 2345) == ids[1234:2345]).all()
    path = tokenizer_file("word_bpe_49k.json")
    whole = [x.tobytes() + b"\2\0\0\0" for x in Encoder(path, False).encode_all([r[1] or "" for r in rows])]
    found = grammar.read_tokens(grammar.write_tokens(docs, path)).orderBy("start").collect()
    assert [(r.doc_id, r.ids_crc32, r.n_tokens) for r in found] == [(i, zlib.crc32(x), len(x) // 4) for i, x in enumerate(whole)]


def test_pieces_give_the_ids_of_whole_texts():
    texts = ["", " ", "a  b", "\n\na b\n", "a\n\n", "a\n\n\nb", "a\n\n b", "one, One. one?! 1.", "x\tb", "I'm don't   x", "é ́a", "\x1c a\x1cb", "a\x00b c", "q \x01 r", "12 ?? a", "<|endoftext|> a"]
    for name, spaced in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        encode = Encoder(tokenizer_file(name), spaced)
        assert encode(texts) == [ids.tobytes() for ids in encode.encode_all(texts)]


def test_disguised_words_are_restored_and_scored(spark):
    clean, rude = [words(40, i) for i in range(200)], "horrid"
    rows = [(i, t + (f" {rude}" if i % 2 else "")) for i, t in enumerate(clean)]
    rows += [(1000, "you h0rr1d one"), (1001, "h o r r i d"), (1002, None), (1003, "a fine one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    assert np.mean([found[i].predicted == i % 2 for i in range(200) if found[i].held_out]) > 0.95
    assert [found[i].predicted for i in range(1000, 1004)] == [1, 1, 0, 0]


def test_few_texts_without_a_label_are_moved(spark):
    texts = spark.range(20_000).select(F.col("id").cast("string").alias("doc_id")).unionByName(spark.createDataFrame([("7",), (None,)], "doc_id string"))
    marks = spark.range(7, 20_000, 10).select(F.col("id").cast("string").alias("doc_id"), F.lit(1).alias("toxic"))
    found = [r.doc_id for r in toxicity.maybe_marked(texts, marks).collect()]
    assert sorted(i for i in found if int(i) % 10 == 7) == sorted(["7", *(str(i) for i in range(7, 20_000, 10))])
    assert len(found) < 2001 + 18_000 * 0.15
    assert toxicity.maybe_marked(texts, marks.limit(0)).count() == 0


def test_rare_words_are_learned_from_all_labelled_documents(spark):
    """All texts and labels are made up: one toxic text in twenty, and a rare word in every 400th of those."""
    kinds = F.when(F.col("doc_id") % 8000 == 7, "what a zounderkite").when(F.col("doc_id") % 20 == 7, "what a horrid day").otherwise("what a fine day")
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").withColumn("text", kinds)
    labels = docs.select("doc_id", (F.col("doc_id") % 20 == 7).cast("int").alias("toxic"))
    new = spark.createDataFrame([(100_000, "you zounderkite"), (100_001, "you fine one")], "doc_id long, text string")
    found = {r.doc_id: r.predicted for r in toxicity.score_documents(docs.unionByName(new), labels).filter("doc_id >= 100000").collect()}
    assert found == {100_000: 1, 100_001: 0}


@pytest.fixture(scope="module")
def language():
    """Letter pairs and words of a few made-up sentences."""
    text = " ".join(["you are such a horrid one and a fool", "what a horrid day it is", "you and a fool are here", "it is a day such as this"] * 5)
    pairs = np.full((256, 256), 0.5)
    for a, b in zip(f" {text}", f"{text} "):
        pairs[ord(a), ord(b)] += 1
    return toxicity.Language(-np.log(pairs / pairs.sum(1, keepdims=True)), toxicity.word_costs([text]))


@pytest.mark.parametrize("text, words", [
    ("a h o r r i d", {"horrid"}), ("such a h 0 r r 1 d", {"such", "horrid"}), ("y o u f o o l", {"you", "fool"}), ("h o r r i d", {"horrid"}), ("4 5 5 1 0", set())])
def test_spaced_out_letters_are_divided_into_words(language, text, words):
    found = {w for token in toxicity.tokens(text, language) for w in toxicity.readings(token, language)}
    assert {w for w in found if len(w) > 1} == words


@pytest.mark.parametrize("text, word, expected", [
    ("you hor rid one", "horrid", True), ("you hor rid!", "horrid", True), ("a hhorriid one", "horrid", True), ("what a ffool.", "fool", True),
    ("it is a day", "isa", False), ("the is it and", "isit", False), ("such a foll", "fool", False)])
def test_divided_and_doubled_words_are_restored(language, text, word, expected):
    found = {w for token in toxicity.tokens(text, language) for w in toxicity.readings(token, language)}
    assert (word in found) == expected


def test_long_and_letterless_words_are_restored(language):
    assert "horrid" in toxicity.readings("h" + "o" * 45 + "rrid", language)
    assert toxicity.readings("@$", language) == {"as"} and toxicity.readings("455", language) == set()


def test_what_a_text_holds_takes_few_bytes():
    numbers = np.flatnonzero(np.random.default_rng(3).random(20_000) < 0.025)
    for found in (numbers, numbers[:0], np.array([0]), np.array([0, 255, 510, 5000])):
        assert toxicity.unpacked(toxicity.packed(found)).tolist() == found.tolist()
    assert len(toxicity.packed(numbers)) < 1.1 * len(numbers)
