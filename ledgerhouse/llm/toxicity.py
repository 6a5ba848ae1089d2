"""Toxicity scores that see through disguised words.

A word written with digits or signs for letters, with separators or with drawn-out letters is read as a
lattice of possible letters. The Viterbi algorithm finds the most likely reading under a
character model counted over all documents. Letters set apart by spaces are read as a whole and divided
into words again, by how common each word is; so are words with doubled letters or a blank inside. A logistic regression on the beginnings
of the restored words, learned from labelled documents, gives the score.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import add

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import read_documents, saved

#: Beginnings of words that the model may use, and the least share of toxic texts in which one stands.
FEATURES, LEAST_SHARE = 2000, 1e-3
#: The least share of all words that a known word has.
LEAST_WORD = 1e-6
#: Words that a worker remembers, and how many of the oldest, mostly the frequent ones, stay after that.
REMEMBERED, STAY = 500_000, 200_000
#: Letters that a digit or sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Cost of leaving out a sign, or of a letter that repeats the one before it.
SKIP_SIGN, SKIP_REPEAT = 9.0, 4.0
#: Cost of a word that isn't known, besides its letters, and the most letters of a word in a run of spaced-out letters.
UNKNOWN, LONGEST = 5.0, 30
#: Cost of a blank inside a word.
BLANK = 6.0
LETTERS = re.compile(r"[^\W\d_]+")
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
RUN, DOUBLED = re.compile(r"(.)\1*"), re.compile(r"(.)\1+")
LONG_REPEAT = re.compile(r"(.)\1{2,}")
#: A letter, or a sign other than a digit that may stand for one: digits alone are a number.
WRITTEN = re.compile(r"[^\W\d_]|[@$!|+]")
SPACED_OUT = re.compile(r"(?<!\S)(?:[^\s] ){3,}[^\s](?!\S)")
EDGES = ".,;:!?\"'()[]{}<>*#%&|-_~/\\"


def code(letter: str) -> int:
    return ord(letter) if letter.isalpha() and ord(letter) < 256 else 32


def repeats(word: str) -> list[int]:
    """How often each letter of ``word`` follows in a row."""
    return [len(run[0]) for run in RUN.finditer(word)]


@dataclass
class Language:
    """Costs of letter pairs and of known words; ``single`` finds words, the most common first, by their letters without repeats."""

    pairs: np.ndarray
    words: dict[str, float]
    single: dict[str, list[str]] = field(init=False)

    def __post_init__(self):
        self.single = {}
        for word in sorted(self.words, key=lambda w: (self.words[w], w)):
            self.single.setdefault(DOUBLED.sub(r"\1", word), []).append(word)

    def shorter(self, word: str) -> set[str]:
        """The most common known word that becomes ``word`` by repeating letters, if ``word`` isn't known itself."""
        if word in self.words or not DOUBLED.search(word):
            return set()
        one = DOUBLED.sub(r"\1", word)
        own = repeats(word)
        return set([w for w in self.single.get(one, ()) if all(n <= most for n, most in zip(repeats(w), own))][:1])

    def cost(self, word: str) -> float:
        known = self.words.get(word)
        if known is not None:
            return known
        codes = [32, *map(code, word), 32]
        return UNKNOWN + float(self.pairs[codes[:-1], codes[1:]].sum())


def word_counts(words: Iterable[tuple[str, int]]) -> Counter:
    """How often each word of letters stands among ``words``, which come with their numbers and may have signs around them."""
    counts: Counter = Counter()
    for word, n in words:
        core = word.strip(EDGES)
        if core.isalpha() and len(core) <= LONGEST:
            counts[core] += n
    return counts


def costs_of_words(counts: dict[str, int], total: int) -> dict[str, float]:
    """The cost of each word that stands at least twice among ``total`` words."""
    return {w: math.log(total) - math.log(n) for w, n in counts.items() if n > 1}


def word_costs(texts: list[str]) -> dict[str, float]:
    """The cost of each word that stands at least twice in a few ``texts``."""
    counts = word_counts(Counter(w for text in texts for w in text.lower().split()).items())
    return costs_of_words(counts, sum(counts.values()))


def read_language(docs: DataFrame) -> Language:
    """How often each letter follows another, and each word stands, in all texts.

    Characters beyond Latin-1 and non-letters count as word ends. A word is known if it stands at least twice and makes up
    at least ``LEAST_WORD`` of all words, so that the dictionary doesn't grow with the number of texts.
    """
    kind = np.array([i if chr(i).isalpha() else 32 for i in range(256)], np.uint8)

    def frames(words: Counter) -> Iterator[pd.DataFrame]:
        if counts := word_counts(words.items()):
            yield pd.DataFrame({"pair": -1, "word": ["", *counts], "n": [counts.total(), *counts.values()]})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, words = np.zeros(65536, np.int64), Counter()
        for batch in batches:
            for start in range(0, len(batch), 50):
                text = " ".join(batch.text[start:start + 50]).lower()
                codes = kind[np.frombuffer(f" {text} ".encode("latin-1", "replace"), np.uint8)].astype(np.int32)
                total += np.bincount(codes[:-1] * 256 + codes[1:], minlength=65536)
                words.update(text.split())
                if len(words) > REMEMBERED:
                    yield from frames(words)
                    words.clear()
        if total.any():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"pair": at, "word": "", "n": total[at]})
        yield from frames(words)

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(counted, "pair int, word string, n long")
    # Most words stand only once: they count towards the total, which has an empty word, and aren't written.
    rows = saved(rows.groupBy("pair", "word").agg(F.sum("n").alias("n")).filter("n > 1 or pair >= 0"), "toxicity")
    pairs, words = np.full(65536, 0.5), rows.filter("pair < 0 and word != ''")
    for row in rows.filter("pair >= 0").collect():
        pairs[row.pair] += row.n
    table = pairs.reshape(256, 256)
    total = rows.filter("pair < 0 and word = ''").agg(F.sum("n")).first()[0] or 0
    known = {r.word: r.n for r in words.filter(F.col("n") >= total * LEAST_WORD).collect()}
    return Language(-np.log(table / table.sum(1, keepdims=True)), costs_of_words(known, total))


def restore(word: str, costs: np.ndarray) -> str:
    """The most likely letters behind ``word`` (in lower case)."""
    best: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
    for sign in word:
        after: dict[str, tuple[float, tuple | None]] = {}
        for last, (cost, read) in best.items():
            choices = [(cost + costs[code(last), code(c)], c, (read, c)) for c in (sign if sign.isalpha() else SIGNS.get(sign, ""))]
            if not sign.isalpha():
                choices.append((cost + (SKIP_SIGN if sign in SIGNS else 0.0), last, read))
            elif sign == last:
                choices.append((cost + SKIP_REPEAT, last, read))
            for total, letter, now in choices:
                if letter not in after or total < after[letter][0]:
                    after[letter] = (total, now)
        best = after
    read = best[min(best, key=lambda last: (best[last][0] + costs[code(last), 32], last))][1]
    letters = []
    while read:
        read, letter = read
        letters.append(letter)
    return "".join(reversed(letters))


def divide(letters: str, language: Language) -> list[str]:
    """The most likely words behind ``letters`` that are written without a gap."""
    pairs, codes = language.pairs, [code(c) for c in letters]
    inner = [0.0]
    for a, b in zip(codes, codes[1:]):
        inner.append(inner[-1] + pairs[a, b])
    best = [(0.0, 0)]
    for stop in range(1, len(letters) + 1):
        choices = []
        for start in range(max(0, stop - LONGEST), stop):
            cost = language.words.get(letters[start:stop])
            if cost is None:
                cost = UNKNOWN + pairs[32, codes[start]] + inner[stop - 1] - inner[start] + pairs[codes[stop - 1], 32]
            choices.append((best[start][0] + cost, start))
        best.append(min(choices))
    words, stop = [], len(letters)
    while stop:
        start = best[stop][1]
        words.append(letters[start:stop])
        stop = start
    return words


def readings(token: str, language: Language) -> set[str]:
    """The plain words in a token, and the restored ones if it is written in an odd way; a token with spaces is a run of single letters."""
    if " " in token:
        if not WRITTEN.search(token):
            return set()
        return set(divide(restore(token.replace(" ", ""), language.pairs), language))
    core = token.strip(EDGES)
    if core.isalpha() and not DOUBLED.search(core):
        return {core}
    words = {core} if core.isalpha() else set(LETTERS.findall(token))
    words = words.union(*map(language.shorter, words))
    if WRITTEN.search(core) and (not core.isalpha() or DRAWN_OUT.search(core)):
        # A drawn-out letter stands for one or for two.
        words |= {restore(short, language.pairs) for short in {LONG_REPEAT.sub(r"\1", core), LONG_REPEAT.sub(r"\1\1", core)}}
    return words


def beginnings(word: str) -> list[str]:
    """The word as a whole and its first 3 to 7 letters."""
    return [f"={word}", *(word[:k] for k in range(3, min(8, len(word))))]


def rejoined(words: list[str], language: Language) -> list[str]:
    """Known words that are written with a blank inside, where one word is likelier than two."""
    cores = [w.strip(EDGES) for w in words]
    whole = map(language.words.get, map(add, cores, cores[1:]))
    return [cores[i] + cores[i + 1] for i, cost in enumerate(whole)
            if cost is not None and cores[i] and cores[i + 1] and cost + BLANK < language.cost(cores[i]) + language.cost(cores[i + 1])]


def tokens(text: str, language: Language) -> set[str]:
    """The distinct words of a text in lower case; runs of single letters are added as a whole, with their spaces, and divided words as one."""
    words = text.lower().split()
    divided = rejoined(words, language)
    if b"\1\1\1\1" in bytes([len(w) == 1 for w in words]):
        words += SPACED_OUT.findall(" ".join(words))
    return {*words, *divided}


class Reader:
    """Finds the beginnings of a text's words, restored ones too, and remembers those of each token."""

    def __init__(self, language: Language):
        self.language = language
        self.seen: dict[str, tuple | bytes] = {}

    def own(self, token: str) -> tuple | bytes:
        """What is remembered of a token."""
        return tuple({b for w in readings(token, self.language) for b in beginnings(w)})

    def each(self, text: str) -> Iterator:
        """What is remembered of each token of ``text``."""
        if len(self.seen) > REMEMBERED:
            self.seen = dict(islice(self.seen.items(), STAY))
        here = tokens(text, self.language)
        for token in here.difference(self.seen):
            self.seen[token] = self.own(token)
        return map(self.seen.__getitem__, here)

    def __call__(self, text: str) -> set[str]:
        return set().union(*self.each(text))


class NumberReader(Reader):
    """Finds the ``known`` beginnings of a text's words, by number."""

    def __init__(self, language: Language, known: dict[str, int]):
        super().__init__(language)
        self.known = known

    def own(self, token: str) -> bytes:
        found = [n for w in readings(token, self.language) for n in map(self.known.get, beginnings(w)) if n is not None]
        return array("i", found).tobytes()

    def __call__(self, text: str) -> np.ndarray:
        found = np.zeros(len(self.known), bool)
        found[np.frombuffer(b"".join(self.each(text)), np.int32)] = True
        return np.flatnonzero(found)


def packed(numbers: np.ndarray) -> bytes:
    """Ascending numbers in few bytes: the distance of each from the one before it, with 255 for every 255 in it, compressed."""
    full, rest = np.divmod(np.diff(numbers, prepend=0), 255)
    steps = np.full(len(numbers) + full.sum(), 255, np.uint8)
    steps[np.cumsum(full + 1) - 1] = rest
    return zlib.compress(steps.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` has stored."""
    steps = np.frombuffer(zlib.decompress(data), np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def toxic_beginnings(texts: DataFrame, language: Language) -> dict[str, int]:
    """Numbers for the beginnings that stand in at least three of ``texts``, all toxic, and in ``LEAST_SHARE`` of them."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, counts = Reader(language), Counter()
        for batch in batches:
            for text in batch.text:
                counts.update(read(text))
                counts[""] += 1  # every text begins with nothing
                if len(counts) > REMEMBERED:
                    yield pd.DataFrame({"beginning": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"beginning": list(counts), "n": list(counts.values())})

    rows = saved(texts.select("text").mapInPandas(counted, "beginning string, n long").groupBy("beginning").agg(F.sum("n").alias("n")), "toxicity")
    all_texts = rows.filter("beginning = ''").agg(F.sum("n")).first()[0] or 0
    often = rows.filter((F.col("beginning") != "") & (F.col("n") >= max(min(3, all_texts), all_texts * LEAST_SHARE)))
    return {b: i for i, b in enumerate(sorted(r.beginning for r in often.select("beginning").collect()))}


def counts_by_label(texts: DataFrame, size: int) -> dict[int, tuple[int, int]]:
    """In how many ``texts``, and in how many toxic ones, each number below ``size`` was found; ``size`` itself counts the texts."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, size + 1), np.int64)
        for batch in batches:
            for found, toxic in zip(batch.found, batch.toxic):
                counts[toxic, unpacked(found)] += 1
                counts[toxic, size] += 1
        n = counts.sum(0)
        at = np.flatnonzero(n)
        yield pd.DataFrame({"b": at, "n": n[at], "inside": counts[1, at]})

    rows = texts.mapInPandas(counted, "b int, n long, inside long")
    return {b: (n, inside) for b, n, inside in rows.groupBy("b").agg(F.sum("n"), F.sum("inside")).collect()}


def maybe_marked(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """The ``texts`` whose doc_id is in ``marks``, and about one in nine of the others.

    One bit for each marked id is sent to the texts, so that most texts without a mark are never shuffled.
    """
    bit = f"pmod(xxhash64(doc_id), {8 * marks.count() + 1})"
    word, place = F.expr(f"{bit} div 64").alias("word"), f"cast({bit} % 64 as int)"
    bits = marks.groupBy(word).agg(F.expr(f"bit_or(shiftleft(1L, {place}))").alias("bits"))
    return texts.select("*", word).join(F.broadcast(bits), "word").filter(F.expr(f"doc_id is not null and getbit(bits, {place}) = 1")).select(*texts.columns)


def learn(texts: DataFrame, marks: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on the beginnings that are clearly more frequent in toxic texts.

    ``texts`` has what was ``found`` in each doc_id, as packed numbers below ``size``, and ``marks`` whether it is ``toxic``, 0 or 1.
    """
    labelled = saved(maybe_marked(texts, marks).join(marks, "doc_id").select("found", "toxic"), "toxicity")
    weights, counts = np.zeros(size), counts_by_label(labelled, size)
    total, positive = counts.pop(size, (0, 0))
    clean = total - positive
    strength = {}
    if positive and clean:
        for number, (n, inside) in counts.items():
            share = n / total
            spread = math.sqrt(share * (1 - share) * (1 / positive + 1 / clean)) + 1e-9
            strength[number] = (inside / positive - (n - inside) / clean) / spread
    chosen = sorted((b for b in strength if strength[b] > 4), key=lambda b: (-strength[b], b))[:FEATURES]
    if not chosen:
        return weights, math.log((positive + 0.5) / (clean + 0.5))
    vectors = CountVectorizerModel.from_vocabulary([str(b) for b in chosen], "words", "features")
    wanted = np.zeros(size, bool)
    wanted[chosen] = True

    def narrowed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = map(unpacked, batch.found)
            yield pd.DataFrame({"words": [f[wanted[f]].astype(str) for f in found], "label": batch.toxic})

    # The fit reads its rows many times.
    rows = saved(labelled.mapInPandas(narrowed, "words array<string>, label int"), "toxicity")
    model = LogisticRegression(regParam=1e-3).fit(vectors.transform(rows).select("features", "label"))
    weights[chosen] = model.coefficients.toArray()
    return weights, float(model.intercept)


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted (1 from 0.5 on).

    ``labels`` holds doc_id and toxic. The model learns from every labelled document that isn't held out; letters
    and words are counted over all texts. Only the text decides a score. Null and empty texts get the
    score of a text without known words.
    """
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    marks = (labels.filter(~held_out("doc_id") & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").cast("string").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    marks = saved(marks, "toxicity")
    language = read_language(docs)
    # Only the ids are sent to the texts, which stay where they are.
    known = toxic_beginnings(texts.join(F.broadcast(marks.filter("toxic = 1").select("doc_id")), "doc_id"), language)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = NumberReader(language, known)
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "found": [packed(read(text)) for text in b.text]})

    rows = saved(texts.mapInPandas(found, "doc_id string, found binary"), "toxicity")
    weights, bias = learn(rows, marks, len(known))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            margin = np.array([weights[unpacked(f)].sum() for f in b.found]) + bias
            yield pd.DataFrame({"doc_id": b.doc_id, "score": 1 / (1 + np.exp(-np.clip(margin, -30, 30)))})

    out = rows.mapInPandas(scored, "doc_id string, score double").withColumn("doc_id", F.col("doc_id").cast("long"))
    return out.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of the folder by what its labels call toxic."""
    return score_documents(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
