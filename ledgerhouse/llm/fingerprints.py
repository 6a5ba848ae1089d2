"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Each paragraph, and each run of three words in it, is hashed to a wide vector of +1 and -1; a
document's fingerprint is the sum of these vectors, each lane modulo 2**16. The order of
paragraphs does not matter, and a paragraph is inserted or deleted by adding or subtracting its
vectors. Documents that share text have similar sums, so the cosine of two fingerprints estimates
how much of their text they share, also where no paragraph is left whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.common import partitions, read_documents

LANES = 256
SLICE = 500
#: Words in a run, and runs that are expanded to vectors at once.
RUN, AT_ONCE = 3, 4096
FACTORS = np.random.default_rng(5).integers(0, 2 ** 63, RUN + LANES // 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def paragraphs(text: str) -> list[str]:
    """The lines of ``text`` that hold more than white space."""
    return [p for p in text.split("\n") if p and not p.isspace()]


def word_runs(lines: list[str]) -> np.ndarray:
    """The sum of the vectors of all runs of ``RUN`` words that stand within one of ``lines``."""
    words = [line.encode("utf-8", "replace").split() for line in lines]
    sizes = np.array([len(w) for w in words])
    total = np.zeros(LANES, np.int64)
    if sizes.sum() < RUN:
        return total
    own = np.frombuffer(b"".join([xxhash.xxh64_digest(w) for line in words for w in line]), np.uint64)
    line = np.repeat(np.arange(len(sizes)), sizes)
    n = len(own) - RUN + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(RUN):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * FACTORS[i] + own[i:i + n]
    mixed = mixed[line[:n] == line[RUN - 1:]]
    for at in range(0, len(mixed), AT_ONCE):
        wide = mixed[at:at + AT_ONCE, None] * FACTORS[RUN:]
        wide = (wide ^ (wide >> np.uint64(32))) * FACTORS[0]
        bits = np.unpackbits((wide ^ (wide >> np.uint64(29))).view(np.uint8), axis=1)
        total += 2 * bits.sum(0, dtype=np.uint16).astype(np.int64) - len(bits)
    return total


def sums(texts: list[str]) -> np.ndarray:
    """One fingerprint (``LANES`` 16-bit lanes) per text. An empty text has all lanes zero."""
    out, parts = np.zeros((2, len(texts), LANES), np.int16)
    digests, owners = [], []
    for i, text in enumerate(texts):
        lines = paragraphs(text)
        own = [hashlib.blake2b(p.encode("utf-8", "replace"), digest_size=LANES // 8).digest() for p in lines]
        if own:
            parts[i] = word_runs(lines).astype(np.int16)
            owners.append((i, len(digests)))
            digests += own
    if digests:
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8).reshape(-1, LANES // 8), axis=1)
        vectors = bits.astype(np.int16) * 2 - 1
        rows, starts = zip(*owners)
        out[list(rows)] = np.add.reduceat(vectors, starts, axis=0, dtype=np.int16)
    return out + parts


def insert(fingerprint: np.ndarray, text: str) -> np.ndarray:
    """The fingerprint after the paragraphs of ``text`` are added."""
    return fingerprint + sums([text])[0]


def delete(fingerprint: np.ndarray, text: str) -> np.ndarray:
    """The fingerprint after the paragraphs of ``text`` are taken out."""
    return fingerprint - sums([text])[0]


def to_text(fingerprints: np.ndarray) -> list[str]:
    """Hexadecimal digits, four for each lane."""
    return [row.tobytes().hex() for row in fingerprints.astype(">i2")]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the cosine of two sets of fingerprints, not below 0; 1 for equal ones."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    size = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = (x * y).sum(1) / np.where(size == 0, 1, size)
    return np.where((a == b).all(1), 1.0, np.clip(cosine, 0, 1))


def with_successor(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents into ranges of doc_id, each followed by a copy of the next range's first.

    Columns: part, extra (true for the copy), doc_id, text, tie. Rows come sorted within each
    part. Only the ranges' bounds and first ids pass through the driver.
    """
    bounds = np.unique(np.array(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)))

    def least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            part = np.searchsorted(bounds, b.doc_id, side="right")
            yield b.groupby(part).doc_id.min().rename_axis("part").reset_index()

    firsts = (docs.select("doc_id").mapInPandas(least, "part int, doc_id long").groupBy("part")
              .agg(F.min("doc_id")).orderBy("part").collect())
    goes_to = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            part = np.searchsorted(bounds, b.doc_id, side="right")
            yield pd.DataFrame({"part": part, "extra": False, "doc_id": b.doc_id, "text": b.text})
            copies = b[b.doc_id.isin(list(goes_to))]
            yield pd.DataFrame({"part": copies.doc_id.map(goes_to), "extra": True, "doc_id": copies.doc_id,
                                "text": copies.text})

    rows = docs.select("doc_id", "text").mapInPandas(placed, "part int, extra boolean, doc_id long, text string")
    return (rows.withColumn("tie", F.xxhash64("text")).repartition(parts, "part")
            .sortWithinPartitions("part", "extra", "doc_id", "tie"))


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Fingerprints of each row but the last and of its edited text, which borrows from the next row."""
    texts = rows.text.tolist()
    own = sums(texts)
    edited = []
    for text, following in zip(texts, texts[1:]):
        half = len(text) // 2
        edited.append(text[:len(text) - half] + following[:half])
    changed = sums(edited)
    return pd.DataFrame({
        "doc_id": rows.doc_id.iloc[:-1].to_numpy(), "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
        "fingerprint": to_text(own[:-1]), "edited_fingerprint": to_text(changed),
        "near_edited": likeness(own[:-1], changed), "near_next": likeness(own[:-1], own[1:]),
    })[~rows.extra.iloc[:-1].to_numpy()]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose second half is replaced by its successor's start.

    The successor is the next document by doc_id, the first one for the last. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next: how
    like the edited text and the successor it is. A null text counts as empty, a null doc_id
    as the largest; rows with the same doc_id follow each other in an order that their texts
    decide. Other columns are ignored.
    """
    last = 2 ** 63 - 1
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(last))
    clean = docs.select(ids.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = pd.concat([held, batch.iloc[at:at + SLICE]], ignore_index=True)
                held = rows.iloc[-1:]
                if len(rows) > 1:
                    yield compare(rows)

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    out = with_successor(clean, partitions(docs.sparkSession)).mapInPandas(compared, schema)
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(last)))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document of the folder, its edited text and its successor."""
    return fingerprint_documents(read_documents(spark, folder))
