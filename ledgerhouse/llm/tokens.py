"""Tokenize texts fast: words repeat, so each piece between blanks is encoded once per worker."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces that a worker remembers (about 250 MB), and how many of the oldest, mostly the frequent ones, stay after that.
REMEMBERED, STAY = 1_200_000, 500_000
#: New pieces encoded in one go.
TOGETHER = 50
#: Signs that close a word and are always tokens of their own after a letter.
CLOSING = ".,;:!?"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    A text is cut where the tokenizer's own splitting rule always cuts: at single blanks and line
    ends between other characters. Pieces are encoded apart and joined again, which gives the
    same ids as encoding the whole text. ``spaced`` tells whether a blank belongs to the word after
    it, as in byte-level tokenizers, or is dropped. With the former, a text with other white space is
    encoded whole.
    """

    def __init__(self, path: str, spaced: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaced = spaced
        self.mark = "\n" if spaced else "\x01"
        self.mark_id = self.encode_all([self.mark])[0][0]
        self.closing = {c: self.encode_all([c])[0][0] for c in CLOSING}
        #: Each known piece's number; its ids are the ``size`` ones from ``begin`` on in the pool, and one more id follows them there.
        self.known: dict[str, int] = {}
        self.pool = np.empty(0, "<u4")
        self.begin = self.size = np.empty(0, np.int64)
        #: Whether a piece can't be encoded apart from its text.
        self.tied = np.empty(0, bool)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Each text encoded as a whole."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def whole(self, text: str) -> bool:
        """Whether the text holds white space that forms tokens across pieces, or the sign that parts them."""
        return "\x00" in text or self.spaced and "\n\n" in text and (
            "\n\n\n" in text or "\n\n " in text or text.endswith("\n\n"))

    def cut(self, texts: list[str]) -> pa.Array:
        """The pieces of each text."""
        rows = pa.array(texts, pa.large_string())
        if self.spaced:
            rows = pc.replace_substring(pc.replace_substring(rows, " ", "\x00 "), "\n", "\x00\n\x00")
            return pc.split_pattern(rows, "\x00")
        return pc.split_pattern(pc.replace_substring(rows, "\n", " "), " ")

    def plain(self, piece: str) -> bool:
        """Whether the piece is one word, with at most a blank before it."""
        words = piece.split()
        return len(words) == 1 and piece in (words[0], " " + words[0]) and self.mark not in piece

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces: a word apart from the sign that closes it, and many words together with a mark after each."""
        stems = {p: p[:-1] for p in pieces if p[-1:] in self.closing and p.isascii() and p[:-1].lstrip(" ").isalpha()}
        fresh = {stems.get(p, p) for p in pieces}.difference(self.known)
        plain = [p for p in fresh if self.plain(p)]
        after = self.mark if self.spaced else f" {self.mark} "
        self.add(plain, self.encode_all([after.join([*plain[i:i + TOGETHER], ""]) for i in range(0, len(plain), TOGETHER)]))
        rest = list(fresh.difference(plain))
        tied = [self.spaced and p not in ("", "\n") for p in rest]
        parts = [np.append(ids[:0] if t else ids, self.mark_id) for ids, t in zip(self.encode_all(rest), tied)]
        self.add(rest, parts, np.cumsum([len(x) for x in parts]) - 1, tied)
        if stems:
            number = np.array([self.known[stem] for stem in stems.values()])
            ids, bounds = self.joined(self.begin[number], self.size[number] + 1)
            ids[bounds[1:] - 1] = [self.closing[p[-1]] for p in stems]
            ends = np.arange(len(stems)) + bounds[1:]
            self.add(list(stems), [np.insert(ids, bounds[1:], self.mark_id)], ends)

    def add(self, pieces: list[str], ids: list, ends: np.ndarray | None = None,
            tied: list[bool] | bool = False) -> None:
        """Remember pieces whose ``ids`` follow each other, one mark after each; ``ends`` says where the marks are."""
        if not pieces:
            return
        new = np.concatenate(ids).astype("<u4")
        ends = np.flatnonzero(new == self.mark_id) if ends is None else ends
        begin = np.append(0, ends[:-1] + 1)
        self.known |= zip(pieces, range(len(self.known), len(self.known) + len(pieces)))
        self.begin, self.size = np.append(self.begin, len(self.pool) + begin), np.append(self.size, ends - begin)
        self.tied = np.append(self.tied, np.full(len(pieces), tied, bool))
        self.pool = np.append(self.pool, new)

    def joined(self, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of the pool one after another, and their bounds."""
        bounds = np.append(0, np.cumsum(size))
        return self.pool[np.repeat(begin - bounds[:-1], size) + np.arange(bounds[-1])], bounds

    def forget(self) -> None:
        """Keep only the oldest pieces."""
        self.known = dict(islice(self.known.items(), STAY))
        self.pool = self.pool[:self.begin[STAY]].copy()
        self.begin, self.size, self.tied = self.begin[:STAY].copy(), self.size[:STAY].copy(), self.tied[:STAY].copy()

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        alone = np.array([self.whole(t) for t in texts], bool)
        cut = self.cut(["" if w else t for t, w in zip(texts, alone)])
        coded = cut.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, pieces))
        if new := [p for p, number in zip(pieces, found) if number is None]:
            self.learn(new)
            found = [self.known[p] if number is None else number for p, number in zip(pieces, found)]
        number = np.array(found, np.int64)[coded.indices.to_numpy()]
        ids, after = self.joined(self.begin[number], self.size[number])
        bounds = cut.offsets.to_numpy()
        alone |= np.diff(np.append(0, np.cumsum(self.tied[number]))[bounds]) > 0
        stops = after[bounds].tolist()
        return [self.encode_all([t])[0].tobytes() if w else ids[a:b].tobytes() for t, w, a, b in zip(texts, alone, stops, stops[1:])]


@lru_cache(maxsize=2)
def encoder(path: str, spaced: bool) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path, spaced)
