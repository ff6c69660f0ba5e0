"""Counting tokens without keeping them.

The unknown pre-tokens of a batch lie one after another in one array of
symbols.  In each step every pre-token merges its lowest-ranked pair, all of
them at once, until no pair has a rank; what is left is counted.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.llm.word_bpe import END, WordBpe, chunks, vocabulary

#: Chunks remembered in each Python worker; beyond it the table starts afresh.
REMEMBERED = 600_000
#: Letters merged at once.
BATCH_LETTERS = 2_000_000
NO_RANK = np.iinfo(np.int64).max


class Counter:
    """Token counts of chunks under one vocabulary."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.known: dict[str, int] = {}
        self.width = max(bpe.names) + 1
        keys = np.array([a * self.width + b for a, b, _ in bpe.merges], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        #: Symbols of each letter inside a word and at its end, by the letter's code.
        self.inner, self.final = np.zeros((2, max(map(ord, bpe.letters)) + 1), np.int64)
        for letter in bpe.letters:
            self.inner[ord(letter)], self.final[ord(letter)] = bpe.ids[letter], bpe.ids[letter + END]
        self.made = np.array([merged for _, _, merged in bpe.merges], np.int64)

    def count_all(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        out: list[int] = []
        waiting: list[list[str]] = []
        letters = 0
        for text in texts:
            waiting.append(chunks(text))
            letters += len(text)
            if letters >= BATCH_LETTERS:
                out += self._count(waiting)
                waiting, letters = [], 0
        return out + self._count(waiting)

    def _count(self, rows: list[list[str]]) -> list[int]:
        seen = set().union(*rows)
        new = seen.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = seen
        if new:
            self.learn(new)
        return [sum(map(self.known.__getitem__, row)) for row in rows]

    def learn(self, new: set[str]) -> None:
        """Count chunks, a bounded number of letters at a time."""
        waiting, letters = [], 0
        for chunk in new:
            waiting.append(chunk)
            letters += len(chunk)
            if letters >= BATCH_LETTERS:
                self._learn(waiting)
                waiting, letters = [], 0
        if waiting:
            self._learn(waiting)

    def _learn(self, new: list[str]) -> None:
        pieces = [self.bpe.pieces(chunk) for chunk in new]
        counts = np.array([sum(isinstance(piece, int) for piece in row) for row in pieces], np.int64)
        owner = np.repeat(np.arange(len(new)), np.fromiter(map(len, pieces), np.int64, len(new)) - counts)
        if len(owner):
            letters = "".join(piece for row in pieces for piece in row if not isinstance(piece, int))
            codes = np.frombuffer(letters.encode("utf-32-le"), np.uint32)
            ends = np.flatnonzero(codes == ord(END))
            symbols = self.inner[codes]
            symbols[ends - 1] = self.final[codes[ends - 1]]
            sizes = np.diff(ends, prepend=-1) - 1
            np.add.at(counts, owner, self.merged_sizes(symbols[codes != ord(END)], sizes))
        self.known.update(zip(new, counts.tolist(), strict=True))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NO_RANK)

    def merged_sizes(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many symbols each sequence has left after all merges."""
        result = sizes.copy()
        which = np.arange(len(sizes))
        while len(symbols):
            owner = np.repeat(np.arange(len(sizes)), sizes)
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where(owner[:-1] == owner[1:], self.ranks(symbols[:-1], symbols[1:]), NO_RANK)
            lowest = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            chosen = (rank == lowest[owner]) & (rank != NO_RANK)
            # In a run such as "aaa" pairs overlap: every second one is merged, from the left.
            place = np.arange(len(symbols))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], place, 0))
            chosen &= (place - run_start) % 2 == 0
            symbols = np.where(chosen, self.made[np.where(chosen, rank, 0)], symbols)
            keep = ~np.r_[False, chosen[:-1]]
            sizes = np.add.reduceat(keep.astype(np.int64), np.cumsum(sizes) - sizes)
            result[which] = sizes
            going = (lowest != NO_RANK) & (sizes > 1)
            symbols = symbols[keep & going[owner]]
            which, sizes = which[going], sizes[going]
        return result


@functools.lru_cache(maxsize=1)
def counter(raw: bytes) -> Counter:
    return Counter(vocabulary(raw))


def count_tokens(text: Column, vocabulary_file: bytes) -> Column:
    """Number of tokens in each whole text; 0 for null and blank texts."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(counter(vocabulary_file).count_all([value.as_py() or "" for value in texts]), pa.int64())

    return counts(text)
