"""Encoding texts into token ids by backtracking, and decoding them by an offset table.

An automaton finds every token inside a pre-token.  The encoder walks from
the left and takes the longest token that may follow the last one; where the
walk gets stuck, it steps back to the next shorter token.  Two tokens may
stand side by side if merging their joined letters gives just these two, and
a path of such pairs is the result of the merges themselves.  No prefix is
tried twice, so the time stays in proportion to the length.
"""

from __future__ import annotations

import functools
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.llm.word_bpe import WordBpe, chunks, vocabulary

#: Chunks, words and token pairs remembered in each Python worker; beyond it a table starts afresh.
REMEMBERED = 300_000
#: Bytes decoded at once.
DECODE_BYTES = 4_000_000


class Encoder(dict):
    """Maps a chunk to its ids, packed as 32-bit integers; learns chunks as they come."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe
        self.length = {number: len(token) for token, number in bpe.ids.items()}
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(bpe.merges)}
        self.born = {merged: rank for rank, (_, _, merged) in enumerate(bpe.merges)}
        self.parts = {merged: (a, b) for a, b, merged in bpe.merges}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for token, number in bpe.ids.items():
            self.automaton.add_word(token, number)
        self.automaton.make_automaton()

    def __missing__(self, chunk: str) -> bytes:
        packed = b"".join(map(self.packed, self.bpe.pieces(chunk)))
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = packed
        return packed

    def packed(self, piece: str | int) -> bytes:
        if isinstance(piece, int):
            return array("i", (piece,)).tobytes()
        ids = self.words.get(piece)
        if ids is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            ids = self.words[piece] = array("i", self.merge(piece)).tobytes()
        return ids

    def merge(self, piece: str) -> list[int]:
        """The tokens of one pre-token, which ends with END."""
        length, may_follow = self.length, self.may_follow
        starting: list[list[int]] = [[] for _ in piece]
        for end, token in self.automaton.iter(piece):
            starting[end + 1 - length[token]].append(token)  # shorter ones come first
        stuck: set[int] = set()
        path: list[int] = []
        at, last = 0, -1
        while at < len(piece):
            options = starting[at]
            while options:
                token = options.pop()
                if at + length[token] not in stuck and (last < 0 or may_follow(last, token)):
                    path.append(token)
                    at, last = at + length[token], token
                    break
            else:
                stuck.add(at)
                at -= length[path.pop()]
                last = path[-1] if path else -1
        return path

    def may_follow(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self._compatible(left, right)
        return known

    def _compatible(self, left: int, right: int) -> bool:
        """Undo the merges beside the seam, latest first; no merge across it may have come earlier."""
        before = len(self.rank)
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            made_left, made_right = self.born.get(left, -1), self.born.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = made_left, self.parts[left][1]
            else:  # of equal merges the one further left comes first
                before, right = made_right + 1, self.parts[right][0]


class Decoder:
    """All token names in one block of bytes, each followed by a blank, with their offsets."""

    def __init__(self, bpe: WordBpe):
        names = [(bpe.names.get(number, "") + " ").encode() for number in range(max(bpe.names) + 1)]
        self.block = np.frombuffer(b"".join(names), np.uint8)
        self.size = np.array([len(name) for name in names], np.int64)
        self.offset = np.cumsum(self.size) - self.size

    def text(self, ids: np.ndarray) -> str:
        step = DECODE_BYTES // int(self.size.max())
        return b"".join(self._bytes(ids[k : k + step]) for k in range(0, len(ids), step))[:-1].decode()

    def _bytes(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        shift = self.offset[ids] - (np.cumsum(size) - size)
        return self.block[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


@functools.lru_cache(maxsize=1)
def encoder(raw: bytes) -> Encoder:
    return Encoder(vocabulary(raw))


@functools.lru_cache(maxsize=1)
def decoder(raw: bytes) -> Decoder:
    return Decoder(vocabulary(raw))


def _encoded(texts: pa.Array, vocabulary_file: bytes) -> list[bytes]:
    find = encoder(vocabulary_file).__getitem__
    return [b"".join(map(find, chunks(value.as_py() or ""))) for value in texts]


def _lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(row) // 4 for row in rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def encode(text: Column, vocabulary_file: bytes) -> Column:
    """Token ids of a text column, as an array of integers.

    Null and blank texts give an empty array.  Texts are encoded whole.
    Strings of special tokens inside a text become those tokens.  Spark takes
    the column for one that may vary, so it computes it once where several
    others use it.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _lists(_encoded(texts, vocabulary_file))

    return ids.asNondeterministic()(text)


def decode(token_ids: Column, vocabulary_file: bytes) -> Column:
    """Names of the tokens in an array column, joined by blanks; null and empty arrays give ''."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        table = decoder(vocabulary_file)
        return pa.array([table.text(row.values.to_numpy(zero_copy_only=False)) if row.is_valid and len(row) else "" for row in lists], pa.string())

    return texts(token_ids)


def round_trip(text: Column, vocabulary_file: bytes) -> Column:
    """(ids, decoded) of each text in one step, as `encode` and `decode` give them."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        rows, table = _encoded(texts, vocabulary_file), decoder(vocabulary_file)
        decoded = [table.text(np.frombuffer(row, np.int32)) if row else "" for row in rows]
        return pa.StructArray.from_arrays([_lists(rows), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return both.asNondeterministic()(text)
