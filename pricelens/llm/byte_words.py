"""Finding, hashing and cutting out the words of many texts at once, on arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STEP = np.uint64(0x9E3779B97F4A7C15)
#: A number for each byte at each of so many places of a word; beyond them the numbers are mixed anew.
PLACES = 64
#: Letters hashed at once; each takes some fifty bytes on the way.
HASHED = 250_000
_NUMBERS = np.random.default_rng(7).integers(0, 2**64, PLACES * 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit matters for every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(line: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, 64-bit hash) of each run of bytes marked as inside a word."""
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    ends = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1
    reach = np.cumsum(ends - starts)
    word = np.empty(len(starts), np.uint64)
    begin = 0
    while begin < len(starts):
        hashed = reach[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(reach, hashed + HASHED, "right")))
        here = slice(starts[begin], ends[end - 1])
        word[begin:end] = _hashes(line[here][inside[here]], ends[begin:end] - starts[begin:end])
        begin = end
    return starts, ends, word


def _hashes(letters: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The hash of each word, given the letters of all and how many each has."""
    first = np.cumsum(size) - size
    place = np.arange(len(letters)) - np.repeat(first, size)
    value = _NUMBERS[place % PLACES * 256 + letters]
    far = np.flatnonzero(place >= PLACES)
    value[far] = mixed(value[far] + (place[far] // PLACES).astype(np.uint64) * STEP)
    return mixed(np.add.reduceat(value, first))


def cut_out(line: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of a line of UTF-8 bytes as a string array; they may overlap."""
    size = ends - starts
    offsets = np.r_[0, np.cumsum(size)]
    data = line[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)]
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def in_batches(texts: pa.Array, size: int) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as bytes) of runs of rows with about `size` bytes; null counts as empty."""
    begin, batch, held = 0, [], 0
    for k, value in enumerate(texts):
        batch.append((value.as_py() or "").encode())
        held += len(batch[-1])
        if held >= size:
            yield begin, batch
            begin, batch, held = k + 1, [], 0
    if batch:
        yield begin, batch
