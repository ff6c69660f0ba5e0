"""Spelling groups against brute force, on words made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from pricelens.llm import spellings


def one_step(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute(words):
    count = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in count if one_step(w, v)] for w in count}
    top = {w: min(near[w], key=lambda v: (-count[v], v), default=None) for w in count}
    form = {w: v if v and count[v] >= 10 * count[w] else None for w, v in top.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}


@pytest.mark.parametrize("cell", [400_000, 500])
def test_spellings_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(spellings, "CELL_LETTERS", cell)
    monkeypatch.setattr(spellings, "SAMPLED", 1 if cell == 500 else 64)
    rng = random.Random(6)
    words = [None, "", "short", "aaaaaaa", "aaaaaaa", "ÿÿÿÿÿÿÿ", "ÿÿÿÿÿÿÿ", "x" * 30_000, "x" * 30_000, *["x" * 30_001] * 30]
    words += ["abcdefg"] * 2 + ["abcdefgh"] * 20 + ["abcdefghi"] * 200 + ["bbcdefgh"] * 20 + ["hgfedcba"] * 5
    for _ in range(120):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(6, 10)))
        words += [word] * rng.choice([1, 2, 3, 30, 300])
    table = spark.createDataFrame([(w, "clash", 1) for w in words], "word string, form string, n int")
    assert {tuple(row) for row in spellings.group_spellings(table).collect()} == brute(words)


def test_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_runs_are_whole_and_lower_cased(spark):
    rows = [(1, "ABCdefgÉ abcdef, abcdefg-hijklmnop1"), (2, None), (None, "ŁABCDEFG漢")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(row) for row in spellings.letter_runs(table).collect()] == [(1, "abcdefgÉ"), (1, "abcdefg"), (1, "hijklmnop"), (None, "abcdefg")]


def test_trees_reach_every_step():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcd"), 7)) for _ in range(900)]
    letters = spellings.letter_matrix(words)
    tree = spellings.KdTree(spellings.letter_counts(letters), 4)
    a, b = spellings.near_pairs(tree, letters, letters, spellings.REPLACED)
    assert sorted(zip(a.tolist(), b.tolist())) == [(i, k) for i in range(900) for k in range(900) if one_step(words[i], words[k])]
