"""Exact and near copies against brute force on small, odd texts made up for the tests."""

import hashlib
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from pricelens.llm import near_copies
from pricelens.llm.byte_words import find_words
from pricelens.llm.components import connected_components
from pricelens.llm.exact_copies import label_copies
from pricelens.llm.near_copies import group_near_copies

SCHEMA = "doc_id long, text string, kept string, salt int"
TEXTS = [None, "", " \t", "one", "One", "one two", "ONE\n two", "é É", "a b a b a b", "x" * 40_000, None, "one two"]


def table(spark, texts):
    return spark.createDataFrame([(k, text, "clashing", k) for k, text in enumerate(texts)], SCHEMA)


def test_exact_copies_match_brute_force(spark):
    texts = TEXTS + ["hot"] * 50
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(text or "", []).append(k)
    want = {
        (k, max(groups[t or ""]), len(groups[t or ""]), k == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for k, t in enumerate(texts)
    }
    assert {tuple(row) for row in label_copies(table(spark, texts)).collect()} == want
    assert label_copies(table(spark, [])).count() == 0


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    top = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and top[a] != top[b]:
                top[a] = top[b] = min(top[a], top[b])
                changed = True
    return {(k, len(sets[k]), top[k], top[k] == k) for k in range(len(texts))}


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_match_brute_force(spark, size):
    rng = random.Random(size)
    texts = list(TEXTS)
    for _ in range(6):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(80)]
        for _ in range(12):
            base = [w if rng.random() > 0.03 else "edit" + str(rng.random()) for w in base]
            texts.append(" ".join(base))
    got = {tuple(row) for row in group_near_copies(table(spark, texts), words=size).collect()}
    assert got == brute_groups(texts, size, 80)


def test_long_words_are_told_apart(spark):
    # Words that a plain polynomial cannot tell apart, made up for the test.
    word = "a"
    for _ in range(12):
        word += word.translate({97: "b", 98: "a"})
    got = group_near_copies(table(spark, [word, word.translate({97: "b", 98: "a"})])).collect()
    assert all(row.kept for row in got)


def test_near_copies_of_an_empty_table(spark):
    assert group_near_copies(table(spark, [])).count() == 0


def test_sketches_agree_as_often_as_sets_do():
    a, b = [" ".join(str(k) for k in range(begin, begin + 900)).encode() for begin in (0, 100)]
    row, shingle = near_copies.shingle_sets([a, b], 1)
    sketch = near_copies.sketches(row, shingle, 2)
    assert abs((sketch[0] == sketch[1]).mean() - 0.8) < 0.07


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (95, 100), (7, 7)], "a long, b long")
    got = {row.node: row.component for row in connected_components(edges).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, 95: 90, 100: 90}


def test_hashing_words_needs_little_memory_beside_the_texts():
    texts = [" ".join(f"word{k * n % 7919}" for k in range(400)).encode() for n in range(1, 1001)]
    line = np.frombuffer(b" ".join(texts), np.uint8)
    tracemalloc.start()
    try:
        _, _, word = find_words(line, line != 0x20)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(word) == 400_000
    assert peak < 15 * len(line)
    apart = [find_words(np.frombuffer(text, np.uint8), np.frombuffer(text, np.uint8) != 0x20)[2] for text in texts]
    assert (word == np.concatenate(apart)).all()
