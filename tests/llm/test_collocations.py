"""Collocations against brute force, on texts made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pricelens.llm import collocations as mining


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(rows, top, least):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[k : k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
    found = {}
    for key, a in f.items():
        lang, *words = key
        if len(words) < 2 or a < least:
            continue
        if any(100 * b >= 80 * a for other, b in f.items() if b >= least and len(other) > len(key) and other[0] == lang
               and any(list(other[k : k + len(words)]) == words for k in range(1, len(other)))):
            continue
        score, _, left, right = min((2000000 * a // (f[lang, *words[:k]] + f[lang, *words[k:]]), k, f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words)))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, every in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(every)[:top], 1)
    }


def test_collocations_match_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["of", "the", "The", "new", "york", "times", "é", "É", "a b", "x" * 70, "x" * 71, "0"]
    rows = [(None, None), ("en", ""), ("en", " \t,"), ("und", "new york"), ("de", "the " * 500), ("", "\x0b a  b\t a b\r")]
    for _ in range(400):
        words = [rng.choice(vocabulary) if rng.random() < 0.8 else "new york times" for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for w in words)))
    rows += rows[-30:]
    docs = spark.createDataFrame([(*row, "clash", k) for k, row in enumerate(rows)], "lang string, text string, phrase string, n int").repartition(5)
    for top, least in ((2000, 3), (7, 30)):
        assert {tuple(row) for row in mining.collocations(docs, top=top, least=least).collect()} == brute(rows, top, least)
    assert mining.collocations(docs.limit(0)).count() == 0


def test_chunks_hold_each_word_once_and_repeat_with_their_text(spark):
    rng = random.Random(9)
    passage = " ".join(str(rng.randrange(10**9)) for _ in range(300))
    docs = spark.createDataFrame([("en", f"{'word ' * k}{passage}") for k in range(6)], "lang string, text string")
    chunks = mining.chunk_dictionary(docs, 3, "lang", "text")
    assert chunks.agg(F.sum(F.col("own") * F.col("n"))).first()[0] == 6 * 300 + 15
    assert chunks.where("n >= 5").agg(F.sum("own")).first()[0] > 250
