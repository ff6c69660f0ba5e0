"""Scoring texts for toxicity by the letters that insults have in common.

Two words are alike if they share subsequences of three letters; letters in
between make a subsequence count for less.  So `id-iot` and `idxiot` stay
close to `idiot`.  Runs of very short words also count as one word, for
insults with blanks between their letters.  A sentence is as close to a word as its own words are,
added up after a power that leaves only near matches.  A support vector
machine learns the sentences of labelled documents in the space that some
landmark words span (Nystroem's method).  A document counts as its worst
sentence.
"""

from __future__ import annotations

import functools
import itertools
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model learns from, unless told otherwise.
LEARNED_DOCUMENTS = 3000
#: Landmark words taken from toxic documents, at most, and how much alike two of them may be.
LANDMARKS, ALIKE = 100, 0.7
#: What a skipped letter leaves of a subsequence's weight, and the power of a word's similarity.
DECAY, POWER = 0.5, 3
#: Words less alike than this may count as not alike.
FLOOR = 0.45
#: Groups in which landmarks are ruled out together.
GROUPS = 10
#: Places of the second and third letter after the first.
STEPS = [(i, j) for i in range(1, 5) for j in range(i + 1, 6)]
#: Longer words are compared by overlapping pieces of this size.
PIECE = 24
#: Words remembered in each Python worker, letters scored and words compared at once.
REMEMBERED, BATCH_LETTERS, COMPARED = 500_000, 2_000_000, 4_000

SENTENCE_END = re.compile(r"(?<=[.!?])\s|\n")
#: Words of one or two signs that follow each other in a sentence.
SHORT_WORDS = re.compile(r"(?<!\S)\S{1,2}(?:(?<![.!?])[^\S\n]+\S{1,2})+(?!\S)")
LETTERS = 36
WORD_START = LETTERS - 1


def _letter_codes() -> np.ndarray:
    """Small numbers for the letters up to U+2FFF, 0 for other signs; letters beyond z share eight numbers."""
    codes = np.array([code - 96 if "a" <= chr(code) <= "z" else 27 + code % 8 if chr(code).isalpha() else 0 for code in range(0x3000)])
    codes[0] = WORD_START
    return codes


LETTER_CODES = _letter_codes()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, subsequence, weight) of every three letters of a word that lie close together; its start counts as a letter."""
    codes = np.frombuffer("\0".join(["", *words]).encode("utf-32-le", "replace"), np.uint32)
    line = np.where(codes < len(LETTER_CODES), LETTER_CODES[np.minimum(codes, len(LETTER_CODES) - 1)], 27 + codes % 8)
    owner = np.cumsum(codes == 0) - 1
    used = line > 0
    line, owner = np.r_[line[used], np.zeros(5, np.int64)], np.r_[owner[used], np.full(5, -1)]
    owners, keys, weights = [], [], []
    for i, j in STEPS:
        here = np.flatnonzero(owner[:-5] == owner[j : len(owner) - 5 + j])
        owners.append(owner[here])
        keys.append((line[here] * LETTERS + line[here + i]) * LETTERS + line[here + j])
        weights.append(np.full(len(here), DECAY ** (j - 2), np.float32))
    return np.concatenate(owners), np.concatenate(keys), np.concatenate(weights)


def pieces(words: list[str]) -> tuple[list[str], np.ndarray]:
    """The words, long ones as overlapping pieces, and the number of each piece's word."""
    if all(len(word) <= PIECE for word in words):
        return words, np.arange(len(words))
    cut = [[word[k : k + PIECE] for k in range(0, max(1, len(word) - PIECE // 2), PIECE // 2)] for word in words]
    return [piece for row in cut for piece in row], np.repeat(np.arange(len(words)), [len(row) for row in cut])


class Landmarks:
    """Similarity of words to a list of landmark words."""

    def __init__(self, words: tuple[str, ...]):
        owner, which, weight = subsequences(list(words))
        self.table = np.zeros((LETTERS**3, len(words)), np.float32)
        np.add.at(self.table, (which, owner), weight)
        self.table /= np.sqrt(np.bincount(owner, weight**2, len(words))).clip(1e-9)
        groups = [self.table[:, k::GROUPS].max(1) for k in range(min(GROUPS, len(words)))]
        #: What a subsequence adds at most to the similarity with any landmark, and with any of a group.
        self.most, self.most_of_group = self.table.max(1), np.stack(groups, 1)

    def similarity(self, words: list[str]) -> np.ndarray:
        """A row for each word, a column for each landmark: common weight over both words' own, from 0 to 1.

        Less than FLOOR counts as nothing, so most words are settled by what they could reach at most.
        """
        parts, whole = pieces(words)
        owner, which, weight = subsequences(parts)
        size = np.sqrt(np.bincount(owner, weight**2, len(parts))).clip(1e-9)
        near = np.bincount(owner, weight * self.most[which], len(parts)) >= FLOOR * size
        hit = np.flatnonzero(near[owner] & (self.most[which] > 0))
        hit = hit[np.argsort(owner[hit], kind="stable")]
        owner, which, weight = owner[hit], which[hit], weight[hit]
        for table in (self.most_of_group, self.table):
            part, common = self._summed(table, owner, which, weight)
            common = np.minimum(common / size[part, None], 1)
            common[common < FLOOR] = 0
            near = np.zeros(len(parts), bool)
            near[part[common.any(1)]] = True
            hit = near[owner]
            owner, which, weight = owner[hit], which[hit], weight[hit]
        out = np.zeros((len(words), self.table.shape[1]), np.float32)
        if len(part):
            word = whole[part]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] = np.maximum.reduceat(common, first)
        return out

    @staticmethod
    def _summed(table: np.ndarray, owner: np.ndarray, which: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of weighted table rows for each owner, two hundred owners at a time."""
        begin = np.flatnonzero(np.diff(owner, prepend=-1))
        sums = [np.zeros((0, table.shape[1]), np.float32)]
        for k in range(0, len(begin), 200):
            first, last = begin[k], begin[k + 200] if k + 200 < len(begin) else len(owner)
            sums.append(np.add.reduceat(table[which[first:last]] * weight[first:last, None], begin[k : k + 200] - first))
        return owner[begin], np.concatenate(sums)


@functools.lru_cache(maxsize=1)
def landmarks(words: tuple[str, ...]) -> Landmarks:
    return Landmarks(words)


@dataclass(frozen=True)
class Model:
    """Landmarks with their weights, the machine's offset, and the slope and offset that make a probability."""

    words: tuple[str, ...]
    weights: tuple[float, ...]
    offset: float
    slope: float
    middle: float


def words_of(text: str) -> set[str]:
    """The different words of a text, and each run of short words, and of single letters in it, as one word."""
    words = set(text.split())
    for run in SHORT_WORDS.findall(text):
        parts = run.split()
        words.add("".join(parts))
        if len(parts) > 2:
            for single, letters in itertools.groupby(parts, lambda part: sum(map(str.isalnum, part)) < 2):
                if single:
                    words.add("".join(letters))
    return words


def sentences_of(text: str) -> list[set[str]]:
    """The different words of each sentence."""
    return [words_of(sentence) for sentence in SENTENCE_END.split(text.lower())]


class Scorer:
    """Scores texts with one model, remembering what each word adds."""

    def __init__(self, model: Model):
        self.model = model
        self.seen: set[str] = set()
        self.telling: dict[str, float] = {}

    def worst(self, texts: list[str]) -> list[float]:
        """The machine's value of each text's worst sentence."""
        out: list[float] = []
        batch, size = [], 0
        for text in texts:
            batch.append(text.lower())
            size += len(text)
            if size >= BATCH_LETTERS:
                out += self._worst(batch)
                batch, size = [], 0
        return out + self._worst(batch)

    def _worst(self, texts: list[str]) -> list[float]:
        rows = [words_of(text) for text in texts]
        new = list(set().union(*rows).difference(self.seen))
        if len(self.seen) + len(new) > REMEMBERED:
            self.seen.clear()
            self.telling.clear()
            new = list(set().union(*rows))
        self.seen.update(new)
        for k in range(0, len(new) if self.model.words else 0, COMPARED):
            part = new[k : k + COMPARED]
            value = landmarks(self.model.words).similarity(part) ** POWER @ np.array(self.model.weights)
            self.telling.update((part[n], float(value[n])) for n in np.flatnonzero(value))
        # Most texts have no word like a landmark, so that all their sentences are worth the same.
        return [self._value(text, row) if not self.telling.keys().isdisjoint(row) else self.model.offset for text, row in zip(texts, rows, strict=True)]

    def _value(self, text: str, words: set[str]) -> float:
        add = {word: self.telling[word] for word in words if word in self.telling}
        return max(sum(add[word] for word in add.keys() & sentence) for sentence in sentences_of(text)) + self.model.offset

    def scores(self, texts: list[str]) -> np.ndarray:
        value = self.model.slope * (np.array(self.worst(texts)) - self.model.middle)
        return 1 / (1 + np.exp(-value.clip(-500, 500)))


@functools.lru_cache(maxsize=1)
def scorer(model: Model) -> Scorer:
    return Scorer(model)


def choose_landmarks(found: list[Counter[str]], clean: int, bad: int) -> tuple[str, ...]:
    """Words that speak most for toxic documents, leaving out those much like one already taken.

    `found` counts the clean and the toxic documents of each word.
    """
    speaks = {word: n * np.log((n / bad) / ((found[0][word] + 1) / (clean + 1))) for word, n in found[1].items() if n > 1 and sum(map(str.isalpha, word)) >= 3}
    best = sorted((word for word in speaks if speaks[word] > 0), key=lambda word: (-speaks[word], word))[: 10 * LANDMARKS]
    taken: list[str] = []
    for k in range(0, len(best), LANDMARKS):
        part = best[k : k + LANDMARKS]
        alike = Landmarks((*taken, *part)).similarity(part)
        own, before = list(range(len(taken))), len(taken)
        for n, word in enumerate(part):
            if len(own) < LANDMARKS and (not own or alike[n, own].max() < ALIKE):
                own.append(before + n)
                taken.append(word)
    return tuple(taken)


def separate(rows: np.ndarray, sides: np.ndarray, times: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weights (the last one is the offset) of a linear machine with squared hinge loss, by Newton's method; each row counts `times`."""
    rows = np.c_[rows, np.ones(len(rows))]
    of_side = np.where(sides > 0, times[sides > 0].sum(), times[sides < 0].sum())
    share = 0.5 / np.maximum(1, of_side) * times.sum() * cost * times
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        wrong = sides * (rows @ weights) < 1
        active = rows[wrong] * share[wrong, None]
        new = np.linalg.solve(active.T @ rows[wrong] + np.eye(len(weights)), active.T @ sides[wrong])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def learn(texts: list[str], toxic: list[int]) -> Model:
    """Fit a model to labelled texts; with one class only, it says that class's share for every text."""
    label = np.array(toxic, int)
    share = (label.sum() + 1) / (len(label) + 2)
    constant = Model((), (), 0.0, 1.0, float(-np.log(share / (1 - share))))
    words = [Counter(), Counter()]
    for side in (1, 0):  # of clean documents only words that toxic ones have matter
        for text in (text for text, own in zip(texts, label, strict=True) if own == side):
            words[side].update(w for w in words_of(text.lower()) if side or w in words[1])
    chosen = choose_landmarks(words, *np.bincount(label, minlength=2)) if 0 < label.sum() < len(label) else ()
    if not chosen:
        return constant
    marks = Landmarks(chosen)
    telling: dict[str, np.ndarray] = {}
    del words
    seen: set[str] = set()
    for text in texts:
        seen.update(words_of(text.lower()))
    every = iter(seen)
    while part := list(itertools.islice(every, COMPARED)):
        value = marks.similarity(part) ** POWER
        telling.update((part[n], value[n].copy()) for n in np.flatnonzero(value.any(1)))
    del seen, every
    # Sentences with the same words like a landmark are one kind; kind 0 has none, and each document starts with it.
    kinds: dict[frozenset[str], int] = {frozenset(): 0}
    kind, document = [], []
    for number, text in enumerate(texts):
        kind.append(0)
        document.append(number)
        if not telling.keys().isdisjoint(words_of(text.lower())):
            for sentence in sentences_of(text):
                if own := frozenset(telling.keys() & sentence):
                    kind.append(kinds.setdefault(own, len(kinds)))
                    document.append(number)
    rows = np.array([sum((telling[word] for word in own), np.zeros(len(chosen), np.float32)) for own in kinds])
    kind, document = np.array(kind), np.array(document)
    starts = np.flatnonzero(np.diff(document, prepend=-1))

    value, vectors = np.linalg.eigh(marks.similarity(list(chosen)) ** POWER)
    good = value > 1e-6
    into = vectors[:, good] / np.sqrt(value[good])
    spread = rows @ into
    # A toxic document may have harmless sentences: its worst one stands for it.
    score = rows.sum(1)[kind]
    for _ in range(4):
        order = np.lexsort((-score, document))
        worst = order[starts]
        hard = np.union1d(worst, np.flatnonzero((label[document] == 0) & (score > np.median(score))))
        each, times = np.unique(kind[hard] * 2 + label[document[hard]], return_counts=True)
        weights = separate(spread[each // 2], np.where(each % 2, 1.0, -1.0), times)
        score = (spread @ weights[:-1] + weights[-1])[kind]
    top = np.maximum.reduceat(score, starts)
    return Model(chosen, tuple((into @ weights[:-1]).tolist()), float(weights[-1]), *_scale(top, label))


def _scale(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """The cut with the fewest errors, midway in its gap, and a slope that fits the classes' distance."""
    order = np.argsort(value)
    ahead = np.cumsum(np.where(label[order] == 1, 1, -1))
    cut = int(np.argmin(ahead))
    after = min(cut + 1, len(value) - 1)
    middle = (value[order[cut]] + value[order[after]]) / 2
    apart = value[label == 1].mean() - value[label == 0].mean()
    return float(8 / max(apart, 1e-6)), float(middle)


def learn_from(
    documents: DataFrame, labels: DataFrame, most: int = LEARNED_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Model:
    """Learn from at most `most` labelled documents, chosen by a hash of their id."""
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(id_col, F.lit("sample")), id_col).limit(most)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col(id_col))

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([pd.DataFrame({"id": [], "text": [], "_label": []}), *batches]).sort_values(["id", "text"])
        yield pd.DataFrame({"model": [pickle.dumps(learn([text or "" for text in held["text"]], held["_label"].astype(int).tolist()))]})

    # The sample is bounded, so one task holds it; only the model comes back.
    models = rows.select("id", "text", "_label").repartition(1).mapInPandas(fitted, "model binary").collect()
    return pickle.loads(models[0].model) if models else learn([], [])


def toxicity(text: Column, model: Model) -> Column:
    """How likely each whole text is toxic, from 0 to 1; null and empty texts are scored as harmless sentences."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(scorer(model).scores([value.as_py() or "" for value in texts]))

    return scored(text)
