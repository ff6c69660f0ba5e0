"""Grouping the spellings of a word, found by k-d trees over how often each letter occurs.

One inserted, deleted or replaced letter changes a word's letter counts by
one up, one down, or one of each.  So all near spellings of a word lie in the
boxes of a k-d tree that such a step reaches.  Only those are compared letter
by letter.  Words of one length share a tree, and each length is searched for
itself and for the next one.

A coarse tree, fitted on a sample, spreads the words of a length over cells of
bounded size.  Each cell then builds its own tree down to small boxes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import written

#: Letters of the words that a cell holds, on average, and words sampled for each cell.
CELL_LETTERS, SAMPLED = 400_000, 64
#: Words in the smallest boxes, and letters compared at once.
BOX, COMPARED = 8, 20_000_000
#: What letters may be added and taken away: a replaced letter, and an inserted one.
REPLACED, INSERTED = (1, 1), (1, 0)


def letter_matrix(words: list[str]) -> np.ndarray:
    """A row of one-byte letters for each word; all words have the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each of the letters a-z and U+00C0 to U+00FF occurs in each row."""
    code = np.where(letters < 0x80, letters - np.uint8(97), letters - np.uint8(0xC0 - 26)).astype(np.int64)
    place = code + np.arange(len(letters))[:, None] * 90
    return np.bincount(place.ravel(), minlength=len(letters) * 90).reshape(-1, 90).astype(np.int32)


class KdTree:
    """Boxes of letter counts; each inner node cuts one letter's count in two."""

    def __init__(self, counts: np.ndarray, box: int):
        self.letter, self.cut, self.below = [], [], []
        self.boxes: list[np.ndarray] = []
        waiting = [np.arange(len(counts))]
        nodes = 0
        while nodes < len(waiting):
            rows, own = waiting[nodes], counts[waiting[nodes]]
            nodes += 1
            letter = int(own.var(0).argmax()) if len(rows) > box else 0
            low, high = (own[:, letter].min(), own[:, letter].max()) if len(rows) > box else (0, 0)
            if low == high:  # small, or all counts alike
                self.letter.append(-1 - len(self.boxes))
                self.cut.append(0)
                self.below.append(0)
                self.boxes.append(rows)
                continue
            cut = min(max(int(np.median(own[:, letter])), low + 1), high)
            self.letter.append(letter)
            self.cut.append(cut)
            self.below.append(len(waiting))
            waiting += [rows[own[:, letter] < cut], rows[own[:, letter] >= cut]]
            waiting[nodes - 1] = None
        self.letter, self.cut, self.below = (np.array(part, np.int64) for part in (self.letter, self.cut, self.below))

    def reach(self, counts: np.ndarray, change: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """(row, box) for each box that may hold the row's counts with one letter more, one less, or both, as `change` allows."""
        row = np.arange(len(counts))
        node = np.zeros(len(row), np.int64)
        # The letter added and the one taken away on the way so far; -1 while there is none, -2 where none may be.
        more, less = (np.full(len(row), -1 if allowed else -2) for allowed in change)
        rows, boxes = [], []
        while len(row):
            letter = self.letter[node]
            done = letter < 0
            rows.append(row[done])
            boxes.append(-1 - letter[done])
            row, node, more, less, letter = (part[~done] for part in (row, node, more, less, letter))
            over = counts[row, letter] - self.cut[node]
            up = (over == -1) & ((more == -1) | (more == letter))
            down = (over == 0) & ((less == -1) | (less == letter))
            low, high = np.flatnonzero((over < 0) | down), np.flatnonzero((over >= 0) | up)
            more = np.r_[more[low], np.where(up, letter, more)[high]]
            less = np.r_[np.where(down, letter, less)[low], less[high]]
            row, node = np.r_[row[low], row[high]], np.r_[self.below[node[low]], self.below[node[high]] + 1]
        return np.concatenate(rows), np.concatenate(boxes)


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(1) == 1


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each long row is the short one with one more letter: the same up to some place, and after it again."""
    same_start = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return same_start + same_end >= short.shape[1]


def near_pairs(tree: KdTree, members: np.ndarray, asked: np.ndarray, change: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """(asked row, member row) of all words one step apart; `tree` holds the members' letter counts."""
    size = np.array([len(box) for box in tree.boxes])
    inside, first = np.concatenate(tree.boxes), np.cumsum(size) - size
    near = _one_replaced if change == REPLACED else _one_inserted
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin in range(0, len(asked), 4096):
        row, box = tree.reach(letter_counts(asked[begin : begin + 4096]), change)
        ends = np.cumsum(size[box])
        done = 0
        while done < len(row):
            # As many boxes as hold COMPARED letters together, at least one.
            held = ends[done - 1] if done else 0
            last = max(done + 1, int(np.searchsorted(ends, held + COMPARED // members.shape[1], "right")))
            each, own = size[box[done:last]], np.repeat(begin + row[done:last], size[box[done:last]])
            other = inside[np.arange(len(own)) + np.repeat(first[box[done:last]] - (np.cumsum(each) - each), each)]
            fits = near(asked[own], members[other])
            rows.append(own[fits])
            found.append(other[fits])
            done = last
    return np.concatenate(rows), np.concatenate(found)


def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """For words of one cell and those visiting it: how many near words they met, and the most frequent one."""
    cell = cell.sort_values("word", ignore_index=True)
    role, word = cell["role"].to_numpy(), cell["word"].to_numpy()
    home, others, shorter = (np.flatnonzero(role == k) for k in range(3))
    pairs = [np.zeros((2, 0), np.int64)]
    if len(home):
        members = letter_matrix(word[home])
        tree = KdTree(letter_counts(members), BOX)
        a, b = near_pairs(tree, members, members, REPLACED)
        pairs.append(np.stack([home[a], home[b]])[:, a < b])
        for visitors, change in ((others, REPLACED), (shorter, INSERTED)):
            if len(visitors):
                a, b = near_pairs(tree, members, letter_matrix(word[visitors]), change)
                pairs.append(np.stack([visitors[a], home[b]]))
    one, other = np.concatenate(pairs, 1)
    one, other = np.r_[one, other], np.r_[other, one]
    count = cell["n"].to_numpy()
    order = np.lexsort((other, -count[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.diff(one, prepend=-1))
    one, best = one[first], other[first]
    return pd.DataFrame({"word": word[one], "n_near": np.diff(np.r_[first, len(order)]), "best_n": count[best], "best": word[best]})


def _coarse_trees(words: DataFrame) -> dict[int, KdTree]:
    """A tree for each length whose words do not fit one cell, fitted on one in 64 of them or fewer."""
    large = words.groupBy("length").agg(F.count("*").alias("words")).where(F.col("words") * F.col("length") > CELL_LETTERS)
    step = F.greatest(F.lit(64), F.expr(f"{CELL_LETTERS // SAMPLED} div length"))
    sample = words.join(large, "length", "left_semi").where(F.pmod(F.xxhash64("word"), step) == 0).select("length", "word").toPandas()
    return {int(length): KdTree(letter_counts(letter_matrix(own["word"].tolist())), SAMPLED) for length, own in sample.groupby("length")}


def _in_cells(words: DataFrame) -> DataFrame:
    """Each word in its cell (role 0) and in those where it may meet words of its length (1) or one letter longer (2)."""
    trees = _coarse_trees(words)
    single = KdTree(np.zeros((1, 90), np.int32), 1)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby("length"):
                counts = letter_counts(letter_matrix(own["word"].tolist()))
                same, longer = trees.get(length, single), trees.get(length + 1, single)
                row, cell = same.reach(counts, (0, 0))
                home = np.zeros(len(own), np.int64)
                home[row] = cell
                other, there = same.reach(counts, REPLACED)
                other, there = other[there > home[other]], there[there > home[other]]
                next_row, next_cell = longer.reach(counts, INSERTED)
                out = own.iloc[np.r_[row, other, next_row]].copy()
                out["cell"] = np.r_[cell, there, next_cell]
                out["role"] = np.repeat([0, 1, 2], [len(row), len(other), len(next_row)])
                out.loc[out["role"] == 2, "length"] += 1
                yield out

    return words.mapInPandas(placed, "word string, n long, length int, cell long, role int")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word ends up by going from form to form; each step goes on from where the last one led."""
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.drop("moved")


def letter_runs(documents: DataFrame, shortest: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for each run of at least `shortest` letters a-z and U+00C0 to U+00FF, with A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-z\u00C0-\u00FF]{{{shortest},}}"), F.lit(0))
    run = documents.select(id_col, F.explode(runs).alias("run"))
    return run.select(id_col, F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def group_spellings(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of each word that looks like a slip of a more frequent one.

    `words` has a column `word` with one row for each occurrence, of letters
    a-z and U+00C0 to U+00FF.  Words of at least `shortest` letters with at
    least `least` occurrences take part.  Two are near if one inserted,
    deleted or replaced letter makes one the other.  A word's form is its
    most frequent near word (the smallest on ties) if that occurs at least
    `ratio` times as often.

    Returns word, form (or null), root (the last form reached from form to
    form, the word itself without any), n, n_near (how many near words) and
    form_n.  Null words are ignored, and so are other columns.  An empty
    table gives an empty result.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    known = written(counted.withColumn("length", F.length("word")), "words")
    met = _in_cells(known).groupBy("length", "cell").applyInPandas(search_cell, "word string, n_near long, best_n long, best string")
    near = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("top"))
    usual = -F.col("top.n") >= F.col("n") * ratio
    judged = known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("top.best")).alias("form"), F.when(usual, -F.col("top.n")).alias("form_n"),
    )
    judged = written(judged, "forms")
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
