"""Grouping documents that share most of their word shingles.

Each document's set of shingles is sketched by fast similarity sketching: in
every round each shingle is thrown into one of the sketch's places and the
smallest hash stays, until no place is empty.  Two sketches agree in a place
with the probability of the sets' Jaccard similarity.  Documents that agree
in a whole band of places are compared by their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.byte_words import STEP, find_words, in_batches, mixed
from pricelens.llm.components import connected_components
from pricelens.session import written

#: 50 bands of 8 places: of pairs at similarity 0.8 one in 10,000 shares no band, at 0.9 one in 10**12.
BANDS, PLACES = 50, 8
#: Letters sketched at once.
BATCH_BYTES = 1_000_000

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row number, 64-bit hash) of each distinct shingle, sorted by both.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle has them all as its one shingle.
    """
    line = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    starts, _, word = find_words(line, ~_BLANK[line])
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    row = np.searchsorted(text_ends, starts, "right")
    count = np.bincount(row, minlength=len(texts))
    left = np.arange(len(word)) - (np.cumsum(count) - count)[row]
    left = count[row] - left  # words from here to the end of the text
    shingle = word.copy()
    for k in range(1, words):
        following = np.r_[word[k:], np.zeros(min(k, len(word)), np.uint64)]
        shingle = np.where(left > k, mixed(shingle * STEP + following), shingle)
    used = (left >= words) | (left == count[row])
    row, shingle = row[used], shingle[used]
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])]
    return row[new], shingle[new]


def sketches(row: np.ndarray, shingle: np.ndarray, rows: int) -> np.ndarray:
    """A sketch of BANDS * PLACES places for each row that has shingles."""
    places = BANDS * PLACES
    sketch = np.full(rows * places, np.iinfo(np.uint64).max)
    for turn in range(2 * places):
        value = mixed(shingle + np.uint64((turn + 1) * int(STEP) % 2**64))
        # The second half of the turns fills one place each, whatever the hash.
        place = (value >> np.uint64(32)) * np.uint64(places) >> np.uint64(32) if turn < places else np.uint64(turn - places)
        low = (value & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32)
        np.minimum.at(sketch, row * places + place.astype(np.int64), low)
        if turn % 4 == 3 or turn > places:
            unfilled = (sketch.reshape(rows, places) == np.iinfo(np.uint64).max).any(1)[row]
            row, shingle = row[unfilled], shingle[unfilled]
            if not len(row):
                break
    return sketch.reshape(rows, places)


def sketch(text: Column, words: int) -> Column:
    """n (distinct shingles), x and y (a fingerprint of the set) and bands of each text."""

    @F.arrow_udf("struct<n:long,x:long,y:long,bands:array<long>>")
    def sketched(texts: pa.Array) -> pa.Array:
        out = []
        for _, batch in in_batches(texts, BATCH_BYTES):
            row, shingle = shingle_sets(batch, words)
            n = np.bincount(row, minlength=len(batch))
            x, y = np.zeros((2, len(batch)), np.uint64)
            np.add.at(x, row, mixed(shingle))
            np.add.at(y, row, mixed(shingle ^ STEP))
            bands = sketches(row, shingle, len(batch)).reshape(len(batch), BANDS, PLACES)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for k in range(PLACES):
                key = mixed(key * STEP + bands[:, :, k])
            key = key.view(np.int64)
            ends = pa.array(np.arange(len(batch) + 1) * BANDS, pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(key.ravel()))
            out.append(pa.StructArray.from_arrays([pa.array(n), pa.array(x.view(np.int64)), pa.array(y.view(np.int64)), lists], ["n", "x", "y", "bands"]))
        return pa.concat_arrays(out)

    return sketched(text)


def shingles(text: Column, words: int) -> Column:
    """Hashes of the distinct shingles of each text."""

    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        out = []
        for _, batch in in_batches(texts, BATCH_BYTES):
            row, shingle = shingle_sets(batch, words)
            ends = np.cumsum([0, *np.bincount(row, minlength=len(batch))])
            out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingle.view(np.int64))))
        return pa.concat_arrays(out)

    return sets(text)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a, b = sets.select(F.col("id").alias("a"), F.col("s").alias("s")), sets.select(F.col("id").alias("b"), F.col("s").alias("t"))
    common = F.size(F.array_intersect("s", "t")).alias("common")
    return pairs.join(a, "a").join(b, "b").select("a", "b", common, (F.size("s") + F.size("t")).alias("total")).where(
        F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent
    ).select("a", "b")


def _meeting_early(sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of different groups whose sets may be similar enough; none that is gets lost.

    `sets` has the columns id, s and of (the group).  With all sets in one
    order, rarest shingle first, two sets share at most what each has left
    from the first shingle they have in common.
    """
    each = sets.select("id", "of", F.size("s").alias("n"), F.explode("s").alias("shingle"))
    spread = each.groupBy("shingle").agg(F.count("*").alias("spread")).where("spread > 1")
    ordered = each.join(spread, "shingle").groupBy("id", "of", "n").agg(F.sort_array(F.collect_list(F.struct("spread", "shingle"))).alias("s"))
    early = ordered.select("id", "of", "n", F.size("s").alias("shared"), F.posexplode("s").alias("at", "one")).select(
        "id", "of", "n", (F.col("shared") - F.col("at")).alias("left"), "one.shingle"
    )
    early = written(early.where(F.col("left") * 100 >= F.col("n") * percent), "early")
    other = early.select(*(F.col(name).alias(f"other_{name}") for name in early.columns))
    room = F.least("left", "other_left") * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent
    met = early.join(other, (F.col("shingle") == F.col("other_shingle")) & (F.col("of") > F.col("other_of")) & room)
    return met.select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()


def group_near_copies(
    documents: DataFrame, percent: int = 80, words: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of each document under chains of similar documents.

    Documents are linked if 100 * common shingles >= percent * all shingles
    of both.  Returns one row per input row: the id, `n_shingles`,
    `component_id` (smallest id of the group), `kept` (the id is that one).
    Null and blank texts have no shingles and stay alone.  Rows that repeat an
    id count as one document.  An empty table gives an empty result.

    Documents with equal sets are one node from the start.  The nodes of a
    band first meet one of them, chosen differently in each band: at first
    the most promising meeting of each node, then those between groups still
    apart.  Last, nodes of different groups that share a band are compared
    with each other.  So a large group costs a few comparisons for each
    member, and yet no two groups with a link between them stay apart.
    """
    rows = documents.select(F.col(id_col).alias("id"), sketch(F.col(text_col), words).alias("s"))
    known = written(rows.select("id", "s.*"), "sketches")
    equal = known.where("n > 0").groupBy("n", "x", "y").agg(F.min("id").alias("node"))
    members = written(
        known.drop("bands").join(equal, ["n", "x", "y"], "left").select("id", "n", F.coalesce("node", "id").alias("node")), "members"
    )
    nodes = members.where("n > 0 and id = node").select("id").distinct()
    banded = known.join(nodes, "id", "left_semi").dropDuplicates(["id"]).select("id", F.explode("bands").alias("band"))
    # The smallest id after flipping bits by the band is another node in each band.
    flip = F.xxhash64("band").bitwiseAND(F.lit(2**62 - 1))
    leaders = banded.groupBy("band").agg(F.min(F.col("id").bitwiseXOR(flip)).alias("least"), F.count("*").alias("size")).where("size > 1")
    shared = written(banded.join(leaders, "band").select("id", "band", F.col("least").bitwiseXOR(flip).alias("leader")), "bands")
    met = shared.where("id != leader").groupBy(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).agg(F.count("*").alias("n"))
    met = written(met, "pairs")
    sets = written(
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
        .select("id", shingles(F.col("text"), words).alias("s")),
        "sets",
    )

    best = met.groupBy("a").agg(F.max(F.struct("n", "b")).alias("best")).select("a", "best.b")
    found = written(_links(best, sets, percent), "links")
    groups = connected_components(found)

    def grouped(table: DataFrame, column: str, name: str) -> DataFrame:
        of = groups.select(F.col("node").alias(column), F.col("component").alias("_of"))
        return table.join(of, column, "left").withColumn(name, F.coalesce("_of", column)).drop("_of")

    apart = grouped(grouped(met.select("a", "b"), "a", "p"), "b", "q").where("p != q").select("a", "b").join(best, ["a", "b"], "left_anti")
    found = found.union(written(_links(apart, sets, percent), "links"))
    groups = connected_components(found)

    placed = written(grouped(shared.select("id", "band"), "id", "of"), "placed")
    split = placed.groupBy("band").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high").select("band")
    unsettled = placed.join(split, "band").select("id", "of").distinct()
    rest = _meeting_early(sets.join(unsettled, "id"), percent).join(met.select("a", "b"), ["a", "b"], "left_anti")
    last = written(_links(rest, sets, percent), "links")
    groups = connected_components(found.union(last))

    result = grouped(members, "node", "component_id")
    return result.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
