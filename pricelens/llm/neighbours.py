"""Nearest vectors by a forest of sorted hash strings.

Each tree hashes a vector into a string of bits, one for the side of a random
plane it lies on, and keeps the strings of its vectors sorted.  A query goes
down to the strings with the longest prefix in common with its own, then up
in all trees at once, one bit at a time, meeting more vectors at each step.
It stops when a vector nearer than the worst of the best found would, with
the wanted probability, have been met in at least one tree.  So it reads few
vectors where neighbours are close, and most of them where nothing is near.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 24, 32
#: Vectors in a forest, queries that search it in one task, and queries whose ways down are found at once.
FOREST_ROWS, QUERY_ROWS, QUERY_BLOCK = 16_384, 4_096, 256
#: Single-precision scores of unit vectors differ by less; ties within it are settled in double precision.
ROUNDING = 1e-5


def units(vectors: np.ndarray, length: np.ndarray) -> np.ndarray:
    return (vectors / length).astype(np.float32)


class Forest:
    """Sorted hash strings of the rows of a matrix, a line of them for each tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS), np.float32)
        self.units = units(vectors, np.linalg.norm(vectors, axis=1).max())
        strings = self.strings(self.units).T
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return np.packbits(sides, axis=2).view(">u4")[:, :, 0].astype(np.int64)

    def ranges(self, strings: np.ndarray) -> np.ndarray:
        """First and last place of the strings that share each query's prefix: query, shortening of the prefix, end, tree."""
        width = 1 << np.arange(BITS + 1)[:, None]
        low = strings[:, None, None, :] // width[:, None] * width[:, None]
        ends = np.concatenate([low, low + width[:, None]], axis=2)
        return np.stack([np.searchsorted(line, ends[..., tree]) for tree, line in enumerate(self.sorted)], -1)

    def search(self, query: np.ndarray, ranges: np.ndarray, skip: int, k: int, sure: int, missed: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores that may be among the k nearest, `skip` being the query's own row.

        The way up ends when a row as near as the `sure`-th best found would have been met.
        """
        unit = units(query, np.linalg.norm(query))
        seen = np.zeros(len(self.vectors), bool)
        seen[skip : skip + 1] = skip >= 0
        rows, scores = np.empty(0, np.int64), np.empty(0, np.float32)
        below = np.repeat(ranges[0, :1], 2, axis=0)
        enough = np.argmax((ranges[:, 1] - ranges[:, 0]).sum(1) >= min(k, len(seen)))
        for shorter in range(enough, BITS + 1):
            new = np.zeros(len(seen), bool)
            for order, first, last, old_first, old_last in zip(self.order, *ranges[shorter].tolist(), *below.tolist(), strict=True):
                new[order[first:old_first]] = True
                new[order[old_last:last]] = True
            below = ranges[shorter]
            fresh = np.flatnonzero(new & ~seen)
            seen |= new
            rows, scores = np.concatenate([rows, fresh]), np.concatenate([scores, self.units.take(fresh, 0) @ unit])
            if len(rows) < k:
                continue
            worst = np.partition(scores, len(rows) - sure)[len(rows) - sure]
            side = 1 - np.arccos(np.clip(worst, -1, 1)) / np.pi
            if (1 - side ** (BITS - shorter)) ** TREES <= missed:
                break
        if len(rows) > k:
            rows = rows[scores >= np.partition(scores, len(rows) - k)[len(rows) - k] - ROUNDING]
        return rows, (self.vectors[rows] * query).sum(1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, missed: float = 0.05, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each query.

    Both tables have `id_col` and `vector_col`; a row is no neighbour of the
    query with its own id.  Scores are inner products in double precision;
    ties go to the smaller id.  `missed` is the share of true neighbours that
    a search may miss.  Vectors that are null or zero, or hold null or
    non-finite components, take no part; vectors meet only those of their own
    length.  Rows that repeat an id count once.  With fewer than k others, all
    are returned.

    The rows are spread over forests of bounded size and each batch of
    queries searches each forest, so equal vectors, however many, fill no task.
    """

    def usable(table: DataFrame) -> DataFrame:
        bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        some = F.exists(vector_col, lambda x: x != 0)
        return table.where(~bad & some).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).dropDuplicates(["id"])

    rows, asked = usable(vectors), usable(queries)
    forests, batches = -(-rows.count() // FOREST_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1

    # Rows are in forests by chance: more than `sure` of a query's k nearest are in one forest once in a thousand times.
    sure = min(k, math.ceil(k / forests + 3 * math.sqrt(k / forests * (1 - 1 / forests))))

    def spread(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.select(
            "id", "v", F.size("v").alias("length"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        ).groupBy("length", "forest", "batch")

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            ids = rows["id"].to_numpy()
            own = {number: place for place, number in enumerate(ids)}
            forest = Forest(np.stack(rows["v"]))
            for start in range(0, len(asked), QUERY_BLOCK):
                block = asked[start : start + QUERY_BLOCK]
                wanted = np.stack(block["v"])
                ways = forest.ranges(forest.strings(units(wanted, np.linalg.norm(wanted, axis=1, keepdims=True))))
                for number, query, ranges in zip(block["id"], wanted, ways, strict=True):
                    places, scores = forest.search(query, ranges, own.get(number, -1), k, sure, missed)
                    best = np.lexsort((ids[places], -scores))[:k]
                    found.append(pd.DataFrame({"query_id": number, "vec_id": ids[places[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = spread(rows, "forest", forests, "batch", batches).cogroup(spread(asked, "batch", batches, "forest", forests)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
