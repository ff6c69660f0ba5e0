"""Putting the documents of several sources in an order that follows target weights throughout.

Each source is cut into blocks of documents.  A source with weight w owes its
i-th block between times floor(i / w) and ceil((i + 1) / w).  At each time the
released block with the earliest deadline goes next.  At any time a source is
then less than one block ahead of or behind its weight, until it runs out.

Weights are rounded to shares of a period, after which the order repeats.  So
only one period is planned on the driver; its length depends on the number of
sources, not on the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slots of a period, at least, and for each source.
PERIOD, PERIOD_PER_SOURCE = 1000, 20
#: Groups in which the documents of a source are numbered.
NUMBERING_GROUPS = 4096


def shares(weights: dict[str, float]) -> dict[str, int]:
    """Whole shares of a period in proportion to the weights, one at least for each source."""
    period = max(PERIOD, PERIOD_PER_SOURCE * len(weights))
    total = sum(weights.values())
    exact = {name: 1 + (period - len(weights)) * weight / total for name, weight in weights.items()}
    whole = {name: int(share) for name, share in exact.items()}
    by_rest = sorted(exact, key=lambda name: (whole[name] - exact[name], name))
    for name in by_rest[: period - sum(whole.values())]:
        whole[name] += 1
    return whole


def plan_period(share: dict[str, int]) -> list[str]:
    """Which source has each slot of a period: earliest deadline first among released blocks."""
    period = sum(share.values())
    released: dict[int, list[tuple[int, str]]] = {}
    for name, count in share.items():
        for i in range(count):
            released.setdefault(i * period // count, []).append((-(-(i + 1) * period // count), name))
    ready: list[tuple[int, str]] = []
    order = []
    for slot in range(period):
        for block in released.get(slot, []):
            heapq.heappush(ready, block)
        order.append(heapq.heappop(ready)[1])
    return order


def documents_needed(sizes: dict[str, int], share: dict[str, int], slots: list[tuple[str, int, int, int]], block_size: int) -> dict[str, int]:
    """How many documents each source gives, repeats included, until the source that lasts longest is used up."""
    times: dict[str, list[int]] = {}
    for source, _, slot, _ in slots:
        times.setdefault(source, []).append(slot)
    last = {source: divmod((size - 1) // block_size, share[source]) for source, size in sizes.items()}
    periods, end = max(((whole, times[source][turn]) for source, (whole, turn) in last.items()), default=(0, 0))
    return {source: block_size * (periods * share[source] + sum(slot <= end for slot in times[source])) for source in sizes}


def mix_sources(
    documents: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.7, block_size: int = 16,
    id_col: str = "doc_id", source_col: str = "source", repeat: bool = False,
) -> DataFrame:
    """Add `weight`, `block`, `slot` and `place` to each document; order by slot and place to read the mix.

    `weights` gives each source's target (a source without one, or with one
    that is not positive, raises ValueError).  By default a source weighs its
    number of documents to the power `exponent`, which lifts small sources.
    `block` numbers the source's blocks of `block_size` documents, `slot` is
    the block's time, `place` the document's place in the block.

    Every row stays, once.  When a source runs out, its later slots stay
    empty and the others keep their proportions.  With `repeat` it starts
    again from its first document instead, until every source has been used
    up once, so the weights hold to the end and no slot is empty.  Null is a source of its
    own.  Rows that repeat an id, and null ids, are numbered like others.
    Columns named like an added one are replaced.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = documents.drop("weight", "block", "slot", "place").withColumns(
        {"_source": name, "_group": F.pmod(F.xxhash64(id_col), F.lit(NUMBERING_GROUPS)).cast("int")}
    )
    counts = rows.groupBy("_source", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_source", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    sizes = {row[0]: row[1] for row in counts.groupBy("_source").agg(F.sum("_n")).collect()}
    if weights is None:
        target = {source: float(size) ** exponent for source, size in sizes.items()}
    else:
        given = {"" if source is None else f"={source}": weight for source, weight in weights.items()}
        if missing := [source for source in sizes if not given.get(source, 0) > 0]:
            raise ValueError(f"no positive weight for sources {sorted(source[1:] for source in missing)}")
        target = {source: given[source] for source in sizes}
    share = shares(target) if target else {}
    period, seen, slots = sum(share.values()), dict.fromkeys(share, 0), []
    for slot, source in enumerate(plan_period(share)):
        slots.append((source, seen[source], slot, share[source]))
        seen[source] += 1
    plan = documents.sparkSession.createDataFrame(slots, "_source string, _turn long, _slot long, _share long")

    within = Window.partitionBy("_source", "_group").orderBy(id_col)
    numbered = rows.join(offsets, ["_source", "_group"]).withColumn("_number", F.col("_offset") + F.row_number().over(within) - 1)
    if repeat:
        needed = documents_needed(sizes, share, slots, block_size)
        needs = documents.sparkSession.createDataFrame([(source, sizes[source], n) for source, n in needed.items()], "_source string, _size long, _needed long")
        turns = F.explode(F.sequence("_number", F.col("_needed") - 1, "_size"))
        numbered = numbered.join(F.broadcast(needs), "_source").withColumn("_number", turns)
    blocks = numbered.withColumns({"block": F.floor(F.col("_number") / block_size), "place": F.col("_number") % block_size})
    share_of = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("_source")) if share else F.lit(1)
    return blocks.withColumn("_turn", F.col("block") % share_of).join(F.broadcast(plan), ["_source", "_turn"]).select(
        *[c for c in documents.columns if c not in ("weight", "block", "slot", "place")],
        (F.col("_share") / F.lit(period or 1)).alias("weight"),
        "block",
        (F.floor(F.col("block") / F.col("_share")) * F.lit(period) + F.col("_slot")).alias("slot"),
        "place",
    )
