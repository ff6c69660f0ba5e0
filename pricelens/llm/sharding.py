"""Cutting records into shards of nearly equal size, by splitters taken from a sample.

Records are put in the order of their key.  A sample in which large records
weigh more gives splitters between ranges of about equal size.  Ranges that
still hold too many records, such as those of a very frequent key, are
sampled again by themselves and cut further.  Each range is then numbered by
itself, and what lies before it says where its records go.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import written

#: Records in a range, on average, and at most this many times as many; sample points for each range.
RANGE_ROWS, OVERFULL, SAMPLED = 500_000, 2, 32


def _place(key: Column, own: Column) -> Column:
    """The order of records: by a hash of the key, and within one key by a hash of the record's own id."""
    low = F.lit(0xFFFFFFFF)
    return F.xxhash64(key).bitwiseAND(F.bitwise_not(low)).bitwiseOR(F.xxhash64(own).bitwiseAND(low))


def _splitters(records: DataFrame, weight: Column, total: int, parts: int) -> np.ndarray:
    """Places that cut the records into so many parts of about equal weight, from SAMPLED points for each part."""
    rate = SAMPLED * parts / total
    chance = F.pmod(F.xxhash64("_place", F.lit("sample")), F.lit(2**30)) / 2**30
    points = F.floor(weight * rate + chance).cast("long")
    sample = records.select("_place", points.alias("points")).where("points > 0").toPandas().sort_values("_place")
    passed = sample["points"].cumsum().to_numpy() // SAMPLED
    return sample["_place"].to_numpy(np.int64)[np.flatnonzero(np.diff(passed, prepend=0))]


def _range_number(splitters: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def number(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, places.to_numpy(), "right"))

    return number("_place")


def _measured(records: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    """Records and size of each range, in order."""
    ranges = records.groupBy(_range_number(splitters).alias("_range")).agg(F.count("*").alias("rows"), F.sum("_size").alias("size"))
    return ranges.toPandas().sort_values("_range", ignore_index=True)


def shard_records(records: DataFrame, shards: int = 8, key_col: str = "key", id_col: str = "doc_id", size_col: str = "size") -> DataFrame:
    """The records with `shard` (0 to shards - 1) and `slot` (from 0, without gaps in each shard).

    A record goes where its middle lies when all are laid end to end.  So a
    shard differs from the fair size by no more than the two records at its
    ends.  Records of one key stand side by side; at most shards - 1 keys
    are divided.  The split depends on the records alone, not on how they
    are stored; records that agree in key, id and size may swap slots.

    Null keys and ids count as a value of their own; a size that is null or
    below 1 counts as 1.  Columns named `shard` or `slot` are replaced.  An
    empty table gives an empty result.
    """
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(1)), F.lit(1)).cast("long")
    plain = records.drop("shard", "slot")
    placed = written(plain.withColumns({"_place": _place(F.col(key_col), F.col(id_col)), "_size": size}), "records")
    rows, total = placed.agg(F.count("*"), F.sum("_size")).first()
    if not rows:
        return placed.select(*plain.columns, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    splitters = _splitters(placed, F.col("_size"), total, max(shards, -(-rows // RANGE_ROWS)))
    ranges = _measured(placed, splitters)
    while (full := ranges[ranges["rows"] > OVERFULL * RANGE_ROWS])["rows"].any():
        inside = placed.where(_range_number(splitters).isin(full["_range"].tolist()))
        held = int(full["rows"].sum())
        more = np.union1d(splitters, _splitters(inside, F.lit(1), held, -(-held // RANGE_ROWS)))
        if len(more) == len(splitters):  # what is left repeats one place
            break
        splitters = more
        ranges = _measured(placed, splitters)

    before = ranges[["_range"]].assign(
        _rows_before=ranges["rows"].cumsum() - ranges["rows"], _size_before=ranges["size"].cumsum() - ranges["size"]
    )
    in_order = Window.partitionBy("_range").orderBy("_place", id_col, "_size")
    laid = placed.withColumn("_range", _range_number(splitters)).select(
        "*", F.row_number().over(in_order).alias("_row"), F.sum("_size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_end")
    ).join(records.sparkSession.createDataFrame(before), "_range")
    shard = F.expr(f"cast((_size_before + _end) * 2 - _size as decimal(38,0)) * {shards} div {2 * total}").cast("int")
    laid = written(laid.select(*plain.columns, shard.alias("shard"), (F.col("_rows_before") + F.col("_row")).alias("_row")), "laid")
    first = laid.groupBy("shard").agg(F.min("_row").alias("_first"))
    return laid.join(first, "shard").select(*plain.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
