"""Aggregates that stay exact without holding a whole group in one buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """`counts` (keys, value, _n rows of each) with the first and last rank of each row's values in its group."""
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.sum("_n").over(running)
    return counts.select("*", (upto - F.col("_n") + 1).alias("_from"), upto.alias("_upto"), F.sum("_n").over(group).alias("_total"))


def middle(value: str) -> Column:
    """The exact median of ranked values, as an aggregate of their groups; an even count averages the middle two."""

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_from") <= rank) & (rank <= F.col("_upto")), F.col(value)))

    return (at(F.floor((F.col("_total") + 1) / 2)) + at(F.floor(F.col("_total") / 2) + 1)) / 2


def exact_median(df: DataFrame, keys: Sequence[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median of `value` per group, every row counting, NULLs ignored.

    Instead of collecting each group's values (which puts a hot group in one
    task's memory), rows are first counted per distinct (group, value), with a
    map-side combine, and a running count over the sorted distinct values
    finds the one or two middle ranks.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    return ranked(counts, keys, value).groupBy(*keys).agg(middle(value).alias(alias))
