"""Turning pairs of a chosen and a rejected conversation into training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, pair_col: str = "conv_id", learner: str = "assistant",
    template: str = "<|%s|>\n%s<|end|>\n",
) -> DataFrame:
    """Render the turns that both conversations of a pair begin with once, and the rest of each.

    Both tables have `pair_col`, `turn`, `role` and `text`.  Returns one row
    per rendered turn: the pair, `part` (`prompt`, `chosen` or `rejected`),
    `turn`, `role`, `text` (by `template`) and `learned`, true where a model
    is to learn the turn: the learner's own turns outside the prompt.  Parts
    are spread over rows, so a conversation of any length fits; a part's text
    is its rows in the order of `turn` and `nth`.

    The prompt is the longest run of first turns with the same role and text.
    Equal conversations are all prompt; if one is the beginning of the other,
    only the longer one has a completion.  A null role or text is rendered as
    empty and equals only null.  If a turn occurs several times with different
    contents, all stay, in the order of role and text, numbered by `nth`;
    repeated rows count once.  A null turn goes first.  A pair that one table
    lacks has no prompt.
    """

    def side(table: DataFrame, name: str) -> DataFrame:
        said = table.select(F.col(pair_col).alias("pair"), F.coalesce("turn", F.lit(-1)).alias("turn"), F.struct("role", "text").alias(name)).distinct()
        return said.withColumn("nth", F.row_number().over(Window.partitionBy("pair", "turn").orderBy(name)))

    left, right = side(chosen, "chosen"), side(rejected, "rejected")
    same_turn = left.pair.eqNullSafe(right.pair) & (left.turn == right.turn) & (left.nth == right.nth)
    turns = left.join(right, same_turn, "full_outer").select(
        *(F.coalesce(left[name], right[name]).alias(name) for name in ("pair", "turn", "nth")), "chosen", "rejected"
    )
    place = F.struct("turn", "nth")
    forks = turns.where(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy(F.col("pair").alias("fork_pair")).agg(F.min(place).alias("fork"))
    shared = F.col("fork").isNull() | (place < F.col("fork"))

    def part(name: str, turn: str) -> Column:
        return F.struct(F.lit(name).alias("part"), F.col(turn).alias("said"))

    parts = F.when(shared, F.array(part("prompt", "chosen"))).otherwise(F.array(part("chosen", "chosen"), part("rejected", "rejected")))
    return (
        turns.join(forks, F.col("pair").eqNullSafe(F.col("fork_pair")), "left")
        .select("pair", "turn", "nth", F.explode(parts).alias("p"))
        .where("p.said is not null")
        .select(
            F.col("pair").alias(pair_col), "p.part", "turn", "nth", "p.said.role",
            F.format_string(template, F.coalesce("p.said.role", F.lit("")), F.coalesce("p.said.text", F.lit(""))).alias("text"),
            ((F.col("p.part") != "prompt") & F.coalesce(F.col("p.said.role") == learner, F.lit(False))).alias("learned"),
        )
    )
