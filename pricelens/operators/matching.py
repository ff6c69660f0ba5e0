"""Suggesting billing codes for items without one, from services described alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import service_key
from pricelens.session import written


def words_of(description: Column | str) -> Column:
    """The different runs of letters and digits of a description, upper-cased and sorted."""
    runs = F.regexp_extract_all(description, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(runs, F.upper)))


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """(item, service, similarity): pairs of word sets with at least that share of common words.

    `sets` has distinct `words` and says whether an item or a service has
    them (`asked`, `offered`).  Words are put in one order, rarest first.  Two
    sets that are similar enough then share a word among their first few, so
    only those few are joined, and mostly on rare words.
    """
    each = sets.select("words", "asked", "offered", F.explode("words").alias("word"))
    spread = each.groupBy("word").agg(F.count("*").alias("spread"))
    ordered = each.join(spread, "word").groupBy("words", "asked", "offered").agg(F.sort_array(F.collect_list(F.struct("spread", "word"))).alias("rarest"))
    size = F.size("words")
    # Less a hair, as 0.8 * 15 is a little over 12 in floating point.
    first = size - F.ceil(size * least - 1e-9).cast("int") + 1
    early = written(ordered.select("words", "asked", "offered", F.explode(F.slice("rarest.word", F.lit(1), first)).alias("word")), "early-words")
    a = early.where("asked").select("word", F.col("words").alias("item"))
    b = early.where("offered").select("word", F.col("words").alias("service"))
    m, n = F.size("item"), F.size("service")
    common = F.size(F.array_intersect("item", "service"))
    met = a.join(b, (a["word"] == b["word"]) & (m >= n * least - 1e-9) & (n >= m * least - 1e-9))
    return met.select("item", "service", (common / (m + n - common)).alias("similarity")).where(F.col("similarity") >= least).distinct()


def uncoded_item_matches(staged: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """For each description without a billing code, the services described most alike.

    The similarity of two descriptions is the share of words they have in
    common.  Matches below `min_similarity` are left out, and of the others
    each item keeps its best, with all ties.  `n_rows` counts the item's rows.
    """
    items = staged.where("billing_code is null").groupBy("description").agg(F.count("*").alias("n_rows"))
    items = items.withColumn("words", words_of("description")).where(F.size("words") > 0)
    services = staged.where("billing_code is not null").select(service_key().alias("service_key"), "description").distinct()
    services = services.select("service_key", words_of("description").alias("words")).where(F.size("words") > 0).distinct()
    items, services = written(items, "uncoded-items"), written(services, "service-words")
    sets = items.select("words", F.lit(True).alias("asked"), F.lit(False).alias("offered")).union(
        services.select("words", F.lit(False), F.lit(True))
    ).groupBy("words").agg(F.bool_or("asked").alias("asked"), F.bool_or("offered").alias("offered"))
    best = Window.partitionBy("item")
    matches = similar_sets(sets, min_similarity).withColumn("top", F.max("similarity").over(best)).where("similarity = top")
    return (
        matches.join(items.withColumnRenamed("words", "item"), "item")
        .join(services.withColumnRenamed("words", "service"), "service")
        .select("description", "service_key", "similarity", "n_rows").distinct()
    )
