"""Finding each hospital's price-file URL from its registry entry or pointer pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First line starting with 'mrf-url:' (any case, no indent), optional blanks,
# then the URL: a run of non-white-space characters on that line.
POINTER_PATTERN = r"(?im)^mrf-url:[ \t]*(\S+)"


def pointer_urls(pointer_pages: DataFrame) -> DataFrame:
    """The price-file URL named by each fetched status-200 pointer page, if any."""
    return (
        pointer_pages.filter(F.col("status") == 200)
        .select("host", F.regexp_extract(F.col("body"), POINTER_PATTERN, 1).alias("url"))
        .filter(F.col("url") != "")
    )


def pointer_candidates(registry: DataFrame, pointer_pages: DataFrame) -> DataFrame:
    """(hospital_id, rank, url): URLs named by the pointer pages of each hospital's bare domain (rank 0) and www. host (1)."""
    hosts = registry.select(
        "hospital_id",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("rank"), F.col("domain").alias("host")),
                F.struct(F.lit(1).alias("rank"), F.concat(F.lit("www."), F.col("domain")).alias("host")),
            )
        ).alias("h"),
    ).select("hospital_id", F.col("h.rank").alias("rank"), F.col("h.host").alias("host"))
    return hosts.join(pointer_urls(pointer_pages), "host", "inner")


def discover_price_files(registry: DataFrame, pointer_pages: DataFrame) -> DataFrame:
    """One row per registered hospital: its price-file URL and where it came from.

    A non-empty registry URL wins.  Otherwise the bare domain's pointer page
    is tried before the www. host; the first with a URL line gives it.
    """
    candidates = pointer_candidates(registry, pointer_pages)
    best = candidates.groupBy("hospital_id").agg(
        F.min_by("url", F.struct("rank", "url")).alias("pointer_url")
    )
    own = F.when(F.col("mrf_url").isNotNull() & (F.col("mrf_url") != ""), F.col("mrf_url"))
    joined = registry.select("hospital_id", own.alias("registry_url")).join(best, "hospital_id", "left")
    return joined.select(
        "hospital_id",
        F.coalesce("registry_url", "pointer_url").alias("mrf_url"),
        F.when(F.col("registry_url").isNotNull(), "registry")
        .when(F.col("pointer_url").isNotNull(), "pointer")
        .alias("source"),
    )
