"""What the comparison site shows: service cards, rankings, search and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_COLUMNS = [
    "service_key", "billing_code", "billing_code_type", "canonical_description", "setting",
    "hospitals", "n_priced", "min_cash", "max_cash", "spread", "high_spread",
]

RANK_COLUMNS = [
    "service_key", "hospital_id", "hospital_name", "cash_price", "price_rank", "is_cheapest", "position",
]

SEARCH_COLUMNS = [
    "service_key", "billing_code", "billing_code_type", "canonical_description", "setting", "spread",
]

FEATURED_COLUMNS = [
    "service_key", "billing_code", "canonical_description", "n_priced", "min_cash", "max_cash", "spread",
]

CARD_COLUMNS = [
    "service_key", "canonical_description", "spread", "hospital_id", "hospital_name",
    "cash_price", "price_rank", "is_cheapest", "position",
]

# Spread above which a service is flagged as varying widely.
HIGH_SPREAD = 1.5


def service_summary(comparable: DataFrame) -> DataFrame:
    """One row per comparable service, its hospital rows nested, with cash bounds.

    The nested list holds one element per comparison row of the service, so
    its size is bounded by the number of hospital identities, not by charges.
    spread is max / min unrounded, NULL below two prices, +Infinity for a
    zero minimum and NaN when both bounds are zero.
    """
    grouped = comparable.groupBy("service_key").agg(
        F.any_value("billing_code").alias("billing_code"),
        F.any_value("billing_code_type").alias("billing_code_type"),
        F.any_value("canonical_description").alias("canonical_description"),
        F.any_value("setting").alias("setting"),
        F.array_sort(
            F.collect_list(
                F.struct("hospital_id", "hospital_name", "cash_price", "gross_charge", "median_negotiated")
            )
        ).alias("hospitals"),
        F.count("cash_price").cast("bigint").alias("n_priced"),
        F.min("cash_price").alias("min_cash"),
        F.max("cash_price").alias("max_cash"),
    )
    lo, hi = F.col("min_cash"), F.col("max_cash")
    spread = F.when(F.col("n_priced") >= 2, F.when(lo == 0, F.when(hi > 0, F.lit(float("inf"))).otherwise(
        F.lit(float("nan")))).otherwise(hi / lo))
    summary = grouped.withColumn("spread", spread)
    high = F.when(F.col("spread").isNull() | F.isnan("spread"), F.lit(False)).otherwise(
        F.col("spread") > HIGH_SPREAD
    )
    return summary.withColumn("high_spread", high).select(*SUMMARY_COLUMNS)


def rank_hospitals(comparable: DataFrame) -> DataFrame:
    """Within each service: cash price rank, cheapest flag and place on the range.

    price_rank is 1 plus the rows with a strictly lower price; unpriced rows
    get NULL and sort last.  An unpriced row counts as 0 in the cheapest
    test.  position is 0 when all prices are equal.
    """
    service = Window.partitionBy("service_key")
    by_price = service.orderBy(F.col("cash_price").asc_nulls_last())
    cash = F.col("cash_price")
    lo = F.min(cash).over(service)
    hi = F.max(cash).over(service)
    span = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return comparable.select(
        "service_key",
        "hospital_id",
        "hospital_name",
        "cash_price",
        F.when(cash.isNotNull(), F.rank().over(by_price)).cast("bigint").alias("price_rank"),
        F.coalesce(F.coalesce(cash, F.lit(0.0)) == lo, F.lit(False)).alias("is_cheapest"),
        F.when(cash.isNotNull(), (cash - lo) / span).alias("position"),
    )


def featured_services(summary: DataFrame, k: int = 6) -> DataFrame:
    """The k services with the widest unrounded spread, NULL counting as 0."""
    return (
        summary.orderBy(F.coalesce(F.col("spread"), F.lit(0.0)).desc(), F.col("service_key").asc_nulls_last())
        .limit(k)
        .select(*FEATURED_COLUMNS)
    )


def search_needle(q: str | None) -> str:
    """The search text as matched: outer white space removed, lower-cased."""
    return (q or "").strip().lower()


def search_services(summary: DataFrame, q: str | None, limit: int = 12, featured_k: int = 6) -> DataFrame:
    """Services whose description (any case) or code (as written) contains the text.

    An empty text shows the featured services.  At most `limit` services,
    the first by service_key.
    """
    needle = search_needle(q)
    if not needle:
        keys = featured_services(summary, featured_k).select("service_key")
        return summary.join(keys, "service_key", "left_semi").select(*SEARCH_COLUMNS)
    hit = F.lower(F.col("canonical_description")).contains(F.lit(needle)) | F.col("billing_code").contains(
        F.lit(needle)
    )
    return summary.filter(hit).orderBy("service_key").limit(limit).select(*SEARCH_COLUMNS)


def service_comparison_cards(summary: DataFrame, ranks: DataFrame, q: str | None, limit: int = 12) -> DataFrame:
    """For the services a search returns, every hospital's ranked cash price.

    The search result has at most `limit` rows, a proven bound, so it is
    broadcast to the ranked rows.
    """
    found = search_services(summary, q, limit).select("service_key", "canonical_description", "spread")
    return ranks.join(F.broadcast(found), "service_key", "inner").select(*CARD_COLUMNS)


def top_variation(variation: DataFrame, k: int = 10) -> DataFrame:
    """The k services with the highest rounded spread ratio; NULL ratios last."""
    return variation.orderBy(F.col("spread_ratio").desc_nulls_last(), F.col("service_key").asc_nulls_last()).limit(k)


def top_cash_savings(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k cash wins with the most negative difference, the largest savings."""
    return (
        rows.filter(F.col("cash_beats_insurance"))
        .orderBy(
            F.col("cash_minus_median_negotiated").asc_nulls_last(),
            F.col("service_key").asc_nulls_last(),
            F.col("hospital_name").asc_nulls_last(),
        )
        .limit(k)
    )


def cash_win_counts(rows: DataFrame) -> DataFrame:
    """One row: pairs where cash beats the median insured rate, out of all pairs."""
    return rows.agg(
        F.count_if(F.col("cash_beats_insurance")).cast("bigint").alias("n_cash_wins"),
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
    )
