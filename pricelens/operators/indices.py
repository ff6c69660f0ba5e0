"""Cross-hospital comparisons built on the fact and the per-hospital prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import round_half_away
from pricelens.operators.aggregates import exact_median


def payer_rate_spread(fact: DataFrame, min_hospitals: int = 2) -> DataFrame:
    """Per service and payer: how far that payer's median rate differs between hospitals.

    Each hospital contributes the exact median of the payer's dollar rates
    for the service; services a payer prices at fewer than `min_hospitals`
    hospitals are left out.  A zero lowest rate gives a NULL ratio.
    """
    rated = fact.filter(F.col("payer_name").isNotNull() & F.col("negotiated_dollar").isNotNull())
    per_hospital = exact_median(rated, ["service_key", "payer_name", "hospital_id"], "negotiated_dollar", "rate")
    lo, hi = F.min("rate"), F.max("rate")
    return (
        per_hospital.groupBy("service_key", "payer_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_hospitals"), lo.alias("min_rate"), hi.alias("max_rate"))
        .filter(F.col("n_hospitals") >= min_hospitals)
        .select(
            "service_key", "payer_name", "n_hospitals", "min_rate", "max_rate",
            round_half_away(F.when(F.col("min_rate") != 0, F.col("max_rate") / F.col("min_rate")), 2).alias(
                "spread_ratio"
            ),
            round_half_away(F.col("max_rate") - F.col("min_rate"), 2).alias("absolute_spread"),
        )
    )


def hospital_price_index(prices: DataFrame, min_hospitals: int = 2) -> DataFrame:
    """Per hospital: the median, over its services, of its cash price relative to the service median.

    A service's median is the exact median cash price across the hospitals
    pricing it, each hospital once; services priced at fewer than
    `min_hospitals` hospitals, or with a zero median, are left out.  An index
    of 1.10 means the hospital's typical cash price is 10 % above the norm.
    """
    priced = prices.filter(F.col("cash_price").isNotNull()).select("service_key", "hospital_id", "cash_price")
    medians = exact_median(priced, ["service_key"], "cash_price", "median_cash")
    counts = priced.groupBy("service_key").agg(F.count(F.lit(1)).alias("_n"))
    norms = medians.join(counts, "service_key").filter((F.col("_n") >= min_hospitals) & (F.col("median_cash") != 0))
    ratios = priced.join(norms.select("service_key", "median_cash"), "service_key").select(
        "hospital_id", "service_key", (F.col("cash_price") / F.col("median_cash")).alias("ratio")
    )
    index = exact_median(ratios, ["hospital_id"], "ratio", "median_ratio")
    n = ratios.groupBy("hospital_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_services"))
    return index.join(n, "hospital_id").select(
        "hospital_id", "n_services", round_half_away(F.col("median_ratio"), 2).alias("price_index")
    )


def rate_outliers(fact: DataFrame, factor: float = 3.0) -> DataFrame:
    """Charge rows whose dollar rate is over `factor` times, or under 1/`factor` of,
    the exact median rate of the same service at the same hospital.

    The medians are one row per service and hospital and join back to the
    rated rows on those keys; a hot hospital's rows are spread over its
    services, and adaptive execution splits any skewed partition.
    """
    rated = fact.filter(F.col("negotiated_dollar").isNotNull())
    medians = exact_median(rated, ["service_key", "hospital_id"], "negotiated_dollar", "median_negotiated")
    ratio = F.col("negotiated_dollar") / F.col("median_negotiated")
    return (
        rated.join(medians.filter(F.col("median_negotiated") > 0), ["service_key", "hospital_id"], "inner")
        .filter((ratio > factor) | (ratio < 1.0 / factor))
        .select(
            "hospital_id", "service_key", "payer_name", "plan_name", "negotiated_dollar", "median_negotiated",
            round_half_away(ratio, 2).alias("ratio_to_median"),
        )
    )
