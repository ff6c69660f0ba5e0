"""The three marts: cash price comparison, price variation, cash versus negotiated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import round_half_away
from pricelens.operators.aggregates import middle, ranked
from pricelens.schema import BILLING_CODE_TYPES

PRICE_KEYS = ["service_key", "hospital_id"]

COMPARISON_COLUMNS = [
    "service_key", "billing_code", "billing_code_type", "canonical_description", "setting",
    "hospital_name", "gross_charge", "cash_price", "min_negotiated", "max_negotiated",
    "median_negotiated", "n_payers", "hospital_id",
]

VARIATION_COLUMNS = [
    "service_key", "billing_code", "canonical_description", "setting", "n_hospitals",
    "min_cash_price", "max_cash_price", "spread_ratio", "absolute_spread",
]

CASH_VS_NEGOTIATED_COLUMNS = [
    "service_key", "billing_code", "canonical_description", "hospital_name", "cash_price",
    "median_negotiated", "cash_minus_median_negotiated", "cash_beats_insurance",
]


def service_hospital_prices(fact: DataFrame) -> DataFrame:
    """Per service and hospital: top gross and cash, negotiated range and exact median.

    Settings and descriptions under one code are pooled.  n_payers counts
    distinct payer names, payers without a dollar rate included.

    The charges are read once and counted per payer and rate before they
    shuffle.  All figures then come from those counts, which already lie
    together by service and hospital.
    """
    rates = fact.groupBy(*PRICE_KEYS, "payer_name", "negotiated_dollar").agg(
        F.count("negotiated_dollar").alias("_n"),
        F.max("gross_charge").alias("gross_charge"),
        F.max("discounted_cash").alias("cash_price"),
    )
    return ranked(rates, PRICE_KEYS, "negotiated_dollar").groupBy(*PRICE_KEYS).agg(
        F.max("gross_charge").alias("gross_charge"),
        F.max("cash_price").alias("cash_price"),
        F.min("negotiated_dollar").alias("min_negotiated"),
        F.max("negotiated_dollar").alias("max_negotiated"),
        middle("negotiated_dollar").alias("median_negotiated"),
        F.count_distinct("payer_name").alias("n_payers"),
    )


def approx_service_hospital_prices(fact: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """service_hospital_prices with a sketch median and an approximate payer count.

    Both sketches are mergeable partial aggregates, so each group costs a
    bounded buffer however many rows it has.  The median is a value of the
    group within `relative_error` of the middle rank.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    return fact.groupBy(*PRICE_KEYS).agg(
        F.max("gross_charge").alias("gross_charge"),
        F.max("discounted_cash").alias("cash_price"),
        F.min("negotiated_dollar").alias("min_negotiated"),
        F.max("negotiated_dollar").alias("max_negotiated"),
        F.percentile_approx("negotiated_dollar", 0.5, accuracy).alias("median_negotiated"),
        F.hll_sketch_estimate(F.hll_sketch_agg("payer_name", 14)).cast("bigint").alias("n_payers"),
    )


def cash_price_comparison(prices: DataFrame, services: DataFrame, hospitals: DataFrame) -> DataFrame:
    """The core mart: each service at each hospital, with the service's descriptors.

    A hospital with several (name, version) pairs yields one row per pair.
    Both dimensions are small next to the prices; adaptive execution
    broadcasts them once their measured size is below the threshold.
    """
    return (
        prices.join(services, "service_key", "inner")
        .join(hospitals.select("hospital_id", "hospital_name"), "hospital_id", "inner")
        .select(*COMPARISON_COLUMNS)
    )


def price_variation(comparison: DataFrame) -> DataFrame:
    """Services priced in cash at two or more hospitals: spread ratio and spread.

    A zero minimum gives a NULL ratio but keeps the row.  Repeated comparison
    rows change nothing: hospitals are counted distinct.
    """
    priced = comparison.filter(F.col("cash_price").isNotNull())
    per_service = priced.groupBy("service_key").agg(
        F.any_value("billing_code").alias("billing_code"),
        F.any_value("canonical_description").alias("canonical_description"),
        F.any_value("setting").alias("setting"),
        F.count_distinct("hospital_id").cast("bigint").alias("n_hospitals"),
        F.min("cash_price").alias("min_cash_price"),
        F.max("cash_price").alias("max_cash_price"),
    )
    return (
        per_service.filter(F.col("n_hospitals") >= 2)
        .withColumn(
            "spread_ratio",
            round_half_away(
                F.when(F.col("min_cash_price") != 0, F.col("max_cash_price") / F.col("min_cash_price")), 2
            ),
        )
        .withColumn("absolute_spread", round_half_away(F.col("max_cash_price") - F.col("min_cash_price"), 2))
        .select(*VARIATION_COLUMNS)
    )


def order_variation(variation: DataFrame) -> DataFrame:
    """Presentation order: widest ratio first, NULL ratios last, then by key."""
    return variation.orderBy(F.col("spread_ratio").desc_nulls_last(), F.col("service_key").asc_nulls_last())


def cash_vs_negotiated(comparison: DataFrame) -> DataFrame:
    """Rows with both a cash price and a median rate: the difference and who wins.

    The difference is rounded to cents; the flag compares unrounded values
    and is strict, so equal prices give 0 and false.
    """
    both = comparison.filter(F.col("cash_price").isNotNull() & F.col("median_negotiated").isNotNull())
    return both.select(
        "service_key",
        "billing_code",
        "canonical_description",
        "hospital_name",
        "cash_price",
        "median_negotiated",
        round_half_away(F.col("cash_price") - F.col("median_negotiated"), 2).alias(
            "cash_minus_median_negotiated"
        ),
        (F.col("cash_price") < F.col("median_negotiated")).alias("cash_beats_insurance"),
    )


def order_cash_vs_negotiated(rows: DataFrame) -> DataFrame:
    """Presentation order: largest saving (most negative difference) first."""
    return rows.orderBy(
        F.col("cash_minus_median_negotiated").asc_nulls_last(),
        F.col("service_key").asc_nulls_last(),
        F.col("hospital_name").asc_nulls_last(),
    )


def services_priced_at(comparison: DataFrame, min_hospitals: int = 2) -> DataFrame:
    """Keys of services with a cash price at `min_hospitals` or more distinct hospitals."""
    return (
        comparison.filter(F.col("cash_price").isNotNull())
        .groupBy("service_key")
        .agg(F.count_distinct("hospital_id").alias("_n"))
        .filter(F.col("_n") >= min_hospitals)
        .select("service_key")
    )


def comparable_services(
    comparison: DataFrame,
    min_hospitals: int = 2,
    code_types: Sequence[str] = BILLING_CODE_TYPES,
) -> DataFrame:
    """Every comparison row, priced or not, of services that can be compared.

    A service qualifies when its type is a billing type and it has a cash
    price at `min_hospitals` or more hospitals.  The count is a window over
    each service's comparison rows (one per hospital identity), so the
    comparison is computed once, and the result stays partitioned by service
    for the summaries and rankings built on it.
    """
    per_service = Window.partitionBy("service_key")
    priced_at = F.size(F.collect_set(F.when(F.col("cash_price").isNotNull(), F.col("hospital_id"))).over(per_service))
    return (
        comparison.filter(F.col("billing_code_type").isin(*code_types))
        .withColumn("_priced_at", priced_at)
        .filter(F.col("_priced_at") >= min_hospitals)
        .select(*COMPARISON_COLUMNS)
    )
