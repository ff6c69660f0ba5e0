"""What a patient pays under an insurance plan, for one service or a whole course of care."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.aggregates import middle, ranked
from pricelens.operators.marts import PRICE_KEYS

PLAN_KEYS = [*PRICE_KEYS, "payer_name", "plan_name"]


def plan_rates(charges: DataFrame) -> DataFrame:
    """Per service, hospital, payer and plan: the exact median rate, with the hospital's top cash price.

    A rate is the negotiated amount, else the negotiated percentage of the
    gross charge.  Charges without a payer make a group of their own, since
    they count towards the cash price; its payer, and any plan's rate, may be
    NULL.  `charges` are staged charges with their service key; they are read
    once and counted per rate before they shuffle.
    """
    rate = F.coalesce("negotiated_dollar", F.col("gross_charge") * F.col("negotiated_percentage") / 100)
    counts = charges.withColumn("rate", rate).groupBy(*PLAN_KEYS, "rate").agg(
        F.count("rate").alias("_n"), F.max("discounted_cash").alias("cash_price")
    )
    cash = F.max("cash_price").over(Window.partitionBy(*PRICE_KEYS))
    return ranked(counts.withColumn("cash_price", cash), PLAN_KEYS, "rate").groupBy(*PLAN_KEYS).agg(
        middle("rate").alias("plan_rate"), F.max("cash_price").alias("cash_price")
    )


def plan_price_comparison(charges: DataFrame) -> DataFrame:
    """Each hospital's rate for a service under a plan, its rank among hospitals, and whether cash is cheaper.

    Equal rates share a rank.  The flag is strict, and NULL without a cash price.
    """
    cheapest_first = Window.partitionBy("service_key", "payer_name", "plan_name").orderBy("plan_rate")
    return (
        plan_rates(charges)
        .filter(F.col("payer_name").isNotNull() & F.col("plan_rate").isNotNull())
        .select(
            "service_key", "payer_name", "plan_name", "hospital_id", "plan_rate", "cash_price",
            (F.col("cash_price") < F.col("plan_rate")).alias("cash_is_cheaper"),
            F.rank().over(cheapest_first).cast("bigint").alias("plan_rank"),
        )
    )


def care_plan_quotes(charges: DataFrame, services: Iterable[str]) -> DataFrame:
    """The total price of several services at every hospital that has a price for each of them.

    One row per hospital and way of paying: in cash (payer and plan NULL), or
    under a plan.  Order and repeats in `services` do not matter; an unknown
    service, or an empty list, gives no rows.
    """
    wanted = sorted(set(services))
    rates = plan_rates(charges.filter(F.col("service_key").isin(wanted)))
    insured = rates.filter(F.col("payer_name").isNotNull()).select(*PLAN_KEYS, F.col("plan_rate").alias("price"))
    nobody = F.lit(None).cast("string")
    cash = rates.groupBy(*PRICE_KEYS).agg(F.max("cash_price").alias("price")).select(
        *PRICE_KEYS, nobody.alias("payer_name"), nobody.alias("plan_name"), "price"
    )
    return (
        insured.unionByName(cash)
        .filter(F.col("price").isNotNull())
        .groupBy("hospital_id", "payer_name", "plan_name")
        .agg(F.sum("price").alias("total_price"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == len(wanted))
        .drop("_n")
    )
