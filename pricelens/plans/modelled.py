"""Jobs over the staged charge table: staging view, dimensions, fact and marts.

Each job takes a SparkSession and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import marts, plans
from pricelens.operators.star import StarSchema
from pricelens.sources.tables import Tables


def star(spark: SparkSession, root: str) -> StarSchema:
    """The modelled chain over `<root>/standard_charges.parquet`."""
    return StarSchema(Tables(spark, root).standard_charges)


def stage_charges(spark: SparkSession, root: str) -> DataFrame:
    """Staging view: billing code and type chosen, update text parsed to a date."""
    return star(spark, root).staged


def dim_service(spark: SparkSession, root: str) -> DataFrame:
    """Service dimension: one row per billing code and type, most common descriptors."""
    return star(spark, root).services


def dim_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Hospital dimension: name and version pairs with the latest update date."""
    return star(spark, root).hospitals


def fact_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charge fact: staged rows with a billing code and their service key."""
    return star(spark, root).fact


def service_hospital_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per service and hospital: top gross and cash, negotiated range and median."""
    return star(spark, root).prices


def approx_service_hospital_prices(spark: SparkSession, root: str) -> DataFrame:
    """As service_hospital_prices with sketch median and payer count, for huge tables."""
    return marts.approx_service_hospital_prices(star(spark, root).fact)


def cash_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Core mart: each service at each hospital, cash against negotiated rates."""
    return star(spark, root).comparison


def price_variation(spark: SparkSession, root: str) -> DataFrame:
    """Which services vary most in cash price between hospitals."""
    return marts.order_variation(star(spark, root).variation)


def cash_vs_negotiated(spark: SparkSession, root: str) -> DataFrame:
    """Where paying cash beats the median insured rate."""
    return marts.order_cash_vs_negotiated(star(spark, root).cash_vs_negotiated)


def comparable_services(spark: SparkSession, root: str) -> DataFrame:
    """Comparison rows of services priced in cash at two or more hospitals."""
    return star(spark, root).comparable


def payer_rate_spread(spark: SparkSession, root: str) -> DataFrame:
    """Which insurers pay most unevenly for the same service across hospitals."""
    from pricelens.operators.indices import payer_rate_spread as spread

    return spread(star(spark, root).fact)


def hospital_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Each hospital's typical cash price relative to other hospitals, as one number."""
    from pricelens.operators.indices import hospital_price_index as index

    return index(star(spark, root).prices)


def rate_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Negotiated rates far from the usual rate for the same service at the same hospital."""
    from pricelens.operators.indices import rate_outliers as outliers

    return outliers(star(spark, root).fact)




def plan_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """What each hospital charges for a service under each insurance plan, and whether cash is cheaper."""
    return plans.plan_price_comparison(star(spark, root).coded)


def care_plan_quotes(spark: SparkSession, root: str, services: Iterable[str]) -> DataFrame:
    """Total price of the listed services at every hospital that offers all of them, in cash and per plan."""
    return plans.care_plan_quotes(star(spark, root).coded, services)
