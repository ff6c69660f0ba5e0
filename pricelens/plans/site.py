"""Jobs behind the comparison site: service cards, rankings, search and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import insights
from pricelens.plans.modelled import star


def service_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per comparable service with its hospitals nested and its spread."""
    return star(spark, root).summary


def rank_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """Within each comparable service, hospitals ranked by cash price."""
    return star(spark, root).ranks


def featured_services(spark: SparkSession, root: str) -> DataFrame:
    """The six comparable services with the widest spread, shown before a search."""
    return insights.featured_services(star(spark, root).summary)


def search_services(spark: SparkSession, root: str, q: str = "") -> DataFrame:
    """Comparable services whose description or code contains `q`."""
    return insights.search_services(star(spark, root).summary, q)


def service_comparison_cards(spark: SparkSession, root: str, q: str = "") -> DataFrame:
    """Ranked hospital prices for each service a search for `q` returns."""
    s = star(spark, root)
    return insights.service_comparison_cards(s.summary, s.ranks, q)


def top_variation(spark: SparkSession, root: str) -> DataFrame:
    """The ten services with the highest rounded cash-price spread ratio."""
    return insights.top_variation(star(spark, root).variation)


def top_cash_savings(spark: SparkSession, root: str) -> DataFrame:
    """The ten service and hospital pairs where cash saves most."""
    return insights.top_cash_savings(star(spark, root).cash_vs_negotiated)


def cash_win_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many service and hospital pairs favour cash, out of how many."""
    return insights.cash_win_counts(star(spark, root).cash_vs_negotiated)
