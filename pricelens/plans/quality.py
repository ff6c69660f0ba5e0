"""Jobs that score publishers and check the modelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import checks, matching, model, scorecard
from pricelens.plans.modelled import star
from pricelens.sources.tables import Tables


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Which hospitals publish usable data, per hospital file identity."""
    return scorecard.quality_scorecard(Tables(spark, root).standard_charges)


def quality_scorecard_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard whose procedure-code coverage is a share of all rows."""
    return scorecard.quality_scorecard(Tables(spark, root).standard_charges, all_rows=True)


def approx_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard with approximate distinct counts, for very large staged tables."""
    return scorecard.approx_quality_scorecard(Tables(spark, root).standard_charges)


def hospital_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hospital quality table: dimension rows with their scorecard metrics."""
    s = star(spark, root)
    return scorecard.hospital_profile(s.hospitals, s.scorecard)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Not-null checks on the staging view and both dimension keys."""
    s = star(spark, root)
    return checks.check_not_null(s.staged, s.hospitals, s.services)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness checks on both dimension keys: repeated values with counts."""
    s = star(spark, root)
    return checks.check_unique(s.hospitals, s.services)


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact hospital ids missing from the hospital dimension."""
    s = star(spark, root)
    return checks.check_relationship(s.fact, s.hospitals)


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose gross charge is below zero (warning level)."""
    return checks.check_range(star(spark, root).fact)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One status line for each of the eight declared data checks."""
    s = star(spark, root)
    return checks.quality_report(s.staged, s.hospitals, s.services)


def service_description_ties(spark: SparkSession, root: str) -> DataFrame:
    """Services whose canonical description is a tie between several pairs."""
    return checks.service_description_ties(model.description_pair_counts(star(spark, root).staged))


def stale_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals whose price file is more than a year older than the newest one published."""
    return scorecard.stale_publishers(star(spark, root).hospitals)


def uncoded_item_matches(spark: SparkSession, root: str) -> DataFrame:
    """Billing codes suggested for items published without one, from services described alike."""
    return matching.uncoded_item_matches(star(spark, root).staged)
