"""Modelling run: dimensions and fact as views, the three marts as tables, then checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import checks, marts
from pricelens.operators.star import StarSchema
from pricelens.session import new_run_dir
from pricelens.sources.tables import Tables

log = logging.getLogger(__name__)


class DataCheckError(RuntimeError):
    """An error-level data check failed; the marts were written, the run fails."""


@dataclass
class MartTables:
    comparison: DataFrame
    variation: DataFrame
    cash_vs_negotiated: DataFrame
    report: DataFrame


def register_views(star: StarSchema) -> None:
    """The staging view, dimensions and fact stay views, recomputed on use."""
    star.staged.createOrReplaceTempView("stg_standard_charges")
    star.services.createOrReplaceTempView("dim_service")
    star.hospitals.createOrReplaceTempView("dim_hospital")
    star.fact.createOrReplaceTempView("fct_standard_charges")


def build_marts_to(spark: SparkSession, charges: DataFrame, out: str, fail_on_error: bool = True) -> MartTables:
    """Full refresh of the three marts under `out`, then the eight data checks.

    The comparison mart is written once and read back, so variation and cash
    versus negotiated do not recompute the median.  The check report is
    written beside the marts; an error-level failure raises DataCheckError
    after everything is written, a failing range check only warns.
    """
    star = StarSchema(charges)
    register_views(star)
    star.comparison.write.mode("overwrite").parquet(f"{out}/mart_cash_price_comparison")
    comparison = spark.read.parquet(f"{out}/mart_cash_price_comparison")
    marts.price_variation(comparison).write.mode("overwrite").parquet(f"{out}/mart_price_variation")
    marts.cash_vs_negotiated(comparison).write.mode("overwrite").parquet(f"{out}/mart_cash_vs_negotiated")
    checks.quality_report(star.staged, star.hospitals, star.services).write.mode("overwrite").parquet(
        f"{out}/quality_report"
    )
    tables = MartTables(
        comparison=comparison,
        variation=marts.order_variation(spark.read.parquet(f"{out}/mart_price_variation")),
        cash_vs_negotiated=marts.order_cash_vs_negotiated(spark.read.parquet(f"{out}/mart_cash_vs_negotiated")),
        report=spark.read.parquet(f"{out}/quality_report"),
    )
    failed = tables.report.filter(F.col("status") != "pass").collect()
    for line in failed:
        log.warning("data check %s: %s failures (%s)", line.test, line.failures, line.status)
    errors = [line.test for line in failed if line.status == "fail"]
    if errors and fail_on_error:
        raise DataCheckError(f"error-level checks failed: {', '.join(errors)}")
    return tables


def build_marts(spark: SparkSession, root: str, fail_on_error: bool = True) -> DataFrame:
    """Build the marts from `<root>/standard_charges`; returns the comparison mart."""
    out = new_run_dir(spark, "build_marts")
    return build_marts_to(spark, Tables(spark, root).standard_charges, out, fail_on_error).comparison
