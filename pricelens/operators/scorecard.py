"""Publisher quality scorecard: row counts, field coverage and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import round_half_away
from pricelens.schema import PROCEDURE_CODE_TYPES, SCORECARD_COLUMNS

IDENTITY = ["hospital_id", "hospital_name", "mrf_version"]

PROFILE_COLUMNS = [
    "hospital_id", "hospital_name", "mrf_version", "mrf_last_updated", "total_rows",
    "pct_cash_price_present", "pct_gross_present", "pct_negotiated_dollar_present",
    "pct_rows_with_cpt", "distinct_services", "distinct_payers",
]


def procedure_flag(procedure_types: Sequence[str] = PROCEDURE_CODE_TYPES) -> Column:
    """Three-valued: true if either type is a procedure type, NULL if unknown.

    A NULL type is unknown, so (RC, NULL) is NULL rather than false and
    leaves the average's denominator.
    """
    return F.col("code_1_type").isin(*procedure_types) | F.col("code_2_type").isin(*procedure_types)


def procedure_flag_all_rows(procedure_types: Sequence[str] = PROCEDURE_CODE_TYPES) -> Column:
    """Two-valued: a NULL type counts as not a procedure type."""
    return F.coalesce(procedure_flag(procedure_types), F.lit(False))


def percent(share: Column) -> Column:
    """100 times a share, to one decimal."""
    return round_half_away(share * 100.0, 1)


def present(c: str) -> Column:
    return F.col(c).isNotNull().cast("int")


def quality_scorecard(
    charges: DataFrame,
    procedure_types: Sequence[str] = PROCEDURE_CODE_TYPES,
    all_rows: bool = False,
) -> DataFrame:
    """One row per (hospital_id, hospital_name, mrf_version), NULL a value.

    pct_rows_with_cpt is by default the mean of a three-valued flag over rows
    where it is known; with `all_rows` it is a share of every row.  Distinct
    counts treat NULL as one value.
    """
    flag = procedure_flag_all_rows(procedure_types) if all_rows else procedure_flag(procedure_types)
    return charges.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        percent(F.avg(present("discounted_cash"))).alias("pct_cash_price_present"),
        percent(F.avg(present("gross_charge"))).alias("pct_gross_present"),
        percent(F.avg(present("negotiated_dollar"))).alias("pct_negotiated_dollar_present"),
        percent(F.avg(flag.cast("int"))).alias("pct_rows_with_cpt"),
        F.count_distinct(F.struct("description")).cast("bigint").alias("distinct_services"),
        F.count_distinct(F.struct("payer_name")).cast("bigint").alias("distinct_payers"),
    ).select(*SCORECARD_COLUMNS)


def approx_distinct_with_null(c: str, lg_buckets: int = 14) -> Column:
    """Approximate distinct count that, like the exact one, counts NULL as a value."""
    return (F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_buckets)) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")


def approx_quality_scorecard(
    charges: DataFrame, procedure_types: Sequence[str] = PROCEDURE_CODE_TYPES
) -> DataFrame:
    """The scorecard with HyperLogLog distinct counts: one bounded sketch per group."""
    return charges.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        percent(F.avg(present("discounted_cash"))).alias("pct_cash_price_present"),
        percent(F.avg(present("gross_charge"))).alias("pct_gross_present"),
        percent(F.avg(present("negotiated_dollar"))).alias("pct_negotiated_dollar_present"),
        percent(F.avg(procedure_flag(procedure_types).cast("int"))).alias("pct_rows_with_cpt"),
        approx_distinct_with_null("description").alias("distinct_services"),
        approx_distinct_with_null("payer_name").alias("distinct_payers"),
    ).select(*SCORECARD_COLUMNS)


def hospital_profile(hospitals: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Each dim_hospital row joined to each scorecard row of the same hospital_id."""
    metrics = scorecard.drop("hospital_name", "mrf_version")
    return hospitals.join(metrics, "hospital_id", "inner").select(*PROFILE_COLUMNS)


def stale_publishers(hospitals: DataFrame, max_days: int = 365) -> DataFrame:
    """Hospitals whose newest update date lags the newest in the data by more than `max_days`.

    Hospitals with no parsable update date are listed with NULL lag.
    """
    latest = hospitals.groupBy("hospital_id").agg(F.max("mrf_last_updated").alias("mrf_last_updated"))
    newest = latest.agg(F.max("mrf_last_updated")).scalar()
    behind = F.datediff(newest, F.col("mrf_last_updated"))
    return latest.select("hospital_id", "mrf_last_updated", behind.alias("days_behind")).filter(
        F.col("days_behind").isNull() | (F.col("days_behind") > max_days)
    )
