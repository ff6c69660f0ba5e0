"""Site exports: the comparable-services data set, or all four older data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import marts, scorecard
from pricelens.operators.star import StarSchema
from pricelens.session import new_run_dir
from pricelens.sinks import scorecard as scorecard_sink
from pricelens.sinks.export import export_json_array
from pricelens.sources.tables import Tables


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a Parquet table and return the table, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_site_data_to(charges: DataFrame, out: str) -> DataFrame:
    """Write the comparable services as `<out>/comparison`, one JSON array.

    The rows are computed once into `<out>/tables/comparison`; the JSON file
    and the returned DataFrame both read that table.
    """
    comparable = materialise(StarSchema(charges).comparable, f"{out}/tables/comparison")
    export_json_array(comparable, f"{out}/comparison")
    return comparable


def export_site_data(spark: SparkSession, root: str) -> DataFrame:
    """The data set the public comparison page loads, from the staged charges."""
    return export_site_data_to(Tables(spark, root).standard_charges, new_run_dir(spark, "export_site_data"))


def export_all_marts_to(spark: SparkSession, charges: DataFrame, out: str) -> DataFrame:
    """Comparison, variation, cash versus negotiated and hospitals, unfiltered.

    The hospitals set joins each dimension row with the scorecard as read
    back from its written CSV, as the site reads it.
    """
    star = StarSchema(charges)
    scorecard_sink.write_scorecard(star.scorecard, f"{out}/quality_scorecard")
    written = scorecard_sink.read_scorecard(spark, f"{out}/quality_scorecard")
    hospitals = materialise(scorecard.hospital_profile(star.hospitals, written), f"{out}/tables/hospitals")
    comparison = materialise(star.comparison, f"{out}/tables/comparison")
    export_json_array(comparison, f"{out}/comparison")
    export_json_array(marts.price_variation(comparison), f"{out}/variation")
    export_json_array(marts.cash_vs_negotiated(comparison), f"{out}/cash_vs_negotiated")
    export_json_array(hospitals, f"{out}/hospitals")
    return hospitals


def export_all_marts(spark: SparkSession, root: str) -> DataFrame:
    """Older export variant: all four site data sets from the staged charges."""
    return export_all_marts_to(spark, Tables(spark, root).standard_charges, new_run_dir(spark, "export_all_marts"))
