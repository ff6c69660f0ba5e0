"""Jobs that write and read back the staged table and the scorecard file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import scorecard
from pricelens.schema import CANONICAL_COLUMNS
from pricelens.session import new_run_dir
from pricelens.sinks import scorecard as scorecard_sink
from pricelens.sinks import staging as staging_sink
from pricelens.sources.tables import Tables


def write_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stage `<root>/standard_charges` as a hospital-partitioned table; read it back."""
    path = f"{new_run_dir(spark, 'write_staging')}/staging"
    staging_sink.write_staging(Tables(spark, root).standard_charges, path)
    return staging_sink.read_staging(spark, path)


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staged table as stored, in canonical column order."""
    return Tables(spark, root).standard_charges.select(*CANONICAL_COLUMNS)


def write_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Write the scorecard of the staged charges as one sorted CSV file."""
    card = scorecard.quality_scorecard(Tables(spark, root).standard_charges)
    scorecard_sink.write_scorecard(card, f"{new_run_dir(spark, 'write_scorecard')}/quality_scorecard")
    return card


def read_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Write the scorecard CSV, then read it back with explicit column types."""
    path = f"{new_run_dir(spark, 'read_scorecard')}/quality_scorecard"
    scorecard_sink.write_scorecard(scorecard.quality_scorecard(Tables(spark, root).standard_charges), path)
    return scorecard_sink.read_scorecard(spark, path)
