"""The scorecard as one CSV file with a header line, sorted by hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.schema import SCORECARD_COLUMNS, SCORECARD_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
}


def write_scorecard(scorecard: DataFrame, path: str) -> None:
    """One part file: the scorecard has one row per hospital identity, so one
    writer task is enough, and sorting inside it orders the whole file."""
    (
        scorecard.select(*SCORECARD_COLUMNS)
        .repartition(1)
        .sortWithinPartitions("hospital_id")
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )


def read_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """A written scorecard with explicit types; an empty field reads as NULL."""
    return spark.read.schema(SCORECARD_SCHEMA).options(header="true", nullValue="", escape='"', multiLine="true").csv(path)
