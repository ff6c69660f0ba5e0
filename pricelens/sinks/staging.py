"""The staged charge table: twenty fixed columns, partitioned by hospital."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA


class SchemaMismatch(ValueError):
    """Records do not have exactly the twenty canonical columns and types."""


def enforce_canonical(charges: DataFrame) -> DataFrame:
    """The records in canonical column order; fails on other columns or types."""
    have = {f.name: f.dataType for f in charges.schema.fields}
    want = {f.name: f.dataType for f in CANONICAL_SCHEMA.fields}
    if have != want:
        extra = sorted(set(have) - set(want))
        missing = sorted(set(want) - set(have))
        wrong = sorted(c for c in set(have) & set(want) if have[c] != want[c])
        raise SchemaMismatch(f"extra columns {extra}, missing {missing}, wrong types {wrong}")
    return charges.select(*CANONICAL_COLUMNS)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staged table with hospital_id first again.

    The explicit schema keeps partition values as text, so an id such as
    '00123' is not read back as a number.
    """
    return spark.read.schema(CANONICAL_SCHEMA).parquet(path).select(*CANONICAL_COLUMNS)


# Upper bound on rows per staged file, so a very large hospital's folder holds many files.
MAX_ROWS_PER_FILE = 5_000_000


def clustered_by_hospital(charges: DataFrame) -> DataFrame:
    """Range-partition rows by hospital, then description, before a partitioned write.

    Each task then writes the folders of a few hospitals instead of one file
    per hospital it happens to hold, and a hospital with a large share of
    the rows is split over several tasks by its descriptions rather than
    landing in one.
    """
    return charges.repartitionByRange(F.col("hospital_id"), F.col("description"))


def write_staging(charges: DataFrame, path: str) -> None:
    """Replace the whole staged table with these records, one folder per hospital."""
    (
        clustered_by_hospital(enforce_canonical(charges))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy("hospital_id")
        .parquet(path)
    )


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_hospital(spark: SparkSession, charges: DataFrame, path: str, hospital: str) -> None:
    """Replace only `hospital`'s partition of the staged table at `path`.

    Other hospitals' folders are not read or touched.  The partition is
    replaced even when `charges` has no rows for it, through a static
    INSERT OVERWRITE on a transient external table over the same folder.
    """
    rows = enforce_canonical(charges).filter(F.col("hospital_id") == F.lit(hospital))
    table = f"pricelens_staging_{uuid.uuid4().hex}"
    view = f"{table}_rows"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CANONICAL_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE `{table}` ({columns}) USING parquet PARTITIONED BY (hospital_id) LOCATION {_sql_text(path)}"
    )
    try:
        spark.sql(f"ALTER TABLE `{table}` RECOVER PARTITIONS")
        rows.drop("hospital_id").createOrReplaceTempView(view)
        data_columns = ", ".join(f"`{c}`" for c in CANONICAL_COLUMNS[1:])
        spark.sql(
            f"INSERT OVERWRITE TABLE `{table}` PARTITION (hospital_id = {_sql_text(hospital)}) "
            f"SELECT {data_columns} FROM `{view}`"
        )
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS `{table}`")
