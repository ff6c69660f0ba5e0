"""Streaming reads of a table's Parquet files, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int = 1000) -> DataFrame:
    """The table at `path`, one file or a folder of part files, as an append-only stream.

    New files are picked up in modification order, at most `max_files` in
    one micro-batch.
    """
    # Only a pattern may name a single file; this one matches just the path.
    path = path.rstrip("/")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(f"{path[:-1]}[{path[-1]}]")
