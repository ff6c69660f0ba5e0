"""Site exports: each data set as one JSON array of objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_json_array(df: DataFrame, path: str) -> None:
    """Write `df` as a single JSON array, one object per row, nulls explicit.

    Rows become JSON text in parallel; only the final file is written by one
    task, which streams the rows and never holds them together.  The closing
    bracket is a second branch over the same shuffle, so the input is
    computed once.  Dates are written as YYYY-MM-DD text.
    """
    objects = df.select(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("j")
    ).repartition(1)
    numbered = objects.select(F.monotonically_increasing_id().alias("_i"), "j")
    body = numbered.select(
        F.when(F.col("_i") == 0, F.concat(F.lit("["), F.col("j"))).otherwise(F.concat(F.lit(","), F.col("j"))).alias(
            "value"
        )
    )
    closing = objects.agg(F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") == 0, F.lit("[]")).otherwise(F.lit("]")).alias("value")
    )
    body.unionByName(closing).coalesce(1).write.mode("overwrite").text(path)
