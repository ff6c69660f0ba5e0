"""The quality scorecard kept current while staged rows arrive as a stream.

Counts and coverage are sums, so they add up batch by batch.  Distinct
descriptions and payers become sums too: a streaming de-duplication emits a
(hospital identity, value) pair only the first time it is seen, and the
aggregation counts those first sightings.  The state lives in the query's
checkpoint, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import round_half_away
from pricelens.operators.scorecard import IDENTITY, procedure_flag
from pricelens.schema import CANONICAL_SCHEMA, SCORECARD_COLUMNS
from pricelens.streaming.sources import stream_table

COUNTERS = ["n", "cash", "gross", "negotiated", "flag_known", "flag_true", "descriptions", "payers"]


def _counters(df: DataFrame, **values) -> DataFrame:
    """The identity columns plus every counter: the given ones, 0 for the rest."""
    cols = [values.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTERS]
    return df.select(*IDENTITY, *cols)


def scorecard_counters(rows: DataFrame) -> DataFrame:
    """Running sums per hospital identity from a stream of staged rows."""
    flag = procedure_flag()
    per_row = _counters(
        rows,
        n=F.lit(1),
        cash=F.col("discounted_cash").isNotNull().cast("int"),
        gross=F.col("gross_charge").isNotNull().cast("int"),
        negotiated=F.col("negotiated_dollar").isNotNull().cast("int"),
        flag_known=flag.isNotNull().cast("int"),
        flag_true=F.coalesce(flag, F.lit(False)).cast("int"),
    )
    first_descriptions = _counters(rows.dropDuplicates(IDENTITY + ["description"]), descriptions=F.lit(1))
    first_payers = _counters(rows.dropDuplicates(IDENTITY + ["payer_name"]), payers=F.lit(1))
    events = per_row.unionByName(first_descriptions).unionByName(first_payers)
    return events.groupBy(*IDENTITY).agg(*[F.sum(c).alias(c) for c in COUNTERS])


def scorecard_from_counters(counters: DataFrame) -> DataFrame:
    """The scorecard columns, computed exactly as the batch scorecard does."""

    def pct(part: str, whole: str):
        share = F.when(F.col(whole) > 0, F.col(part).cast("double") / F.col(whole).cast("double"))
        return round_half_away(share * 100.0, 1)

    return counters.select(
        *IDENTITY,
        F.col("n").cast("bigint").alias("total_rows"),
        pct("cash", "n").alias("pct_cash_price_present"),
        pct("gross", "n").alias("pct_gross_present"),
        pct("negotiated", "n").alias("pct_negotiated_dollar_present"),
        pct("flag_true", "flag_known").alias("pct_rows_with_cpt"),
        F.col("descriptions").cast("bigint").alias("distinct_services"),
        F.col("payers").cast("bigint").alias("distinct_payers"),
    ).select(*SCORECARD_COLUMNS)


def run_scorecard_stream(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Drive the stream over all available input, keeping `<out>/scorecard` current.

    Each micro-batch rewrites the whole (small) scorecard from the state's
    complete output, so replaying a batch after a failure writes the same
    table.  Returns the scorecard as last written.
    """
    result = f"{out}/scorecard"

    def publish(batch: DataFrame, batch_id: int) -> None:
        scorecard_from_counters(batch).write.mode("overwrite").parquet(result)

    query = (
        scorecard_counters(rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(result)


def scorecard_stream(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard of `<root>/standard_charges`, read as a stream of staged rows."""
    from pricelens.session import new_run_dir

    rows = stream_table(spark, f"{root}/standard_charges.parquet", CANONICAL_SCHEMA)
    return run_scorecard_stream(spark, rows, new_run_dir(spark, "scorecard_stream"))
