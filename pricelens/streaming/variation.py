"""The cash-price variation mart kept current while staged rows arrive as a stream.

One streaming aggregation holds two kinds of groups: the highest cash price
per (service, hospital), and the row count per (code, type, description,
setting) that picks each service's descriptors.  Both are bounded by the
code vocabulary times the hospitals, not by the rows.  Every micro-batch
derives the mart from the complete state, so a service that reaches two
priced hospitals late appears, and nothing outlives the state that
supports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import service_key
from pricelens.operators import marts
from pricelens.operators.model import stage_charges
from pricelens.schema import CANONICAL_SCHEMA
from pricelens.streaming.sources import stream_table

GROUP_KEYS = ["kind", "k1", "k2", "k3", "k4"]


def variation_state(rows: DataFrame) -> DataFrame:
    """The two kinds of running groups over a stream of staged charge rows."""
    fact = stage_charges(rows).filter(F.col("billing_code").isNotNull())
    prices = fact.select(
        F.lit("price").alias("kind"),
        service_key().alias("k1"),
        F.col("hospital_id").alias("k2"),
        F.lit(None).cast("string").alias("k3"),
        F.lit(None).cast("string").alias("k4"),
        F.col("discounted_cash").alias("cash"),
    )
    pairs = fact.select(
        F.lit("pair").alias("kind"),
        F.col("billing_code").alias("k1"),
        F.col("billing_code_type").alias("k2"),
        F.col("description").alias("k3"),
        F.col("setting").alias("k4"),
        F.lit(None).cast("double").alias("cash"),
    )
    return prices.unionByName(pairs).groupBy(*GROUP_KEYS).agg(
        F.max("cash").alias("cash_price"), F.count(F.lit(1)).alias("n_rows")
    )


def variation_from_state(state: DataFrame) -> DataFrame:
    """price_variation from the complete state, with descriptors as dim_service picks them."""
    prices = state.filter(F.col("kind") == "price").select(
        F.col("k1").alias("service_key"), F.col("k2").alias("hospital_id"), "cash_price"
    )
    pairs = state.filter(F.col("kind") == "pair").select(
        F.col("k1").alias("billing_code"),
        F.col("k2").alias("billing_code_type"),
        F.col("k3").alias("description"),
        F.col("k4").alias("setting"),
        "n_rows",
    )
    best_first = Window.partitionBy("billing_code", "billing_code_type").orderBy(
        F.col("n_rows").desc(), F.col("description").asc_nulls_last(), F.col("setting").asc_nulls_last()
    )
    services = (
        pairs.withColumn("_pick", F.row_number().over(best_first))
        .filter(F.col("_pick") == 1)
        .select(
            service_key().alias("service_key"),
            "billing_code",
            "billing_code_type",
            F.col("description").alias("canonical_description"),
            "setting",
        )
    )
    comparison = prices.join(services, "service_key", "inner")
    return marts.price_variation(comparison)


def run_variation_stream(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Drive the stream over all available input, keeping `<out>/price_variation` current."""
    result = f"{out}/price_variation"

    def publish(batch: DataFrame, batch_id: int) -> None:
        variation_from_state(batch).write.mode("overwrite").parquet(result)

    query = (
        variation_state(rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return marts.order_variation(spark.read.parquet(result))


def price_variation_stream(spark: SparkSession, root: str) -> DataFrame:
    """price_variation of `<root>/standard_charges`, read as a stream of staged rows."""
    from pricelens.session import new_run_dir

    rows = stream_table(spark, f"{root}/standard_charges.parquet", CANONICAL_SCHEMA)
    return run_variation_stream(spark, rows, new_run_dir(spark, "price_variation_stream"))
