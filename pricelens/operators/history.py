"""What changed between the price files that a hospital published one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators import ingest, marts, model
from pricelens.operators.ingest import RawSources
from pricelens.session import written
from pricelens.sources.files import detect_format, largest_per_snapshot


def every_snapshot(sources: RawSources) -> RawSources:
    """The same sources with each registered hospital's price file of every snapshot chosen."""
    files = largest_per_snapshot(sources.files).join(sources.registry.select("hospital_id"), "hospital_id", "left_semi")
    return sources.choosing(files.join(detect_format(sources.files), "file_id").select("hospital_id", "file_id", "path", "format", "snapshot"))


def price_changes(sources: RawSources) -> DataFrame:
    """Per hospital, snapshot and service: added, removed or kept since the last readable snapshot, with both cash prices.

    Unreadable files are passed over, so the snapshot after one is compared
    with the snapshot before it.  A hospital's oldest file gives no rows.  All
    files are read in one pass and priced together, each by itself.
    """
    history = every_snapshot(sources)
    charges = ingest.usable_charges(ingest.canonicalize(ingest.union_charges(history)))
    unreadable = written(ingest.unreadable_files(history), "unreadable-files")
    by_file = model.fact_charges(model.stage_charges(charges.withColumn("hospital_id", F.col("file_id").cast("string"))))
    prices = written(marts.service_hospital_prices(by_file).select(F.col("hospital_id").cast("long").alias("file_id"), "service_key", "cash_price"), "file-prices")

    in_order = Window.partitionBy("hospital_id").orderBy("snapshot")
    readable = history.chosen().join(unreadable.select("file_id"), "file_id", "left_anti")
    steps = readable.select(
        "hospital_id", "snapshot", "file_id",
        F.lag("snapshot").over(in_order).alias("previous_snapshot"), F.lag("file_id").over(in_order).alias("previous_file"),
    ).where("previous_file is not null")
    keys = ["hospital_id", "snapshot", "previous_snapshot", "service_key"]
    later = steps.join(prices, "file_id").select(*keys, "cash_price", F.lit(True).alias("_later"))
    earlier = steps.drop("file_id").withColumnRenamed("previous_file", "file_id").join(prices, "file_id").select(
        *keys, F.col("cash_price").alias("previous_cash_price"), F.lit(True).alias("_earlier")
    )
    status = F.when(F.col("_earlier").isNull(), "added").when(F.col("_later").isNull(), "removed").otherwise("kept")
    return later.join(earlier, keys, "full").select(
        *keys, status.alias("status"), "previous_cash_price", "cash_price", (F.col("cash_price") - F.col("previous_cash_price")).alias("cash_change")
    )
