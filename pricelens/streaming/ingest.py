"""Staging kept current while price files land, one micro-batch of listings at a time.

The stream carries raw folder listings (mrf_files rows) in landing order.
Each micro-batch appends its listings to a landed table, partitioned by
batch id, then compares each hospital's choice among everything landed up
to this batch with its choice up to the previous one.  Hospitals whose
chosen file changed get their staged partition replaced as a whole from the
new file; nothing else is touched.  A late file of an older snapshot never
wins over a newer snapshot, and a larger file in the newest snapshot does.

Replaying a batch after a failure rewrites the same landed partition and
the same staged partitions, so restarts neither lose nor repeat files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from pricelens.operators import ingest
from pricelens.operators.ingest import RawSources
from pricelens.plans.ingest import raw_sources, staged_rows
from pricelens.schema import CANONICAL_SCHEMA
from pricelens.session import new_run_dir, written
from pricelens.sinks import staging as staging_sink
from pricelens.sources.files import latest_snapshot
from pricelens.sources.tables import load_table
from pricelens.streaming.sources import stream_table

log = logging.getLogger(__name__)

LISTING_COLUMNS = ["file_id", "hospital_id", "snapshot", "path", "name", "length", "head", "landed_at"]


def chosen_files(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered hospital, the file a run would read among `landed`."""
    return latest_snapshot(landed).join(registry.select("hospital_id"), "hospital_id", "left_semi").select(
        "hospital_id", "file_id"
    )


def apply_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, sources: RawSources, landed_path: str, staging: str
) -> None:
    """Record one batch of landed files and restage the hospitals whose choice moved."""
    (
        batch.select(*LISTING_COLUMNS)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(landed_path)
    )
    landed = spark.read.parquet(landed_path)
    now = chosen_files(landed.filter(F.col("batch_id") <= batch_id), sources.registry)
    before = chosen_files(landed.filter(F.col("batch_id") < batch_id), sources.registry)
    moved = now.join(before, ["hospital_id", "file_id"], "left_anti")
    hospitals = [r.hospital_id for r in moved.select("hospital_id").collect()]
    if not hospitals:
        return
    current = RawSources(
        registry=sources.registry.filter(F.col("hospital_id").isin(hospitals)),
        files=landed.filter(F.col("batch_id") <= batch_id).drop("batch_id"),
        csv_records=sources.csv_records,
        json_roots=sources.json_roots,
        json_items=sources.json_items,
    )
    rows = written(staged_rows(current), "changed-hospitals")
    for line in ingest.unreadable_files(current).collect():
        log.warning("unreadable price file %s (%s): %s", line.path, line.hospital_id, line.reason)
    (
        staging_sink.clustered_by_hospital(staging_sink.enforce_canonical(rows))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", staging_sink.MAX_ROWS_PER_FILE)
        .partitionBy("hospital_id")
        .parquet(staging)
    )
    fresh = {r.hospital_id for r in rows.select("hospital_id").distinct().collect()}
    emptied = before.select("hospital_id").filter(F.col("hospital_id").isin([h for h in hospitals if h not in fresh]))
    for line in emptied.collect():
        if not staging_sink.read_staging(spark, staging).filter(F.col("hospital_id") == line.hospital_id).isEmpty():
            staging_sink.write_hospital(spark, rows.limit(0), staging, line.hospital_id)


def run_ingest_stream(spark: SparkSession, listings: DataFrame, sources: RawSources, out: str) -> DataFrame:
    """Process every available landed listing; returns the staged table as it stands."""
    staging = f"{out}/staging"
    landed_path = f"{out}/landed"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, sources, landed_path, staging)

    query = (
        listings.writeStream.option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return staging_sink.read_staging(spark, staging)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CANONICAL_SCHEMA)


def ingest_new_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stage the price files listed in `<root>/mrf_files`, read as a stream of landings."""
    listings = stream_table(spark, f"{root}/mrf_files.parquet", load_table(spark, root, "mrf_files").schema)
    return run_ingest_stream(spark, listings, raw_sources(spark, root), new_run_dir(spark, "ingest_new_files_stream"))
