"""The whole monthly run: discover, land, ingest, model, check and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import ingest
from pricelens.plans.export import export_site_data_to
from pricelens.plans.ingest import raw_sources
from pricelens.plans.modelling import build_marts_to
from pricelens.plans.refresh import RefreshOutputs, refresh_staging_to, with_downloads
from pricelens.session import new_run_dir
from pricelens.sources.discovery import discover_price_files
from pricelens.sources.tables import Tables


def monthly_refresh_to(spark: SparkSession, root: str, out: str, fail_on_error: bool = True) -> DataFrame:
    """Run every step for the tables in `root`, writing below `out`.

    A hospital's newest price file counts, whether it was listed before or
    landed in this run.
    Returns one line per registered hospital: where its price file was found,
    whether it loaded, and how many rows were staged.
    """
    t = Tables(spark, root)
    urls = discover_price_files(t.hospital_registry, t.pointer_pages)
    urls.write.mode("overwrite").parquet(f"{out}/reports/discovered_urls")
    sources = with_downloads(spark, raw_sources(spark, root), t.mrf_payloads, out)
    staged = refresh_staging_to(
        spark, sources, RefreshOutputs(f"{out}/staging", f"{out}/quality_scorecard", f"{out}/reports")
    )
    build_marts_to(spark, staged, f"{out}/marts", fail_on_error)
    export_site_data_to(staged, f"{out}/site")
    charges, unreadable = (spark.read.parquet(f"{out}/reports/{name}") for name in ("canonical_records", "unreadable_files"))
    report = ingest.ingest_run_report(sources, charges, unreadable)
    report.write.mode("overwrite").parquet(f"{out}/reports/ingest_run_report")
    summary = spark.read.parquet(f"{out}/reports/ingest_run_report").join(
        spark.read.parquet(f"{out}/reports/discovered_urls"), "hospital_id", "left"
    )
    return summary.select(
        "hospital_id", "mrf_url", F.col("source").alias("url_source"), "status", "path", "format",
        "n_parsed", "n_rejected", "n_staged",
    )


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The monthly run over the tables in `root`, in a fresh run folder."""
    return monthly_refresh_to(spark, root, new_run_dir(spark, "monthly_refresh"))
