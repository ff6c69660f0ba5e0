"""Monthly ingest: from the raw listing and file contents to staging and scorecard."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import ingest, scorecard
from pricelens.operators.ingest import RawSources
from pricelens.plans.ingest import raw_sources, staged_rows
from pricelens.plans.modelling import build_marts_to
from pricelens.schema import CANONICAL_COLUMNS
from pricelens.session import new_run_dir, written
from pricelens.sinks import scorecard as scorecard_sink
from pricelens.sinks import staging as staging_sink
from pricelens.sources.files import hospitals_without_files, registered, validate_selection
from pricelens.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass
class RefreshOutputs:
    """Where one ingest run wrote its tables and reports."""

    staging: str
    scorecard: str
    reports: str


def refresh_staging_to(spark: SparkSession, sources: RawSources, out: RefreshOutputs) -> DataFrame:
    """Replace the whole staging table and scorecard from the newest price files.

    Fails when no registered hospital has a file.  Unreadable files and the
    canonical records of the others are written to the run's report folder;
    the reports and the staged table read those tables.  A rerun
    after a stop rewrites the same rows, since staging is replaced, not
    appended.
    """

    def report(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out.reports}/{name}")
        return spark.read.schema(table.schema).parquet(f"{out.reports}/{name}")

    validate_selection(sources.registry, sources.files)
    report(hospitals_without_files(sources.registry, sources.files), "hospitals_without_files")
    charges = report(ingest.canonicalize(ingest.union_charges(sources)), "canonical_records")
    report(ingest.unreadable_files(sources), "unreadable_files")
    report(ingest.rejected_counts(charges), "rejected_counts")
    staging_sink.write_staging(ingest.usable_charges(charges).select(*CANONICAL_COLUMNS), out.staging)
    staged = staging_sink.read_staging(spark, out.staging)
    scorecard_sink.write_scorecard(scorecard.quality_scorecard(staged), out.scorecard)
    return staged


def refresh_staging(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every registered hospital's newest file into a fresh staging table."""
    run = new_run_dir(spark, "refresh_staging")
    out = RefreshOutputs(f"{run}/staging", f"{run}/quality_scorecard", f"{run}/reports")
    return refresh_staging_to(spark, raw_sources(spark, root), out)


def refresh_one_hospital(spark: SparkSession, sources: RawSources, staging: str, hospital: str) -> DataFrame:
    """Re-ingest one hospital's newest file, replacing only its staged partition.

    Raises SelectionError, changing nothing, for an unknown hospital or one
    without a price file.  Its old rows go even when the new file yields none.
    """
    validate_selection(sources.registry, sources.files, hospital)
    rows = staged_rows(sources, hospital)
    staging_sink.write_hospital(spark, rows, staging, hospital)
    return staging_sink.read_staging(spark, staging)


def refresh_staging_from_folder(
    spark: SparkSession, registry: DataFrame, raw_root: str, out: RefreshOutputs
) -> DataFrame:
    """As refresh_staging_to, reading the newest price files from a raw folder on disk."""
    from pricelens.sources import raw_folder

    sources = raw_folder.raw_sources(spark, registry, raw_root)
    return refresh_staging_to(spark, sources, out)


def stage_landed_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Land the fetched payloads of `<root>/mrf_payloads` and stage the price files they hold.

    The whole path from raw bytes: inflate and unpack, write the dated raw
    folder, list it, sniff formats, read CSV and JSON, clean and stage.
    """
    from pricelens.plans.ingest import land_downloads_to

    run = new_run_dir(spark, "stage_landed_downloads")
    t = Tables(spark, root)
    land_downloads_to(t.mrf_payloads, f"{run}/raw", f"{run}/reports")
    out = RefreshOutputs(f"{run}/staging", f"{run}/quality_scorecard", f"{run}/reports")
    return refresh_staging_from_folder(spark, t.hospital_registry, f"{run}/raw", out)


def with_downloads(spark: SparkSession, held: RawSources, payloads: DataFrame, out: str) -> RawSources:
    """The files held and those that the payloads land below `out`, which replace held ones of the same path."""
    from pricelens.plans.ingest import land_downloads_to
    from pricelens.sources import raw_folder

    if land_downloads_to(payloads, f"{out}/raw", f"{out}/reports").isEmpty():
        return held
    return held.replaced_by(raw_folder.raw_sources(spark, held.registry, f"{out}/raw"))


def refresh_with_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Land the fetched payloads beside the files already held, then stage every hospital's newest file."""
    run = new_run_dir(spark, "refresh_with_downloads")
    out = RefreshOutputs(f"{run}/staging", f"{run}/quality_scorecard", f"{run}/reports")
    return refresh_staging_to(spark, with_downloads(spark, raw_sources(spark, root), Tables(spark, root).mrf_payloads, run), out)


def replacement_verdicts(sources: RawSources, unreadable: DataFrame, fresh: DataFrame, earlier: DataFrame, min_share: float) -> DataFrame:
    """Per registered hospital: its fresh and earlier row counts, and why its earlier rows stay (NULL: they are replaced)."""

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("hospital_id").agg(F.count(F.lit(1)).alias(name))

    verdicts = (
        registered(sources.registry, None).select("hospital_id").distinct()
        .join(sources.chosen().select("hospital_id", "file_id"), "hospital_id", "left")
        .join(unreadable.select("file_id", "reason"), "file_id", "left")
        .join(counted(fresh, "n_fresh"), "hospital_id", "left")
        .join(counted(earlier, "n_earlier"), "hospital_id", "left")
        .fillna(0, ["n_fresh", "n_earlier"])
    )
    kept = (
        F.when(F.col("file_id").isNull(), "no_file")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("n_fresh") == 0, "no_usable_rows")
        .when(F.col("n_fresh") < min_share * F.col("n_earlier"), "too_few_rows")
    )
    return verdicts.select("hospital_id", "n_fresh", "n_earlier", kept.alias("kept_because"))


def guarded_refresh_to(
    spark: SparkSession, sources: RawSources, earlier: DataFrame, out: RefreshOutputs, marts: str,
    min_share: float = 0.5, fail_on_error: bool = True,
) -> DataFrame:
    """Replace a hospital's earlier staged rows only by a readable file with at least `min_share` as many rows.

    All other hospitals, unregistered ones too, keep the rows they have.
    The staging table, scorecard and marts are then written anew, and the
    report `kept_hospitals` says whose rows were kept and why.  `earlier` may
    be the staging table that is replaced: the new rows are complete in a
    folder of their own before it is touched.
    """
    fresh = written(staged_rows(sources), "fresh-rows")
    unreadable = written(ingest.unreadable_files(sources), "unreadable-files")
    verdicts = written(replacement_verdicts(sources, unreadable, fresh, earlier, min_share), "replacement-verdicts")
    accepted = verdicts.filter(F.col("kept_because").isNull()).select("hospital_id")
    kept = earlier.select(*CANONICAL_COLUMNS).join(accepted, "hospital_id", "left_anti")
    rows = written(fresh.join(accepted, "hospital_id", "left_semi").unionByName(kept), "guarded-rows")
    verdicts.filter(F.col("kept_because").isNotNull()).write.mode("overwrite").parquet(f"{out.reports}/kept_hospitals")
    staging_sink.write_staging(rows, out.staging)
    staged = staging_sink.read_staging(spark, out.staging)
    scorecard_sink.write_scorecard(scorecard.quality_scorecard(staged), out.scorecard)
    build_marts_to(spark, staged, marts, fail_on_error)
    return staged


def guarded_refresh(spark: SparkSession, root: str, min_share: float = 0.5, fail_on_error: bool = True) -> DataFrame:
    """Renew staging, scorecard and marts, but keep a hospital's staged charges where its new file is bad or short."""
    run = new_run_dir(spark, "guarded_refresh")
    out = RefreshOutputs(f"{run}/staging", f"{run}/quality_scorecard", f"{run}/reports")
    earlier = Tables(spark, root).standard_charges
    return guarded_refresh_to(spark, raw_sources(spark, root), earlier, out, f"{run}/marts", min_share, fail_on_error)
