"""Jobs over the raw side: folder listing, file contents and ingested records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import compliance, drugs, history, ingest
from pricelens.operators.ingest import RawSources
from pricelens.schema import CANONICAL_COLUMNS
from pricelens.session import written
from pricelens.sources import files, nested_json, tall_csv
from pricelens.sources.tables import Tables

log = logging.getLogger(__name__)


def raw_sources(spark: SparkSession, root: str) -> RawSources:
    t = Tables(spark, root)
    return RawSources(
        registry=t.hospital_registry,
        files=t.mrf_files,
        csv_records=t.csv_records,
        json_roots=t.json_roots,
        json_items=t.json_items,
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital folder, the price file a run reads."""
    return files.latest_snapshot(Tables(spark, root).mrf_files)


def detect_format(spark: SparkSession, root: str) -> DataFrame:
    """JSON or tall CSV per candidate price file, from its first bytes."""
    return files.detect_format(Tables(spark, root).mrf_files)


def select_sources(spark: SparkSession, root: str, hospital: str | None = None) -> DataFrame:
    """Registered hospitals of a run with their chosen file and format.

    Logs the hospitals without a file.  Raises SelectionError for an unknown
    hospital, or if none has a file.
    """
    t = Tables(spark, root)
    for skipped in files.validate_selection(t.hospital_registry, t.mrf_files, hospital).toLocalIterator():
        log.warning("hospital %s has no CSV or JSON price file", skipped.hospital_id)
    return files.select_sources(t.hospital_registry, t.mrf_files, hospital)


def hospitals_without_files(spark: SparkSession, root: str) -> DataFrame:
    """Registered hospitals a run skips for lack of a price file."""
    t = Tables(spark, root)
    return files.hospitals_without_files(t.hospital_registry, t.mrf_files)


def file_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Hospital name, update date and version declared inside each price file."""
    t = Tables(spark, root)
    return tall_csv.file_metadata(t.csv_records).unionByName(nested_json.file_metadata(t.json_roots))


def bind_headers(spark: SparkSession, root: str) -> DataFrame:
    """Per tall-CSV file, the position of each normalised column header."""
    return tall_csv.bind_headers(Tables(spark, root).csv_records)


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every bound price cell of the tall-CSV files, parsed to a number."""
    return tall_csv.clean_price_cells(Tables(spark, root).csv_records)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Every bound text cell of the tall-CSV files, trimmed, filler as NULL."""
    return tall_csv.clean_text_cells(Tables(spark, root).csv_records)


def read_tall_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every tall-CSV price file as canonical charge records."""
    t = Tables(spark, root)
    return tall_csv.read_tall_csv(t.csv_records, t.mrf_files)


def rank_codes(spark: SparkSession, root: str) -> DataFrame:
    """The two billing codes chosen for each JSON item."""
    return nested_json.rank_codes(Tables(spark, root).json_items)


def read_nested_json(spark: SparkSession, root: str) -> DataFrame:
    """Readable JSON price files flattened to canonical charge records."""
    t = Tables(spark, root)
    return nested_json.read_nested_json(t.json_roots, t.json_items, t.mrf_files)


def union_charges(spark: SparkSession, root: str) -> DataFrame:
    """All chosen files of all registered hospitals as one table of records."""
    return ingest.union_charges(raw_sources(spark, root))


def canonicalize_charges(spark: SparkSession, root: str) -> DataFrame:
    """Ingested records with settings, code types and codes canonicalised."""
    return ingest.canonicalize(ingest.union_charges(raw_sources(spark, root)))


def usable_charges(spark: SparkSession, root: str) -> DataFrame:
    """Ingested records that have a description and at least one code."""
    return ingest.usable_charges(canonicalize_charges(spark, root))


def rejected_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital, ingested records dropped for lacking description or code."""
    return ingest.rejected_counts(canonicalize_charges(spark, root))


def unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    """Chosen price files that cannot be read."""
    return ingest.unreadable_files(raw_sources(spark, root))


def ingest_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per registered hospital: load status and parsed, rejected and staged counts."""
    sources = raw_sources(spark, root)
    charges = ingest.canonicalize(ingest.union_charges(sources))
    unreadable = written(ingest.unreadable_files(sources), "unreadable-files")
    return ingest.ingest_run_report(sources, charges, unreadable)


def compliance_findings(spark: SparkSession, root: str) -> DataFrame:
    """Which registered hospitals miss which publishing duty, from the pointer page to the charges."""
    sources = raw_sources(spark, root)
    charges = ingest.usable_charges(ingest.canonicalize(ingest.union_charges(sources)))
    unreadable = written(ingest.unreadable_files(sources), "unreadable-files")
    return compliance.compliance_findings(sources, Tables(spark, root).pointer_pages, charges, unreadable)


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Services added, removed and repriced between each hospital's successive price files."""
    return history.price_changes(raw_sources(spark, root))


def drug_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """What one unit of each drug costs at each hospital, and where it is cheapest."""
    return drugs.drug_unit_prices(drugs.drug_charges(raw_sources(spark, root)))


def staged_rows(sources: RawSources, hospital: str | None = None) -> DataFrame:
    """The rows a run stages: usable canonical records in canonical column order."""
    charges = ingest.canonicalize(ingest.union_charges(sources, hospital))
    return ingest.usable_charges(charges).select(*CANONICAL_COLUMNS)


def discover_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Each registered hospital's price-file URL, from the registry or pointer pages."""
    from pricelens.sources.discovery import discover_price_files as discover

    t = Tables(spark, root)
    return discover(t.hospital_registry, t.pointer_pages)


def land_downloads_to(payloads: DataFrame, raw_root: str, reports: str) -> DataFrame:
    """Land payloads under `raw_root`; report, per hospital, those that land nothing, and list the others."""
    from pricelens.sources import landing

    results = landing.write_landed_files(payloads, raw_root)
    failed = results.where("reason is not null").select("hospital_id", "payload_id", "snapshot", "reason")
    failed.write.mode("overwrite").parquet(f"{reports}/failed_downloads")
    return results.where("reason is null").drop("reason")


def land_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded payloads as dated raw files, with their bytes: gzip inflated, zip price member taken."""
    from pricelens.session import new_run_dir
    from pricelens.sources import landing

    run = new_run_dir(spark, "land_downloads")
    payloads = Tables(spark, root).mrf_payloads
    landed = land_downloads_to(payloads, f"{run}/raw", f"{run}/reports")
    return landed.join(landing.landed_contents(payloads), "payload_id").select("payload_id", "hospital_id", "snapshot", "name", "path", "content")
