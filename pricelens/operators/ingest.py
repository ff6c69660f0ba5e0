"""From chosen price files to canonical charge records, with what was dropped."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import unicode_trim
from pricelens.schema import CANONICAL_COLUMNS
from pricelens.session import written
from pricelens.sources import nested_json, tall_csv
from pricelens.sources.files import registered, select_sources

CHARGE_COLUMNS = ["file_id"] + CANONICAL_COLUMNS
LISTING_COLUMNS = ["file_id", "hospital_id", "snapshot", "path", "name", "length", "head"]


@dataclass
class RawSources:
    """The tables a run ingests: registry, raw listing and file contents."""

    registry: DataFrame
    files: DataFrame
    csv_records: DataFrame
    json_roots: DataFrame
    json_items: DataFrame
    _chosen: dict[str | None, DataFrame] = field(default_factory=dict, repr=False)
    _json: dict[str | None, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def chosen(self, hospital: str | None = None) -> DataFrame:
        """The files of a run, chosen once and kept as a small table."""
        if hospital not in self._chosen:
            self._chosen[hospital] = written(select_sources(self.registry, self.files, hospital), "chosen-files")
        return self._chosen[hospital]

    def json_records(self, hospital: str | None = None) -> DataFrame:
        """The records of a run's JSON files, parsed once; those of unreadable files are still among them."""
        if hospital not in self._json:
            files = self.chosen(hospital).filter(F.col("format") == "json")
            self._json[hospital] = nested_json.flatten_items(self.json_roots, self.json_items, files, files)
        return self._json[hospital]

    def choosing(self, files: DataFrame) -> RawSources:
        """The same sources for a run over these files (hospital_id, file_id, path, format), kept as a small table."""
        return replace(self, _chosen={None: written(files, "chosen-files")})

    def replaced_by(self, newer: RawSources) -> RawSources:
        """These files and the `newer` ones, which take the place of those with the same path."""
        held = self.files.join(newer.files.select("path"), "path", "left_anti")

        def both(name: str, columns: list[str]) -> DataFrame:
            return getattr(self, name).select(columns).unionByName(getattr(newer, name).select(columns))

        return RawSources(
            self.registry,
            held.select(LISTING_COLUMNS).unionByName(newer.files.select(LISTING_COLUMNS)),
            both("csv_records", ["file_id", "record_no", "cells"]),
            both("json_roots", ["file_id", "root"]),
            both("json_items", ["file_id", "item_no", "item"]),
        )


def union_charges(sources: RawSources, hospital: str | None = None) -> DataFrame:
    """Canonical records of every chosen file, both formats, repeats kept.

    Each reader is limited to the chosen files of its format before it
    parses anything; the two results are appended without de-duplication.
    """
    csv_files = sources.chosen(hospital).filter(F.col("format") == "csv")
    from_csv = tall_csv.read_tall_csv(sources.csv_records, csv_files, csv_files)
    from_json = nested_json.of_readable_files(sources.json_records(hospital))
    return from_csv.select(*CHARGE_COLUMNS).unionByName(from_json.select(*CHARGE_COLUMNS))


def canonicalize(charges: DataFrame) -> DataFrame:
    """Lower-case settings, upper-case code types, trim codes; idempotent."""
    return charges.withColumns(
        {
            "setting": F.lower("setting"),
            "code_1_type": F.upper("code_1_type"),
            "code_2_type": F.upper("code_2_type"),
            "code_1": unicode_trim("code_1"),
            "code_2": unicode_trim("code_2"),
        }
    )


def is_usable() -> Column:
    """A record with a description and at least one code, whatever its type."""
    return F.col("description").isNotNull() & (F.col("code_1").isNotNull() | F.col("code_2").isNotNull())


def usable_charges(charges: DataFrame) -> DataFrame:
    return charges.filter(is_usable())


def rejected_counts(charges: DataFrame) -> DataFrame:
    """Per hospital: records parsed, rejected for lacking description or code, kept."""
    rejected = ~F.coalesce(is_usable(), F.lit(False))
    return charges.groupBy("hospital_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(rejected).cast("bigint").alias("n_rejected"),
    ).select("hospital_id", "n_rows", "n_rejected", (F.col("n_rows") - F.col("n_rejected")).alias("n_kept"))


def unreadable_files(sources: RawSources, hospital: str | None = None) -> DataFrame:
    """Chosen files that cannot be read, with the reason, so the rest can load.

    CSV needs the three preamble records; JSON needs a root and every item to
    parse.  Only the chosen files' contents are read.  A run that has already
    read its charges does not parse the items again.
    """
    chosen = sources.chosen(hospital)
    csv_counts = sources.csv_records.filter(F.col("record_no") <= 3).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    short_csv = (
        chosen.filter(F.col("format") == "csv")
        .join(csv_counts, "file_id", "left")
        .filter(F.coalesce(F.col("_n"), F.lit(0)) < 3)
        .withColumn("reason", F.lit("too_few_records"))
    )
    json_files = chosen.filter(F.col("format") == "json")
    ids = json_files.select("file_id")
    readable = nested_json.readable_files(
        tall_csv.restrict(sources.json_roots, ids), tall_csv.restrict(sources.json_items, ids), sources._json.get(hospital)
    )
    bad_json = (
        json_files
        .join(readable, "file_id", "left_anti")
        .withColumn("reason", F.lit("invalid_json"))
    )
    columns = ["file_id", "hospital_id", "path", "format", "reason"]
    return short_csv.select(*columns).unionByName(bad_json.select(*columns))


def ingest_run_report(
    sources: RawSources, charges: DataFrame, unreadable: DataFrame, hospital: str | None = None
) -> DataFrame:
    """Per registered hospital: loaded, unreadable or no file, and its row counts.

    `charges` are the canonical records of the run (before the usable
    filter), `unreadable` its files that could not be read; the three counts are 0 for a hospital without rows.
    """
    chosen = sources.chosen(hospital)
    bad = unreadable.select("file_id", F.lit(True).alias("_bad"))
    counts = rejected_counts(charges)
    report = (
        registered(sources.registry, hospital)
        .select("hospital_id")
        .join(chosen, "hospital_id", "left")
        .join(bad, "file_id", "left")
        .join(counts, "hospital_id", "left")
    )
    status = (
        F.when(F.col("file_id").isNull(), "no_file").when(F.col("_bad"), "unreadable").otherwise("loaded")
    )
    return report.select(
        "hospital_id",
        status.alias("status"),
        "path",
        "format",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_parsed"),
        F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_staged"),
    )
