"""The raw folder listing: which price file to read per hospital, and its format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.schema import PRICE_FILE_EXTENSIONS

# A JSON price file starts with '{' after ASCII white space: space, tab, CR, LF, VT, FF.
JSON_HEAD_PATTERN = r"^[ \t\r\n\u000B\f]*\{"


class SelectionError(ValueError):
    """A run's hospital selection names no usable price file."""


def is_price_file(name: Column | str = "name") -> Column:
    """True when the part after the last dot is csv or json, in any letter case."""
    name = F.col(name) if isinstance(name, str) else name
    return F.lower(name).rlike(r"\.(" + "|".join(PRICE_FILE_EXTENSIONS) + r")$")


def latest_snapshot(files: DataFrame) -> DataFrame:
    """Per hospital folder: the largest CSV or JSON file of its newest snapshot holding one.

    Snapshots compare as strings; a newer folder with only a readme or a
    spreadsheet is passed over.  Equal lengths fall to the smaller file_id.
    Only the listing columns are read, never file contents.
    """
    newest_first = Window.partitionBy("hospital_id").orderBy(
        F.col("snapshot").desc(), F.col("length").desc(), F.col("file_id").asc()
    )
    return (
        files.filter(is_price_file("name"))
        .withColumn("_pick", F.row_number().over(newest_first))
        .filter(F.col("_pick") == 1)
        .select("hospital_id", "snapshot", "file_id", "path", "name", "length")
    )


def largest_per_snapshot(files: DataFrame) -> DataFrame:
    """Per hospital folder and snapshot, the largest CSV or JSON file; equal lengths fall to the smaller file_id."""
    largest = F.max_by(F.struct("file_id", "path"), F.struct("length", -F.col("file_id")))
    return files.filter(is_price_file("name")).groupBy("hospital_id", "snapshot").agg(largest.alias("_file")).select("hospital_id", "snapshot", "_file.*")


def detect_format(files: DataFrame) -> DataFrame:
    """'json' when a candidate's first bytes, after ASCII white space, are '{'; else 'csv'.

    The extension plays no part.  A byte-order mark is not white space, so
    JSON behind one sniffs as CSV.  Bytes are decoded one to one as Latin-1,
    so the test runs on the bytes themselves.
    """
    head = F.decode(F.col("head"), "ISO-8859-1")
    fmt = F.when(F.coalesce(head.rlike(JSON_HEAD_PATTERN), F.lit(False)), "json").otherwise("csv")
    return files.filter(is_price_file("name")).select("file_id", fmt.alias("format"))


def registered(registry: DataFrame, hospital: str | None = None) -> DataFrame:
    """Registry rows of a run: all, or the one hospital asked for."""
    if hospital is None:
        return registry
    return registry.filter(F.col("hospital_id") == F.lit(hospital))


def select_sources(registry: DataFrame, files: DataFrame, hospital: str | None = None) -> DataFrame:
    """Registered hospitals of a run with their chosen price file and its format.

    Folders of unregistered hospitals never appear; registered hospitals
    without a file are left out (see hospitals_without_files).
    """
    chosen = latest_snapshot(files).join(
        registered(registry, hospital).select("hospital_id"), "hospital_id", "inner"
    )
    return chosen.join(detect_format(files), "file_id", "inner").select(
        "hospital_id", "file_id", "path", "format"
    )


def hospitals_without_files(registry: DataFrame, files: DataFrame, hospital: str | None = None) -> DataFrame:
    """Registered hospitals with no CSV or JSON file in any snapshot."""
    return (
        registered(registry, hospital)
        .join(latest_snapshot(files).select("hospital_id"), "hospital_id", "left_anti")
        .select("hospital_id", "name")
    )


def validate_selection(registry: DataFrame, files: DataFrame, hospital: str | None = None) -> DataFrame:
    """Fail fast on a selection that cannot load anything; return the skipped hospitals.

    Raises SelectionError for an unknown hospital id, or when no selected
    hospital has a price file.  Each test is an existence probe on the small
    listing tables, not a collect of the data.
    """
    chosen = registered(registry, hospital)
    if hospital is not None and chosen.isEmpty():
        raise SelectionError(f"unknown hospital id: {hospital!r}")
    if select_sources(registry, files, hospital).isEmpty():
        raise SelectionError("no selected hospital has a CSV or JSON price file")
    return hospitals_without_files(registry, files, hospital)
