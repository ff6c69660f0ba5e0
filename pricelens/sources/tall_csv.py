"""Tall-CSV price files, held as one row per CSV record with its unquoted cells.

Record 1 holds metadata labels, record 2 their values, record 3 the column
headers and records 4 on the charges.  Every file has its own column order,
so headers are bound per file and each charge record reads its cells by the
bound positions.  Only the first three records of each file are read to bind;
the charge records stream past a small per-file table of positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import clean_price, clean_text, normalise_header, strip_bom
from pricelens.functions.text import WHITESPACE_CLASS
from pricelens.schema import CANONICAL_COLUMNS, CSV_PRICE_HEADERS, CSV_TEXT_HEADERS, METADATA_LABELS
from pricelens.session import written

RECORD_COLUMNS = ["file_id", "record_no"] + ["hospital_id"] + CANONICAL_COLUMNS[1:]


def restrict(records: DataFrame, files: DataFrame | None) -> DataFrame:
    """Records of the given files only (a semi join on file_id), or all records."""
    if files is None:
        return records
    return records.join(files.select("file_id"), "file_id", "left_semi")


def preambles(records: DataFrame) -> DataFrame:
    """One row per file with records 1, 2 and 3 (r1, r2, r3; NULL when absent).

    A single pass over the records: the filter on record_no reaches the
    Parquet scan, and only three small rows per file are shuffled.
    """
    head = records.filter(F.col("record_no") <= 3).groupBy("file_id").agg(
        F.collect_list(F.struct("record_no", "cells")).alias("_head")
    )

    def record(n: int) -> Column:
        hit = F.filter(F.col("_head"), lambda r: r["record_no"] == n)
        return F.try_element_at(hit, F.lit(1))["cells"]

    return head.select("file_id", record(1).alias("r1"), record(2).alias("r2"), record(3).alias("r3"))


def metadata_columns() -> list[Column]:
    """Hospital name, update date and version from a preamble row's r1 and r2.

    Labels and values pair up by position, up to the shorter record.  A
    byte-order mark opening the first label is dropped, pairs whose label is
    empty after cleaning are skipped, and the last pair with a label wins.
    """
    labels = F.transform(F.col("r1"), lambda c, i: F.when(i == 0, strip_bom(c)).otherwise(c))
    n = F.least(F.size("r1"), F.size("r2"))
    pairs = F.arrays_zip(F.slice(labels, 1, n), F.slice(F.col("r2"), 1, n))
    pairs = F.transform(pairs, lambda p: F.named_struct(F.lit("label"), p["0"], F.lit("value"), p["1"]))
    named = F.transform(
        F.filter(pairs, lambda p: clean_text(p["label"]).isNotNull()),
        lambda p: F.named_struct(F.lit("label"), normalise_header(p["label"]), F.lit("value"), p["value"]),
    )

    def last_value(label: str) -> Column:
        hit = F.try_element_at(F.filter(named, lambda p: p["label"] == label), F.lit(-1))
        return clean_text(hit["value"]).alias(label)

    return [last_value(label) for label in METADATA_LABELS]


def file_metadata(records: DataFrame) -> DataFrame:
    """Hospital name, update date and version of every file with two records."""
    return (
        preambles(records)
        .filter(F.col("r1").isNotNull() & F.col("r2").isNotNull())
        .select("file_id", F.lit("csv").alias("format"), *metadata_columns())
    )


def bind_headers(records: DataFrame) -> DataFrame:
    """Per file, the 0-based position of each normalised header in record 3.

    'Standard_Charge  | Gross' binds as 'standard_charge|gross'.  A repeated
    header binds to its last occurrence; the empty name is kept too.
    """
    headers = records.filter(F.col("record_no") == 3).select(
        "file_id", F.posexplode("cells").alias("position", "raw")
    )
    return headers.groupBy("file_id", normalise_header("raw").alias("column_name")).agg(
        F.max("position").cast("int").alias("position")
    )


def header_position(header: str) -> Column:
    """0-based position of the last record-3 cell normalising to `header`, else NULL.

    Works on the preamble row's normalised header array, so binding a file
    needs no explode and no shuffle.
    """
    names = F.col("_names")
    from_end = F.array_position(F.reverse(names), F.lit(header))
    return F.when(from_end > 0, (F.size(names) - from_end).cast("int"))


def bound_files(records: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """One row per file with three records: metadata and every header position."""
    wanted = [*CSV_TEXT_HEADERS, *CSV_PRICE_HEADERS, *also]
    pre = preambles(records).filter(F.col("r3").isNotNull())
    named = pre.withColumn("_names", F.transform(F.col("r3"), normalise_header))
    return named.select(
        "file_id",
        *metadata_columns(),
        *[header_position(h).alias(f"pos:{h}") for h in wanted],
    )


# Any character that is not white space: a record with one is not blank.
_NOT_BLANK = "[^" + WHITESPACE_CLASS[1:]


def data_records(records: DataFrame) -> DataFrame:
    """Charge records: number 4 on, with at least one cell holding non-white-space text."""
    return records.filter((F.col("record_no") >= 4) & F.exists("cells", lambda c: (c != "") & c.rlike(_NOT_BLANK)))


def cell(header: str) -> Column:
    """The record's cell under `header`, NULL when unbound or past the record's end."""
    return F.get(F.col("cells"), F.col(f"`pos:{header}`"))


def cleaned_cells(records: DataFrame, headers: dict[str, str], cleaner, value_name: str) -> DataFrame:
    """Long form: each charge record times each of `headers` its file binds.

    The file's bindings are written as one small array per file and exploded
    per record, so no record is joined to more than one row, nor moved.
    """
    bindings = F.filter(
        F.array(*[F.named_struct(F.lit("column_name"), F.lit(h), F.lit("position"), F.col(f"`pos:{h}`"))
                  for h in headers]),
        lambda b: b["position"].isNotNull(),
    )
    per_file = written(bound_files(records).select("file_id", bindings.alias("_bindings")), "csv-bindings")
    rows = data_records(records).join(per_file, "file_id", "inner")
    exploded = rows.select("file_id", "record_no", "cells", F.explode("_bindings").alias("b"))
    raw = F.get(F.col("cells"), F.col("b.position"))
    return exploded.select(
        "file_id", "record_no", F.col("b.column_name").alias("column_name"), raw.alias("raw"),
        cleaner(raw).alias(value_name),
    )


def clean_price_cells(records: DataFrame) -> DataFrame:
    """Every bound price cell of every charge record, parsed to a number."""
    return cleaned_cells(records, CSV_PRICE_HEADERS, clean_price, "price")


def clean_text_cells(records: DataFrame) -> DataFrame:
    """Every bound text cell of every charge record, trimmed, filler as NULL."""
    return cleaned_cells(records, CSV_TEXT_HEADERS, clean_text, "value")


def canonical_columns() -> dict[str, Column]:
    """The canonical columns of a charge record joined to its file's row of bindings."""
    text = {column: clean_text(cell(header)).alias(column) for header, column in CSV_TEXT_HEADERS.items()}
    prices = {column: clean_price(cell(header)).alias(column) for header, column in CSV_PRICE_HEADERS.items()}
    return {
        "hospital_id": F.col("hospital_id"),
        "hospital_name": F.col("hospital_name"),
        "last_updated_on": F.col("last_updated_on"),
        "mrf_version": F.col("version").alias("mrf_version"),
        **text,
        **prices,
    }


def read_tall_csv(
    records: DataFrame,
    files: DataFrame,
    only: DataFrame | None = None,
    also: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Charge records of tall-CSV files as canonical rows.

    `files` is the raw folder listing (for each file's hospital folder);
    `only`, when given, limits the read to those file_ids before any work.
    `also` names further headers to read, each with its cleaner.
    Short records and unbound headers give NULL; extra cells are ignored.
    The per-file table has a few hundred bytes per file and is written first.
    Spark broadcasts it if its size allows, so that records never shuffle and
    a file holding a third of all rows costs nothing extra; otherwise adaptive
    execution splits that file.
    """
    also = also or {}
    bound = bound_files(restrict(records, only), also).join(files.select("file_id", "hospital_id"), "file_id", "left")
    rows = data_records(records).join(written(bound, "csv-bindings"), "file_id", "inner")
    derived = canonical_columns()
    more = [cleaner(cell(header)).alias(header) for header, cleaner in also.items()]
    return rows.select("file_id", "record_no", *[derived[c] for c in RECORD_COLUMNS[2:]], *more)


def record_counts(records: DataFrame) -> DataFrame:
    """Records per file (partial aggregation; one small row per file)."""
    return records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"))
