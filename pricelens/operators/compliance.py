"""Which publishing duties registered hospitals fall short of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import unicode_trim
from pricelens.functions.dates import parse_update_date
from pricelens.operators.ingest import RawSources
from pricelens.sources import nested_json, tall_csv
from pricelens.sources.discovery import pointer_candidates

#: A price file has to be renewed at least yearly.
MOST_DAYS = 365


def declared_date(text: Column) -> Column:
    """An update date as the model reads it, or written month/day/year."""
    plain = unicode_trim(text)
    american = F.when(plain.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(plain, "M/d/yyyy"))
    return F.coalesce(parse_update_date(text), american)


def compliance_findings(sources: RawSources, pointer_pages: DataFrame, charges: DataFrame, unreadable: DataFrame) -> DataFrame:
    """One row per registered hospital and duty missed; a hospital in order has none.

    `charges` are the usable records of the run, `unreadable` its files that
    could not be read.  no_pointer, no_file and unreadable concern every
    hospital; undated, overdue, gross_missing, cash_missing and rate_missing
    those whose file loaded.  `n_rows` counts the records behind the last three.

    The charges are read once and reduced to a row per hospital before they
    meet anything else.
    """
    gaps = charges.groupBy("hospital_id").agg(
        F.count_if(F.col("gross_charge").isNull()).alias("gross_missing"),
        F.count_if(F.col("discounted_cash").isNull()).alias("cash_missing"),
        F.count_if(
            F.col("payer_name").isNotNull()
            & F.coalesce("negotiated_dollar", "negotiated_percentage").isNull() & F.col("negotiated_algorithm").isNull()
        ).alias("rate_missing"),
    )
    chosen = sources.chosen()
    ids = chosen.select("file_id")
    dates = tall_csv.file_metadata(tall_csv.restrict(sources.csv_records, ids)).unionByName(
        nested_json.file_metadata(tall_csv.restrict(sources.json_roots, ids))
    ).select("file_id", declared_date(F.col("last_updated_on")).alias("updated"))
    pointed = pointer_candidates(sources.registry, pointer_pages).select("hospital_id", F.lit(True).alias("pointed")).distinct()
    hospitals = (
        sources.registry.select("hospital_id")
        .join(chosen.join(sources.files.select("file_id", "snapshot"), "file_id"), "hospital_id", "left")
        .join(unreadable.select("file_id", F.lit(True).alias("bad")), "file_id", "left")
        .join(dates, "file_id", "left")
        .join(gaps, "hospital_id", "left")
        .join(pointed, "hospital_id", "left")
    )
    loaded = F.col("file_id").isNotNull() & F.col("bad").isNull()
    late = F.date_diff(F.try_to_date("snapshot", "yyyy-MM-dd"), "updated") > MOST_DAYS
    missed = {
        "no_pointer": F.col("pointed").isNull(),
        "no_file": F.col("file_id").isNull(),
        "unreadable": F.col("bad").isNotNull(),
        "undated": loaded & F.col("updated").isNull(),
        "overdue": loaded & late,
    }
    rows = [F.struct(applies.alias("applies"), F.lit(name).alias("finding"), F.lit(None).cast("long").alias("n_rows")) for name, applies in missed.items()]
    rows += [
        F.struct((loaded & (F.col(name) > 0)).alias("applies"), F.lit(name).alias("finding"), F.col(name).alias("n_rows"))
        for name in ("gross_missing", "cash_missing", "rate_missing")
    ]
    return hospitals.select("hospital_id", F.inline(F.array(*rows))).where("applies").drop("applies")
