"""Drug prices per unit, since hospitals sell the same drug in packages of different size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import clean_price, clean_text
from pricelens.operators.aggregates import middle, ranked
from pricelens.operators.ingest import RawSources, canonicalize, usable_charges
from pricelens.sources import nested_json, tall_csv

DRUG_CODE = "NDC"
UNIT_KEYS = ["ndc", "unit_type", "hospital_id"]
UNIT_COLUMNS = ["hospital_id", "ndcs", "unit_type", "unit", "discounted_cash", "negotiated_dollar"]


def drug_charges(sources: RawSources) -> DataFrame:
    """Usable charges of the run's files that state a unit, with every drug code of the charge.

    A CSV record names up to two codes; of a JSON item all entries count,
    also those that are not staged.
    """
    chosen = sources.chosen()
    of_csv, of_json = (chosen.filter(F.col("format") == name) for name in ("csv", "json"))

    def drug(code, kind):
        return F.when(F.upper(clean_text(kind)) == DRUG_CODE, clean_text(code))

    from_csv = tall_csv.read_tall_csv(
        sources.csv_records, of_csv, of_csv,
        also={"drug_type_of_measurement": clean_text, "drug_unit_of_measurement": clean_price},
    ).withColumns({
        "ndcs": F.array(drug("code_1", "code_1_type"), drug("code_2", "code_2_type")),
        "unit_type": F.col("drug_type_of_measurement"),
        "unit": F.col("drug_unit_of_measurement"),
    })
    item = F.col("v")
    from_json = nested_json.read_nested_json(
        sources.json_roots, sources.json_items, of_json, of_json,
        also={
            "ndcs": F.transform(nested_json.code_entries(item, F.col("item")), lambda e: drug(e["code"], e["type"])),
            "unit_type": nested_json.text_field(item, "$.drug_information.type"),
            "unit": nested_json.price_field(item, "$.drug_information.unit"),
        },
    )
    rows = [usable_charges(canonicalize(table)).select(*UNIT_COLUMNS) for table in (from_csv, from_json)]
    return rows[0].unionByName(rows[1]).filter((F.col("unit") > 0) & F.col("unit_type").isNotNull())


def drug_unit_prices(charges: DataFrame) -> DataFrame:
    """Per drug, unit type and hospital: top cash price and exact median rate of one unit, and where cash is lowest.

    A charge counts once for each distinct drug code it names.  Drugs without
    any price keep their row.  Hospitals that tie for the lowest price are all
    cheapest.
    """
    per_unit = charges.select(
        "hospital_id",
        F.upper("unit_type").alias("unit_type"),
        F.explode(F.array_distinct(F.array_compact("ndcs"))).alias("ndc"),
        (F.col("discounted_cash") / F.col("unit")).alias("cash"),
        (F.col("negotiated_dollar") / F.col("unit")).alias("rate"),
    )
    counts = per_unit.groupBy(*UNIT_KEYS, "rate").agg(F.count("rate").alias("_n"), F.max("cash").alias("cash"))
    prices = ranked(counts, UNIT_KEYS, "rate").groupBy(*UNIT_KEYS).agg(
        F.max("cash").alias("unit_cash_price"), middle("rate").alias("median_unit_rate")
    )
    lowest = F.min("unit_cash_price").over(Window.partitionBy("ndc", "unit_type"))
    return prices.withColumn("is_cheapest", F.coalesce(F.col("unit_cash_price") == lowest, F.lit(False)))
