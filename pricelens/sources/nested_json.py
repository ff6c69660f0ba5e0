"""Nested JSON price files: a root object plus one row per charge item.

Items are parsed to Spark's variant type once; fields are read by path, and
price leaves keep their JSON kind, so the number 12345678.5 is never turned
into text and re-parsed.  A file loads only when its root and every item
parse; one cut-off item makes the whole file unreadable.  That is known only
after the last item, so the records of all files are written first and those
of unreadable files are left out when the table is read back.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import clean_text, price_from_variant, unicode_trim
from pricelens.schema import CANONICAL_COLUMNS, CODE_TYPE_RANK, METADATA_LABELS, OTHER_CODE_RANK
from pricelens.session import written
from pricelens.sources.tall_csv import restrict

ITEM_COLUMNS = ["file_id", "item_no", "hospital_id"] + CANONICAL_COLUMNS[1:]

# Leading byte-order marks and white space, allowed before a JSON document.
_LEADING_NOISE = r"^[\uFEFF\t\n\r ]+"


#: Put after a document, so that anything between the two shows.
_END = "end of document 6f1d0c52"


def parse_document(text: Column | str) -> Column:
    """JSON text to a variant, NULL when it is not exactly one document.

    The parser stops at the end of the first value.  So the document is read
    as the first of a list whose second element has to be a known mark.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.regexp_replace(text, _LEADING_NOISE, ""), F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == _END, F.try_variant_get(listed, "$[0]", "variant"))


def keep_last_of_repeated_keys(table: DataFrame) -> None:
    """Let this session's JSON parser accept an object that repeats a key; the last value counts."""
    table.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def numbers_as_text(document: Column | str, names: Iterable[str]) -> Column:
    """A JSON document without leading noise, the numbers of the named members quoted, so that they stay as written."""
    number = rf'("(?:{"|".join(names)})"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
    return F.regexp_replace(F.regexp_replace(document, _LEADING_NOISE, ""), number, r'$1"$2"')


def text_field(v: Column, path: str) -> Column:
    """A field as cleaned text; numbers and booleans as their JSON text."""
    return clean_text(F.try_variant_get(v, path, "string"))


def price_field(v: Column, path: str) -> Column:
    return price_from_variant(F.try_variant_get(v, path, "variant"))


def file_metadata(roots: DataFrame) -> DataFrame:
    """Hospital name, update date and version from each file's root object.

    They are read from the text itself, so that a version 3.10 stays `3.10`.
    """
    keep_last_of_repeated_keys(roots)
    document = F.when(parse_document("root").isNotNull(), numbers_as_text("root", METADATA_LABELS))
    fields = F.from_json(document, ", ".join(f"{label} string" for label in METADATA_LABELS))
    return roots.select("file_id", F.lit("json").alias("format"), fields.alias("_root")).select(
        "file_id", "format", *[clean_text(F.col(f"_root.{label}")).alias(label) for label in METADATA_LABELS]
    )


def parsed_items(items: DataFrame) -> DataFrame:
    keep_last_of_repeated_keys(items)
    return items.select("file_id", "item_no", "item", parse_document("item").alias("v"))


def readable_roots(roots: DataFrame) -> DataFrame:
    """Rows of `roots` whose text parses as JSON."""
    keep_last_of_repeated_keys(roots)
    return roots.filter(parse_document("root").isNotNull())


def cut_off_files(items: DataFrame) -> DataFrame:
    """file_ids with an item that does not parse; one huge file never gathers in a single task."""
    return items.filter(parse_document("item").isNull()).select("file_id").distinct()


def readable_files(roots: DataFrame, items: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """file_ids whose root and every item parse as JSON; `records` of flatten_items save parsing the items again."""
    bad = cut_off_files(items) if records is None else cut_off_records(records)
    return readable_roots(roots).select("file_id").join(bad, "file_id", "left_anti")


def code_rank(code_type: Column, priority: dict[str, int] | None = CODE_TYPE_RANK) -> Column:
    """Rank of a code type after trimming and upper-casing; unknown types rank last.

    With `priority` None every type ranks alike, so codes keep file order.
    """
    if priority is None:
        return F.lit(OTHER_CODE_RANK)
    t = F.upper(unicode_trim(code_type))
    rank = F.lit(OTHER_CODE_RANK)
    for name, value in sorted(priority.items(), key=lambda kv: -kv[1]):
        rank = F.when(t == name, F.lit(value)).otherwise(rank)
    return rank


def code_entries(v: Column, item: Column) -> Column:
    """The item's code entries as code and type texts; numbers as they are written, so 470.0 stays `470.0`."""
    entries = F.coalesce(F.try_variant_get(v, "$.code_information", "array<variant>"), F.array())
    plain = F.transform(entries, lambda e: F.named_struct(
        F.lit("code"), F.try_variant_get(e, "$.code", "string"), F.lit("type"), F.try_variant_get(e, "$.type", "string")
    ))
    # The parsed value has lost how a fraction was written, so such items are read again from their text.
    fraction = F.exists(entries, lambda e: F.schema_of_variant(F.try_variant_get(e, "$.code", "variant")).rlike("DECIMAL|DOUBLE"))
    written_so = F.from_json(numbers_as_text(item, ("code", "type")), "code_information array<struct<code string, type string>>")["code_information"]
    return F.when(fraction, F.coalesce(written_so, plain)).otherwise(plain)


def ranked_codes(v: Column, item: Column, priority: dict[str, int] | None = CODE_TYPE_RANK) -> Column:
    """The item's code entries sorted by type rank, file order kept within a rank."""
    keyed = F.transform(
        code_entries(v, item),
        lambda e, i: F.named_struct(
            F.lit("rank"), code_rank(e["type"], priority), F.lit("pos"), i, F.lit("code"), e["code"], F.lit("type"), e["type"]
        ),
    )
    return F.array_sort(keyed)


def code_columns(v: Column, item: Column, priority: dict[str, int] | None = CODE_TYPE_RANK) -> list[Column]:
    codes = ranked_codes(v, item, priority)
    first, second = F.get(codes, 0), F.get(codes, 1)
    return [
        clean_text(first["code"]).alias("code_1"),
        clean_text(first["type"]).alias("code_1_type"),
        clean_text(second["code"]).alias("code_2"),
        clean_text(second["type"]).alias("code_2_type"),
    ]


def rank_codes(items: DataFrame, priority: dict[str, int] | None = CODE_TYPE_RANK) -> DataFrame:
    """The two billing codes chosen for every item that parses.

    Procedure codes come first (CPT, HCPCS), then diagnosis groups (MS-DRG,
    DRG, APR-DRG), then the rest in file order; types keep their spelling.
    `priority` None takes the first two codes as the file lists them.
    """
    return (
        parsed_items(items)
        .filter(F.col("v").isNotNull())
        .select("file_id", "item_no", *code_columns(F.col("v"), F.col("item"), priority))
    )


def flatten_items(
    roots: DataFrame,
    items: DataFrame,
    files: DataFrame,
    only: DataFrame | None = None,
    priority: dict[str, int] | None = CODE_TYPE_RANK,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Items x charges x payers of JSON files with a readable root, each item parsed once, as a written table.

    A charge without payers gives one row with the payer columns NULL; an
    item without charges gives none.  An item that does not parse gives one
    row with `parses` false.  `only` limits the read to those file_ids before
    any parsing.  `also` names further columns, made from the item's variant
    `v` or its text `item`.
    """
    roots, items = restrict(roots, only), restrict(items, only)
    described = file_metadata(readable_roots(roots)).drop("format")
    per_file = written(described.join(files.select("file_id", "hospital_id"), "file_id", "left"), "json-files")
    parsed = parsed_items(items).join(per_file, "file_id", "inner")
    listed = F.try_variant_get(F.col("v"), "$.standard_charges", "array<variant>")
    charges = parsed.select(
        "*",
        *code_columns(F.col("v"), F.col("item"), priority),
        F.explode(F.when(F.col("v").isNull(), F.array(F.lit(None).cast("variant"))).otherwise(listed)).alias("charge"),
    )
    payers = charges.select(
        "*",
        F.explode_outer(F.try_variant_get(F.col("charge"), "$.payers_information", "array<variant>")).alias(
            "payer"
        ),
    )
    v, charge, payer = F.col("v"), F.col("charge"), F.col("payer")
    derived = {
        "hospital_id": F.col("hospital_id"),
        "hospital_name": F.col("hospital_name"),
        "last_updated_on": F.col("last_updated_on"),
        "mrf_version": F.col("version").alias("mrf_version"),
        "description": text_field(v, "$.description").alias("description"),
        "setting": text_field(charge, "$.setting").alias("setting"),
        "code_1": F.col("code_1"),
        "code_1_type": F.col("code_1_type"),
        "code_2": F.col("code_2"),
        "code_2_type": F.col("code_2_type"),
        "gross_charge": price_field(charge, "$.gross_charge").alias("gross_charge"),
        "discounted_cash": price_field(charge, "$.discounted_cash").alias("discounted_cash"),
        "payer_name": text_field(payer, "$.payer_name").alias("payer_name"),
        "plan_name": text_field(payer, "$.plan_name").alias("plan_name"),
        "negotiated_dollar": price_field(payer, "$.standard_charge_dollar").alias("negotiated_dollar"),
        "negotiated_percentage": price_field(payer, "$.standard_charge_percentage").alias(
            "negotiated_percentage"
        ),
        "negotiated_algorithm": text_field(payer, "$.standard_charge_algorithm").alias("negotiated_algorithm"),
        "methodology": text_field(payer, "$.methodology").alias("methodology"),
        "min_charge": price_field(charge, "$.minimum").alias("min_charge"),
        "max_charge": price_field(charge, "$.maximum").alias("max_charge"),
    }
    more = [column.alias(name) for name, column in (also or {}).items()]
    rows = payers.select("file_id", "item_no", *[derived[c] for c in ITEM_COLUMNS[2:]], *more, v.isNotNull().alias("parses"))
    return written(rows, "json-records")


def cut_off_records(records: DataFrame) -> DataFrame:
    """file_ids with an item that does not parse, from the records of flatten_items."""
    return records.filter(~F.col("parses")).select("file_id").distinct()


def of_readable_files(records: DataFrame) -> DataFrame:
    """The records of flatten_items without those of files that have an item that does not parse."""
    bad = written(cut_off_records(records), "cut-off-files")
    return records.join(bad, "file_id", "left_anti").drop("parses")


def read_nested_json(
    roots: DataFrame,
    items: DataFrame,
    files: DataFrame,
    only: DataFrame | None = None,
    priority: dict[str, int] | None = CODE_TYPE_RANK,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Items x charges x payers of readable JSON files as canonical rows; the arguments are those of flatten_items."""
    return of_readable_files(flatten_items(roots, items, files, only, priority, also))
