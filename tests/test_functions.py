"""Column functions on small literal inputs, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.functions import (
    billing_code, billing_code_type, clean_price, clean_text, normalise_header, parse_update_date,
    price_from_variant, round_half_away,
)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_price_accepts_formatted_amounts(spark):
    got = one_column(spark, ["$1,234.50", "1 200", " 1 200.00 ", "0", "9999999999", "\u00a0$12\t"], clean_price)
    assert got == [1234.5, 1200.0, 1200.0, 0.0, 9999999999.0, 12.0]


def test_clean_price_rejects_junk_and_sentinel(spark):
    junk = ["", "N/A", "-5", ".5", "5.", "1e3", "80%", "100-200", "$999,999,999.00", None, "999999999"]
    assert one_column(spark, junk, clean_price) == [None] * len(junk)


def test_clean_text_filler_and_trimming(spark):
    values = [" NA ", "None", "-", "\t", "n.a.", "\u00a0Knee scan\u2003", "NULL", "ok", None, "\ufeffx"]
    got = one_column(spark, values, clean_text)
    assert got == [None, None, None, None, "n.a.", "Knee scan", None, "ok", None, "\ufeffx"]


def test_clean_text_is_idempotent(spark):
    values = ["  a  ", "\u00a0 b", "n/a", "x y", "\n\nz\r\n", "- -"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_text("v").alias("v"))
    twice = once.select(clean_text("v").alias("v"))
    assert once.collect() == twice.collect()


def test_normalise_header(spark):
    got = one_column(spark, ["Standard_Charge  | Gross", " CODE  |  1  |  TYPE ", "description", ""], normalise_header)
    assert got == ["standard_charge|gross", "code|1|type", "description", ""]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-04-01", "2026-04-01"),
        ("2026/04/01", "2026-04-01"),
        ("2026-4-1", "2026-04-01"),
        ("2026-04-01 00:00:00", "2026-04-01"),
        (" 2026-04-01 ", "2026-04-01"),
        ("4/1/2026", None),
        ("2026-04", None),
        ("2026-04-01 junk", None),
        ("2026-02-30", None),
        ("2026", None),
        (None, None),
    ],
)
def test_parse_update_date(spark, text, expected):
    got = one_column(spark, [text], parse_update_date)[0]
    assert (got.isoformat() if got else None) == expected


def test_round_half_away_from_zero(spark):
    got = one_column(spark, [0.125, -0.125, 2.675, 1.005, 10.0], lambda c: round_half_away(c, 2), "double")
    assert got == [0.13, -0.13, 2.68, 1.0, 10.0]


def test_price_from_json_values(spark):
    docs = ['{"p": 1e3}', '{"p": "$1,234.50"}', '{"p": true}', '{"p": 999999999}', '{"p": -1}',
            '{"p": "1e3"}', '{"p": null}', '{}', '{"p": 12345678.5}', '{"p": 0}']
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [r[0] for r in df.select(price_from_variant(F.try_variant_get(F.parse_json("d"), "$.p", "variant"))).collect()]
    assert got == [1000.0, 1234.5, 1.0, None, None, None, None, None, 12345678.5, 0.0]


def test_billing_code_and_type_coalesce_separately(spark):
    rows = [("611", "RC", "70551", "CPT"), (None, "CPT", "J1450", "HCPCS"), ("X", "cpt", "Y", "NDC"),
            ("1", None, "2", "MS-DRG")]
    df = spark.createDataFrame(rows, "code_1 string, code_1_type string, code_2 string, code_2_type string")
    got = [tuple(r) for r in df.select(billing_code(), billing_code_type()).collect()]
    assert got == [("70551", "CPT"), ("J1450", "CPT"), (None, None), ("2", "MS-DRG")]
