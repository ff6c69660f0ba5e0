"""Price parsing and the one rounding rule used by every mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import WHITESPACE_CHARS

# A price, once '$', commas and white space are removed: optional minus,
# digits, then optionally a point and digits.  '.5', '5.' and '1e3' fail.
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# Placeholder that publishers write for "no price" (nine 9s; ten 9s is a real price).
SENTINEL_PRICE = 999999999.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid_amount(value: Column) -> Column:
    """NULL for negative amounts and the sentinel; zero stays."""
    return F.when((value >= 0) & (value != F.lit(SENTINEL_PRICE)), value)


def clean_price(c: Column | str) -> Column:
    """Price text to double: '$1,234.50' -> 1234.5, '1 200' -> 1200, junk -> NULL."""
    stripped = F.translate(_col(c), "$," + WHITESPACE_CHARS, "")
    parsed = F.when(stripped.rlike(PRICE_PATTERN), stripped.try_cast("double"))
    return _valid_amount(parsed)


def price_from_variant(v: Column | str) -> Column:
    """Price from a JSON leaf held as a variant.

    Strings follow the text rule of clean_price; numbers are taken as they are
    (booleans as 1 and 0), then the negative and sentinel test applies.
    """
    v = _col(v)
    kind = F.schema_of_variant(v)
    as_text = clean_price(F.try_variant_get(v, "$", "string"))
    as_number = _valid_amount(F.try_variant_get(v, "$", "double"))
    is_number = kind.isin("BOOLEAN", "BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(kind == "STRING", as_text).when(is_number, as_number)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to `digits` decimals, halves away from zero: scale, round, unscale."""
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)
