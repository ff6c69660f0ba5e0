"""Column expressions used inside the jobs; all run JVM-side in whole-stage codegen."""

from pricelens.functions.codes import billing_code, billing_code_type, service_key
from pricelens.functions.dates import parse_update_date
from pricelens.functions.money import clean_price, price_from_variant, round_half_away
from pricelens.functions.text import clean_text, normalise_header, strip_bom, unicode_trim

__all__ = [
    "billing_code",
    "billing_code_type",
    "clean_price",
    "clean_text",
    "normalise_header",
    "parse_update_date",
    "price_from_variant",
    "round_half_away",
    "service_key",
    "strip_bom",
    "unicode_trim",
]
