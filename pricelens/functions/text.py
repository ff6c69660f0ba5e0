"""Text cleaning: Unicode-aware trimming, filler values and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space and the Unicode spaces.
# The byte-order mark U+FEFF is deliberately not white space.
WHITESPACE_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same set as a regular-expression character class.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{c:x}}}" for c in WHITESPACE_CODEPOINTS) + "]"

# Cell values that mean "no value", compared after trimming and lower-casing.
FILLER_VALUES = ("", "n/a", "na", "null", "none", "-")

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove outer white space, including tabs, newlines and no-break spaces.

    A character-set trim, not a regular expression, so it stays cheap on
    long descriptions.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_bom(c: Column | str) -> Column:
    """Drop a UTF-8 byte-order mark at the very start of the text."""
    return F.regexp_replace(_col(c), r"^\uFEFF", "")


def clean_text(c: Column | str) -> Column:
    """Trimmed text, or NULL for empty and filler values such as N/A, None or '-'.

    Inner text is kept as is, so 'n.a.' survives; the result is idempotent.
    """
    trimmed = unicode_trim(c)
    return F.when(~F.lower(trimmed).isin(*FILLER_VALUES), trimmed)


def normalise_header(c: Column | str) -> Column:
    """'Standard_Charge  | Gross' -> 'standard_charge|gross'.

    Splits on '|', trims and lower-cases each piece, rejoins, and trims again.
    """
    pieces = F.split(_col(c), r"\|", -1)
    joined = F.array_join(F.transform(pieces, lambda p: F.lower(unicode_trim(p))), "|")
    return unicode_trim(joined)
