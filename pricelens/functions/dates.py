"""Tolerant parsing of a price file's update date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import unicode_trim

# Year-month-day with one separator, '-' or '/', used twice, optionally
# followed by a time of day.  '4/1/2026', '2026-04' and '2026-04-01 junk' fail.
DATE_PATTERN = (
    r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"
    r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
)


def parse_update_date(c: Column | str) -> Column:
    """Update text to a date, NULL when the text is not a valid year-month-day."""
    text = unicode_trim(F.col(c) if isinstance(c, str) else c)
    year = F.regexp_extract(text, DATE_PATTERN, 1)
    month = F.regexp_extract(text, DATE_PATTERN, 3)
    day = F.regexp_extract(text, DATE_PATTERN, 4)
    ymd = F.concat_ws("-", year, month, day)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(ymd, "yyyy-M-d"))
