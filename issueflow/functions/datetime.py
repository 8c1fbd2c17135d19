"""Tracker datetime formatting.

Datetime custom values are exported as the wall clock as written, in the form
05/Mar/24 11:30 PM. The offset, seconds and century are dropped and the
session time zone plays no part: the text is parsed as a zone-less timestamp
and formatted from its parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, a 1-6 digit fraction, then Z or an offset (+0530, +05:30).
DATETIME_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)\.\d{1,6}(Z|[+-]\d\d:?\d\d)$"

# English month abbreviations, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def format_tracker_datetime(text: Column) -> Column:
    """dd/MMM/yy hh:mm AM|PM of a canonical datetime string, else null."""
    wall = F.regexp_extract(text, DATETIME_PATTERN, 1)
    offset = F.regexp_extract(text, DATETIME_PATTERN, 2)
    ts = F.when(wall != "", wall).try_cast("timestamp_ntz")
    offset_ok = (offset == "Z") | (
        (F.substr(F.regexp_replace(offset, ":", ""), F.lit(2), F.lit(2)).cast("int") <= 23)
        & (F.substr(F.regexp_replace(offset, ":", ""), F.lit(4), F.lit(2)).cast("int") <= 59)
    )
    months = F.array(*[F.lit(m) for m in MONTHS])
    hour = F.hour(ts)
    hour12 = ((hour + 11) % 12) + 1
    formatted = F.format_string(
        "%02d/%s/%02d %02d:%02d %s",
        F.dayofmonth(ts),
        F.element_at(months, F.month(ts)),
        F.year(ts) % 100,
        hour12,
        F.minute(ts),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )
    return F.when(ts.isNotNull() & offset_ok, formatted)
