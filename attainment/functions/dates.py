"""Date parsing for sample dates delivered as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year first: four-digit year, then month and day of one or two digits, all
# separated by '-' or all by '/', optionally followed by a time of day.
YMD_PATTERN = r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\z"
YMD_PREFIX = r"^(\d{4}[-/]\d{1,2}[-/]\d{1,2})"
# Eight digits, yyyyMMdd, with the same optional time.
COMPACT_PATTERN = r"^(\d{4})(\d{2})(\d{2})(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\z"
# Month first, as in the legacy layout: M/d/yyyy or M/d/yy.
MDY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})\z"
# Two-digit years up to this value belong to the 2000s, later ones to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 68


def _from_parts(year: Column, month: Column, day: Column) -> Column:
    """A date from text parts, or NULL when the parts name no real day."""
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_sample_date(text: Column) -> Column:
    """Parse a year-month-day sample date; anything unreadable gives NULL.

    Accepts `yyyy-M-d`, `yyyy/M/d` (one separator throughout), `yyyyMMdd`, each
    optionally followed by a space and a time of day.  Impossible
    dates, empty text, 'NA', month-first text and NULL give NULL.
    """
    # Once the shape is checked, the date part is rewritten with '-' and cast;
    # the cast yields NULL for impossible days such as February 30.
    date_part = F.translate(F.regexp_extract(text, YMD_PREFIX, 1), "/", "-")
    return (
        F.when(text.rlike(YMD_PATTERN), date_part.try_cast("date"))
        .when(text.rlike(COMPACT_PATTERN), F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd"))
    )


def parse_month_first_date(text: Column) -> Column:
    """Parse `M/d/yyyy` or `M/d/yy` text; two-digit years 00-68 are 2000-2068."""
    year = F.regexp_extract(text, MDY_PATTERN, 3)
    full_year = (
        F.when(F.length(year) == 4, year)
        .when(year.cast("int") <= TWO_DIGIT_YEAR_PIVOT, (year.cast("int") + 2000).cast("string"))
        .otherwise((year.cast("int") + 1900).cast("string"))
    )
    return F.when(
        text.rlike(MDY_PATTERN),
        _from_parts(full_year, F.regexp_extract(text, MDY_PATTERN, 1), F.regexp_extract(text, MDY_PATTERN, 2)),
    )


def as_sample_date(column: Column, data_type: str) -> Column:
    """Parse text dates; a column that is already a date passes through."""
    if data_type == "date":
        return column
    if data_type.startswith("timestamp"):
        return F.to_date(column)
    return parse_sample_date(column)


def utc_date(timestamp: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
