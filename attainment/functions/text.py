"""Text cleanup for codes typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: tabs, no-break and other Unicode spaces.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def squash_spaces(text: Column) -> Column:
    """Trim, collapse inner runs of white space to one space and lower-case."""
    return F.lower(F.regexp_replace(strip_spaces(text), r"(?U)[\s\p{Z}]+", " "))


def code_key(text: Column) -> Column:
    """Trimmed, upper-cased unit code, for matching hand-typed lists."""
    return F.upper(strip_spaces(text))


def null_safe_text(column: Column, missing: str = "NA") -> Column:
    """Text for composite keys: NULL is written as `missing`."""
    return F.coalesce(column.cast("string"), F.lit(missing))
