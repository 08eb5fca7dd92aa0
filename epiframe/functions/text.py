"""Name handling. Names are case-sensitive and matched after removing plain
U+0020 spaces at both ends; tabs and no-break spaces are part of the name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces from both ends only (Spark's `trim` does exactly that)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def is_blank_cell(c: Column) -> Column:
    """A sheet cell counted as missing: NULL, empty, only spaces, `NA` or `n/a`."""
    return c.isNull() | (F.trim(c) == "") | c.isin("NA", "n/a")
