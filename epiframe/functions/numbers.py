"""Numeric parsing and rates.

Rates are doubles computed from exact integer or decimal inputs; a zero or
missing divisor gives NULL instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DECIMAL
from .text import is_blank_cell

# Optional minus, digits, optionally a point and digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Optional minus and digits.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """numerator / denominator * scale in double precision; NULL when either is
    NULL or the denominator is zero."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    value = F.when(d != 0, n / d)
    return value * F.lit(scale) if scale != 1.0 else value


def per_capita_rate(count: Column | str, population: Column | str, per: int = 100_000) -> Column:
    """Count per `per` inhabitants, never by integer division."""
    return ratio(count, population, float(per))


def pooled_rate(count_sum: Column, population_sum: Column, per: int) -> Column:
    """Summed counts over summed population scaled down by `per`
    (cases / (population / per)), the pooled rate of a group."""
    p = population_sum.cast("double")
    return F.when(p != 0, count_sum.cast("double") / (p / F.lit(float(per))))


def decimal_text(c: Column | str) -> Column:
    """Text that is a plain decimal number, as decimal(28,10); NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(DECIMAL))


def decimal_comma(c: Column | str) -> Column:
    """Sheet text with a decimal comma (`48,0`, `-0,39`, `3`) as decimal(28,10).

    Every comma becomes a point, so `1.234,5` is not a number and gives NULL;
    blank cells give NULL as well. `decimal_comma_invalid` tells the two apart.
    """
    c = _col(c)
    return F.when(~is_blank_cell(c), decimal_text(F.translate(c, ",", ".")))


def decimal_comma_invalid(c: Column | str) -> Column:
    """True when a non-blank decimal-comma cell is not a number."""
    c = _col(c)
    return ~is_blank_cell(c) & decimal_text(F.translate(c, ",", ".")).isNull()


def plain_decimal(c: Column | str) -> Column:
    """Non-comma sheet text (`27600`, `1.5`) as decimal(28,10); blanks give NULL."""
    c = _col(c)
    return F.when(~is_blank_cell(c), decimal_text(c))


def plain_decimal_invalid(c: Column | str) -> Column:
    c = _col(c)
    return ~is_blank_cell(c) & decimal_text(c).isNull()


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """Sheet text of an optional minus and digits, fitting `type_name`; blanks give NULL."""
    c = _col(c)
    return F.when(~is_blank_cell(c) & c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def whole_number_invalid(c: Column | str, type_name: str = "bigint") -> Column:
    c = _col(c)
    return ~is_blank_cell(c) & whole_number(c, type_name).isNull()
