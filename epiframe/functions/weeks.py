"""ISO 8601 week arithmetic on columns.

Weekly case rows label weeks `YYYY-WW` and hospital rows `YYYY-Www`, both with
the ISO week-numbering year (weeks start on Monday; week 1 holds 4 January).
Spark's datetime patterns refuse week-based fields, so weeks are computed with
date arithmetic, which keeps them inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zero-padded ISO label: four-digit year, hyphen, week 01 to 53.
WEEK_LABEL = r"^([0-9]{4})-(0[1-9]|[1-4][0-9]|5[0-3])\z"
# The hospital form of the same label, with a `W` before the week.
WEEK_LABEL_W = r"^([0-9]{4})-W(0[1-9]|[1-4][0-9]|5[0-3])\z"
# Either form.
ANY_WEEK_LABEL = r"^([0-9]{4})-W?(0[1-9]|[1-4][0-9]|5[0-3])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week `week` of ISO year `year`; week 53 of a 52-week year
    rolls into week 1 of the next year."""
    week1_monday = F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week")
    return F.date_add(week1_monday, (week - 1) * 7)


def _parts(label: Column) -> tuple[Column, Column]:
    """Year and week of a well-formed label, cut out by position."""
    return F.substring(label, 1, 4).cast("int"), F.substring(label, -2, 2).cast("int")


def _parse(label: Column, pattern: str) -> Column:
    return F.when(label.rlike(pattern), week_monday(*_parts(label)))


def _parse_existing(label: Column, pattern: str) -> Column:
    """As `_parse`, but NULL for week 53 of a 52-week year. A week belongs to the year of
    its Thursday, so the pattern is matched once and only week 53 needs a second look."""
    year, week = _parts(label)
    monday = week_monday(year, week)
    return F.when(label.rlike(pattern), F.when((week < 53) | (F.year(F.date_add(monday, 3)) == year), monday))


def parse_iso_week(label: Column | str) -> Column:
    """`2020-31` to the Monday starting that ISO week; NULL for other forms."""
    return _parse(_col(label), WEEK_LABEL)


def parse_iso_week_w(label: Column | str) -> Column:
    """`2020-W31` to the Monday starting that ISO week; NULL for other forms."""
    return _parse(_col(label), WEEK_LABEL_W)


def iso_year(day: Column | str) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _col(day))


def iso_week(day: Column | str) -> Column:
    """ISO 8601 week number (1 to 53) of a date."""
    return F.weekofyear(_col(day))


def format_year_week(day: Column | str, calendar_year: bool = False) -> Column:
    """A date as a zero-padded `YYYY-WW` label; NULL stays NULL.

    With `calendar_year=True` the calendar year is paired with the ISO week,
    which mislabels the days around New Year; it exists only to reproduce
    labels made that way.
    """
    day = _col(day)
    year = F.year(day) if calendar_year else iso_year(day)
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(iso_week(day).cast("string"), 2, "0"),
    )


def week_label_of(date_text: str, calendar_year: bool = False) -> Column:
    """The `YYYY-WW` label of a literal ISO date, folded to a constant by the
    optimizer so that filters comparing a bare column with it reach the scan."""
    return format_year_week(F.to_date(F.lit(date_text)), calendar_year)


def normalise_w_label(label: Column | str, calendar_year: bool = False) -> Column:
    """`2020-W31` to `2020-31`, via the week's Monday; malformed labels give NULL."""
    return format_year_week(parse_iso_week_w(label), calendar_year)


def is_existing_week(label: Column | str) -> Column:
    """True for a well-formed `YYYY-WW` label naming a week that exists in its
    ISO year (week 53 only in 53-week years)."""
    return _parse_existing(_col(label), WEEK_LABEL).isNotNull()


def monday_of_label(label: Column | str) -> Column:
    """The Monday of `2020-31` or `2020-W31`; NULL for labels naming no existing week."""
    return _parse_existing(_col(label), ANY_WEEK_LABEL)


def plain_week_label(label: Column | str) -> Column:
    """`2020-31` or `2020-W31` as `2020-31`; NULL for labels naming no existing week."""
    return F.when(monday_of_label(label).isNotNull(), F.replace(_col(label), F.lit("-W"), F.lit("-")))


def day_first_text(day: Column | str) -> Column:
    """A date written `DD-MM-YYYY`."""
    return F.date_format(_col(day), "dd-MM-yyyy")


def parse_day_first_date(text: Column | str) -> Column:
    """`31-07-2020` to a date; NULL for another layout or a day that does not exist."""
    text = _col(text)
    shape = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z"
    iso = F.concat_ws(
        "-",
        F.regexp_extract(text, shape, 3),
        F.regexp_extract(text, shape, 2),
        F.regexp_extract(text, shape, 1),
    )
    return F.when(text.rlike(shape), iso.try_cast("date"))


def parse_iso_date(text: Column | str) -> Column:
    """`2020-07-31` to a date; NULL unless the text is exactly `YYYY-MM-DD`
    naming a real calendar day."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
