"""Hospital and ICU figures: indicator filters, joins to the dimension and to
weekly cases across the two week-label formats, per-group peaks and the date
and week helpers applied to the stored dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers as num
from ..functions import text as txt
from ..functions import weeks
from ..operators.joins import join_trimmed
from ..operators.ranking import argmax_row_per_group as _argmax
from ..tables import Tables

ICU_INDICATOR = "Daily ICU occupancy"


def filter_indicator(spark: SparkSession, folder: str, indicator: str = ICU_INDICATOR) -> DataFrame:
    """Stored hospital rows of one indicator, exact and case-sensitive."""
    return Tables(spark, folder).icu_weeks.where(F.col("indicator") == F.lit(indicator))


FILTER_INDICATOR_SQL = "SELECT * FROM icu_weeks WHERE indicator = 'Daily ICU occupancy'"


def join_trimmed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension rows joined to hospital rows on trimmed, case-sensitive names."""
    t = Tables(spark, folder)
    dims = t.country_profiles.select("country", "region")
    icu = t.icu_weeks.select(F.col("country").alias("_icu_country"), "indicator", "year_week", "value")
    return join_trimmed(dims, icu, "country", "_icu_country").select(
        "country", "region", "indicator", "year_week", "value"
    )


JOIN_TRIMMED_KEYS_SQL = """
SELECT d.country, d.region, h.indicator, h.year_week, h.value
FROM country_profiles d JOIN icu_weeks h ON trim(d.country, ' ') = trim(h.country, ' ')
"""


def join_on_iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cases joined to hospital rows (any indicator) on trimmed country
    and on `YYYY-WW` equal to the normalised `YYYY-Www` label."""
    t = Tables(spark, folder)
    cases = t.case_weeks.select("country", "year_week", "cumulative_count")
    icu = t.icu_weeks.select("country", "year_week", "indicator", "value")
    c = cases.select(txt.trim_spaces("country").alias("_name"), "year_week", "cumulative_count")
    h = icu.select(
        txt.trim_spaces("country").alias("_h_name"),
        weeks.normalise_w_label("year_week").alias("_h_week"),
        "indicator",
        "value",
    )
    joined = c.join(h, (F.col("_name") == F.col("_h_name")) & (F.col("year_week") == F.col("_h_week")))
    return joined.select(
        F.col("_name").alias("country"), "year_week", "indicator", "cumulative_count", "value"
    )


_W_LABEL_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-W(0[1-9]|[1-4][0-9]|5[0-3])')
  THEN strftime(make_date(CAST(substr({c}, 1, 4) AS INT), 1, 4)
       - CAST(isodow(make_date(CAST(substr({c}, 1, 4) AS INT), 1, 4)) - 1 AS INT)
       + 7 * (CAST(substr({c}, 7, 2) AS INT) - 1), '%G-%V') END"""

JOIN_ON_ISO_WEEK_SQL = f"""
SELECT trim(f.country, ' ') AS country, f.year_week, h.indicator, f.cumulative_count, h.value
FROM case_weeks f JOIN icu_weeks h
  ON trim(f.country, ' ') = trim(h.country, ' ') AND f.year_week = {_W_LABEL_SQL.format(c='h.year_week')}
"""


def measure_ratio(spark: SparkSession, folder: str, indicator: str = ICU_INDICATOR) -> DataFrame:
    """ICU value over cumulative cases for each matching country and week."""
    pairs = join_on_iso_week(spark, folder).where(F.col("indicator") == F.lit(indicator))
    return pairs.select(
        "country", "year_week", "cumulative_count", "value",
        num.ratio("value", "cumulative_count").alias("ratio"),
    )


MEASURE_RATIO_SQL = f"""
SELECT country, year_week, cumulative_count, value,
       value::DOUBLE / NULLIF(cumulative_count, 0)::DOUBLE AS ratio
FROM ({JOIN_ON_ISO_WEEK_SQL}) WHERE indicator = 'Daily ICU occupancy'
"""


def argmax_row_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per (country, indicator), the stored row with the largest value; ties go
    to the earliest week label; all-missing groups yield nothing."""
    return _argmax(Tables(spark, folder).icu_weeks, ["country", "indicator"], "value", "year_week")


ARGMAX_ROW_PER_GROUP_SQL = """
SELECT country, indicator, date, year_week, value, source, url FROM (
  SELECT *, row_number() OVER (PARTITION BY country, indicator ORDER BY value DESC, year_week) AS rn
  FROM icu_weeks WHERE value IS NOT NULL) WHERE rn = 1
"""


def _distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).icu_weeks.select("date").where(F.col("date").isNotNull()).distinct()


def parse_iso_week_w_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct hospital label with the Monday starting its ISO week."""
    labels = Tables(spark, folder).icu_weeks.select("year_week").distinct()
    return labels.select("year_week", weeks.parse_iso_week_w("year_week").alias("week_start"))


def parse_day_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored dates written day first (`31-07-2020`) and parsed back."""
    texts = _distinct_dates(spark, folder).select(weeks.day_first_text("date").alias("text"))
    return texts.select("text", weeks.parse_day_first_date("text").alias("parsed"))


PARSE_DAY_FIRST_DATES_SQL = """
SELECT DISTINCT strftime(date, '%d-%m-%Y') AS text, date AS parsed FROM icu_weeks WHERE date IS NOT NULL
"""


def extract_year_week(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year, ISO year and ISO week of each distinct stored date."""
    return _distinct_dates(spark, folder).select(
        "date",
        F.year("date").alias("calendar_year"),
        weeks.iso_year("date").alias("iso_year"),
        weeks.iso_week("date").alias("iso_week"),
    )


EXTRACT_YEAR_WEEK_SQL = """
SELECT DISTINCT date, year(date)::INT AS calendar_year, isoyear(date)::INT AS iso_year, week(date)::INT AS iso_week
FROM icu_weeks WHERE date IS NOT NULL
"""


def format_year_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored date as its `YYYY-WW` ISO label."""
    return _distinct_dates(spark, folder).select("date", weeks.format_year_week("date").alias("label"))


FORMAT_YEAR_WEEK_SQL = """
SELECT DISTINCT date, strftime(date, '%G-%V') AS label FROM icu_weeks WHERE date IS NOT NULL
"""

PARSE_ISO_WEEK_W_LABELS_SQL = f"""
SELECT DISTINCT year_week,
  CASE WHEN regexp_full_match(year_week, '[0-9]{{4}}-W(0[1-9]|[1-4][0-9]|5[0-3])')
  THEN CAST(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)
       - CAST(isodow(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)) - 1 AS INT)
       + 7 * (CAST(substr(year_week, 7, 2) AS INT) - 1) AS DATE) END AS week_start
FROM icu_weeks
"""

PARSE_ISO_WEEK_LABELS_SQL = """
SELECT DISTINCT year_week,
  CASE WHEN regexp_full_match(year_week, '[0-9]{4}-(0[1-9]|[1-4][0-9]|5[0-3])')
  THEN CAST(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)
       - CAST(isodow(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)) - 1 AS INT)
       + 7 * (CAST(substr(year_week, 6, 2) AS INT) - 1) AS DATE) END AS week_start
FROM case_weeks WHERE year_week IS NOT NULL
"""
