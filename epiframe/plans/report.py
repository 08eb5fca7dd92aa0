"""The ICU and cases report: one panel from a three-way join, and the chart
data sets, peaks and fits derived from it.

Charts become the tables behind them, computed on the cluster: a scatter plot
is its distinct points with how many panel rows fall on each, which is the
overplotting that half-transparent markers show. Only these aggregates leave
the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers as num
from ..functions import text as txt
from ..functions import weeks
from ..operators.ranking import argmax_row_per_group
from ..tables import Tables
from .hospital import ICU_INDICATOR, _W_LABEL_SQL

PANEL_COLUMNS = [
    "country",
    "gdp_per_capita",
    "covid_cases",
    "icu_admissions",
    "icu_admissions_ratio",
    "formatted_year_week",
]


def panel(dims: DataFrame, facts: DataFrame, icu: DataFrame, indicator: str = ICU_INDICATOR,
          calendar_year: bool = False) -> DataFrame:
    """GDP, cumulative cases, the indicator's value and their ratio per matched
    (dimension row, weekly row, hospital row).

    The two large inputs are joined first on (trimmed name, normalised week),
    then the dimension, which adaptive execution broadcasts when it measures
    small. The indicator filter is applied at the hospital scan.
    """
    h = icu.where(F.col("indicator") == F.lit(indicator)).select(
        txt.trim_spaces("country").alias("_name"),
        weeks.normalise_w_label("year_week", calendar_year).alias("formatted_year_week"),
        F.col("value").alias("icu_admissions"),
    )
    f = facts.select(
        txt.trim_spaces("country").alias("_f_name"),
        F.col("year_week").alias("_f_week"),
        F.col("cumulative_count").alias("covid_cases"),
    )
    d = dims.select(txt.trim_spaces("country").alias("_d_name"), "gdp_per_capita")
    fh = f.join(h, (F.col("_f_name") == F.col("_name")) & (F.col("_f_week") == F.col("formatted_year_week")))
    full = fh.join(d, F.col("_name") == F.col("_d_name"))
    return full.select(
        F.col("_name").alias("country"),
        "gdp_per_capita",
        "covid_cases",
        "icu_admissions",
        num.ratio("icu_admissions", "covid_cases").alias("icu_admissions_ratio"),
        "formatted_year_week",
    )


def icu_case_panel(spark: SparkSession, folder: str, indicator: str = ICU_INDICATOR) -> DataFrame:
    """The report panel for one hospital indicator."""
    t = Tables(spark, folder)
    return panel(t.country_profiles, t.case_weeks, t.icu_weeks, indicator)


# The panel as parameterised Spark SQL; `{dims}`, `{facts}` and `{icu}` are
# DataFrames bound at call time and `:indicator` a named parameter.
PANEL_SPARK_SQL = """
SELECT trim(c.country) AS country,
       c.gdp_per_capita,
       f.cumulative_count AS covid_cases,
       h.value AS icu_admissions,
       CASE WHEN f.cumulative_count <> 0
            THEN CAST(h.value AS DOUBLE) / CAST(f.cumulative_count AS DOUBLE) END AS icu_admissions_ratio,
       h.week AS formatted_year_week
FROM {dims} c
JOIN {facts} f ON trim(c.country) = trim(f.country)
JOIN (
  SELECT country, value,
         CASE WHEN year_week RLIKE '^[0-9]{{4}}-W(0[1-9]|[1-4][0-9]|5[0-3])\\\\z' THEN
           concat(lpad(CAST(extract(YEAROFWEEK FROM monday) AS STRING), 4, '0'), '-',
                  lpad(CAST(weekofyear(monday) AS STRING), 2, '0')) END AS week
  FROM (
    SELECT country, value, year_week,
           date_add(trunc(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4), 'week'),
                    (CAST(substr(year_week, 7, 2) AS INT) - 1) * 7) AS monday
    FROM {icu}
    WHERE indicator = :indicator
      AND year_week RLIKE '^[0-9]{{4}}-W(0[1-9]|[1-4][0-9]|5[0-3])\\\\z'
  )
) h ON trim(c.country) = trim(h.country) AND f.year_week = h.week
"""


def sql_to_frame(spark: SparkSession, folder: str, indicator: str = ICU_INDICATOR) -> DataFrame:
    """The panel from SQL text with a named parameter; the result stays a
    distributed DataFrame."""
    t = Tables(spark, folder)
    return spark.sql(
        PANEL_SPARK_SQL,
        args={"indicator": indicator},
        dims=t.country_profiles,
        facts=t.case_weeks,
        icu=t.icu_weeks,
    )


ICU_CASE_PANEL_SQL = f"""
SELECT trim(c.country, ' ') AS country, c.gdp_per_capita, f.cumulative_count AS covid_cases,
       h.value AS icu_admissions, h.value::DOUBLE / NULLIF(f.cumulative_count, 0)::DOUBLE AS icu_admissions_ratio,
       {_W_LABEL_SQL.format(c='h.year_week')} AS formatted_year_week
FROM country_profiles c
JOIN case_weeks f ON trim(c.country, ' ') = trim(f.country, ' ')
JOIN icu_weeks h ON trim(c.country, ' ') = trim(h.country, ' ')
  AND f.year_week = {_W_LABEL_SQL.format(c='h.year_week')}
WHERE h.indicator = 'Daily ICU occupancy'
"""


def _binned(c: Column, width: float | None) -> Column:
    if width is None:
        return c
    return F.floor(c / F.lit(width)) * F.lit(width)


def scatter_points(p: DataFrame, x: str, y: str, x_width: float | None = None,
                   y_width: float | None = None) -> DataFrame:
    """Distinct (x, y) points of a panel with how many rows fall on each;
    rows missing either coordinate are left out. Optional bin widths snap
    points to a grid so the result stays small at scale."""
    pts = p.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        _binned(F.col(x), x_width).alias("x"), _binned(F.col(y), y_width).alias("y")
    )
    return pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("points"))


def scatter_gdp_cases(spark: SparkSession, folder: str, x_width: float | None = None,
                      y_width: float | None = None) -> DataFrame:
    """GDP per capita against cumulative cases."""
    return scatter_points(icu_case_panel(spark, folder), "gdp_per_capita", "covid_cases", x_width, y_width)


def scatter_gdp_icu(spark: SparkSession, folder: str, x_width: float | None = None,
                    y_width: float | None = None) -> DataFrame:
    """GDP per capita against ICU occupancy."""
    return scatter_points(icu_case_panel(spark, folder), "gdp_per_capita", "icu_admissions", x_width, y_width)


def scatter_cases_icu(spark: SparkSession, folder: str, x_width: float | None = None,
                      y_width: float | None = None) -> DataFrame:
    """Cumulative cases against ICU occupancy."""
    return scatter_points(icu_case_panel(spark, folder), "covid_cases", "icu_admissions", x_width, y_width)


def _scatter_sql(x: str, y: str) -> str:
    return f"""
SELECT {x} AS x, {y} AS y, count(*) AS points FROM ({ICU_CASE_PANEL_SQL})
WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY {x}, {y}
"""


SCATTER_GDP_CASES_SQL = _scatter_sql("gdp_per_capita", "covid_cases")
SCATTER_GDP_ICU_SQL = _scatter_sql("gdp_per_capita", "icu_admissions")
SCATTER_CASES_ICU_SQL = _scatter_sql("covid_cases", "icu_admissions")


def peak_rows(p: DataFrame, measure: str) -> DataFrame:
    """Per panel country, a row with the greatest `measure`, earliest week on ties."""
    return argmax_row_per_group(p, ["country"], measure, "formatted_year_week")


def peak_cases_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel country's row with the highest cumulative count."""
    return peak_rows(icu_case_panel(spark, folder), "covid_cases")


def peak_icu_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel country's row with the highest ICU occupancy."""
    return peak_rows(icu_case_panel(spark, folder), "icu_admissions")


CORRELATION_PAIRS = [
    ("gdp_cases", "gdp_per_capita", "covid_cases"),
    ("gdp_icu", "gdp_per_capita", "icu_admissions"),
    ("cases_icu", "covid_cases", "icu_admissions"),
]


def correlations(p: DataFrame) -> DataFrame:
    """Sample Pearson correlation of each chart's pair over the panel, in one
    pass: one aggregate row, unpivoted to three. NULL when fewer than two
    complete rows or either value is constant."""
    aggs = []
    for name, x, y in CORRELATION_PAIRS:
        xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        aggs += [
            F.count(F.when(both, F.lit(1))).alias(f"{name}_n"),
            F.corr(F.when(both, xd), F.when(both, yd)).alias(f"{name}_r"),
            (F.min(F.when(both, xd)) < F.max(F.when(both, xd))).alias(f"{name}_xv"),
            (F.min(F.when(both, yd)) < F.max(F.when(both, yd))).alias(f"{name}_yv"),
        ]
    one = p.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("pair"),
            F.col(f"{name}_n").alias("n"),
            F.when(
                (F.col(f"{name}_n") >= 2) & F.col(f"{name}_xv") & F.col(f"{name}_yv"), F.col(f"{name}_r")
            ).alias("pearson"),
        )
        for name, _, _ in CORRELATION_PAIRS
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def panel_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation behind each of the three scatter charts."""
    return correlations(icu_case_panel(spark, folder))


def _corr_sql(name: str, x: str, y: str) -> str:
    return f"""SELECT '{name}' AS pair, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2
        AND min({x}) FILTER (WHERE {y} IS NOT NULL) < max({x}) FILTER (WHERE {y} IS NOT NULL)
        AND min({y}) FILTER (WHERE {x} IS NOT NULL) < max({y}) FILTER (WHERE {x} IS NOT NULL)
       THEN corr({y}::DOUBLE, {x}::DOUBLE) END AS pearson FROM panel"""


PANEL_CORRELATIONS_SQL = f"WITH panel AS ({ICU_CASE_PANEL_SQL}) " + " UNION ALL ".join(
    _corr_sql(n, x, y) for n, x, y in CORRELATION_PAIRS
)


def linear_fits(p: DataFrame) -> DataFrame:
    """Per country, the least-squares line icu = intercept + slope * cases and
    its r2, for countries with two or more complete rows and at least two
    distinct case counts; r2 is NULL when ICU values are constant. Sums of
    moments merge across partitions, so a large country is never gathered."""
    x = F.col("covid_cases").cast("double")
    y = F.col("icu_admissions").cast("double")
    complete = p.where(F.col("covid_cases").isNotNull() & F.col("icu_admissions").isNotNull())
    agg = complete.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.min(x).alias("_x0"),
        F.max(x).alias("_x1"),
        F.min(y).alias("_y0"),
        F.max(y).alias("_y1"),
    )
    return agg.where((F.col("n") >= 2) & (F.col("_x0") < F.col("_x1"))).select(
        "country", "n", "slope", "intercept", F.when(F.col("_y0") < F.col("_y1"), F.col("_r2")).alias("r2")
    )


def icu_cases_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, a line predicting ICU occupancy from cumulative cases."""
    return linear_fits(icu_case_panel(spark, folder))


ICU_CASES_LINEAR_FIT_SQL = f"""
WITH panel AS ({ICU_CASE_PANEL_SQL})
SELECT country, count(*) AS n,
       regr_slope(icu_admissions::DOUBLE, covid_cases::DOUBLE) AS slope,
       regr_intercept(icu_admissions::DOUBLE, covid_cases::DOUBLE) AS intercept,
       CASE WHEN min(icu_admissions) < max(icu_admissions)
            THEN regr_r2(icu_admissions::DOUBLE, covid_cases::DOUBLE) END AS r2
FROM panel WHERE covid_cases IS NOT NULL AND icu_admissions IS NOT NULL
GROUP BY country HAVING count(*) >= 2 AND min(covid_cases) < max(covid_cases)
"""
