"""Country and weekly-case analytics: the combined view, rate rankings at a
date and over the whole history, GDP cohorts, regional rates, duplicate
audits and the small operators they are built from.

Every rate uses the dimension's population, names match after trimming U+0020
spaces (case-sensitive), and NULL placement and tie-breaks are explicit so
results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers as num
from ..functions import text as txt
from ..functions.weeks import parse_iso_week, week_label_of
from ..operators.aggregates import duplicate_keys as _duplicate_keys
from ..operators.aggregates import ratio_of_sums as _ratio_of_sums
from ..operators.joins import join_trimmed, latest_non_null_per_key as _latest_rows, latest_week_per_key
from ..operators.ranking import top_k as _top_k
from ..operators.ranking import rank_within_groups, with_position
from ..schemas import COUNTRY_PROFILES, names
from ..tables import Tables

RATE_14_DAY = "cumulative_number_for_14_days_of_covid_19_cases_per_100000"
REPORT_DATE = "2020-07-31"


def combined(dims: DataFrame, facts: DataFrame) -> DataFrame:
    """Dimension rows beside each matching weekly row (every week), on trimmed names."""
    joined = join_trimmed(dims, facts)
    return joined.select(
        *[dims[c] for c in names(COUNTRY_PROFILES)],
        facts["weekly_count"].alias("latest_number_of_cases"),
        facts["rate_14_day"].alias(RATE_14_DAY),
        facts["year_week"].alias("date_information_extracted"),
    )


def combined_view(spark: SparkSession, folder: str) -> DataFrame:
    """Country attributes beside each matching week's count, 14-day rate and label."""
    t = Tables(spark, folder)
    return combined(t.country_profiles, t.case_weeks)


COMBINED_VIEW_SQL = f"""
SELECT d.*, f.weekly_count AS latest_number_of_cases, f.rate_14_day AS {RATE_14_DAY},
       f.year_week AS date_information_extracted
FROM country_profiles d JOIN case_weeks f ON trim(d.country, ' ') = trim(f.country, ' ')
"""


def rate_pairs(dims: DataFrame, facts: DataFrame) -> DataFrame:
    """`year_week, country, cases_per_100000, region, population, density,
    cumulative_count`: each weekly row paired with each matching dimension row,
    the rate using the dimension's population."""
    d = dims.select(
        F.col("country").alias("dim_country"),
        F.col("region"),
        F.col("population").alias("dim_population"),
        F.col("pop_density_per_sq_mi"),
    )
    f = facts.select("country", "year_week", "cumulative_count")
    pairs = f.join(d, txt.trim_spaces(f["country"]) == txt.trim_spaces(d["dim_country"]), "inner")
    return pairs.withColumn(
        "cases_per_100000", num.per_capita_rate("cumulative_count", "dim_population", 100_000)
    )


def _week_pairs(spark: SparkSession, folder: str, date: str) -> DataFrame:
    t = Tables(spark, folder)
    # The bare column is compared with a constant label so the filter reaches
    # the Parquet scan as a pushed predicate.
    facts = t.case_weeks.where(F.col("year_week") == week_label_of(date))
    return rate_pairs(t.country_profiles, facts)


def highest_rate_at_date(spark: SparkSession, folder: str, date: str = REPORT_DATE,
                         skip_nulls: bool = False) -> DataFrame:
    """The country with most cumulative cases per 100,000 in the ISO week of
    `date`; an unknown rate ranks highest unless `skip_nulls`, which ranks only
    known rates; ties go to the smaller name."""
    pairs = _week_pairs(spark, folder, date)
    if skip_nulls:
        pairs = pairs.where(F.col("cases_per_100000").isNotNull())
    return _top_k(
        pairs.select("country", "cases_per_100000"),
        [F.desc_nulls_first("cases_per_100000"), F.asc("country")],
        1,
    )


HIGHEST_RATE_AT_DATE_SQL = """
SELECT f.country, f.cumulative_count::DOUBLE / NULLIF(d.population, 0)::DOUBLE * 100000 AS cases_per_100000
FROM case_weeks f JOIN country_profiles d ON trim(f.country, ' ') = trim(d.country, ' ')
WHERE f.year_week = '2020-31'
ORDER BY cases_per_100000 DESC NULLS FIRST, f.country LIMIT 1
"""


def lowest_rates_at_date(spark: SparkSession, folder: str, date: str = REPORT_DATE, k: int = 10,
                         skip_nulls: bool = False) -> DataFrame:
    """The k countries with the fewest cumulative cases per 100,000 in the ISO
    week of `date`; unknown rates last (left out with `skip_nulls`), ties by name."""
    pairs = _week_pairs(spark, folder, date)
    if skip_nulls:
        pairs = pairs.where(F.col("cases_per_100000").isNotNull())
    return _top_k(
        pairs.select("country", "cases_per_100000"),
        [F.asc_nulls_last("cases_per_100000"), F.asc("country")],
        k,
    )


LOWEST_RATES_AT_DATE_SQL = """
SELECT f.country, f.cumulative_count::DOUBLE / NULLIF(d.population, 0)::DOUBLE * 100000 AS cases_per_100000
FROM case_weeks f JOIN country_profiles d ON trim(f.country, ' ') = trim(d.country, ' ')
WHERE f.year_week = '2020-31'
ORDER BY cases_per_100000 ASC NULLS LAST, f.country LIMIT 10
"""


def gdp_order():
    """Richest first, unknown GDP counting as richest, then names in binary order."""
    return [F.desc_nulls_first("gdp_per_capita"), F.asc("country"), F.asc("region")]


def richest_cohort(dims: DataFrame, k: int = 20, skip_nulls: bool = False) -> DataFrame:
    """The first k dimension rows by GDP; rows without facts still take places.
    Unknown GDP counts as richest unless `skip_nulls`, which ranks known GDP only."""
    rows = dims.select("country", "region", "gdp_per_capita")
    if skip_nulls:
        rows = rows.where(F.col("gdp_per_capita").isNotNull())
    return _top_k(rows, gdp_order(), k)


def _top_latest(facts: DataFrame, cohort: DataFrame, k: int) -> DataFrame:
    latest = _latest_rows(facts).select("country", "cumulative_count")
    # The cohort has at most `k` rows by construction: a proven bound, so it is
    # broadcast and the latest rows are never shuffled for this join.
    c = F.broadcast(cohort.select(F.col("country").alias("cohort_country")))
    pairs = latest.join(c, txt.trim_spaces(latest["country"]) == txt.trim_spaces(c["cohort_country"]), "inner")
    return _top_k(
        pairs.select("country", F.col("cumulative_count").alias("latest_cases")),
        [F.desc_nulls_first("latest_cases"), F.asc("country")],
        k,
    )


def top_cases_among_richest(spark: SparkSession, folder: str, cohort_size: int = 20, k: int = 10,
                            skip_nulls: bool = False) -> DataFrame:
    """Top k countries by latest cumulative cases among the richest dimension
    rows, the cohort cut before checking for facts."""
    t = Tables(spark, folder)
    return _top_latest(t.case_weeks, richest_cohort(t.country_profiles, cohort_size, skip_nulls), k)


_LATEST_SQL = """
latest AS (
  SELECT f.* FROM case_weeks f JOIN (
    SELECT country, max(year_week) AS lw FROM case_weeks
    WHERE cumulative_count IS NOT NULL AND country IS NOT NULL GROUP BY country
  ) l ON f.country = l.country AND f.year_week = l.lw
)"""

TOP_CASES_AMONG_RICHEST_SQL = f"""
WITH cohort AS (
  SELECT country FROM country_profiles
  ORDER BY gdp_per_capita DESC NULLS FIRST, country, region LIMIT 20
), {_LATEST_SQL}
SELECT l.country, l.cumulative_count AS latest_cases
FROM latest l JOIN cohort c ON trim(l.country, ' ') = trim(c.country, ' ')
ORDER BY latest_cases DESC NULLS FIRST, l.country LIMIT 10
"""


def top_cases_among_richest_reporting(spark: SparkSession, folder: str, cohort_size: int = 20,
                                      k: int = 10) -> DataFrame:
    """As `top_cases_among_richest`, the cohort drawn only from dimension
    countries that have weekly facts (distinct country and GDP pairs)."""
    t = Tables(spark, folder)
    dims, facts = t.country_profiles, t.case_weeks
    reporting = dims.join(facts, txt.trim_spaces(dims["country"]) == txt.trim_spaces(facts["country"]), "left_semi")
    cohort = _top_k(
        reporting.select("country", "gdp_per_capita").distinct(),
        [F.desc_nulls_first("gdp_per_capita"), F.asc("country")],
        cohort_size,
    )
    return _top_latest(facts, cohort, k)


TOP_CASES_AMONG_RICHEST_REPORTING_SQL = f"""
WITH cohort AS (
  SELECT DISTINCT d.country, d.gdp_per_capita FROM country_profiles d
  WHERE EXISTS (SELECT 1 FROM case_weeks f WHERE trim(f.country, ' ') = trim(d.country, ' '))
  ORDER BY d.gdp_per_capita DESC NULLS FIRST, d.country LIMIT 20
), {_LATEST_SQL}
SELECT l.country, l.cumulative_count AS latest_cases
FROM latest l JOIN cohort c ON trim(l.country, ' ') = trim(c.country, ' ')
ORDER BY latest_cases DESC NULLS FIRST, l.country LIMIT 10
"""


def _region_rates(pairs: DataFrame, keys: list[str]) -> DataFrame:
    agg = pairs.groupBy(*keys).agg(
        F.sum("cumulative_count").alias("_cases"),
        F.sum("dim_population").alias("_population"),
        F.max("pop_density_per_sq_mi").alias("population_density"),
    )
    return agg.select(
        *keys,
        num.pooled_rate(F.col("_cases"), F.col("_population"), 1_000_000).alias("cases_per_million"),
        "population_density",
    )


def region_rates_at_date(spark: SparkSession, folder: str, date: str = REPORT_DATE) -> DataFrame:
    """Cases per million (pooled: summed counts over summed population) and the
    highest density per region in the ISO week of `date`, highest rate first."""
    rates = _region_rates(_week_pairs(spark, folder, date), ["region"])
    return rates.orderBy(F.desc_nulls_first("cases_per_million"), F.asc("region"))


_REGION_SELECT = """
sum(f.cumulative_count)::DOUBLE / NULLIF(sum(d.population)::DOUBLE / 1000000, 0) AS cases_per_million,
max(d.pop_density_per_sq_mi) AS population_density
FROM case_weeks f JOIN country_profiles d ON trim(f.country, ' ') = trim(d.country, ' ')"""

REGION_RATES_AT_DATE_SQL = f"""
SELECT d.region, {_REGION_SELECT}
WHERE f.year_week = '2020-31' GROUP BY d.region
"""


def region_rates_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """The regional rates for every week label at once."""
    t = Tables(spark, folder)
    pairs = rate_pairs(t.country_profiles, t.case_weeks.where(F.col("year_week").isNotNull()))
    return _region_rates(pairs, ["year_week", "region"])


REGION_RATES_BY_WEEK_SQL = f"""
SELECT f.year_week, d.region, {_REGION_SELECT}
WHERE f.year_week IS NOT NULL GROUP BY f.year_week, d.region
"""


def _known_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = rate_pairs(t.country_profiles, t.case_weeks.where(F.col("year_week").isNotNull()))
    return pairs.where(F.col("cases_per_100000").isNotNull())


def weekly_rate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Every week's countries ranked by cumulative cases per 100,000; rank 1 is
    the highest and ties share a rank."""
    pairs = _known_rates(spark, folder).select("year_week", "country", "cases_per_100000")
    return rank_within_groups(pairs, "year_week", "cases_per_100000", "rank_desc")


_RATE_PAIRS_SQL = """
pairs AS (
  SELECT f.year_week, f.country,
         f.cumulative_count::DOUBLE / NULLIF(d.population, 0)::DOUBLE * 100000 AS cases_per_100000
  FROM case_weeks f JOIN country_profiles d ON trim(f.country, ' ') = trim(d.country, ' ')
  WHERE f.year_week IS NOT NULL
)"""

WEEKLY_RATE_RANKINGS_SQL = f"""
WITH {_RATE_PAIRS_SQL}
SELECT year_week, country, cases_per_100000,
       rank() OVER (PARTITION BY year_week ORDER BY cases_per_100000 DESC) AS rank_desc
FROM pairs WHERE cases_per_100000 IS NOT NULL
"""


def deaths_rate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Every week's countries ranked by cumulative deaths per 100,000, over the stored
    rows that count deaths; rank 1 is the highest and ties share a rank."""
    t = Tables(spark, folder)
    deaths = t.case_weeks.where("indicator = 'deaths' AND year_week IS NOT NULL").select("year_week", "country", "cumulative_count")
    people = t.country_profiles.select(F.col("country").alias("_name"), "population")
    rate = num.per_capita_rate("cumulative_count", "population").alias("deaths_per_100000")
    pairs = join_trimmed(deaths, people, "country", "_name").select("year_week", "country", rate)
    return rank_within_groups(pairs.where(F.col("deaths_per_100000").isNotNull()), "year_week", "deaths_per_100000", "rank_desc")


DEATHS_RATE_RANKINGS_SQL = """
WITH pairs AS (
  SELECT f.year_week, f.country, f.cumulative_count::DOUBLE / d.population::DOUBLE * 100000 AS deaths_per_100000
  FROM case_weeks f JOIN country_profiles d ON trim(f.country, ' ') = trim(d.country, ' ')
  WHERE f.year_week IS NOT NULL AND f.indicator = 'deaths' AND d.population <> 0 AND f.cumulative_count IS NOT NULL
)
SELECT *, rank() OVER (PARTITION BY year_week ORDER BY deaths_per_100000 DESC) AS rank_desc FROM pairs
"""


def approx_rate_quantiles_by_week(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per week: the exact number of known rates and approximate median and 90th
    percentile (Greenwald-Khanna summaries merged across partitions; rank error
    at most n / accuracy)."""
    pairs = _known_rates(spark, folder)
    agg = pairs.groupBy("year_week").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("cases_per_100000", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("year_week", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def latest_cases_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's latest week with a known cumulative count, that count
    (largest if the week has several rows) and how many rows the week holds."""
    facts = Tables(spark, folder).case_weeks.select("country", "year_week", "cumulative_count")
    latest = latest_week_per_key(facts).select(
        F.col("country").alias("_country"), "latest_week"
    )
    rows = facts.join(
        latest, (F.col("country") == F.col("_country")) & (F.col("year_week") == F.col("latest_week"))
    )
    return rows.groupBy("country", "latest_week").agg(
        F.max("cumulative_count").alias("latest_cases"),
        F.count(F.lit(1)).alias("rows_in_week"),
    )


LATEST_CASES_PER_COUNTRY_SQL = f"""
WITH {_LATEST_SQL}
SELECT country, max(year_week) AS latest_week, max(cumulative_count) AS latest_cases, count(*) AS rows_in_week
FROM latest GROUP BY country
"""


def duplicate_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (country, region) pairs of the dimension, as stored."""
    return _duplicate_keys(Tables(spark, folder).country_profiles, ["country", "region"])


DUPLICATE_COUNTRIES_SQL = """
SELECT country, region, count(*) AS count FROM country_profiles GROUP BY country, region HAVING count(*) > 1
"""


def duplicate_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (country, year_week) pairs of the weekly table, indicator ignored."""
    return _duplicate_keys(Tables(spark, folder).case_weeks, ["country", "year_week"])


DUPLICATE_WEEKLY_SQL = """
SELECT country, year_week, count(*) AS count FROM case_weeks GROUP BY country, year_week HAVING count(*) > 1
"""


def duplicate_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (country, week) pairs of the combined view, worst first: the
    join fan-out that repeated or differently padded names cause."""
    view = combined_view(spark, folder)
    dups = _duplicate_keys(view, ["country", "date_information_extracted"], "duplicate_count")
    return dups.orderBy(F.desc("duplicate_count"), "country", "date_information_extracted")


DUPLICATE_COMBINED_SQL = f"""
SELECT country, date_information_extracted, count(*) AS duplicate_count
FROM ({COMBINED_VIEW_SQL}) GROUP BY country, date_information_extracted HAVING count(*) > 1
"""


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (country, GDP) pairs of dimension rows with at least one fact.

    Existence is a semi join: the facts are never multiplied and then folded
    back by the distinct."""
    t = Tables(spark, folder)
    dims, facts = t.country_profiles, t.case_weeks
    having = dims.join(facts, txt.trim_spaces(dims["country"]) == txt.trim_spaces(facts["country"]), "left_semi")
    return having.select("country", "gdp_per_capita").distinct()


DISTINCT_ROWS_SQL = f"""
SELECT DISTINCT country, gdp_per_capita FROM ({COMBINED_VIEW_SQL})
"""


def join_top_k_cohort(spark: SparkSession, folder: str, cohort_size: int = 20) -> DataFrame:
    """Weekly facts of the richest dimension rows, a repeated member repeating its facts."""
    t = Tables(spark, folder)
    cohort = richest_cohort(t.country_profiles, cohort_size).select(
        F.col("country").alias("cohort_country"), "gdp_per_capita"
    )
    facts = t.case_weeks.select("country", "year_week", "cumulative_count")
    c = F.broadcast(cohort)
    return facts.join(c, txt.trim_spaces(facts["country"]) == txt.trim_spaces(c["cohort_country"]), "inner")


JOIN_TOP_K_COHORT_SQL = """
WITH cohort AS (
  SELECT country, gdp_per_capita FROM country_profiles
  ORDER BY gdp_per_capita DESC NULLS FIRST, country, region LIMIT 20
)
SELECT f.country, f.year_week, f.cumulative_count, c.country AS cohort_country, c.gdp_per_capita
FROM case_weeks f JOIN cohort c ON trim(f.country, ' ') = trim(c.country, ' ')
"""


def group_max(spark: SparkSession, folder: str) -> DataFrame:
    """Highest density per region and last reported week per country, told apart by `kind`."""
    t = Tables(spark, folder)
    density = t.country_profiles.groupBy("region").agg(F.max("pop_density_per_sq_mi").alias("max_number"))
    last_week = t.case_weeks.groupBy("country").agg(
        F.max(F.when(F.col("cumulative_count").isNotNull(), F.col("year_week"))).alias("max_text")
    )
    return density.select(
        F.lit("region_density").alias("kind"),
        F.col("region").alias("group_value"),
        F.lit(None).cast("string").alias("max_text"),
        "max_number",
    ).unionByName(
        last_week.select(
            F.lit("last_week").alias("kind"),
            F.col("country").alias("group_value"),
            "max_text",
            F.lit(None).cast("decimal(28,10)").alias("max_number"),
        )
    )


GROUP_MAX_SQL = """
SELECT 'region_density' AS kind, region AS group_value, NULL::VARCHAR AS max_text,
       max(pop_density_per_sq_mi) AS max_number FROM country_profiles GROUP BY region
UNION ALL
SELECT 'last_week', country, max(CASE WHEN cumulative_count IS NOT NULL THEN year_week END), NULL::DECIMAL(28,10)
FROM case_weeks GROUP BY country
"""


def ratio_of_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled weekly case rate per week label, per 100,000."""
    facts = Tables(spark, folder).case_weeks.where(F.col("year_week").isNotNull())
    rates = _ratio_of_sums(facts, ["year_week"], "weekly_count", "population", 100_000, "rate_per_100000")
    return rates.select(
        "year_week", F.col("_num").alias("cases"), F.col("_den").alias("population"), "rate_per_100000"
    )


RATIO_OF_SUMS_SQL = """
SELECT year_week, sum(weekly_count)::BIGINT AS cases, sum(population)::BIGINT AS population,
       sum(weekly_count)::DOUBLE / NULLIF(sum(population)::DOUBLE / 100000, 0) AS rate_per_100000
FROM case_weeks WHERE year_week IS NOT NULL GROUP BY year_week
"""


def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    """The whole dimension by GDP (unknown first), then name and region, with positions."""
    dims = Tables(spark, folder).country_profiles.select("country", "region", "gdp_per_capita")
    return with_position(dims, gdp_order(), "position")


SORT_DESCENDING_SQL = """
SELECT row_number() OVER (ORDER BY gdp_per_capita DESC NULLS FIRST, country, region) AS position,
       country, region, gdp_per_capita
FROM country_profiles
"""


def top_k(spark: SparkSession, folder: str, k: int = 20, skip_nulls: bool = False) -> DataFrame:
    """The k richest dimension rows, unknown GDP counting as richest unless `skip_nulls`."""
    return richest_cohort(Tables(spark, folder).country_profiles, k, skip_nulls)


TOP_K_SQL = """
SELECT country, region, gdp_per_capita FROM country_profiles
ORDER BY gdp_per_capita DESC NULLS FIRST, country, region LIMIT 20
"""


def bottom_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k poorest dimension rows, unknown GDP last."""
    dims = Tables(spark, folder).country_profiles.select("country", "region", "gdp_per_capita")
    return _top_k(dims, [F.asc_nulls_last("gdp_per_capita"), F.asc("country"), F.asc("region")], k)


BOTTOM_K_SQL = """
SELECT country, region, gdp_per_capita FROM country_profiles
ORDER BY gdp_per_capita ASC NULLS LAST, country, region LIMIT 10
"""


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly columns under the combined view's names."""
    facts = Tables(spark, folder).case_weeks
    return facts.select(
        "country",
        F.col("weekly_count").alias("latest_number_of_cases"),
        F.col("rate_14_day").alias(RATE_14_DAY),
        F.col("year_week").alias("date_information_extracted"),
    )


PROJECT_RENAME_SQL = f"""
SELECT country, weekly_count AS latest_number_of_cases, rate_14_day AS {RATE_14_DAY},
       year_week AS date_information_extracted FROM case_weeks
"""


def filter_week_of_date(spark: SparkSession, folder: str, date: str = REPORT_DATE,
                        calendar_year: bool = False) -> DataFrame:
    """Weekly rows of the ISO week containing `date`, compared on the bare
    column so the predicate is pushed to the scan.

    `calendar_year=True` instead matches the calendar year and ISO week of each
    row's Monday against those of `date`, which misses or misplaces the weeks
    around New Year; it reproduces filters written that way and cannot be
    pushed to the scan."""
    facts = Tables(spark, folder).case_weeks
    if not calendar_year:
        return facts.where(F.col("year_week") == week_label_of(date))
    monday = parse_iso_week("year_week")
    day = F.to_date(F.lit(date))
    return facts.where((F.year(monday) == F.year(day)) & (F.weekofyear(monday) == F.weekofyear(day)))


FILTER_WEEK_OF_DATE_SQL = """
SELECT * FROM case_weeks WHERE year_week = strftime(DATE '2020-07-31', '%G-%V')
"""


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rows with a cumulative count (zero kept)."""
    return Tables(spark, folder).case_weeks.where(F.col("cumulative_count").isNotNull())


FILTER_NOT_NULL_SQL = "SELECT * FROM case_weeks WHERE cumulative_count IS NOT NULL"


def latest_non_null_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every weekly row in its country's last week with a known cumulative count."""
    return _latest_rows(Tables(spark, folder).case_weeks)


LATEST_NON_NULL_PER_KEY_SQL = f"WITH {_LATEST_SQL} SELECT * FROM latest"


def per_capita_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly count per 100,000 of the row's own (feed) population."""
    facts = Tables(spark, folder).case_weeks
    return facts.select(
        "country", "year_week", "indicator", num.per_capita_rate("weekly_count", "population").alias("rate")
    )


PER_CAPITA_RATE_SQL = """
SELECT country, year_week, indicator, weekly_count::DOUBLE / NULLIF(population, 0)::DOUBLE * 100000 AS rate
FROM case_weeks
"""


def trim_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct fact country name with its U+0020-trimmed form."""
    names_ = Tables(spark, folder).case_weeks.select("country").where(F.col("country").isNotNull()).distinct()
    return names_.select("country", F.trim(F.col("country")).alias("trimmed"))


TRIM_SPACES_SQL = """
SELECT DISTINCT country, trim(country, ' ') AS trimmed FROM case_weeks WHERE country IS NOT NULL
"""


def parse_iso_week_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct weekly label with the Monday starting its ISO week."""
    labels = Tables(spark, folder).case_weeks.select("year_week").where(F.col("year_week").isNotNull()).distinct()
    return labels.select("year_week", parse_iso_week("year_week").alias("week_start"))


def sheet_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Country names occurring on more than one sheet line, exact text."""
    return _duplicate_keys(Tables(spark, folder).country_sheet, ["country"])


SHEET_DUPLICATE_NAMES_SQL = """
SELECT country, count(*) AS count FROM country_sheet GROUP BY country HAVING count(*) > 1
"""
