"""Consistency and coverage of the stored series: running totals that do not
add up, weeks one series has and the other lacks, and pooled ICU occupancy by
region. Each is built from equi-joins and grouped aggregates, so no country's
history is ever gathered into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import numbers as num
from ..functions import text as txt
from ..functions import weeks
from ..tables import Tables
from .hospital import ICU_INDICATOR, _W_LABEL_SQL


def cumulative_count_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rows whose cumulative count is not the previous ISO week's
    cumulative count plus this week's count, per (country, indicator).

    The previous week is found by an equi-join on the label of the week
    before (computed from the Monday), not by a window over each country, so
    a country holding a large share of the rows is split like any other key.
    Rows without a stored previous week, or with a NULL among the three
    counts, are not judged.
    """
    facts = Tables(spark, folder).case_weeks
    cur = facts.where(
        F.col("country").isNotNull() & F.col("indicator").isNotNull() & weeks.is_existing_week("year_week")
    ).select(
        "country", "indicator", "year_week", "weekly_count", "cumulative_count",
        weeks.format_year_week(F.date_sub(weeks.parse_iso_week("year_week"), 7)).alias("_prev_week"),
    )
    prev = facts.select(
        F.col("country").alias("_p_country"),
        F.col("indicator").alias("_p_indicator"),
        F.col("year_week").alias("_p_week"),
        F.col("cumulative_count").alias("previous_cumulative_count"),
    )
    pairs = cur.join(
        prev,
        (F.col("country") == F.col("_p_country"))
        & (F.col("indicator") == F.col("_p_indicator"))
        & (F.col("_prev_week") == F.col("_p_week")),
    )
    expected = F.col("previous_cumulative_count").cast("bigint") + F.col("weekly_count").cast("bigint")
    out = pairs.select(
        "country", "indicator", "year_week", "previous_cumulative_count", "weekly_count", "cumulative_count",
        expected.alias("expected_cumulative_count"),
    )
    return out.where(F.col("cumulative_count").cast("bigint") != F.col("expected_cumulative_count"))


CUMULATIVE_COUNT_CONSISTENCY_SQL = """
WITH cur AS (
  SELECT country, indicator, year_week, weekly_count, cumulative_count,
         strftime(CAST(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)
              - CAST(isodow(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)) - 1 AS INT)
              + 7 * (CAST(substr(year_week, 6, 2) AS INT) - 1) - 7 AS DATE), '%G-%V') AS prev_week,
         strftime(CAST(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)
              - CAST(isodow(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)) - 1 AS INT)
              + 7 * (CAST(substr(year_week, 6, 2) AS INT) - 1) AS DATE), '%G-%V') AS roundtrip
  FROM case_weeks
  WHERE country IS NOT NULL AND indicator IS NOT NULL
    AND regexp_full_match(year_week, '[0-9]{4}-(0[1-9]|[1-4][0-9]|5[0-3])')
)
SELECT c.country, c.indicator, c.year_week, p.cumulative_count AS previous_cumulative_count,
       c.weekly_count, c.cumulative_count,
       p.cumulative_count::BIGINT + c.weekly_count::BIGINT AS expected_cumulative_count
FROM cur c JOIN case_weeks p
  ON c.country = p.country AND c.indicator = p.indicator AND c.prev_week = p.year_week
WHERE c.roundtrip = c.year_week
  AND c.cumulative_count::BIGINT <> p.cumulative_count::BIGINT + c.weekly_count::BIGINT
"""


def hospital_case_week_coverage(spark: SparkSession, folder: str, indicator: str = ICU_INDICATOR) -> DataFrame:
    """Per trimmed country name: how many distinct weeks have weekly cases, how
    many have the hospital indicator, how many have both (the weeks the report
    panel can use), and how many have only one of them."""
    t = Tables(spark, folder)
    cases = t.case_weeks.select(txt.trim_spaces("country").alias("country"), F.col("year_week").alias("week"))
    icu = t.icu_weeks.where(F.col("indicator") == F.lit(indicator)).select(
        txt.trim_spaces("country").alias("country"), weeks.normalise_w_label("year_week").alias("week")
    )
    c = cases.where(F.col("country").isNotNull() & F.col("week").isNotNull()).distinct().withColumn("_c", F.lit(1))
    h = icu.where(F.col("country").isNotNull() & F.col("week").isNotNull()).distinct().withColumn("_h", F.lit(1))
    both = c.join(h, ["country", "week"], "full_outer")
    return both.groupBy("country").agg(
        F.count("_c").alias("case_weeks"),
        F.count("_h").alias("icu_weeks"),
        F.count(F.when(F.col("_c").isNotNull() & F.col("_h").isNotNull(), F.lit(1))).alias("both_weeks"),
        F.count(F.when(F.col("_h").isNull(), F.lit(1))).alias("cases_only_weeks"),
        F.count(F.when(F.col("_c").isNull(), F.lit(1))).alias("icu_only_weeks"),
    )


HOSPITAL_CASE_WEEK_COVERAGE_SQL = f"""
WITH c AS (SELECT DISTINCT trim(country, ' ') AS country, year_week AS week FROM case_weeks
           WHERE country IS NOT NULL AND year_week IS NOT NULL),
     h AS (SELECT DISTINCT trim(country, ' ') AS country, {_W_LABEL_SQL.format(c='year_week')} AS week
           FROM icu_weeks WHERE indicator = 'Daily ICU occupancy'),
     h2 AS (SELECT * FROM h WHERE week IS NOT NULL)
SELECT coalesce(c.country, h2.country) AS country,
       count(c.week) AS case_weeks, count(h2.week) AS icu_weeks,
       count(*) FILTER (WHERE c.week IS NOT NULL AND h2.week IS NOT NULL) AS both_weeks,
       count(*) FILTER (WHERE h2.week IS NULL) AS cases_only_weeks,
       count(*) FILTER (WHERE c.week IS NULL) AS icu_only_weeks
FROM c FULL OUTER JOIN h2 ON c.country = h2.country AND c.week = h2.week
GROUP BY 1
"""


def icu_occupancy_by_region_week(spark: SparkSession, folder: str, indicator: str = ICU_INDICATOR) -> DataFrame:
    """ICU occupancy per 100,000 inhabitants per region and week: the summed
    occupancy of the region's matched countries over their summed dimension
    population (a pooled rate, not a mean of country rates). Rows with no
    value still add their population; weeks use the normalised `YYYY-WW` label."""
    t = Tables(spark, folder)
    icu = t.icu_weeks.where(F.col("indicator") == F.lit(indicator)).select(
        txt.trim_spaces("country").alias("_name"),
        weeks.normalise_w_label("year_week").alias("year_week"),
        "value",
    )
    dims = t.country_profiles.select(txt.trim_spaces("country").alias("_d_name"), "region", "population")
    pairs = icu.where(F.col("year_week").isNotNull()).join(dims, F.col("_name") == F.col("_d_name"))
    agg = pairs.groupBy("year_week", "region").agg(
        F.sum("value").alias("icu_occupancy"), F.sum("population").alias("population")
    )
    return agg.select(
        "year_week", "region", "icu_occupancy", "population",
        num.pooled_rate(F.col("icu_occupancy"), F.col("population"), 100_000).alias("icu_per_100000"),
    )


ICU_OCCUPANCY_BY_REGION_WEEK_SQL = f"""
WITH h AS (
  SELECT trim(country, ' ') AS name, {_W_LABEL_SQL.format(c='year_week')} AS year_week, value
  FROM icu_weeks WHERE indicator = 'Daily ICU occupancy'
)
SELECT h.year_week, d.region, sum(h.value) AS icu_occupancy, sum(d.population)::BIGINT AS population,
       sum(h.value)::DOUBLE / NULLIF(sum(d.population)::DOUBLE / 100000, 0) AS icu_per_100000
FROM h JOIN country_profiles d ON h.name = trim(d.country, ' ')
WHERE h.year_week IS NOT NULL
GROUP BY h.year_week, d.region
"""


def weekly_feed_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For each landed snapshot and the snapshot before it, the (country,
    year_week, indicator) keys whose weekly or cumulative count changed,
    comparing NULL-safely: how much each snapshot revises what the previous
    one sent. A snapshot's value for a key is its first valid record in feed
    order.

    Per-snapshot firsts are a grouped minimum (map-side combined); the list of
    snapshots, one row each, is small and gives each snapshot its predecessor;
    the comparison is an equi-join on snapshot and key.
    """
    from ..operators.ranking import first_per_group
    from ..sources import feeds

    parsed = feeds.parse_weekly_records(Tables(spark, folder).weekly_feed)
    valid = feeds.valid_records(parsed, distinct=False).withColumn(
        "snapshot_date", feeds.snapshot_date("src_file")
    )
    keys = ["snapshot_date", "country", "year_week", "indicator"]
    keyed = valid.where(
        F.col("snapshot_date").isNotNull() & F.col("country").isNotNull()
        & F.col("year_week").isNotNull() & F.col("indicator").isNotNull()
    ).select(*keys, "landed_at", "src_file", "line_no", "weekly_count", "cumulative_count")
    firsts = first_per_group(keyed, keys, [F.col("landed_at"), F.col("src_file"), F.col("line_no")])
    snapshots = firsts.select("snapshot_date").distinct()
    # One row per snapshot: ordering them in one task is bounded by the number
    # of snapshots, not by the records.
    previous = snapshots.select(
        "snapshot_date",
        F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous_snapshot_date"),
    ).where(F.col("previous_snapshot_date").isNotNull())
    cur = firsts.join(F.broadcast(previous), "snapshot_date")
    prev = firsts.select(
        F.col("snapshot_date").alias("_p_snapshot"),
        F.col("country").alias("_p_country"),
        F.col("year_week").alias("_p_week"),
        F.col("indicator").alias("_p_indicator"),
        F.col("weekly_count").alias("previous_weekly_count"),
        F.col("cumulative_count").alias("previous_cumulative_count"),
    )
    pairs = cur.join(
        prev,
        (F.col("previous_snapshot_date") == F.col("_p_snapshot"))
        & (F.col("country") == F.col("_p_country"))
        & (F.col("year_week") == F.col("_p_week"))
        & (F.col("indicator") == F.col("_p_indicator")),
    )
    changed = ~F.col("weekly_count").eqNullSafe(F.col("previous_weekly_count")) | ~F.col(
        "cumulative_count"
    ).eqNullSafe(F.col("previous_cumulative_count"))
    return pairs.where(changed).select(
        "snapshot_date", "previous_snapshot_date", "country", "year_week", "indicator",
        "previous_weekly_count", "weekly_count", "previous_cumulative_count", "cumulative_count",
    )


def _snapshot_diff_sql() -> str:
    from .audits import WEEKLY_PARSED_SQL

    return f"""{WEEKLY_PARSED_SQL},
v AS (
  SELECT *, TRY_CAST(strptime(regexp_extract(src_file, 'snap-([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS snapshot_date
  FROM parsed WHERE len(reasons) = 0
), k AS (
  SELECT * FROM v WHERE snapshot_date IS NOT NULL AND country IS NOT NULL AND year_week IS NOT NULL
    AND indicator IS NOT NULL
), f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, country, year_week, indicator
                                 ORDER BY landed_at, src_file, line_no) AS rn FROM k) WHERE rn = 1
), s AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot_date
  FROM (SELECT DISTINCT snapshot_date FROM k)
)
SELECT c.snapshot_date, s.previous_snapshot_date, c.country, c.year_week, c.indicator,
       p.weekly_count AS previous_weekly_count, c.weekly_count,
       p.cumulative_count AS previous_cumulative_count, c.cumulative_count
FROM f c JOIN s ON c.snapshot_date = s.snapshot_date
JOIN f p ON p.snapshot_date = s.previous_snapshot_date AND p.country = c.country
  AND p.year_week = c.year_week AND p.indicator = c.indicator
WHERE c.weekly_count IS DISTINCT FROM p.weekly_count OR c.cumulative_count IS DISTINCT FROM p.cumulative_count
"""


WEEKLY_FEED_SNAPSHOT_DIFF_SQL = _snapshot_diff_sql()
