"""Feed and table audits: typed scans of the landings, the checks a load
applies, key and name problems, late and revised records, week gaps, and
approximate per-week summaries.

Every per-record result is one row per distinct (src_file, line_no): rows
equal there are copies. The dedup runs after the projection, so a shuffle
never carries the raw JSON bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import labels_where
from ..functions import text as txt
from ..functions import weeks
from ..functions.json_fields import Field, is_object, parse_body, with_fields
from ..operators.loading import flag_existing_keys as _flag_existing
from ..operators.loading import rows_to_append
from ..schemas import ICU_KEY, WEEKLY_KEY, WEEKLY_OPTIONAL, WEEKLY_REQUIRED
from ..sources import feeds, sheet
from ..tables import Tables


def scan_weekly_json(spark: SparkSession, folder: str) -> DataFrame:
    """Landed weekly records as typed rows, feed position kept."""
    return feeds.scan_weekly_json(Tables(spark, folder).weekly_feed)


def scan_hospital_json(spark: SparkSession, folder: str) -> DataFrame:
    """Landed hospital records as typed rows, feed position kept."""
    return feeds.scan_hospital_json(Tables(spark, folder).hospital_feed)


def scan_countries_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Country sheet lines as text, columns bound by position."""
    return sheet.scan_countries_csv(Tables(spark, folder).country_sheet)


def conform_weekly_records(spark: SparkSession, folder: str) -> DataFrame:
    """Why each landed weekly record would be refused (empty when valid)."""
    return feeds.conform_records(feeds.parse_weekly_records(Tables(spark, folder).weekly_feed))


def conform_hospital_records(spark: SparkSession, folder: str) -> DataFrame:
    """Why each landed hospital record would be refused (empty when valid)."""
    return feeds.conform_records(feeds.parse_hospital_records(Tables(spark, folder).hospital_feed))


def conform_country_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Why each sheet line would be refused (empty when valid)."""
    return sheet.conform_country_sheet(Tables(spark, folder).country_sheet)


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """The sheet's decimal-comma columns as numbers, with the unreadable ones listed."""
    return sheet.parse_decimal_comma(Tables(spark, folder).country_sheet)


def _object_records(landing: DataFrame, keys: list[str]) -> DataFrame:
    """Records whose body is a JSON object, with the per-key field columns."""
    parsed = landing.withColumn("_json", parse_body("body", keys))
    parsed = parsed.withColumn("_is_object", is_object("body", "_json")).drop("body")
    fields = with_fields(parsed, "_json", keys).drop("_json")
    return feeds.fence(fields).where("_is_object")


def extract_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekly record: required keys absent, optional keys absent, and
    required keys present with a null value, each in key order."""
    recs = _object_records(Tables(spark, folder).weekly_feed, WEEKLY_REQUIRED + WEEKLY_OPTIONAL)
    f = {k: Field(k) for k in WEEKLY_REQUIRED + WEEKLY_OPTIONAL}

    def listed(keys, cond):
        return labels_where([(k, cond(f[k])) for k in keys], sort=False)

    out = recs.select(
        "src_file",
        "line_no",
        listed(WEEKLY_REQUIRED, lambda x: x.absent).alias("missing_required"),
        listed(WEEKLY_OPTIONAL, lambda x: x.absent).alias("absent_optional"),
        listed(WEEKLY_REQUIRED, lambda x: x.is_null).alias("null_required"),
    )
    return out.distinct()


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital keys (country, indicator, year_week) held by more than one
    record, or with a missing part; NULL parts group together. Counting is a
    grouped aggregate with a map-side phase, so a key repeated many times by
    one hot source is reduced before the shuffle."""
    recs = _object_records(Tables(spark, folder).hospital_feed, ICU_KEY)
    keyed = recs.select(
        "src_file", "line_no", *[Field(k).text().alias(k) for k in ICU_KEY]
    ).distinct()
    counts = keyed.groupBy(*ICU_KEY).agg(F.count(F.lit(1)).alias("n_records"))
    incomplete = F.col("country").isNull() | F.col("indicator").isNull() | F.col("year_week").isNull()
    return counts.where((F.col("n_records") > 1) | incomplete)


def flag_existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed weekly record's (country, year_week) is already stored."""
    t = Tables(spark, folder)
    recs = _object_records(t.weekly_feed, WEEKLY_KEY).select(
        "src_file", "line_no", *[Field(k).text().alias(k) for k in WEEKLY_KEY]
    ).distinct()
    return _flag_existing(recs, t.case_weeks, WEEKLY_KEY).select(
        "src_file", "line_no", "country", "year_week", "exists"
    )


def feed_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed weekly records whose counts differ from a stored row with the
    same country, week and indicator: revisions an insert-if-new load ignores."""
    t = Tables(spark, folder)
    valid = feeds.valid_records(feeds.parse_weekly_records(t.weekly_feed), distinct=False)
    recs = valid.select(
        "src_file", "line_no", "country", "year_week", "indicator",
        F.col("weekly_count").alias("feed_weekly_count"),
        F.col("cumulative_count").alias("feed_cumulative_count"),
    )
    recs = feeds.distinct_records(recs)
    stored = t.case_weeks.select(
        F.col("country").alias("_country"),
        F.col("year_week").alias("_year_week"),
        F.col("indicator").alias("_indicator"),
        F.col("weekly_count").alias("stored_weekly_count"),
        F.col("cumulative_count").alias("stored_cumulative_count"),
    )
    pairs = recs.join(
        stored,
        (F.col("country") == F.col("_country"))
        & (F.col("year_week") == F.col("_year_week"))
        & (F.col("indicator") == F.col("_indicator")),
    )
    revised = ~F.col("stored_weekly_count").eqNullSafe(F.col("feed_weekly_count")) | ~F.col(
        "stored_cumulative_count"
    ).eqNullSafe(F.col("feed_cumulative_count"))
    return pairs.where(revised).select(
        "src_file", "line_no", "country", "year_week", "indicator",
        "stored_weekly_count", "feed_weekly_count", "stored_cumulative_count", "feed_cumulative_count",
    )


def late_feed_rows(spark: SparkSession, folder: str, window_days: int = 56, grace_days: int = 7) -> DataFrame:
    """Landed weekly records for weeks older than their snapshot's window
    (`late_week`) or in files that landed more than `grace_days` after the
    snapshot (`late_file`)."""
    parsed = feeds.scan_weekly_json(Tables(spark, folder).weekly_feed)
    recs = parsed.where(F.col("parse_ok") & F.col("year_week").rlike(weeks.WEEK_LABEL)).select(
        "src_file", "line_no", "landed_at", "year_week"
    ).distinct()
    snap = feeds.snapshot_date("src_file")
    start = weeks.parse_iso_week("year_week")
    deadline_us = (F.unix_date(snap).cast("long") + grace_days) * F.lit(86_400_000_000)
    out = recs.select(
        "src_file",
        "line_no",
        snap.alias("snapshot_date"),
        "year_week",
        (F.datediff(snap, start) > window_days).alias("late_week"),
        (F.unix_micros("landed_at") > deadline_us).alias("late_file"),
    )
    return out.where(F.col("late_week") | F.col("late_file"))


def unmatched_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed names found only in the facts or only in the dimension."""
    t = Tables(spark, folder)

    def trimmed_names(df: DataFrame) -> DataFrame:
        return df.select(txt.trim_spaces("country").alias("name")).where(F.col("name").isNotNull()).distinct()

    facts, dims = trimmed_names(t.case_weeks), trimmed_names(t.country_profiles)
    return facts.join(dims, "name", "left_anti").withColumn("side", F.lit("facts_only")).unionByName(
        dims.join(facts, "name", "left_anti").withColumn("side", F.lit("dimension_only"))
    )


UNMATCHED_COUNTRY_NAMES_SQL = """
WITH f AS (SELECT DISTINCT trim(country, ' ') AS name FROM case_weeks WHERE country IS NOT NULL),
     d AS (SELECT DISTINCT trim(country, ' ') AS name FROM country_profiles WHERE country IS NOT NULL)
SELECT name, 'facts_only' AS side FROM f WHERE name NOT IN (SELECT name FROM d)
UNION ALL
SELECT name, 'dimension_only' FROM d WHERE name NOT IN (SELECT name FROM f)
"""


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Fact and dimension spellings that differ but match once spaces are
    trimmed ('trim') or also case is ignored ('case'). Distinct names on both
    sides are joined on the lower-cased trimmed form, an equi-join."""
    t = Tables(spark, folder)
    f = t.case_weeks.select(F.col("country").alias("fact_country")).where(F.col("fact_country").isNotNull()).distinct()
    d = t.country_profiles.select(F.col("country").alias("dim_country")).where(F.col("dim_country").isNotNull()).distinct()
    f = f.withColumn("_fold", F.lower(txt.trim_spaces("fact_country")))
    d = d.withColumn("_dfold", F.lower(txt.trim_spaces("dim_country")))
    pairs = f.join(d, F.col("_fold") == F.col("_dfold")).where(F.col("fact_country") != F.col("dim_country"))
    kind = F.when(
        txt.trim_spaces("fact_country") == txt.trim_spaces("dim_country"), F.lit("trim")
    ).otherwise(F.lit("case"))
    return pairs.select("fact_country", "dim_country", kind.alias("match_kind"))


COUNTRY_NAME_VARIANTS_SQL = """
WITH f AS (SELECT DISTINCT country AS fact_country FROM case_weeks WHERE country IS NOT NULL),
     d AS (SELECT DISTINCT country AS dim_country FROM country_profiles WHERE country IS NOT NULL)
SELECT fact_country, dim_country,
       CASE WHEN trim(fact_country, ' ') = trim(dim_country, ' ') THEN 'trim' ELSE 'case' END AS match_kind
FROM f JOIN d ON lower(trim(fact_country, ' ')) = lower(trim(dim_country, ' '))
WHERE fact_country <> dim_country
"""


def malformed_week_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Landed weekly week labels that are not zero-padded `YYYY-WW`, with how
    many records carry each."""
    parsed = feeds.scan_weekly_json(Tables(spark, folder).weekly_feed)
    recs = parsed.where(F.col("year_week").isNotNull()).select("src_file", "line_no", "year_week")
    recs = recs.distinct()
    bad = recs.where(~F.col("year_week").rlike(weeks.WEEK_LABEL))
    return bad.groupBy("year_week").agg(F.count(F.lit(1)).alias("records"))


def missing_weeks_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact country's first and last stored week and the ISO weeks between
    them that have no row."""
    facts = Tables(spark, folder).case_weeks
    labels = (
        facts.where(F.col("country").isNotNull() & weeks.is_existing_week("year_week"))
        .select("country", "year_week")
        .distinct()
    )
    agg = labels.groupBy("country").agg(
        F.min("year_week").alias("first_week"),
        F.max("year_week").alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("present_weeks"),
    )
    span = F.datediff(weeks.parse_iso_week("last_week"), weeks.parse_iso_week("first_week")) / 7 + 1
    return agg.select(
        "country", "first_week", "last_week", "present_weeks",
        (span.cast("int") - F.col("present_weeks")).alias("missing_weeks"),
    )


MISSING_WEEKS_PER_COUNTRY_SQL = """
WITH l AS (
  SELECT DISTINCT country, year_week FROM case_weeks
  WHERE country IS NOT NULL AND regexp_full_match(year_week, '[0-9]{4}-(0[1-9]|[1-4][0-9]|5[0-3])')
), m AS (
  SELECT country, year_week,
         CAST(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)
              - CAST(isodow(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)) - 1 AS INT)
              + 7 * (CAST(substr(year_week, 6, 2) AS INT) - 1) AS DATE) AS monday
  FROM l
), ok AS (SELECT * FROM m WHERE strftime(monday, '%G-%V') = year_week)
SELECT country, min(year_week) AS first_week, max(year_week) AS last_week, count(*)::INT AS present_weeks,
       (CAST(date_diff('day', min(monday), max(monday)) / 7 AS INT) + 1 - count(*))::INT AS missing_weeks
FROM ok GROUP BY country
"""


def load_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed snapshot: distinct records read, records refused, and records
    the weekly load would append against the stored table as given.

    The landing is parsed once: one distinct over the few columns needed
    feeds both the counts and the append decision, which read the same
    shuffle output."""
    t = Tables(spark, folder)
    parsed = feeds.parse_weekly_records(t.weekly_feed)
    slim = parsed.select(
        "src_file", "line_no", "landed_at", "country", "year_week", (F.size("reasons") == 0).alias("valid")
    ).distinct()
    read = slim.groupBy(feeds.snapshot_date("src_file").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("valid"), F.lit(1))).alias("rejected"),
    )
    appended = rows_to_append(slim.where("valid").drop("valid"), t.case_weeks, WEEKLY_KEY)
    per_snap = appended.groupBy(feeds.snapshot_date("src_file").alias("_snap")).agg(
        F.count(F.lit(1)).alias("appended")
    )
    joined = read.join(per_snap, read["snapshot_date"].eqNullSafe(per_snap["_snap"]), "left")
    return joined.select("snapshot_date", "records", "rejected", F.coalesce("appended", F.lit(0)).alias("appended"))


def approx_distinct_countries_per_week(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting countries per hospital week label
    (HyperLogLog++, relative standard deviation `rsd`; registers merge across
    partitions, so no week's records are gathered)."""
    recs = _object_records(Tables(spark, folder).hospital_feed, ["country", "year_week"]).select(
        Field("country").text().alias("country"), Field("year_week").text().alias("year_week")
    )
    recs = recs.where(F.col("country").isNotNull() & F.col("year_week").isNotNull())
    return recs.groupBy("year_week").agg(
        F.approx_count_distinct("country", rsd).cast("double").alias("countries_estimate")
    )


# Exact distinct counts, against which the estimates are checked.
EXACT_DISTINCT_COUNTRIES_PER_WEEK_SQL = """
SELECT body->>'year_week' AS year_week, count(DISTINCT body->>'country')::DOUBLE AS countries_estimate
FROM hospital_feed
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.country') = 'VARCHAR' AND json_type(body, '$.year_week') = 'VARCHAR'
GROUP BY 1
"""


# DuckDB statements of the record checks, written independently of the Spark
# code above: DuckDB's JSON functions name each value's type directly.
def _jt(key: str) -> str:
    return f"json_type(j, '$.{key}')"


def _jtext(key: str) -> str:
    return f"CASE WHEN {_jt(key)} = 'VARCHAR' THEN j->>'$.{key}' END"


def _jint(key: str) -> str:
    return (
        f"CASE WHEN {_jt(key)} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.{key}' AS INTEGER) "
        f"WHEN {_jt(key)} = 'VARCHAR' AND regexp_full_match(j->>'$.{key}', '-?[0-9]+') "
        f"THEN TRY_CAST(j->>'$.{key}' AS INTEGER) END"
    )


def _jdec(key: str) -> str:
    return (
        f"CASE WHEN {_jt(key)} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.{key}' AS DECIMAL(28,10)) "
        f"WHEN {_jt(key)} = 'VARCHAR' AND regexp_full_match(j->>'$.{key}', '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(j->>'$.{key}' AS DECIMAL(28,10)) END"
    )


def _jnumeric(key: str) -> str:
    return (
        f"({_jt(key)} IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ({_jt(key)} = 'VARCHAR' "
        f"AND regexp_full_match(j->>'$.{key}', '-?[0-9]+(\\.[0-9]+)?')))"
    )


def _has(key: str) -> str:
    return f"({_jt(key)} IS NOT NULL AND {_jt(key)} <> 'NULL')"


def _records_sql(table: str) -> str:
    return f"""recs AS (
  SELECT src_file, line_no, landed_at, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM (SELECT DISTINCT src_file, line_no, landed_at, body FROM {table})
)"""


_WEEKLY_TYPED = ", ".join(
    [
        f"{_jtext('country')} AS country",
        f"{_jtext('country_code')} AS country_code",
        f"{_jtext('continent')} AS continent",
        f"{_jint('population')} AS population",
        f"{_jtext('indicator')} AS indicator",
        f"{_jtext('year_week')} AS year_week",
        f"{_jtext('source')} AS source",
        f"{_jtext('note')} AS note",
        f"{_jint('weekly_count')} AS weekly_count",
        f"{_jdec('rate_14_day')} AS rate_14_day",
        f"{_jint('cumulative_count')} AS cumulative_count",
    ]
)

_WEEKLY_CHECKS = [
    *[f"CASE WHEN {_jt(k)} IS NULL THEN 'missing_{k}' END"
      for k in ("country", "continent", "population", "indicator", "year_week", "source", "note")],
    *[f"CASE WHEN {_has(k)} AND {_jint(k)} IS NULL THEN 'bad_{k}' END"
      for k in ("population", "weekly_count", "cumulative_count")],
    f"CASE WHEN {_has('rate_14_day')} AND NOT {_jnumeric('rate_14_day')} THEN 'bad_rate' END",
    f"CASE WHEN length({_jtext('country_code')}) > 3 THEN 'long_country_code' END",
    "CASE WHEN " + " OR ".join(f"length({_jtext(k)}) > 255" for k in ("continent", "indicator", "source", "note"))
    + " THEN 'long_text' END",
    f"CASE WHEN {_has('year_week')} AND NOT coalesce(regexp_full_match({_jtext('year_week')}, "
    "'[0-9]{4}-(0[1-9]|[1-4][0-9]|5[0-3])'), false) THEN 'bad_year_week' END",
]


def _reasons_sql(checks: list[str]) -> str:
    return (
        "CASE WHEN j IS NULL THEN ['bad_json'] ELSE "
        f"list_sort(list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)) END"
    )


WEEKLY_PARSED_SQL = f"""WITH {_records_sql('weekly_feed')},
parsed AS (
  SELECT src_file, line_no, landed_at, j IS NOT NULL AS parse_ok, {_WEEKLY_TYPED},
         {_reasons_sql(_WEEKLY_CHECKS)} AS reasons
  FROM recs
)"""

CONFORM_WEEKLY_RECORDS_SQL = f"""{WEEKLY_PARSED_SQL}
SELECT src_file, line_no, len(reasons) = 0 AS valid, reasons FROM parsed
"""

_HOSPITAL_TYPED = ", ".join(
    [
        f"{_jtext('country')} AS country",
        f"{_jtext('indicator')} AS indicator",
        f"CASE WHEN regexp_full_match({_jtext('date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({_jtext('date')} AS DATE) END AS date",
        f"{_jtext('year_week')} AS year_week",
        f"{_jdec('value')} AS value",
        f"{_jtext('source')} AS source",
        f"{_jtext('url')} AS url",
    ]
)

_HOSPITAL_CHECKS = [
    *[f"CASE WHEN {_jt(k)} IS NULL THEN 'missing_{k}' END"
      for k in ("country", "indicator", "date", "year_week", "value", "source")],
    "CASE WHEN " + " OR ".join(f"({_jt(k)} IS NOT NULL AND {_jt(k)} <> 'VARCHAR')"
                               for k in ("country", "indicator", "year_week")) + " THEN 'null_key' END",
    f"CASE WHEN {_has('date')} AND NOT coalesce(regexp_full_match({_jtext('date')}, "
    f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({_jtext('date')} AS DATE) IS NOT NULL, false) "
    "THEN 'bad_date' END",
    f"CASE WHEN {_has('value')} AND NOT {_jnumeric('value')} THEN 'bad_value' END",
]

HOSPITAL_PARSED_SQL = f"""WITH {_records_sql('hospital_feed')},
parsed AS (
  SELECT src_file, line_no, landed_at, j IS NOT NULL AS parse_ok, {_HOSPITAL_TYPED},
         {_reasons_sql(_HOSPITAL_CHECKS)} AS reasons
  FROM recs
)"""

CONFORM_HOSPITAL_RECORDS_SQL = f"""{HOSPITAL_PARSED_SQL}
SELECT src_file, line_no, len(reasons) = 0 AS valid, reasons FROM parsed
"""

# Scans keep repeated rows; the oracle checks distinct records, so the test
# compares the scan after removing exact repeats.
SCAN_WEEKLY_JSON_DISTINCT_SQL = f"""{WEEKLY_PARSED_SQL}
SELECT * EXCLUDE (reasons) FROM parsed
"""

SCAN_HOSPITAL_JSON_DISTINCT_SQL = f"""{HOSPITAL_PARSED_SQL}
SELECT * EXCLUDE (reasons) FROM parsed
"""

EXTRACT_RECORD_FIELDS_SQL = f"""WITH {_records_sql('weekly_feed')}
SELECT src_file, line_no,
  list_filter([{', '.join(f"CASE WHEN {_jt(k)} IS NULL THEN '{k}' END" for k in
               ('country', 'continent', 'population', 'indicator', 'year_week', 'source', 'note'))}],
              lambda x: x IS NOT NULL) AS missing_required,
  list_filter([{', '.join(f"CASE WHEN {_jt(k)} IS NULL THEN '{k}' END" for k in
               ('country_code', 'weekly_count', 'rate_14_day', 'cumulative_count'))}],
              lambda x: x IS NOT NULL) AS absent_optional,
  list_filter([{', '.join(f"CASE WHEN {_jt(k)} = 'NULL' THEN '{k}' END" for k in
               ('country', 'continent', 'population', 'indicator', 'year_week', 'source', 'note'))}],
              lambda x: x IS NOT NULL) AS null_required
FROM recs WHERE j IS NOT NULL
"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""WITH {_records_sql('hospital_feed')},
k AS (SELECT {_jtext('country')} AS country, {_jtext('indicator')} AS indicator,
             {_jtext('year_week')} AS year_week FROM recs WHERE j IS NOT NULL)
SELECT country, indicator, year_week, count(*) AS n_records FROM k
GROUP BY ALL HAVING count(*) > 1 OR country IS NULL OR indicator IS NULL OR year_week IS NULL
"""

FLAG_EXISTING_KEYS_SQL = f"""WITH {_records_sql('weekly_feed')},
k AS (SELECT src_file, line_no, {_jtext('country')} AS country, {_jtext('year_week')} AS year_week
      FROM recs WHERE j IS NOT NULL)
SELECT src_file, line_no, country, year_week,
       EXISTS (SELECT 1 FROM case_weeks s WHERE s.country = k.country AND s.year_week = k.year_week) AS exists
FROM k
"""

FEED_REVISION_AUDIT_SQL = f"""{WEEKLY_PARSED_SQL}
SELECT p.src_file, p.line_no, p.country, p.year_week, p.indicator,
       s.weekly_count AS stored_weekly_count, p.weekly_count AS feed_weekly_count,
       s.cumulative_count AS stored_cumulative_count, p.cumulative_count AS feed_cumulative_count
FROM parsed p JOIN case_weeks s
  ON p.country = s.country AND p.year_week = s.year_week AND p.indicator = s.indicator
WHERE len(p.reasons) = 0
  AND (s.weekly_count IS DISTINCT FROM p.weekly_count OR s.cumulative_count IS DISTINCT FROM p.cumulative_count)
"""

MALFORMED_WEEK_LABELS_SQL = f"""{WEEKLY_PARSED_SQL}
SELECT year_week, count(*) AS records FROM parsed
WHERE year_week IS NOT NULL AND NOT regexp_full_match(year_week, '[0-9]{{4}}-(0[1-9]|[1-4][0-9]|5[0-3])')
GROUP BY year_week
"""

LATE_FEED_ROWS_SQL = f"""{WEEKLY_PARSED_SQL},
d AS (
  SELECT src_file, line_no, landed_at, year_week,
         TRY_CAST(strptime(regexp_extract(src_file, 'snap-([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS snapshot_date,
         CAST(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)
              - CAST(isodow(make_date(CAST(substr(year_week, 1, 4) AS INT), 1, 4)) - 1 AS INT)
              + 7 * (CAST(substr(year_week, 6, 2) AS INT) - 1) AS DATE) AS week_start
  FROM parsed WHERE parse_ok AND regexp_full_match(year_week, '[0-9]{{4}}-(0[1-9]|[1-4][0-9]|5[0-3])')
)
SELECT * FROM (
  SELECT src_file, line_no, snapshot_date, year_week,
         date_diff('day', week_start, snapshot_date) > 56 AS late_week,
         epoch_us(landed_at) > epoch_us(CAST(snapshot_date AS TIMESTAMP)) + 7 * 86400000000 AS late_file
  FROM d) WHERE late_week OR late_file
"""

APPENDED_WEEKLY_SQL = f"""{WEEKLY_PARSED_SQL},
valid AS (SELECT * EXCLUDE (reasons, parse_ok) FROM parsed WHERE len(reasons) = 0),
fresh AS (
  SELECT * FROM valid v WHERE v.country IS NULL OR v.year_week IS NULL OR NOT EXISTS (
    SELECT 1 FROM case_weeks s WHERE s.country = v.country AND s.year_week = v.year_week)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, year_week ORDER BY landed_at, src_file, line_no) AS rn
  FROM fresh
)
SELECT * EXCLUDE (rn, landed_at) FROM ranked WHERE rn = 1 OR country IS NULL OR year_week IS NULL
"""

LOAD_RUN_COUNTS_SQL = f"""WITH a AS ({APPENDED_WEEKLY_SQL}),
c AS ({CONFORM_WEEKLY_RECORDS_SQL})
SELECT TRY_CAST(strptime(regexp_extract(c.src_file, 'snap-([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS snapshot_date,
       count(*) AS records, count(*) FILTER (WHERE NOT valid) AS rejected,
       count(a.src_file) AS appended
FROM c LEFT JOIN a ON a.src_file = c.src_file AND a.line_no = c.line_no
GROUP BY 1
"""


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '' OR {c} IN ('NA', 'n/a'))"


def _whole(c: str) -> str:
    return f"CASE WHEN NOT {_blank(c)} AND regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _plain(c: str, text: str | None = None) -> str:
    t = text or c
    return (f"CASE WHEN NOT {_blank(c)} AND regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(28,10)) END")


def _comma(c: str) -> str:
    return _plain(c, f"replace({c}, ',', '.')")


_SHEET_NUMBERS = [
    ("population", _whole), ("area_sq_mi", _whole),
    *[(c, _comma) for c in ("pop_density_per_sq_mi", "coastline_ratio", "net_migration", "infant_mortality")],
    ("gdp_per_capita", _plain),
    *[(c, _comma) for c in ("literacy", "phones_per_1000", "arable", "crops", "other", "climate", "birthrate",
                            "deathrate", "agriculture", "industry", "service")],
]

SHEET_CONVERTED_SQL = f"""WITH converted AS (
  SELECT sheet_file, line_no, country, region,
         {', '.join(f'{fn(c)} AS {c}' for c, fn in _SHEET_NUMBERS)},
         list_sort(list_filter([{', '.join(f"CASE WHEN NOT {_blank(c)} AND {fn(c)} IS NULL THEN 'bad_{c}' END"
                                           for c, fn in _SHEET_NUMBERS)}], lambda x: x IS NOT NULL)) AS reasons
  FROM country_sheet
)"""

CONFORM_COUNTRY_SHEET_SQL = f"""{SHEET_CONVERTED_SQL}
SELECT sheet_file, line_no, len(reasons) = 0 AS valid, reasons FROM converted
"""
