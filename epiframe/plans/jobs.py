"""Load and publish jobs: they write stored tables and return what they wrote.

Stored tables live in a catalog database as Parquet at known locations. A load
keeps a ledger of the records it appended (their src_file and line_no), so a
rerun, or a replayed micro-batch, appends nothing twice: keyed rows are
excluded by the anti join against the stored keys, and rows with a NULL key
(which never match a stored key) by the ledger. Each run materialises its
rows in its own run folder before appending them, so the stored table it
compares against is the table as it was before the run.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import loading
from ..schemas import (
    CASE_WEEKS,
    COUNTRY_PROFILES,
    ICU_KEY,
    ICU_WEEKS,
    RECORD_ID,
    STORED_TABLES,
    WEEKLY_KEY,
    names,
)
from ..session import exists, finished, leave_mark, marked_at
from ..sources import feeds, sheet
from .report import icu_case_panel, panel, peak_rows, scatter_points

QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = [
    ("feed", "string"),
    ("src_file", "string"),
    ("line_no", "int"),
    ("reasons", "array<string>"),
    ("raw", "string"),
]
LINEAGE = [("src_file", "string"), ("line_no", "int")]
LEDGERS = {
    "case_weeks": ("weekly_load_log", LINEAGE + CASE_WEEKS + [("load_id", "string")]),
    "icu_weeks": ("hospital_load_log", LINEAGE + ICU_WEEKS + [("load_id", "string")]),
    "country_profiles": ("country_load_log", [("sheet_file", "string"), ("line_no", "int")]
                         + COUNTRY_PROFILES + [("load_id", "string")]),
}


class Warehouse:
    """A catalog database whose tables are Parquet folders below `location`."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._ensured: set[str] = set()

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def ensure_database(self) -> None:
        if "" not in self._ensured:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")
            self._ensured.add("")

    def ensure(self, table: str, columns: list[tuple[str, str]]) -> None:
        """Create the table if absent; existing rows and schema are kept. Each
        table is checked once per Warehouse object."""
        if table in self._ensured:
            return
        self.ensure_database()
        loading.create_table_if_absent(self.spark, self.name(table), columns, f"{self.location}/{table}")
        self._ensured.add(table)

    def ensure_stored(self, *tables: str) -> None:
        for t in tables:
            self.ensure(t, STORED_TABLES[t])
            ledger, columns = LEDGERS[t]
            self.ensure(ledger, columns)
        self.ensure(QUARANTINE, QUARANTINE_COLUMNS)


def create_stored_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the three stored tables where missing and describe them:
    `table_name, position, column_name, data_type`."""
    wh = Warehouse(spark, database, location)
    for t, columns in STORED_TABLES.items():
        wh.ensure(t, columns)
    return loading.table_columns(spark, [wh.name(t) for t in STORED_TABLES])


def _not_in(rows: DataFrame, table: DataFrame, keys: list[str], narrow_by: str) -> DataFrame:
    """`rows` whose `keys` the table does not hold. The table is first cut to
    the `narrow_by` values (source files) present in `rows`, so the anti join
    reads this batch's share of an ever-growing log, not all of it."""
    relevant = table.select(*keys).join(rows.select(narrow_by).distinct(), narrow_by, "left_semi")
    return rows.join(relevant, keys, "left_anti")


def _insert_new(wh: Warehouse, rows: DataFrame, table: str, keys: list[str]) -> int:
    """Append the rows whose `keys` the table does not hold yet, in one job: the
    table's files are listed when the job is planned, so the anti join reads
    the table as it was before this append. Returns how many rows were offered,
    counted by an observation during that same job."""
    target = wh.table(table)
    offered = Observation()
    observed = rows.observe(offered, F.count(F.lit(1)).alias("rows"))
    fresh = _not_in(observed, target, keys, "src_file")
    fresh.select(*target.columns).write.insertInto(wh.name(table))
    return int(offered.get["rows"])


def quarantine_weekly(parsed: DataFrame) -> DataFrame:
    return feeds.distinct_records(
        parsed.where(F.size("reasons") > 0).select(
            F.lit("weekly").alias("feed"), "src_file", "line_no", "reasons", F.col("body").alias("raw")
        )
    )


def quarantine_hospital(parsed: DataFrame) -> DataFrame:
    return feeds.distinct_records(
        parsed.where(F.size("reasons") > 0).select(
            F.lit("hospital").alias("feed"), "src_file", "line_no", "reasons", F.col("body").alias("raw")
        )
    )


def quarantine_sheet(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("reasons") > 0).select(
        F.lit("sheet").alias("feed"), F.col("sheet_file").alias("src_file"), "line_no", "reasons", "raw"
    )


def _parsed_once(parsed: DataFrame) -> DataFrame:
    """Keep a batch's parsed records for the length of one load, so the
    quarantine and the append read them without parsing the bodies again.
    The raw body is kept only for refused records, the only ones that need it;
    lost blocks are recomputed from the landing."""
    slim = parsed.withColumn("body", F.when(F.size("reasons") > 0, F.col("body")))
    return slim.persist(StorageLevel.MEMORY_AND_DISK)


def _insert_once(wh: Warehouse, rows: DataFrame, table: str, run: str) -> None:
    """Append the saved rows of a run, also if the run was stopped and repeated.

    Marks beside the saved rows tell that the append began and that it ended. After a
    stop between the two, only the files that the table gained since then are counted,
    so no load reads the stored history for this. Only one load at a time may write to
    a table.
    """
    spark, began, ended = wh.spark, f"{run}-began-{table}", f"{run}-ended-{table}"
    if exists(spark, ended):
        return
    found = 0
    if exists(spark, began):
        spark.catalog.refreshTable(wh.name(table))
        since = F.timestamp_millis(F.lit(marked_at(spark, began)))
        found = wh.table(table).where(F.col("_metadata.file_modification_time") >= since).count()
    else:
        leave_mark(spark, began)
    if found == 0:
        rows.write.insertInto(wh.name(table))
    elif found != rows.count():
        raise RuntimeError(f"{table} gained {found} rows since this load began, not its {rows.count()}")
    leave_mark(spark, ended)


def _run_path(run_dir: str, load_id: str) -> str:
    """Where a load saves what it appends: the same place when it is repeated."""
    return f"{run_dir}/appended-{load_id.rpartition('#')[2]}"


def _load_feed(wh: Warehouse, parsed: DataFrame, target: str, keys: list[str], run_dir: str,
               load_id: str, quarantine: DataFrame | None, counts: dict | None) -> DataFrame:
    spark = wh.spark
    if quarantine is not None:
        refused = _insert_new(wh, quarantine, QUARANTINE, ["feed", "src_file", "line_no"])
        if counts is not None:
            counts["refused"] = refused
    ledger, _ = LEDGERS[target]
    valid = feeds.valid_records(parsed.drop("body"), distinct=False)
    # A record with a complete key that an earlier run loaded is excluded by the
    # stored keys; only records with a NULL key part need the ledger.
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    unkeyed = _not_in(valid.where(~complete), wh.table(ledger), RECORD_ID, "src_file")
    rows = loading.rows_to_append(valid.where(complete).unionByName(unkeyed), wh.table(target), keys)
    columns = names(STORED_TABLES[target])
    appended_count = Observation()
    out = rows.select(*RECORD_ID, *columns, F.lit(load_id).alias("load_id")).observe(
        appended_count, F.count(F.lit(1)).alias("rows")
    )
    # A repeated run appends what its first attempt chose: by now the stored keys
    # may hold those very rows.
    path = _run_path(run_dir, load_id)
    if not finished(spark, path):
        out.write.mode("overwrite").parquet(path)
        if counts is not None:
            counts["appended"] = int(appended_count.get["rows"])
    appended = spark.read.parquet(path)
    _insert_once(wh, appended.select(*columns), target, path)
    _insert_once(wh, appended, ledger, path)
    return appended.drop("load_id")


def load_weekly(wh: Warehouse, landing: DataFrame, run_dir: str, load_id: str | None = None,
                quarantine: bool = True, counts: dict | None = None) -> DataFrame:
    """Append the first valid record of each unseen (country, year_week) in feed
    order to case_weeks; invalid records go to the quarantine table. Returns the
    appended rows with their src_file and line_no. A `counts` dict, if given,
    receives the numbers of refused and appended records, observed during the
    writes themselves."""
    wh.ensure_stored("case_weeks")
    parsed = _parsed_once(feeds.parse_weekly_records(landing, keep=("body",)))
    try:
        q = quarantine_weekly(parsed) if quarantine else None
        return _load_feed(wh, parsed, "case_weeks", WEEKLY_KEY, run_dir, load_id or uuid.uuid4().hex, q, counts)
    finally:
        parsed.unpersist()


def load_hospital_records(wh: Warehouse, landing: DataFrame, run_dir: str, load_id: str | None = None,
                          quarantine: bool = True, counts: dict | None = None) -> DataFrame:
    """Insert the first valid record of each unseen (country, indicator,
    year_week) in feed order into icu_weeks, never a sum or mean of a week's
    days; the stored key stays unique and complete."""
    wh.ensure_stored("icu_weeks")
    parsed = _parsed_once(feeds.parse_hospital_records(landing, keep=("body",)))
    try:
        q = quarantine_hospital(parsed) if quarantine else None
        return _load_feed(wh, parsed, "icu_weeks", ICU_KEY, run_dir, load_id or uuid.uuid4().hex, q, counts)
    finally:
        parsed.unpersist()


def load_countries(wh: Warehouse, sheet_lines: DataFrame, run_dir: str, load_id: str | None = None,
                   quarantine: bool = True) -> DataFrame:
    """Append valid sheet lines whose untrimmed name was not stored before the
    run; repeats within the sheet all go in, a differently padded name is new.
    A stopped load that is repeated with its `load_id` ends as an unbroken one."""
    spark, load_id = wh.spark, load_id or uuid.uuid4().hex
    wh.ensure_stored("country_profiles")
    parsed = sheet.parse_country_sheet(sheet_lines, keep_raw=True)
    if quarantine:
        _insert_new(wh, quarantine_sheet(parsed), QUARANTINE, ["feed", "src_file", "line_no"])
    ledger, _ = LEDGERS["country_profiles"]
    valid = parsed.where(F.size("reasons") == 0).drop("reasons", "raw")
    named = valid.where(F.col("country").isNotNull())
    unnamed = _not_in(valid.where(F.col("country").isNull()), wh.table(ledger), ["sheet_file", "line_no"],
                      "sheet_file")
    not_loaded = named.unionByName(unnamed)
    stored_names = wh.table("country_profiles").select("country").where(F.col("country").isNotNull())
    new = not_loaded.join(stored_names, "country", "left_anti").select(
        "sheet_file", "line_no", *names(COUNTRY_PROFILES), F.lit(load_id).alias("load_id")
    )
    path = _run_path(run_dir, load_id)
    if not finished(spark, path):
        new.write.mode("overwrite").parquet(path)
    appended = spark.read.parquet(path)
    _insert_once(wh, appended.select(*names(COUNTRY_PROFILES)), "country_profiles", path)
    _insert_once(wh, appended, ledger, path)
    return appended.drop("load_id")


def load_cases_and_countries(wh: Warehouse, sheet_lines: DataFrame, landing: DataFrame, run_dir: str,
                             load_id: str | None = None) -> DataFrame:
    """The whole weekly load: tables created if absent, new sheet countries
    appended, then new weekly keys; returns the appended weekly rows. Repeat a
    stopped load with the same `run_dir` and `load_id`."""
    wh.ensure_stored("country_profiles", "case_weeks")
    load_countries(wh, sheet_lines, f"{run_dir}/countries", load_id)
    return load_weekly(wh, landing, f"{run_dir}/weekly", load_id)


def quarantine_rejected_records(spark: SparkSession, weekly_landing: DataFrame, hospital_landing: DataFrame,
                                sheet_lines: DataFrame, out: str) -> DataFrame:
    """Every refused feed record and sheet line with its source and sorted
    reasons, written as one table at `out` and read back."""
    rows = (
        quarantine_weekly(feeds.parse_weekly_records(weekly_landing, keep=("body",)))
        .unionByName(quarantine_hospital(feeds.parse_hospital_records(hospital_landing, keep=("body",))))
        .unionByName(quarantine_sheet(sheet.parse_country_sheet(sheet_lines, keep_raw=True)))
    )
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def write_partitioned_by_week(spark: SparkSession, facts: DataFrame, out: str) -> DataFrame:
    """Write weekly rows partitioned by week label (NULL labels in their own
    partition) and read them back; a filter on year_week then reads one folder.

    Folders are named by the label behind a letter, as an empty name would be read as
    NULL. The rebalance hint lets adaptive execution size the write tasks: rows of a
    week go together, large weeks are split and small ones combined, so the
    write neither makes one file per task per week nor one task per week."""
    folder = F.concat(F.lit("w"), "year_week").alias("week")
    facts.select(*[c for c in names(CASE_WEEKS) if c != "year_week"], folder).hint("rebalance", "week").write.mode(
        "overwrite"
    ).partitionBy("week").parquet(out)
    schema = ", ".join(f"`{n}` {t}" for n, t in CASE_WEEKS if n != "year_week")
    stored = spark.read.schema(f"{schema}, week string").parquet(out)
    label = F.substring("week", 2, 1 << 30)
    return stored.select(*[label.alias(c) if c == "year_week" else F.col(c) for c in names(CASE_WEEKS)])


REPORT_SETS = {
    "scatter_gdp_cases": ("gdp_per_capita", "covid_cases"),
    "scatter_gdp_icu": ("gdp_per_capita", "icu_admissions"),
    "scatter_cases_icu": ("covid_cases", "icu_admissions"),
}


def publish_panel(rows: DataFrame, out: str) -> DataFrame:
    """Write a report panel and the five chart data sets derived from the written
    panel, each to its own folder below `out`. Returns the panel as written."""
    rows.write.mode("overwrite").parquet(f"{out}/panel")
    p = rows.sparkSession.read.parquet(f"{out}/panel")
    for name, (x, y) in REPORT_SETS.items():
        scatter_points(p, x, y).write.mode("overwrite").parquet(f"{out}/{name}")
    peak_rows(p, "covid_cases").write.mode("overwrite").parquet(f"{out}/peak_cases_week")
    peak_rows(p, "icu_admissions").write.mode("overwrite").parquet(f"{out}/peak_icu_week")
    return p


def publish_report_data_sets(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish the report of the stored tables in `folder`."""
    return publish_panel(icu_case_panel(spark, folder), out)


def refresh_and_report(wh: Warehouse, sheet_lines: DataFrame, weekly_landing: DataFrame, hospital_landing: DataFrame,
                       run_dir: str, out: str, load_id: str | None = None) -> DataFrame:
    """The whole run: load the sheet and both feeds into the stored tables, then publish the
    report of the updated tables below `out`. Returns its panel. A second run on the same
    landing appends nothing and publishes the same rows. Repeat a stopped run with the same
    `run_dir` and `load_id`."""
    load_cases_and_countries(wh, sheet_lines, weekly_landing, run_dir, load_id)
    load_hospital_records(wh, hospital_landing, f"{run_dir}/hospital", load_id)
    return publish_panel(panel(*[wh.table(t) for t in ("country_profiles", "case_weeks", "icu_weeks")]), out)


def append_rows_by_name(spark: SparkSession, rows: DataFrame, table: str, times: int = 1) -> DataFrame:
    """Append `rows` to a catalog table `times` times, matching columns by name."""
    for _ in range(times):
        loading.append_by_name(rows, table)
    return spark.table(table)


def insert_rows_by_position(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Insert `rows` into a catalog table by column position."""
    loading.append_by_position(rows, table)
    return spark.table(table)


def register_combined_view(spark: SparkSession, folder: str, name: str = "combined_data") -> DataFrame:
    """Define `name` (first as a placeholder, then replaced in place) as the
    combined country and weekly view, and read it. The view is SQL text over
    the table folders, so each read re-resolves it against the files then present."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT 1 AS placeholder")
    base = folder.rstrip("/")
    dims = ", ".join(f"d.`{c}`" for c in names(COUNTRY_PROFILES))
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        SELECT {dims},
               f.weekly_count AS latest_number_of_cases,
               f.rate_14_day AS cumulative_number_for_14_days_of_covid_19_cases_per_100000,
               f.year_week AS date_information_extracted
        FROM parquet.`{base}/country_profiles.parquet` d
        JOIN parquet.`{base}/case_weeks.parquet` f ON trim(d.country) = trim(f.country)
        """
    )
    return spark.table(name)


# DuckDB statements of what the loads append, for checking them.
APPENDED_HOSPITAL_SQL = """WITH recs AS (
  SELECT DISTINCT src_file, line_no, landed_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM hospital_feed
), parsed AS (
  SELECT src_file, line_no, landed_at, j,
         CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN j->>'$.country' END AS country,
         CASE WHEN json_type(j, '$.indicator') = 'VARCHAR' THEN j->>'$.indicator' END AS indicator,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR' AND regexp_full_match(j->>'$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(j->>'$.date' AS DATE) END AS date,
         CASE WHEN json_type(j, '$.year_week') = 'VARCHAR' THEN j->>'$.year_week' END AS year_week,
         CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.value' AS DECIMAL(28,10))
              WHEN json_type(j, '$.value') = 'VARCHAR' AND regexp_full_match(j->>'$.value', '-?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(j->>'$.value' AS DECIMAL(28,10)) END AS value,
         CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN j->>'$.source' END AS source,
         CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN j->>'$.url' END AS url,
         j IS NOT NULL
           AND json_type(j, '$.country') = 'VARCHAR' AND json_type(j, '$.indicator') = 'VARCHAR'
           AND json_type(j, '$.year_week') = 'VARCHAR'
           AND json_type(j, '$.date') IS NOT NULL AND json_type(j, '$.value') IS NOT NULL
           AND json_type(j, '$.source') IS NOT NULL AS complete
  FROM recs
), valid AS (
  SELECT * FROM parsed WHERE complete
    AND (json_type(j, '$.date') = 'NULL' OR date IS NOT NULL)
    AND (json_type(j, '$.value') = 'NULL' OR json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR
         (json_type(j, '$.value') = 'VARCHAR' AND regexp_full_match(j->>'$.value', '-?[0-9]+(\\.[0-9]+)?')))
), fresh AS (
  SELECT * FROM valid v WHERE NOT EXISTS (
    SELECT 1 FROM icu_weeks s WHERE s.country = v.country AND s.indicator = v.indicator AND s.year_week = v.year_week)
)
SELECT src_file, line_no, country, indicator, date, year_week, value, source, url FROM (
  SELECT *, row_number() OVER (PARTITION BY country, indicator, year_week ORDER BY landed_at, src_file, line_no) AS rn
  FROM fresh) WHERE rn = 1
"""


def _appended_countries_sql() -> str:
    from .audits import SHEET_CONVERTED_SQL

    columns = ", ".join(names(COUNTRY_PROFILES))
    return f"""{SHEET_CONVERTED_SQL}
SELECT sheet_file, line_no, {columns} FROM converted c
WHERE len(reasons) = 0 AND (c.country IS NULL OR c.country NOT IN (
  SELECT country FROM country_profiles WHERE country IS NOT NULL))
"""


APPENDED_COUNTRIES_SQL = _appended_countries_sql()
