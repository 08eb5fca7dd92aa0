"""Feed record parsing and checks against DuckDB statements of the same rules."""

import pytest
from pyspark.sql import functions as F

from epiframe.plans import audits as U

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (U.conform_weekly_records, U.CONFORM_WEEKLY_RECORDS_SQL),
    (U.conform_hospital_records, U.CONFORM_HOSPITAL_RECORDS_SQL),
    (U.extract_record_fields, U.EXTRACT_RECORD_FIELDS_SQL),
    (U.primary_key_violations, U.PRIMARY_KEY_VIOLATIONS_SQL),
    (U.flag_existing_keys, U.FLAG_EXISTING_KEYS_SQL),
    (U.feed_revision_audit, U.FEED_REVISION_AUDIT_SQL),
    (U.malformed_week_labels, U.MALFORMED_WEEK_LABELS_SQL),
    (U.late_feed_rows, U.LATE_FEED_ROWS_SQL),
    (U.load_run_counts, U.LOAD_RUN_COUNTS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_duck(duck(folder), sql), query.__name__)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [(U.scan_weekly_json, U.SCAN_WEEKLY_JSON_DISTINCT_SQL), (U.scan_hospital_json, U.SCAN_HOSPITAL_JSON_DISTINCT_SQL)],
    ids=["weekly", "hospital"],
)
def test_scans_match_duckdb(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    scanned = query(spark, folder)
    assert scanned.count() == spark.read.parquet(f"{folder}/{'weekly_feed' if 'weekly' in query.__name__ else 'hospital_feed'}.parquet").count()
    assert_same_rows(rows_of_spark(scanned.distinct()), rows_of_duck(duck(folder), sql), query.__name__)
