"""Loads, quarantine, publishing and writers, checked against DuckDB
statements and against their own invariants (reruns, keys, round trips)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from epiframe.plans import analytics, audits, jobs, report
from epiframe.schemas import CASE_WEEKS, COUNTRY_PROFILES, names
from epiframe.tables import Tables

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from .helpers import warehouse


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weekly_load_matches_duckdb_and_reruns_empty(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    wh = warehouse(spark, folder, str(tmp_path), ["case_weeks"])
    before = wh.table("case_weeks").count()
    landing = Tables(spark, folder).weekly_feed
    counts = {}
    got = jobs.load_weekly(wh, landing, str(tmp_path / "run1"), counts=counts)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), audits.APPENDED_WEEKLY_SQL), "weekly load")
    assert counts == {
        "refused": audits.conform_weekly_records(spark, folder).where("NOT valid").count(),
        "appended": got.count(),
    }
    assert wh.table("case_weeks").count() == before + got.count()
    again = jobs.load_weekly(wh, landing, str(tmp_path / "run2"))
    assert again.count() == 0
    quarantined = wh.table("quarantine").where("feed = 'weekly'").count()
    rejected = audits.conform_weekly_records(spark, folder).where("NOT valid").count()
    assert quarantined == rejected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hospital_load_matches_duckdb_and_keeps_key_unique(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    wh = warehouse(spark, folder, str(tmp_path), ["icu_weeks"])
    landing = Tables(spark, folder).hospital_feed
    got = jobs.load_hospital_records(wh, landing, str(tmp_path / "run1"))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), jobs.APPENDED_HOSPITAL_SQL), "hospital load")
    stored = wh.table("icu_weeks")
    assert stored.groupBy("country", "indicator", "year_week").count().where("count > 1").count() == 0
    assert stored.where("country IS NULL OR indicator IS NULL OR year_week IS NULL").count() == 0
    assert jobs.load_hospital_records(wh, landing, str(tmp_path / "run2")).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_country_load_matches_duckdb_and_reruns_empty(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    wh = warehouse(spark, folder, str(tmp_path), ["country_profiles"])
    lines = Tables(spark, folder).country_sheet
    got = jobs.load_countries(wh, lines, str(tmp_path / "run1"))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), jobs.APPENDED_COUNTRIES_SQL), "country load")
    assert jobs.load_countries(wh, lines, str(tmp_path / "run2")).count() == 0


def test_sheet_checks_match_duckdb(spark, odd, sf001):
    for folder in (sf001, odd):
        got = rows_of_spark(audits.conform_country_sheet(spark, folder))
        assert_same_rows(got, rows_of_duck(duck(folder), audits.CONFORM_COUNTRY_SHEET_SQL), "sheet checks")


def test_quarantine_collects_every_refusal(spark, odd, tmp_path):
    t = Tables(spark, odd)
    out = jobs.quarantine_rejected_records(spark, t.weekly_feed, t.hospital_feed, t.country_sheet, str(tmp_path / "q"))
    counts = {r["feed"]: r["count"] for r in out.groupBy("feed").count().collect()}
    assert counts.get("weekly", 0) == audits.conform_weekly_records(spark, odd).where("NOT valid").count()
    assert counts.get("hospital", 0) == audits.conform_hospital_records(spark, odd).where("NOT valid").count()
    assert counts.get("sheet", 0) == audits.conform_country_sheet(spark, odd).where("NOT valid").count()
    assert out.where(F.size("reasons") == 0).count() == 0
    assert out.groupBy("feed", "src_file", "line_no").count().where("count > 1").count() == 0


def test_partitioned_write_round_trips_and_prunes(spark, odd, tmp_path):
    t = Tables(spark, odd)
    back = jobs.write_partitioned_by_week(spark, t.case_weeks, str(tmp_path / "by_week"))
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(t.case_weeks))
    odd_labels = t.case_weeks.limit(3).withColumn("year_week", F.explode(F.array(F.lit(""), F.lit(None), F.lit("a/b=c "))))
    kept = jobs.write_partitioned_by_week(spark, odd_labels, str(tmp_path / "odd_labels"))
    assert Counter(rows_of_spark(kept)) == Counter(rows_of_spark(odd_labels))
    week = back.where(F.col("year_week") == "2020-31")
    assert Counter(rows_of_spark(week)) == Counter(rows_of_spark(t.case_weeks.where("year_week = '2020-31'")))
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week" in plan and "2020-31" in plan.split("PartitionFilters")[1].split("]")[0]


def test_published_sets_equal_their_queries(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    p = jobs.publish_report_data_sets(spark, sf001, out)
    assert Counter(rows_of_spark(p)) == Counter(rows_of_spark(report.icu_case_panel(spark, sf001)))
    for name, query in [
        ("scatter_gdp_cases", report.scatter_gdp_cases),
        ("scatter_gdp_icu", report.scatter_gdp_icu),
        ("scatter_cases_icu", report.scatter_cases_icu),
    ]:
        written = spark.read.parquet(f"{out}/{name}")
        assert Counter(rows_of_spark(written)) == Counter(rows_of_spark(query(spark, sf001)))
    for name, query, measure in [
        ("peak_cases_week", report.peak_cases_week, "covid_cases"),
        ("peak_icu_week", report.peak_icu_week, "icu_admissions"),
    ]:
        written = spark.read.parquet(f"{out}/{name}")
        want = query(spark, sf001)
        key = ["country", measure, "formatted_year_week"]
        assert Counter(rows_of_spark(written.select(*key))) == Counter(rows_of_spark(want.select(*key)))


def test_the_whole_run_reports_the_updated_tables_and_repeats(spark, odd, tmp_path):
    tables = ["country_profiles", "case_weeks", "icu_weeks"]
    wh, t = warehouse(spark, odd, str(tmp_path), tables), Tables(spark, odd)
    run = lambda n: jobs.refresh_and_report(wh, t.country_sheet, t.weekly_feed, t.hospital_feed, str(tmp_path / n), str(tmp_path / f"out{n}"))
    first = Counter(rows_of_spark(run("1")))
    sizes = [wh.table(n).count() for n in tables]
    assert all(size > getattr(t, n).count() for n, size in zip(tables, sizes, strict=True))
    assert not Counter(rows_of_spark(report.icu_case_panel(spark, odd))) - first
    assert first == Counter(rows_of_spark(report.panel(*[wh.table(n) for n in tables])))
    assert Counter(rows_of_spark(run("2"))) == first and [wh.table(n).count() for n in tables] == sizes


def test_stored_tables_created_once_and_kept(spark, odd, tmp_path):
    first = jobs.create_stored_tables(spark, "ct_empty", str(tmp_path / "empty"))
    second = jobs.create_stored_tables(spark, "ct_empty", str(tmp_path / "empty"))
    assert rows_of_spark(first) == rows_of_spark(second)
    described = {(r.table_name, r.position): (r.column_name, r.data_type) for r in first.collect()}
    assert [described[("case_weeks", i + 1)] for i in range(11)] == CASE_WEEKS
    assert [described[("country_profiles", i + 1)] for i in range(20)] == COUNTRY_PROFILES
    t = Tables(spark, odd)
    for name in ("case_weeks", "country_profiles", "icu_weeks"):
        getattr(t, name).write.parquet(str(tmp_path / "given" / name))
    jobs.create_stored_tables(spark, "ct_given", str(tmp_path / "given"))
    assert spark.table("ct_given.case_weeks").count() == t.case_weeks.count()


def test_view_equals_combined_view(spark, odd):
    view = jobs.register_combined_view(spark, odd)
    assert view.columns == analytics.combined_view(spark, odd).columns
    assert Counter(rows_of_spark(view)) == Counter(rows_of_spark(analytics.combined_view(spark, odd)))
