"""Hand-worked cases on tiny tables built here. Country names and feed records
are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from epiframe.plans import analytics, audits, hospital, jobs, report
from epiframe.schemas import CASE_WEEKS, COUNTRY_PROFILES, ICU_WEEKS, LANDING, ddl

from .helpers import warehouse

SHEET_DDL = "sheet_file string, line_no int, " + ", ".join(f"`{n}` string" for n, _ in COUNTRY_PROFILES)
SCHEMAS = {
    "case_weeks": ddl(CASE_WEEKS),
    "country_profiles": ddl(COUNTRY_PROFILES),
    "icu_weeks": ddl(ICU_WEEKS),
    "weekly_feed": ddl(LANDING),
    "hospital_feed": ddl(LANDING),
    "country_sheet": SHEET_DDL,
}
LANDED = dt.datetime(2023, 6, 5, 6, 0, 0)


def fact(country, week, cum=None, indicator="cases", weekly=None, population=1000):
    return (country, "XX", "Europe", population, indicator, week, "src", "", weekly, None, cum)


def dim(country, region="R ", population=100_000, gdp=None, density=None):
    values = [None] * 16
    values[0] = density
    values[4] = gdp
    return (country, region, population, 10, *[None if v is None else Decimal(v) for v in values])


def record(src, line, **fields):
    return (src, line, LANDED, json.dumps(fields))


@pytest.fixture
def tables(spark, tmp_path):
    def write(**rows):
        folder = str(tmp_path / "tables")
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(
                f"{folder}/{name}.parquet"
            )
        return folder

    return write


def weekly(country="A", week="2020-31", **extra):
    body = dict(country=country, continent="Europe", population=1000, indicator="cases", year_week=week,
                source="src", note="")
    body.update(extra)
    return body


def test_first_record_of_a_key_wins_and_reruns_add_nothing(spark, tables, tmp_path):
    folder = tables(weekly_feed=[
        record("snap-1/01.json", 0, **weekly(weekly_count=10, indicator="cases")),
        record("snap-1/01.json", 1, **weekly(weekly_count=1, indicator="deaths")),
        record("snap-1/02.json", 0, **weekly(weekly_count=99)),
        record("snap-1/01.json", 2, **weekly(country=None)),
        record("snap-1/01.json", 3, **weekly(country=None)),
    ])
    wh = warehouse(spark, folder, str(tmp_path), ["case_weeks"])
    landing = spark.read.parquet(f"{folder}/weekly_feed.parquet").repartition(7)
    got = jobs.load_weekly(wh, landing, str(tmp_path / "r1"))
    rows = sorted((r.src_file, r.line_no, r.indicator, r.weekly_count) for r in got.collect())
    assert rows == [("snap-1/01.json", 0, "cases", 10), ("snap-1/01.json", 2, "cases", None),
                    ("snap-1/01.json", 3, "cases", None)]
    assert jobs.load_weekly(wh, landing, str(tmp_path / "r2")).count() == 0
    assert wh.table("case_weeks").count() == 3


def test_untrimmed_new_names_all_go_in(spark, tables, tmp_path):
    def line(n, name):
        return ("sheet.csv", n, name, "R", "10", "10", *["1,5"] * 4, "100", *["2,0"] * 11)

    folder = tables(
        country_profiles=[dim("A ")],
        country_sheet=[line(2, "A "), line(3, "A"), line(4, "B"), line(5, "B")],
    )
    wh = warehouse(spark, folder, str(tmp_path), ["country_profiles"])
    got = jobs.load_countries(wh, spark.read.parquet(f"{folder}/country_sheet.parquet"), str(tmp_path / "r"))
    assert sorted(r.country for r in got.collect()) == ["A", "B", "B"]
    assert {r.pop_density_per_sq_mi for r in got.collect()} == {Decimal("1.5")}


def test_hospital_keeps_feed_order_not_date_order_and_refuses_null_keys(spark, tables, tmp_path):
    def hosp(line, date, value, indicator="Daily ICU occupancy"):
        return record("snap-1/h.json", line, country="A", indicator=indicator, date=date,
                      year_week="2020-W31", value=value, source="s")

    folder = tables(hospital_feed=[hosp(0, "2020-07-28", 7), hosp(1, "2020-07-27", 5), hosp(2, "2020-07-29", 3, None)])
    wh = warehouse(spark, folder, str(tmp_path), ["icu_weeks"])
    got = jobs.load_hospital_records(wh, spark.read.parquet(f"{folder}/hospital_feed.parquet"), str(tmp_path / "r"))
    assert [(r.value, r.date) for r in got.collect()] == [(Decimal("7.0000000000"), dt.date(2020, 7, 28))]
    refused = audits.conform_hospital_records(spark, folder).where("NOT valid").collect()
    assert [(r.line_no, r.reasons) for r in refused] == [(2, ["null_key"])]


def test_record_checks_tell_absent_from_null(spark, tables):
    body_no_note = weekly()
    del body_no_note["note"]
    folder = tables(weekly_feed=[
        record("f", 0, **body_no_note),
        record("f", 1, **weekly(note=None)),
        record("f", 2, **weekly(country_code="ABCD")),
        record("f", 3, **weekly(weekly_count=2147483648)),
        record("f", 4, **weekly(rate_14_day="1.5")),
        record("f", 5, **weekly(weekly_count="12", year_week="2020-W31")),
        ("f", 6, LANDED, '{"country": "A", "year_'),
        ("f", 7, LANDED, "[1, 2]"),
    ])
    checks = {r.line_no: r.reasons for r in audits.conform_weekly_records(spark, folder).collect()}
    assert checks == {
        0: ["missing_note"], 1: [], 2: ["long_country_code"], 3: ["bad_weekly_count"], 4: [],
        5: ["bad_year_week"], 6: ["bad_json"], 7: ["bad_json"],
    }
    scanned = {r.line_no: r for r in audits.scan_weekly_json(spark, folder).collect()}
    assert scanned[4].rate_14_day == Decimal("1.5")
    assert scanned[5].weekly_count == 12
    assert scanned[3].weekly_count is None
    assert scanned[6].parse_ok is False and scanned[6].country is None
    fields = {r.line_no: r for r in audits.extract_record_fields(spark, folder).collect()}
    assert fields[0].missing_required == ["note"] and fields[1].null_required == ["note"]
    assert fields[1].absent_optional == ["country_code", "weekly_count", "rate_14_day", "cumulative_count"]


def test_decimal_commas(spark, tables):
    cells = ["48,0", "-0,39", "3", "", "NA", "1.234,5"] + ["1"] * 9
    folder = tables(country_sheet=[("s", 2, "A", "R", "1", "1", *cells[:4], "5", *cells[4:])])
    row = audits.parse_decimal_comma(spark, folder).first()
    assert (row.pop_density_per_sq_mi, row.coastline_ratio, row.net_migration, row.infant_mortality) == (
        Decimal("48"), Decimal("-0.39"), Decimal("3"), None)
    assert row.literacy is None and row.phones_per_1000 is None
    assert row.invalid == ["phones_per_1000"]
    check = audits.conform_country_sheet(spark, folder).first()
    assert check.reasons == ["bad_phones_per_1000"] and not check.valid


def test_null_rates_rank_highest_and_last(spark, tables):
    folder = tables(
        country_profiles=[dim("A"), dim("B", population=None), dim("C"), dim("D")],
        case_weeks=[fact("A", "2020-31", 5), fact("B", "2020-31", 7), fact("C", "2020-31", 9),
                    fact("D", "2020-31", 9)],
    )
    assert [r.country for r in analytics.highest_rate_at_date(spark, folder).collect()] == ["B"]
    assert [r.country for r in analytics.highest_rate_at_date(spark, folder, skip_nulls=True).collect()] == ["C"]
    assert [r.country for r in analytics.lowest_rates_at_date(spark, folder, k=2).collect()] == ["A", "C"]
    assert [r.country for r in analytics.lowest_rates_at_date(spark, folder, k=9, skip_nulls=True).collect()] == [
        "A", "C", "D"]


def test_new_year_weeks_use_the_iso_year(spark, tables):
    folder = tables(
        case_weeks=[fact("A", "2019-01"), fact("A", "2020-01")],
        icu_weeks=[("A", "Daily ICU occupancy", dt.date(2019, 12, 30), "2020-W01", Decimal(1), "s", None),
                   ("A", "Daily ICU occupancy", dt.date(2020, 12, 28), "2020-W53", Decimal(1), "s", None)],
    )
    assert [r.year_week for r in analytics.filter_week_of_date(spark, folder, "2020-01-02").collect()] == ["2020-01"]
    assert analytics.filter_week_of_date(spark, folder, "2020-01-02", calendar_year=True).count() == 0
    labels = {r.year_week: r.week_start for r in hospital.parse_iso_week_w_labels(spark, folder).collect()}
    assert labels == {"2020-W01": dt.date(2019, 12, 30), "2020-W53": dt.date(2020, 12, 28)}
    assert {r.label for r in hospital.format_year_week(spark, folder).collect()} == {"2020-01", "2020-53"}


def test_zero_divisors_give_null(spark, tables):
    folder = tables(
        country_profiles=[dim("A", population=200_000), dim("B", population=0)],
        case_weeks=[fact("A", "2020-31", 50), fact("B", "2020-31", 50)],
    )
    rates = {r.country: r.cases_per_100000 for r in analytics.lowest_rates_at_date(spark, folder).collect()}
    assert rates == {"A": 25.0, "B": None}


def test_latest_week_keeps_every_row_of_it(spark, tables):
    folder = tables(case_weeks=[fact("A", "2020-30", 5), fact("A", "2020-31", 8), fact("A", "2020-31", None),
                                fact("A", "2020-32", None), fact(None, "2020-40", 1)])
    rows = analytics.latest_non_null_per_key(spark, folder).collect()
    assert sorted((r.year_week, r.cumulative_count or -1) for r in rows) == [("2020-31", -1), ("2020-31", 8)]
    latest = analytics.latest_cases_per_country(spark, folder).collect()
    assert [(r.country, r.latest_week, r.latest_cases, r.rows_in_week) for r in latest] == [("A", "2020-31", 8, 2)]


def test_cohort_cut_before_or_after_checking_facts(spark, tables):
    folder = tables(
        country_profiles=[dim("A", gdp=30), dim("B", gdp=20), dim("C", gdp=10)],
        case_weeks=[fact("B", "2020-31", 4), fact("C", "2020-31", 3)],
    )
    assert [r.country for r in analytics.top_cases_among_richest(spark, folder, cohort_size=2).collect()] == ["B"]
    reporting = analytics.top_cases_among_richest_reporting(spark, folder, cohort_size=2).collect()
    assert [r.country for r in reporting] == ["B", "C"]


def test_region_rate_is_pooled(spark, tables):
    folder = tables(
        country_profiles=[dim("A", population=1_000_000, density=10), dim("B", population=3_000_000, density=40)],
        case_weeks=[fact("A", "2020-31", 100), fact("B", "2020-31", None)],
    )
    row = analytics.region_rates_at_date(spark, folder).first()
    assert (row.region, row.cases_per_million, row.population_density) == ("R ", 25.0, Decimal(40))


def test_peaks_take_the_earliest_week_and_skip_all_null_countries(spark, tables):
    icu = [("A", "Daily ICU occupancy", dt.date(2020, 7, 20), "2020-W30", Decimal(1), "s", None),
           ("A", "Daily ICU occupancy", dt.date(2020, 7, 27), "2020-W31", Decimal(1), "s", None),
           ("A", "Daily ICU occupancy", dt.date(2020, 8, 3), "2020-W32", Decimal(1), "s", None),
           ("B", "Daily ICU occupancy", dt.date(2020, 8, 3), "2020-W32", None, "s", None)]
    folder = tables(
        country_profiles=[dim("A", gdp=1), dim("B", gdp=1)],
        case_weeks=[fact("A", "2020-30", 9), fact("A", "2020-31", 9), fact("A", "2020-32", None),
                    fact("B", "2020-32", None)],
        icu_weeks=icu,
    )
    peaks = report.peak_cases_week(spark, folder).collect()
    assert [(r.country, r.formatted_year_week) for r in peaks] == [("A", "2020-30")]
    icu_peaks = report.peak_icu_week(spark, folder).collect()
    assert [(r.country, r.formatted_year_week) for r in icu_peaks] == [("A", "2020-30")]


def test_padding_and_case_variants(spark, tables):
    folder = tables(
        country_profiles=[dim("Alpha "), dim("beta"), dim("Gamma ")],
        case_weeks=[fact(" Alpha", "2020-31"), fact("BETA", "2020-31"), fact("Gamma", "2020-31")],
    )
    variants = {(r.fact_country, r.dim_country): r.match_kind for r in audits.country_name_variants(spark, folder).collect()}
    assert variants == {(" Alpha", "Alpha "): "trim", ("BETA", "beta"): "case"}
    sides = {r.name: r.side for r in audits.unmatched_country_names(spark, folder).collect()}
    assert sides == {"BETA": "facts_only", "beta": "dimension_only", "Gamma": "facts_only",
                     "Gamma ": "dimension_only"}
