"""ISO week arithmetic against Python's calendar, plan shapes, and per-key
winners against a brute-force reading of small random batches."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiframe.functions import weeks
from epiframe.operators.ranking import argmax_row_per_group, with_position
from epiframe.plans import analytics, audits, hospital, report

START = dt.date(1990, 1, 1)
END = dt.date(2040, 12, 31)


def test_every_day_matches_python_isocalendar(spark):
    days = (END - START).days + 1
    df = spark.range(days).select(F.date_add(F.lit(START), F.col("id").cast("int")).alias("d"))
    got = df.select(
        "d",
        weeks.iso_year("d").alias("y"),
        weeks.iso_week("d").alias("w"),
        weeks.format_year_week("d").alias("label"),
        weeks.parse_iso_week(weeks.format_year_week("d")).alias("monday"),
        weeks.parse_iso_week_w(F.concat(F.lit(""), F.regexp_replace(weeks.format_year_week("d"), "-", "-W"))).alias("monday_w"),
    ).collect()
    assert len(got) == days
    for r in got:
        y, w, wd = r.d.isocalendar()
        assert (r.y, r.w) == (y, w)
        assert r.label == f"{y:04d}-{w:02d}"
        assert r.monday == r.d - dt.timedelta(days=wd - 1) == r.monday_w


def test_every_label_parses_to_its_monday(spark):
    labels = [f"{y:04d}-{w:02d}" for y in range(1990, 2041) for w in range(1, 54)]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = {r.label: r.monday for r in df.select("label", weeks.parse_iso_week("label").alias("monday")).collect()}
    for label in labels:
        y, w = int(label[:4]), int(label[5:])
        if w == 53 and dt.date(y, 12, 28).isocalendar()[1] != 53:
            want = dt.date.fromisocalendar(y, 52, 1) + dt.timedelta(days=7)
        else:
            want = dt.date.fromisocalendar(y, w, 1)
        assert got[label] == want, label


def test_malformed_labels_give_null(spark):
    bad = ["2020-5", "2020-00", "2020-54", "2020-W5", "abcd-01", "2020-31 ", " 2020-31", "2020_31", None]
    df = spark.createDataFrame([(x,) for x in bad], "label string")
    assert df.select(weeks.parse_iso_week("label").alias("m")).where("m IS NOT NULL").count() == 0
    w = spark.createDataFrame([(x,) for x in ["2020-31", "2020-W5", "2020W31", "2020-W54", None]], "label string")
    assert [r.m for r in w.select(weeks.parse_iso_week_w("label").alias("m")).collect()] == [None] * 5


def test_day_first_dates(spark):
    df = spark.createDataFrame([("31-07-2020",), ("30-02-2023",), ("2020-07-31",), ("1-7-2020",)], "t string")
    assert [r.d for r in df.select(weeks.parse_day_first_date("t").alias("d")).collect()] == [
        dt.date(2020, 7, 31), None, None, None]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_products(spark, tiny):
    for q in [analytics.combined_view, analytics.top_cases_among_richest, analytics.weekly_rate_rankings,
              hospital.join_on_iso_week, report.icu_case_panel, report.icu_cases_linear_fit,
              audits.conform_weekly_records, audits.load_run_counts, audits.country_name_variants]:
        plan = _plan(q(spark, tiny))
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (q.__name__, bad)


def test_labels_are_matched_once(spark):
    labels = spark.createDataFrame([("2020-W53",), ("2021-53",), ("2021-01",), ("2021-W1",)], "label string")
    week = labels.select("label", weeks.plain_week_label("label").alias("week"))
    assert [r.week for r in week.collect()] == ["2020-53", None, "2021-01", None]
    assert weeks.monday_of_label("label")._jc.toString().upper().count("RLIKE") == 1


def test_week_filter_reaches_the_scan(spark, tiny):
    plan = _plan(analytics.filter_week_of_date(spark, tiny))
    assert "PushedFilters: [IsNotNull(year_week), EqualTo(year_week,2020-31)]" in plan
    plan = _plan(analytics.highest_rate_at_date(spark, tiny))
    assert "EqualTo(year_week,2020-31)" in plan and "TakeOrderedAndProject" in plan


def test_scans_read_only_used_columns(spark, tiny):
    plan = _plan(analytics.duplicate_weekly(spark, tiny))
    assert "ReadSchema: struct<country:string,year_week:string>" in plan


records = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.sampled_from(["w1", "w2"]),
        st.integers(0, 3),
        st.integers(0, 5),
        st.integers(-5, 5) | st.none(),
    ),
    max_size=25,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-3, 3) | st.none(), max_size=40), parts=st.integers(1, 6))
def test_positions_follow_the_order(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(parts)
    got = with_position(df, [F.desc_nulls_first("v"), F.asc("i")]).collect()
    want = sorted(enumerate(values), key=lambda t: (t[1] is not None, -(t[1] or 0), t[0]))
    assert [(r.position, r.i) for r in sorted(got, key=lambda r: r.position)] == [
        (p + 1, i) for p, (i, _) in enumerate(want)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["w1", "w2", "w3"]), st.integers(0, 4)), max_size=40),
    parts=st.integers(1, 6),
)
def test_group_ranks_match_brute_force(spark, rows, parts):
    from epiframe.operators.ranking import rank_within_groups

    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame([(g, float(v), i) for i, (g, v) in enumerate(rows)], "g string, v double, i int")
        got = {r.i: r.rank_desc for r in rank_within_groups(df, "g", "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {i: 1 + sum(1 for g2, v2 in rows if g2 == g and v2 > v) for i, (g, v) in enumerate(rows)}
    assert got == want


def test_ranks_and_positions_hold_when_spark_reuses_no_exchange(spark):
    from epiframe.operators.ranking import rank_within_groups

    count = 300_000
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    value = F.pmod(F.col("id") * 7919, F.lit(count))
    rows = spark.range(count).select(F.lit("w").alias("g"), value.alias("v"))
    try:
        for name, wanted in settings.items():
            spark.conf.set(name, wanted)
        assert rank_within_groups(rows, "g", "v").where(F.col("rank_desc") != count - F.col("v")).count() == 0
        assert with_position(rows, [F.asc("v")]).where(F.col("position") != F.col("v") + 1).count() == 0
    finally:
        for name, wanted in before.items():
            spark.conf.set(name, wanted)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 3) | st.none(), max_size=40), parts=st.integers(1, 4))
def test_positions_of_repeated_rows(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = with_position(df, [F.asc_nulls_last("v")], chunk=3).collect()
    assert sorted(r.position for r in got) == list(range(1, len(values) + 1))
    ordered = [r.v for r in sorted(got, key=lambda r: r.position)]
    assert ordered == sorted(values, key=lambda v: (v is None, v or 0))
