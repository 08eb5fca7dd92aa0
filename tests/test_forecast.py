"""The ICU forecast: its back-test, and that it knows nothing of later weeks."""

import pytest
from pyspark.sql import functions as F

from epiframe.plans.forecast import forecast_series, icu_occupancy_forecast
from epiframe.tables import Tables


@pytest.mark.parametrize("which", ["tiny", "sf001", "odd"])
def test_forecast_beats_the_last_value(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = icu_occupancy_forecast(spark, folder).collect()
    assert len({(r.country, r.origin_week, r.year_week) for r in rows}) == len(rows)
    assert len({r.origin_week for r in rows}) == 2 and all(r.forecast >= 0 for r in rows)
    seen = [r for r in rows if r.actual is not None]
    missed = sum(abs(r.forecast - float(r.actual)) for r in seen)
    assert seen and missed <= 0.8 * sum(abs(float(r.last_value - r.actual)) for r in seen)
    stored = Tables(spark, folder).icu_weeks.where("indicator = 'Daily ICU occupancy'")
    values = {(r.country, r.year_week): r.value for r in stored.collect()}
    assert all(values.get((r.country, r.year_week)) == r.actual for r in rows)
    for r in rows[:200]:
        past = [(w, v) for (c, w), v in values.items() if c == r.country and w <= r.origin_week and v is not None]
        assert max(past)[1] == r.last_value


def test_later_values_change_no_forecast(spark):
    day = F.date_add(F.lit("2022-01-03").cast("date"), (F.col("week") * 7).cast("int"))
    wave = lambda c: (F.lit(50) + c * 9 + 30 * F.sin(F.col("week") / 4)).cast("decimal(28,10)")
    weeks = spark.range(80).withColumnRenamed("id", "week").withColumn("c", F.explode(F.array(F.lit(1), F.lit(2))))
    values = weeks.select(F.col("c").cast("string").alias("country"), day.alias("monday"), wave(F.col("c")).alias("value"), "week")
    changed = values.withColumn("value", F.when(F.col("week") > 71, F.lit(7777)).otherwise(F.col("value")).cast("decimal(28,10)"))
    early = lambda rows: sorted(tuple(r) for r in forecast_series(rows.drop("week"), origins_back=(8,)).collect())
    assert early(values) == early(changed) and len(early(values)) == 16


def test_series_of_one_value_and_none(spark):
    one = spark.createDataFrame([("A", "2022-01-03", 5), ("B", "2022-01-03", None)], "country string, monday string, value int")
    one = one.select("country", F.col("monday").cast("date"), F.col("value").cast("decimal(28,10)"))
    rows = forecast_series(one).collect()
    assert [r.country for r in rows] == ["A"] * 8 and all(0 <= r.forecast < 10 for r in rows)
    assert forecast_series(one.limit(0)).count() == 0
