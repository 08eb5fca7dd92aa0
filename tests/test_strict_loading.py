"""Loading from real files: ids, late files, strict text forms and stopped runs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from epiframe.functions.json_fields import is_object, parse_body
from epiframe.functions.numbers import DECIMAL_TEXT
from epiframe.functions.weeks import WEEK_LABEL, WEEK_LABEL_W
from epiframe.plans import jobs

# Invented feed records.
RECORD = (
    '{"country": %s, "country_code": "AAA", "continent": "X", "population": 10, "indicator": "cases", '
    '"year_week": "2020-31", "source": "s", "note": "", "weekly_count": 1, "rate_14_day": 1.5, "cumulative_count": 1}'
)


def land(path, *countries, age_days=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(RECORD % c + "\n" for c in countries))
    time = path.stat().st_mtime - age_days * 86_400
    os.utime(path, (time, time))


@pytest.mark.parametrize(
    ("body", "accepted"),
    [
        ('{"a":1}', True),
        (' {"a":{"b":[1,2]}} \n', True),
        ('{"a":1} junk', False),
        ('{"a":1}{"b":2}', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1},10', False),
        ('{"a":1}],[1', False),
        ('{"a":1,"a":2}', True),
        ('{"a":1,"a":2} junk', False),
        ('{"a":1,"a":{"b":2}},{"b":2}', False),
        ("[1]", False),
        ("", False),
        (None, False),
    ],
)
def test_only_one_whole_object_is_a_record(spark, body, accepted):
    row = spark.createDataFrame([(body,)], "body string").withColumn("v", parse_body("body", ["a"]))
    assert bool(row.select(is_object("body", "v").alias("ok")).first().ok) == accepted


def test_the_last_value_of_a_repeated_key_counts(spark):
    bodies = ['{"a":1,"b":"x","a":"2"}', '{"b":null,"a":1,"a":null}', '{"a":{"c":"}"},"a":[3]}', '{"b":{"c":"}"},"a":3}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(F.to_json(parse_body("body", ["a", "b"])).alias("v"))
    assert [json.loads(r.v) for r in rows.collect()] == [json.loads(b) for b in bodies]


@pytest.mark.parametrize(("pattern", "text"), [(WEEK_LABEL, "2020-31"), (WEEK_LABEL_W, "2020-W31"), (DECIMAL_TEXT, "48.0")])
def test_text_forms_end_where_the_text_ends(spark, pattern, text):
    rows = spark.createDataFrame([(text,), (text + "\n",)], "t string").select(F.col("t").rlike(pattern).alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, False]


def stop_at(monkeypatch, mark):
    """Loads fail where they would leave the mark that ends in `mark`."""
    leave = jobs.leave_mark

    def stop(spark, path):
        if path.endswith(mark):
            raise RuntimeError("stopped")
        leave(spark, path)

    monkeypatch.setattr(jobs, "leave_mark", stop)
    return lambda: monkeypatch.setattr(jobs, "leave_mark", leave)
