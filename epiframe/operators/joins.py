"""Joins on trimmed names, to a latest week, and to a ranked cohort.

Join sides are left to adaptive execution: a side whose measured size is under
`spark.sql.adaptive.autoBroadcastJoinThreshold` is broadcast at runtime, a
larger one stays a sort-merge join, and skewed partitions (one hot country)
are split. Only sides with a proven size bound, such as a top-k cohort, carry
an explicit broadcast hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_spaces


def join_trimmed(left: DataFrame, right: DataFrame, left_name: str = "country",
                 right_name: str = "country", how: str = "inner") -> DataFrame:
    """Equi-join on names with U+0020 spaces stripped at both ends; case-sensitive,
    NULL names never match, repeated rows on either side multiply."""
    return left.join(right, trim_spaces(left[left_name]) == trim_spaces(right[right_name]), how)


def latest_week_per_key(facts: DataFrame, key: str = "country", week: str = "year_week",
                        measure: str = "cumulative_count") -> DataFrame:
    """`key, latest_week`: each non-NULL key's greatest week label (text order)
    among its rows with a non-NULL measure. The few distinct (key, week) pairs are
    found first, by hashing, since a maximum over text sorts the rows it reads."""
    return (
        facts.where(F.col(key).isNotNull() & F.col(measure).isNotNull())
        .select(key, week)
        .distinct()
        .groupBy(key)
        .agg(F.max(week).alias("latest_week"))
    )


def latest_non_null_per_key(facts: DataFrame, key: str = "country", week: str = "year_week",
                            measure: str = "cumulative_count") -> DataFrame:
    """Every fact row in its key's latest week with a non-NULL measure, including
    rows of that week whose measure is NULL; rows with a NULL key are dropped."""
    latest = latest_week_per_key(facts, key, week, measure).select(
        F.col(key).alias("_latest_key"), F.col("latest_week").alias("_latest_week")
    )
    joined = facts.join(
        latest,
        (F.col(key) == F.col("_latest_key")) & (F.col(week) == F.col("_latest_week")),
        "inner",
    )
    return joined.select(*facts.columns)
