"""Forecasts of ICU occupancy, eight weeks ahead.

Occupancy comes in waves. The logarithm of each country's series is fitted by a level
and one wave; the wave's length is the one that fits all countries together best, as a
single series is too short to tell it. What the fit missed in the last weeks is carried
on and fades.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..functions.weeks import monday_of_label
from ..tables import Tables
from .hospital import ICU_INDICATOR

LENGTHS = np.arange(12, 61)  # weeks from wave to wave that are tried
SHRINKAGE = 5.0  # holds the waves of short series down
RECENT_WEEKS, CARRIED, FADING = 6, 0.5, 0.9


def _terms(weeks: np.ndarray, length: float) -> np.ndarray:
    turn = 2 * np.pi * np.asarray(weeks, float) / length
    return np.column_stack([np.ones(len(turn)), np.cos(turn), np.sin(turn)])


def _fit(weeks: np.ndarray, logs: np.ndarray, length: float) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of the level and the wave, and what they leave of `logs`."""
    terms = _terms(weeks, length)
    found = np.linalg.solve(terms.T @ terms + np.diag([1e-9, SHRINKAGE, SHRINKAGE]), terms.T @ logs)
    return found, logs - terms @ found


def _logs(values: np.ndarray) -> np.ndarray:
    return np.log1p(np.maximum(np.asarray(values, float), 0))


@F.pandas_udf(ArrayType(DoubleType()))
def misfits(weeks: pd.Series, values: pd.Series) -> pd.Series:
    """For each wave length the squared misfit of a series."""
    return pd.Series([[float((_fit(w, _logs(v), n)[1] ** 2).sum()) for n in LENGTHS] for w, v in zip(weeks, values, strict=True)])


@F.pandas_udf(ArrayType(DoubleType()))
def continued(weeks: pd.Series, values: pd.Series, length: pd.Series, steps: pd.Series) -> pd.Series:
    """The next values of a series; its weeks count up to 0, the last one known."""

    def ahead(w: np.ndarray, v: np.ndarray, n: float, count: int) -> np.ndarray:
        found, left = _fit(w, _logs(v), n)
        recent = left[np.asarray(w) > -RECENT_WEEKS]
        steps = np.arange(1, count + 1)
        carried = CARRIED * FADING**steps * (recent.mean() if len(recent) else 0)
        return np.maximum(np.expm1(_terms(steps, n) @ found + carried), 0)

    return pd.Series([ahead(*row) for row in zip(weeks, values, length, steps, strict=True)])


def forecast_series(values: DataFrame, steps: int = 8, origins_back: tuple[int, ...] = (0, 8)) -> DataFrame:
    """`country, origin, monday, forecast, last_value` for the weeks after each origin.

    `values` has country, monday and value, one row per country and week, so a country's
    series is as long as the calendar. Origins lie the given numbers of weeks before the
    latest Monday; nothing after an origin has a part in its forecast.
    """
    latest = values.agg(F.max("monday").alias("latest"))
    origins = latest.select(F.explode(F.lit(list(origins_back))).alias("_back"), "latest").select(
        F.date_sub("latest", F.col("_back") * 7).alias("origin")
    )
    known = values.where(F.col("value").isNotNull())
    past = known.join(F.broadcast(origins), F.col("monday") <= F.col("origin"))
    point = F.struct((F.datediff("monday", "origin") / 7).cast("int").alias("week"), "value")
    series = past.groupBy("origin", "country").agg(
        F.array_sort(F.collect_list(point)).alias("_points"), F.max(point)["value"].alias("last_value")
    )
    numbers = F.transform("_points", lambda p: p["value"].cast("double"))
    series = series.select("origin", "country", "last_value", F.col("_points.week").alias("weeks"), numbers.alias("numbers"))
    misfit = series.select("origin", F.posexplode(misfits("weeks", "numbers")).alias("_which", "_misfit"))
    totals = misfit.groupBy("origin", "_which").agg(F.sum("_misfit").alias("_misfit"))
    lengths = totals.groupBy("origin").agg((F.min(F.struct("_misfit", "_which"))["_which"] + int(LENGTHS[0])).alias("length"))
    ahead = series.join(F.broadcast(lengths), "origin").select(  # a row per origin
        "country", "origin", "last_value",
        F.posexplode(continued("weeks", "numbers", F.col("length").cast("double"), F.lit(steps))).alias("_step", "forecast"),
    )
    return ahead.withColumn("monday", F.date_add("origin", (F.col("_step") + 1) * 7)).drop("_step")


def icu_occupancy_forecast(spark: SparkSession, folder: str, indicator: str = ICU_INDICATOR) -> DataFrame:
    """Each country's next eight weeks, and the same forecast made eight weeks earlier
    beside what was then observed."""
    stored = Tables(spark, folder).icu_weeks.where((F.col("indicator") == indicator) & F.col("year_week").contains("-W"))
    weeks = stored.withColumn("monday", monday_of_label("year_week")).where(F.col("monday").isNotNull())
    weeks = weeks.groupBy("country", "monday").agg(F.max("value").alias("value"))
    found = forecast_series(weeks).join(weeks.withColumnRenamed("value", "actual"), ["country", "monday"], "left")
    label = lambda day: F.concat(F.extract(F.lit("YEAROFWEEK"), day), F.lit("-W"), F.lpad(F.weekofyear(day).cast("string"), 2, "0"))
    return found.select(
        "country", label(F.col("origin")).alias("origin_week"), label(F.col("monday")).alias("year_week"),
        "forecast", "last_value", "actual",
    )
