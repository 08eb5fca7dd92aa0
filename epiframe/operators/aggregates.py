"""Grouped audits and pooled rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import pooled_rate


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "count") -> DataFrame:
    """Groups of `keys` (as stored, NULLs grouping together) holding more than
    one row, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def ratio_of_sums(df: DataFrame, keys: list[str], numerator: str, denominator: str, per: int,
                  rate_name: str) -> DataFrame:
    """Per group: sum of the numerator over the sum of the denominator scaled down
    by `per`. A row with a NULL numerator still adds its denominator."""
    return (
        df.groupBy(*keys)
        .agg(F.sum(numerator).alias("_num"), F.sum(denominator).alias("_den"))
        .withColumn(rate_name, pooled_rate(F.col("_num"), F.col("_den"), per))
    )
