"""Intermediate tables of a job, kept where every executor can read them, and
texts made small before they cross the network."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.session import new_work_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Send fewer rows at once to Python, as whole texts are large."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(int(before), rows) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that few texts are held as objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a table of their own in the shared work folder and read
    back: computed once, and not again if an executor is lost."""
    path = new_work_dir(rows.sparkSession, purpose)
    with small_batches(rows.sparkSession):
        rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compressed(content: Column) -> Column:
    """A binary column in zstandard frames."""

    @F.arrow_udf("binary")
    def compress(batch: pa.Array) -> pa.Array:
        codec = zstandard.ZstdCompressor(level=1)
        return pa.array([codec.compress(x) for x in batch.to_pylist()], pa.binary())

    return compress(content)


def text_key(text: Column) -> Column:
    """Sixteen bytes that identify a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))
