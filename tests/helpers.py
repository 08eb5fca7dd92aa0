"""Scratch warehouses and landing folders for job tests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.plans.jobs import Warehouse
from epiframe.tables import read_table


def warehouse(spark: SparkSession, folder: str, root: str, tables: list[str]) -> Warehouse:
    """A new database whose stored tables start as copies of the given ones."""
    wh = Warehouse(spark, f"t_{uuid.uuid4().hex[:10]}", f"{root}/warehouse")
    for t in tables:
        read_table(spark, folder, t).write.parquet(f"{wh.location}/{t}")
    wh.ensure_stored(*tables)
    return wh


def land(landing: DataFrame, root: str) -> None:
    """Write landed records back as JSON Lines files with their landing times."""
    rows = (
        landing.dropDuplicates(["src_file", "line_no"])
        .select("src_file", "line_no", F.unix_micros("landed_at").alias("us"), "body")
        .orderBy("src_file", "line_no")
        .toLocalIterator()
    )
    handle, current, stamp = None, None, None
    for r in rows:
        if r.src_file != current:
            if handle:
                handle.close()
                os.utime(os.path.join(root, current), ns=(stamp * 1000, stamp * 1000))
            current, stamp = r.src_file, r.us
            os.makedirs(os.path.dirname(os.path.join(root, current)), exist_ok=True)
            handle = open(os.path.join(root, current), "w", encoding="utf-8")
        handle.write(r.body + "\n")
    if handle:
        handle.close()
        os.utime(os.path.join(root, current), ns=(stamp * 1000, stamp * 1000))
