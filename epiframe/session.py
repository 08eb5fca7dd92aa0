"""Session settings and the shared work folder.

Jobs that write intermediate or output data put it below the folder the
cluster names in `spark.checkpoint.dir`, or else below the warehouse folder:
locations that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins at
# runtime (broadcasting a side only once its measured size is under the
# threshold), splits skewed join partitions and coalesces small ones; UTC keeps
# timestamps and week arithmetic independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "epiframe", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; where none is set, the
    warehouse folder, which all executors reach too."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _file(spark: SparkSession, path: str):
    """The file system that holds `path`, and the path as it names it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at `path`."""
    files, place = _file(spark, path)
    return files.exists(place)


def leave_mark(spark: SparkSession, path: str) -> None:
    """Make an empty file at `path`, to be found by a later run."""
    files, place = _file(spark, path)
    files.createNewFile(place)


def marked_at(spark: SparkSession, path: str) -> int:
    """When the mark at `path` was made, in milliseconds of the file system's clock."""
    files, place = _file(spark, path)
    return files.getFileStatus(place).getModificationTime()


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to `path` completed."""
    return exists(spark, f"{path}/_SUCCESS")


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a work folder of their own and read back. Every later use
    sees the same rows, also after an executor is lost, and Spark knows their size."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
