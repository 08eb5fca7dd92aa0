"""Rows dealt over weighted shards by rendezvous hashing.

Every shard draws a number from a row's key and its own id, and the row goes to the
shard that draws best. The draws of the other shards do not change when one is
added or grows, so only rows that the new shard wins move, and only into it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from epiframe.llm.storage import saved
from epiframe.session import new_work_dir
from epiframe.tables import read_table


def key_hash(*keys: Column) -> Column:
    """A number for a row's key, the same whatever integer type the key has."""
    return F.xxhash64(*[F.coalesce(k.cast("string"), F.lit("\0")) for k in keys])


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a row, given its `key_hash` and each shard's weight.

    A shard of weight w draws an exponential variate of rate w, and the smallest draw
    wins, so shards win rows in proportion to their weights. Ties go to the smaller id.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("shards need positive weights")
    shards = F.lit([float(s) for s in weights])
    rates = F.lit([float(w) for w in weights.values()])

    def draw(shard: Column, weight: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, shard.cast("bigint")), 11)
        return F.struct((-F.log((bits + 0.5) * 2.0**-53) / weight).alias("draw"), shard.cast("int").alias("shard"))

    return F.array_min(F.zip_with(shards, rates, draw))["shard"]


def write_shards(rows: DataFrame, keys: list[str], weights: Mapping[int, float], out: str) -> None:
    """Write each row whole, as `row`, to the folder of its shard below `out`.

    Rows with equal keys, null ones too, share a shard. Each shard is written by as many
    tasks as its size asks for, so one that holds a third of all rows is no bottleneck.
    """
    key = key_hash(*[F.col(f"`{k}`") for k in keys])
    whole = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), key.alias("key"))
    dealt = whole.select("row", shard_of(F.col("key"), weights).alias("shard"))
    dealt.hint("rebalance", "shard").write.option("compression", "zstd").partitionBy("shard").parquet(out)


def read_shards(spark: SparkSession, out: str, row_type: StructType) -> DataFrame:
    """`shard`, `slot` and `row` (of type `row_type`) of everything below `out`.

    Slots number a shard's rows from 0 without gaps: a row's place in its file comes
    after the rows of the shard's earlier files. Written files do not change, so slots
    do not either.
    """
    stored = spark.read.schema(StructType().add("row", row_type).add("shard", "integer")).parquet(out)
    placed = stored.select("shard", "row", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    sizes = placed.groupBy("shard", "file").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = saved(sizes.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")), "shard-files")
    return placed.join(firsts, "file").select("shard", (F.col("first") + F.col("place")).alias("slot"), "row")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's place among equal shards, and its shard if there were one more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = new_work_dir(spark, "shards")
    write_shards(docs, ["doc_id"], dict.fromkeys(range(shards), 1.0), out)
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return read_shards(spark, out, docs.schema).select(
        "row.doc_id",
        (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(key_hash(F.col("row.doc_id")), dict.fromkeys(range(shards + 1), 1.0)).alias("grown_shard"),
    )
