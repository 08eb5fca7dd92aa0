"""Orderings: top-k and bottom-k with explicit NULL placement and tie-breaks,
positions in a global order, and the winning row of each group.

Sort-then-limit plans as `TakeOrderedAndProject` (a per-partition top-k and a
final merge), so no full sort happens. Per-group winners are grouped
aggregates over a struct whose leading fields are the ordering, which Spark
combines map-side: a hot group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import written


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of `order` (repeated rows are separate rows)."""
    return df.orderBy(*order).limit(k)


def with_position(df: DataFrame, order: list[Column], name: str = "position", chunk: int = 1_000_000) -> DataFrame:
    """Rows in `order` with their 1-based position in it, without gathering the
    data, or a pile of identical rows, into one partition.

    Identical rows are counted first (combined map-side). The distinct rows are
    range-partitioned and written with the number of their partition, so that it
    stays the same wherever it is used; a row's first position is the count of rows
    in earlier range partitions (one small row per partition, broadcast) plus
    the running count before it in its own partition. Each distinct row then
    expands back into its copies in chunks of at most `chunk` rows, spread
    over the tasks, so a row repeated a third of the table is written by many
    tasks. Copies are equal, so which copy takes which position is immaterial.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    ranged = written(counted.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "positions")
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    sizes = ranged.groupBy("_part").agg(F.sum("_n").alias("_size"))
    starts = sizes.select("_part", (F.sum("_size").over(_running()) - F.col("_size")).alias("_start"))
    first = local.join(F.broadcast(starts), "_part").withColumn(
        "_first", F.col("_start") + F.col("_before") + 1
    )
    chunks = first.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("long")))
    )
    spread_out = chunks.repartition(F.col("_first"), F.col("_chunk"))
    lo = F.col("_first") + F.col("_chunk") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk - 1), F.col("_first") + F.col("_n") - 1)
    positioned = spread_out.withColumn(name, F.explode(F.sequence(lo, hi)))
    return positioned.select(name, *df.columns)


def _running():
    # One row per partition of the sorted data: a single-task window is bounded
    # by the partition count, not by the data.
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rank_within_groups(df: DataFrame, group: str, value: str, name: str = "rank_desc") -> DataFrame:
    """`rank()` of `value` descending within each `group` (1 + the number of
    rows of the group with a strictly greater value), without putting a whole
    group, or a pile of equal rows, into one task.

    Equal (group, value) rows are first counted (combined map-side), so
    repeated rows cost one row each. The distinct pairs are range-partitioned
    on (group, value descending) and written with the number of their partition:
    a group may span several partitions. Within
    a (partition, group) slice the rows with greater values are a running sum
    of counts, a window bounded by the partition size; the counts of the
    group's slices in earlier partitions (one small row per slice) complete
    the rank, which is joined back to the rows on (group, value).
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(F.col(group), F.desc(value)).withColumn("_part", F.spark_partition_id())
    ranged = written(ranged, "ranks")
    before = Window.partitionBy("_part", group).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    slices = ranged.groupBy("_part", group).agg(F.sum("_n").alias("_slice"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_part", group, F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_offset"))
    ranks = local.join(offsets, ["_part", group]).select(
        F.col(group).alias("_r_group"),
        F.col(value).alias("_r_value"),
        (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias(name),
    )
    joined = df.join(
        ranks, df[group].eqNullSafe(ranks["_r_group"]) & df[value].eqNullSafe(ranks["_r_value"]), "inner"
    )
    return joined.select(*df.columns, name)


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """For each group of `keys`, the row that sorts first by `order` (ascending
    columns; negate or wrap values for other directions). Ties beyond `order`
    resolve by the remaining columns, deterministically.

    `min` over a struct whose leading fields are the ordering is a plain
    aggregate with a partial (map-side) phase, so a hot key is reduced before
    the shuffle.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*ordered, *[F.col(c) for c in payload])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def argmax_row_per_group(df: DataFrame, keys: list[str], measure: str, tie_break: str) -> DataFrame:
    """Per group, the row with the greatest non-NULL `measure`, ties going to the
    smallest `tie_break`; groups whose measure is all NULL yield no row."""
    return first_per_group(
        df.where(F.col(measure).isNotNull()),
        keys,
        [F.negative(F.col(measure)), F.col(tie_break)],
    )


def average_ranks(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """The rank of `value` within each `group`, largest first, as a double; equal values
    share the mean of the places they take. Groups are never gathered in one task."""
    ranked = rank_within_groups(df, group, value, "_rank")
    ties = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_ties"))
    joined = ranked.join(ties, [group, value])
    return joined.select(*df.columns, (F.col("_rank") + (F.col("_ties") - 1) / 2).alias(name))
