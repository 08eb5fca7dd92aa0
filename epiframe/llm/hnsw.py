"""Approximate nearest neighbours: a layered small-world graph for each shard.

Vectors are dealt over shards of bounded size. A shard's graph has a sparse top
layer and denser ones below; every node of a layer keeps a fixed number of
neighbours, so that a layer is one flat array. A search walks the top layer, takes
the nearest nodes found as its start in the next, and ends at the bottom with a
wide beam. Each shard answers for itself and the answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiframe.llm.storage import saved, slices
from epiframe.tables import read_table

SHARD = 8_192
QUERIES = 2_048
LINKS = 16
FAN = 16
BEAM = 160


def compact(points: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """`rows`, by default the points, in single precision. They are centred and scaled by
    the points first, so that very large, tiny or far-off vectors keep their differences."""
    largest = np.abs(points).max() or 1.0
    middle = (points / largest).mean(axis=0)
    spread = np.abs(points / largest - middle).max() or 1.0
    return np.clip(((points if rows is None else rows) / largest - middle) / spread, -1e15, 1e15).astype(np.float32)


def _nearest(points: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Places in `among` of the `count` nearest, nearest first, for each point."""
    out = []
    square = (among**2).sum(axis=1)
    for start in range(0, len(points), 1024):
        far = square - 2 * points[start : start + 1024] @ among.T
        some = np.argpartition(far, count - 1, axis=1)[:, :count]
        out.append(np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(axis=1), 1))
    return np.concatenate(out)


def _spread(points: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which candidates to link: those nearer to the node than to any link already
    chosen, so that links lead in different directions."""
    kept = np.zeros(near.shape, bool)
    for start in range(0, len(near), 1024):
        rows = slice(start, start + 1024)
        found = points[near[rows]]
        own = ((found - points[rows][:, None]) ** 2).sum(axis=2)
        square = (found**2).sum(axis=2)
        apart = square[:, :, None] + square[:, None] - 2 * found @ found.transpose(0, 2, 1)
        for i in range(near.shape[1]):
            hidden = (kept[rows] & (apart[:, i] < own[:, i : i + 1])).any(axis=1)
            kept[rows, i] = ~hidden & (own[:, i] >= 0)
    return kept


def layer_links(points: np.ndarray) -> np.ndarray:
    """Flat neighbour array of one layer: 2 * LINKS places a node, its own place
    where it has fewer."""
    size = len(points)
    links = np.repeat(np.arange(size, dtype=np.int32)[:, None], 2 * LINKS, axis=1)
    if size < 2:
        return links
    near = _nearest(points, points, min(size, 2 * LINKS + 1))
    kept = _spread(points, near) & (near != np.arange(size)[:, None])
    kept[:, : LINKS // 2 + 1] |= near[:, : LINKS // 2 + 1] != np.arange(size)[:, None]
    kept &= kept.cumsum(axis=1) <= LINKS
    source, rank = np.nonzero(kept)
    target = near[source, rank]
    # Links go both ways; a node keeps its own and the first that others offer.
    pairs = np.concatenate([np.stack([source, target, rank], 1), np.stack([target, source, rank + size], 1)])
    pairs = pairs[np.lexsort((pairs[:, 2], pairs[:, 1], pairs[:, 0]))]
    pairs = pairs[np.append(True, (np.diff(pairs[:, :2], axis=0) != 0).any(axis=1))]
    pairs = pairs[np.lexsort((pairs[:, 2], pairs[:, 0]))]
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    pairs, place = pairs[place < 2 * LINKS], place[place < 2 * LINKS]
    links[pairs[:, 0], place] = pairs[:, 1]
    return links


class Graph:
    """The layers of a shard. A layer holds every FAN-th node of the one below, in
    the given order, which must be random."""

    def __init__(self, points: np.ndarray, layers: list[np.ndarray] | None = None):
        self.points = points
        self.steps = [1]
        while len(points) // (self.steps[-1] * FAN) >= FAN:
            self.steps.append(self.steps[-1] * FAN)
        self.layers = layers or [layer_links(points[::step]) for step in self.steps]

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """Places of the nearest nodes found for each query, nearest first."""
        top = self.points[:: self.steps[-1]]
        start = np.tile(np.arange(min(len(top), FAN)), (len(queries), 1))
        for i in reversed(range(len(self.steps))):
            points = self.points[:: self.steps[i]]
            found = self._walk(points, self.layers[i], queries, start, beam if i == 0 else FAN * 2)
            start = found * FAN
        return found

    @staticmethod
    def _walk(points, links, queries, start, beam):
        """Visit the nearest open node of each query's pool until none is left."""
        beam, rows = min(beam, len(points)), np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(points)), bool)
        distance = lambda places: ((points[places] - queries[:, None]) ** 2).sum(axis=2)
        pool, far = start, distance(start)
        seen[rows, start] = True
        opened = np.zeros(pool.shape, bool)
        while True:
            order = far.argsort(axis=1, kind="stable")[:, :beam]
            pool, far, opened = (np.take_along_axis(x, order, 1) for x in (pool, far, opened))
            waiting = np.where(opened, np.inf, far)
            if not np.isfinite(waiting).any():
                return np.where(np.isfinite(far), pool, pool[:, :1])
            # A few nodes at a time: the walk takes fewer, larger steps.
            at = waiting.argsort(axis=1)[:, :4]
            opened[rows, at] = True
            more = links[pool[rows, at]].reshape(len(queries), -1)
            more.sort(axis=1)
            new = ~seen[rows, more]
            new[:, 1:] &= more[:, 1:] != more[:, :-1]
            seen[rows, more] = True
            pool = np.concatenate([pool, more], axis=1)
            far = np.concatenate([far, np.where(new, distance(more), np.inf)], axis=1)
            opened = np.concatenate([opened, ~new], axis=1)


INDEX = "shard int, ids array<array<bigint>>, vectors binary, layers array<binary>"
NEIGHBOURS = "query_id bigint, vec_id bigint, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that can be compared: no null, zero or non-finite
    vectors. Components become doubles."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select("vec_id", numbers.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """A row per shard: its ids, vectors and flat neighbour arrays.

    Equal vectors are one node, which keeps its k + 1 smallest ids: no search for
    k can return more of them. Vectors must have one length.
    """

    def built(table: pa.Table) -> pa.Table:
        points = np.array(table["embedding"].to_pylist(), np.float64)
        layers = Graph(compact(points)).layers
        row = {"shard": table["shard"][0].as_py(), "ids": table["ids"].to_pylist(), "vectors": points.tobytes(), "layers": [x.tobytes() for x in layers]}
        kinds = [("shard", pa.int32()), ("ids", pa.list_(pa.list_(pa.int64()))), ("vectors", pa.binary()), ("layers", pa.list_(pa.binary()))]
        return pa.Table.from_pylist([row], pa.schema(kinds))

    # Ranks within a vector are split in two steps, so a very common one is
    # reduced in many tasks before its smallest ids meet.
    part = F.pmod(F.xxhash64("vec_id"), F.lit(64))
    least = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, k + 1)
    some = vectors.groupBy("embedding", part.alias("part")).agg(least(F.collect_set("vec_id")).alias("ids"))
    nodes = saved(some.groupBy("embedding").agg(least(F.flatten(F.collect_list("ids"))).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD))
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
    return saved(dealt.groupBy("shard").applyInArrow(built, INDEX), "vector-index")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest of `vectors` found for each of `queries` (both vec_id,
    embedding), by Euclidean distance: query_id, rank, vec_id, score.

    A query's own id is not returned. Ties go to the smaller id. Repeated query
    rows count once.
    """
    vectors, queries = usable(vectors), usable(queries)
    index = build_index(vectors, k)
    shards, blocks = index.count(), max(1, -(-queries.count() // QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    asked = queries.dropDuplicates(["vec_id"]).groupBy(block.alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(0, shards - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in slices(batches, 1):
            for row in one.to_pylist():
                wanted = np.array([q["embedding"] for q in row["queries"]], np.float64)
                points = np.frombuffer(row["vectors"], np.float64).reshape(len(row["ids"]), -1)
                layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in row["layers"]]
                found = Graph(compact(points), layers).search(compact(points, wanted), max(BEAM, 4 * k))
                out = []
                for query, vector, places in zip(row["queries"], wanted, found, strict=True):
                    places = np.unique(places)
                    far = np.sqrt(((points[places] - vector) ** 2).sum(axis=1))
                    near = sorted((d, i) for d, p in zip(far.tolist(), places, strict=True) for i in row["ids"][p] if i != query["vec_id"])
                    out += [(query["vec_id"], i, d) for d, i in near[:k]]
                columns = zip(*out, strict=True) if out else [(), (), ()]
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    # Every shard meets every query. Neither side may be broadcast: that would gather
    # a copy of the queries for each shard, or the whole index, on the driver.
    found = asked.hint("merge").join(index.hint("merge"), "shard").select("queries", "ids", "vectors", "layers").mapInArrow(search, NEIGHBOURS)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
