"""Near-duplicate documents: all pairs whose word shingles are alike enough.

Candidates come from banded MinHash values. Each band (`TREES` of them) has a
sequence of values, and documents that agree in all of one band's values meet. The
bands have one length, the longest at which a pair at the threshold still meets
somewhere with the wanted probability. Documents connected by meetings form a
candidate group; within it, every pair is checked exactly on its shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.components import components
from epiframe.llm.hashing import mixed, shingle_hashes, word_hashes
from epiframe.llm.storage import compressed, saved, slices, text_key
from epiframe.tables import read_table

TREES = 24
DEPTH = 12
RECALL = 0.999
#: Documents of a candidate group that are held together; larger groups are
#: compared block against block.
BLOCK = 400
#: Shingles counted at once when a pair of blocks is compared.
COLUMNS = 4_096
NO_ID = -(1 << 63)


def prefix_depth(threshold: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """Longest prefix at which a pair at the threshold is met with this recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def prefixes(shingles: np.ndarray, depth: int) -> np.ndarray:
    """One number per tree for the first `depth` MinHash values of a document."""
    seeds = mixed(np.arange(1, TREES * depth + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    least = np.full(len(seeds), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 256):
        part = shingles[at : at + 256]
        least = np.minimum(least, ((part ^ part >> np.uint64(29))[:, None] * seeds ^ seeds >> np.uint64(7)).min(axis=0))
    value = np.arange(TREES, dtype=np.uint64)
    for column in least.reshape(TREES, depth).T:
        value = mixed(value * np.uint64(0xC2B2AE3D27D4EB4F) + column)
    return value.view(np.int64)


def _sketches(size: int, depth: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, found = [], []
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shingles = shingle_hashes(word_hashes(text), size)
                if len(shingles):
                    keys.append(key)
                    found.append(prefixes(np.unique(shingles), depth))
            values = pa.array(np.concatenate(found) if found else [], pa.int64())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * TREES, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), lists], ["key", "prefixes"])

    return rows


def _shingle_sets(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdDecompressor()
        for batch in slices(batches):
            texts = (codec.decompress(x).decode() for x in batch.column(1).to_pylist())
            sets = [np.unique(shingle_hashes(word_hashes(text), size)).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["key", "shingles"])

    return rows


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set shares with each right one."""
    total = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b)
    rows = [np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right)]
    places = []
    for values, row in zip((a, b), rows, strict=True):
        at = np.minimum(np.searchsorted(shared, values), max(0, len(shared) - 1))
        keep = shared[at] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(at[keep], kind="stable")
        places.append((at[keep][order], row[keep][order]))
    for start in range(0, len(shared), COLUMNS):
        held = []
        for (at, row), size in zip(places, total.shape, strict=True):
            some = slice(*np.searchsorted(at, [start, start + COLUMNS]))
            grid = np.zeros((size, min(COLUMNS, len(shared) - start)), np.float32)
            grid[row[some], at[some] - start] = 1
            held.append(grid)
        total += held[0] @ held[1].T
    return total


def first_joined(near: np.ndarray) -> np.ndarray:
    """For each node of a symmetric graph the first one it is joined to, over any
    number of links."""
    first = np.full(len(near), -1)
    for node in range(len(near)):
        new = np.array([node]) if first[node] < 0 else np.empty(0, np.int64)
        while len(new):
            first[new] = node
            new = np.flatnonzero(near[new].any(axis=0) & (first < 0))
    return first


def _links(threshold: float):
    """Links of each linked document within a pair of blocks, and the smallest key
    among all documents there that it is joined to, directly or through others."""

    def compared(table: pa.Table) -> pa.Table:
        keys, copies = table["key"].to_pylist(), np.array(table["copies"].to_pylist(), np.int64)
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        block = np.array(table["block"].to_pylist())
        sides = [np.flatnonzero(block == b) for b in (table["low"][0].as_py(), table["high"][0].as_py())]
        out = []
        if all(len(s) for s in sides):
            left, right = sides
            common = common_counts([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(s) for s in sets], np.float64)
            linked = np.zeros((len(keys), len(keys)), bool)
            linked[np.ix_(left, right)] = common >= threshold * (sizes[left][:, None] + sizes[right] - common) - 1e-6
            linked |= linked.T
            np.fill_diagonal(linked, False)
            order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
            first = order[first_joined(linked[np.ix_(order, order)])]
            links = linked @ copies
            out = [(keys[i], int(links[i]), keys[j]) for i, j in zip(order, first, strict=True) if links[i]]
        columns = zip(*out, strict=True) if out else [(), (), ()]
        kinds = (pa.binary(), pa.int64(), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "links", "other"])

    return compared


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, key of its text, class_id (the
    smallest doc_id in its group) and n_links (other documents at least
    `threshold` alike, copies included).

    Shingles are runs of `size` words, case and punctuation aside; a shorter text
    is one shingle. Texts without a word, null ones too, are like no other. Rows
    that repeat an id count as documents of their own.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    sketch = _sketches(size, prefix_depth(threshold))
    sketches = saved(rows.select("key", "text").mapInArrow(sketch, "key binary, prefixes array<bigint>"), "sketches")
    texts = sketches.groupBy("key").agg(F.count("*").alias("copies"), F.first("prefixes").alias("prefixes"))
    met = texts.select("key", F.explode("prefixes").alias("prefix"))
    nodes = met.groupBy("prefix").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least != most")
    meetings = met.join(nodes, "prefix").where("key != least").select(F.col("key").alias("a"), F.col("least").alias("b"))
    groups = components(meetings).withColumnsRenamed({"node": "key", "label": "group"})

    # The shingles of one document for each text in a group.
    ids = rows.groupBy("key").agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("first_id"), F.count("*").alias("copies"))
    members = saved(groups.join(ids, "key"), "group-members")
    packed = docs.select(
        text_key(F.col("text")).alias("key"), F.coalesce("doc_id", F.lit(NO_ID)).alias("first_id"), compressed(content).alias("packed")
    )
    # The same kind of join at every size, so that small runs foretell large ones.
    holders = packed.join(members.select("key", "first_id").hint("merge"), ["key", "first_id"]).select("key", "packed")
    sets = holders.mapInArrow(_shingle_sets(size), "key binary, shingles binary").dropDuplicates(["key"])
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    paired = placed.join(sets, "key").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.select("group", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "key", "copies", "shingles")
    compared = paired.groupBy("group", "low", "high").applyInArrow(_links(threshold), "key binary, links bigint, other binary")
    links = saved(compared, "verified-links")

    classes = components(links.select(F.col("key").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    known = sketches.groupBy("key").agg(F.count("*").alias("copies"))
    found = known.join(counts, "key", "left").join(classes.withColumnRenamed("node", "key"), "key", "left")
    found = found.select("key", F.coalesce("label", "key").alias("label"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = saved(found.where("n_links > 0").join(rows.groupBy("key").agg(F.min("doc_id").alias("least_id")), "key"), "classes")
    named = found.join(found.groupBy("label").agg(F.min("least_id").alias("class_id")), "label").select("key", "class_id", "n_links")
    return rows.select("doc_id", "key").join(named, "key", "left").select(
        "doc_id", "key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("key")
