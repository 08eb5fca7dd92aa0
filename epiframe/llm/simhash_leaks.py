"""Benchmark items that leaked into documents, whole or slightly changed.

An item is compared with windows of its own size. A window can only be like an
item if they share a shingle, so windows are laid where a document holds one of
an item's shingles. Each window gets a SimHash fingerprint; items whose
fingerprint lies within RADIUS bits are looked up block by block of eight bits,
since two fingerprints that close must nearly agree in some block. An exact
similarity of weighted shingles then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.hashing import shingle_hashes, word_hashes
from epiframe.llm.storage import slices
from epiframe.tables import read_table

SHINGLE = 5
RADIUS = 23
#: Items that one pass over the documents searches for.
ITEMS = 5_000
BLOCKS = 8
FOUND = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"
#: Which pairs of byte values differ in at most RADIUS // BLOCKS bits.
CLOSE = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= RADIUS // BLOCKS


def simhash(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fingerprint as eight bytes: each bit is the weighted majority's."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(weights @ bits * 2 > weights.sum())


class ItemIndex:
    """Shingles and fingerprints of benchmark items.

    A shingle weighs less the more items share it. Items with fewer than SHINGLE
    words are too short to tell a leak from chance and are left out.
    """

    def __init__(self, items: list[tuple[int, str]]):
        hashed = [(item, shingle_hashes(word_hashes(text), SHINGLE), len(word_hashes(text))) for item, text in items]
        hashed = [x for x in hashed if x[2] >= SHINGLE]
        self.ids = [x[0] for x in hashed]
        self.shingles = [x[1] for x in hashed]
        flat = np.concatenate(self.shingles) if hashed else np.empty(0, np.uint64)
        self.known, place, count = np.unique(flat, return_inverse=True, return_counts=True)
        self.weight = 1 / (1 + np.log(count))
        owner = np.repeat(np.arange(len(hashed)), [len(s) for s in self.shingles])
        offset = np.concatenate([np.arange(len(s)) for s in self.shingles]) if hashed else flat.astype(np.int64)
        order = np.argsort(place, kind="stable")
        self.sizes = np.array([len(s) for s in self.shingles], np.int64)
        #: Where known shingle i lies in items: entries begin[i] to begin[i + 1].
        self.begin = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
        self.offset, self.length = offset[order], self.sizes[owner[order]] if hashed else offset
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known & np.uint64((1 << 20) - 1)] = True
        self.prints = np.array([simhash(s, self.weights(s)) for s in self.shingles], np.uint8).reshape(-1, BLOCKS)

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weight[at], 1.0)

    def near(self, fingerprint: np.ndarray) -> np.ndarray:
        """Items within RADIUS bits. If no block of eight bits were within
        RADIUS // 8 bits, the whole would differ in more than RADIUS."""
        some = np.flatnonzero(CLOSE[self.prints, fingerprint].any(axis=1))
        return some[np.bitwise_count(self.prints[some] ^ fingerprint).sum(axis=1) <= RADIUS]

    def similarity(self, left: np.ndarray, right: np.ndarray) -> float:
        """Weight of the shingles in both over that of those in either."""
        both, either = np.intersect1d(left, right), np.union1d(left, right)
        return float(self.weights(both).sum() / self.weights(either).sum())

    def search(self, text: str, least: float) -> dict[int, tuple[float, int, int]]:
        """For each item found: similarity, first word and words of its best window."""
        shingles = shingle_hashes(word_hashes(text), SHINGLE)
        hits = np.flatnonzero(self.filter[shingles & np.uint64((1 << 20) - 1)])
        found: dict[int, tuple[float, int, int]] = {}
        windows = set()
        for hit in hits:
            at = int(np.searchsorted(self.known, shingles[hit]))
            if at < len(self.known) and self.known[at] == shingles[hit]:
                for i in range(self.begin[at], self.begin[at + 1]):
                    size = int(self.length[i])
                    windows.add((max(0, min(int(hit) - int(self.offset[i]), len(shingles) - size)), size))
        for start, size in sorted(windows):
            window = shingles[start : start + size]
            for item in self.near(simhash(window, self.weights(window))):
                likeness = self.similarity(window, self.shingles[item])
                if likeness >= least and likeness > found.get(item, (0,))[0]:
                    found[int(item)] = (likeness, start, len(window) + SHINGLE - 1)
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Rows (doc_id, item_id, first_word, n_words, similarity) for each item of
    `benchmark` (item_id, text) that a document of `docs` (doc_id, text) holds.

    Each pass searches all documents for at most ITEMS items, so that tasks hold
    a bounded number. Null texts hold nothing. Repeated rows give repeated results.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    passes = max(1, -(-items.count() // ITEMS))
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        index = ItemIndex(sorted(((row.item_id, row.text) for row in part), key=str))

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                out = []
                for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    for item, (likeness, start, size) in index.search(text, least).items():
                        out.append((doc, index.ids[item], start, size, likeness))
                columns = zip(*out, strict=True) if out else [()] * 5
                kinds = [pa.int64()] * 4 + [pa.float64()]
                names = [field.split()[0] for field in FOUND.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        leaks = docs.select("doc_id", "text").where("text IS NOT NULL").mapInArrow(search, FOUND)
        found = leaks if found is None else found.union(leaks)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
