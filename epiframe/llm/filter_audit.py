"""What each text filter removes, alone and after others, in every order of them.

Five filters, each a bit of a document's mask: `A` few words, `B` repetitive words, `C`
many capitals, `D` markup characters, `E` the same text as a document with a smaller
id. The last one needs all texts to meet. Tasks put the texts they read into tries
that keep each text's smallest id and settle every other document at once; what is
left is sorted by text prefixes, long enough that few texts share one, and goes through
tries again. The report is then counted from masks alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.storage import saved, slices
from epiframe.tables import read_table

FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")
MASKS = 1 << len(FILTERS)
TRIE_BYTES = 32 << 20  # size of a full trie
NODE_BYTES = 300
FLAGS = "doc_id bigint, part string, mask int, copies bigint, text binary"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKUP = b"#$%&*|"
_CONTINUATIONS = bytes(range(0x80, 0xC0))  # the bytes of a UTF-8 character after its first


def own_failures(text: bytes) -> int:
    """The mask of a UTF-8 text, but for `E`."""
    words = text.split()
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > 2 * len(text.translate(None, _CONTINUATIONS)),
        len(text.translate(None, _MARKUP)) < len(text),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


class Node:
    """The end of a label in the trie, and of a text if it has an `id`."""

    __slots__ = ("label", "children", "id", "mask", "parts")

    def __init__(self, label: bytes):
        self.label, self.children = label, {}
        self.id, self.mask, self.parts = None, None, None


class TextTrie:
    """A compressed trie of texts whose ends hold the smallest id seen there."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def end_of(self, text: bytes) -> Node:
        """The node at which `text` ends, made where it is missing."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(text) - at + NODE_BYTES
            elif not text.startswith(child.label, at):
                child = self._split(node, child, text, at)
            node, at = child, at + len(child.label)
        return node

    @staticmethod
    def _split(parent: Node, child: Node, text: bytes, at: int) -> Node:
        """Cut a label where `text` leaves it."""
        low, high = 1, min(len(child.label), len(text) - at)
        while low < high:
            middle = (low + high + 1) // 2
            if text.startswith(child.label[low:middle], at + low):
                low = middle
            else:
                high = middle - 1
        fork = parent.children[text[at]] = Node(child.label[:low])
        child.label = child.label[low:]
        fork.children[child.label[0]] = child
        return fork

    def ends(self) -> Iterator[tuple[bytes, Node]]:
        """Every text with its end."""
        waiting = [(b"", self.root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.id is not None:
                yield text, node
            waiting += [(text, child) for child in node.children.values()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary())
    names = [field.split()[0] for field in FLAGS.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _through_tries(last: bool):
    """Settle the rows of FLAGS whose text has a smaller id beside it.

    Rows without a text are settled already. The rows of each text's smallest id keep it,
    as other tasks may know a smaller one, unless this is the `last` round. A full trie
    makes way for a new one; in the last round not before the next `key`.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, key = TextTrie(), None

        def survivors() -> Iterator[pa.RecordBatch]:
            rows, held = [], 0
            for text, end in trie.ends():
                for part, copies in end.parts.items():
                    rows.append((end.id, part, end.mask, copies, None if last else text))
                    held += 0 if last else len(text)
                if held > TRIE_BYTES // 8 or len(rows) > 10_000:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)

        for batch in slices(batches):
            rows = []
            columns = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            for doc_id, part, mask, copies, text, group in zip(*columns, strict=True):
                if trie.size > TRIE_BYTES and (group != key or not last):
                    yield from survivors()
                    trie = TextTrie()
                key = group
                end = trie.end_of(text)
                if end.mask is None:
                    end.mask = own_failures(text) if mask is None else mask
                if doc_id is None:
                    rows.append((None, part, end.mask, copies, None))
                elif end.id is not None and doc_id > end.id:
                    rows.append((doc_id, part, end.mask | DUPLICATE, copies, None))
                else:
                    if doc_id != end.id:
                        rows += [(end.id, p, end.mask | DUPLICATE, n, None) for p, n in (end.parts or {}).items()]
                        end.id, end.parts = doc_id, {}
                    end.parts[part] = end.parts.get(part, 0) + copies
            yield _batch(rows)
        yield from survivors()

    return settle


def prefix_keys(texts: DataFrame, limit: int, first: int = 16) -> DataFrame:
    """`texts` with a `key`: the start of the text, made eight times as long for as long
    as texts of more than `limit` bytes share it."""
    keyed, length = texts.withColumn("key", F.substring("text", 1, first)), first
    while True:
        size = F.octet_length("text")
        sizes = keyed.groupBy("key").agg(F.sum(size).alias("bytes"), F.max(size).alias("longest"))
        crowded = sizes.where((F.col("bytes") > limit) & (F.col("longest") > length))
        crowded = saved(crowded.select("key", F.lit(True).alias("crowded")), "prefixes")
        if crowded.isEmpty():
            return keyed
        length *= 8
        longer = F.when(F.col("crowded"), F.substring("text", 1, length)).otherwise(F.col("key"))
        keyed = keyed.join(crowded, "key", "left").withColumn("key", longer).select(*texts.columns, "key")


def filter_failures(docs: DataFrame) -> DataFrame:
    """The mask of failed filters of every document: doc_id, part, mask, copies.

    `docs` has doc_id, text and source, which becomes `part`. A null text or source is
    empty. Rows with equal ids, texts and sources may come as one with their number in
    `copies`. Documents without an id are no duplicates, and no other is one of them.
    """
    read = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.lit(None).cast("int").alias("mask"),
        F.lit(1).cast("bigint").alias("copies"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.lit(None).cast("binary").alias("key"),
    )
    flags = saved(read.mapInArrow(_through_tries(last=False), FLAGS), "filter-flags")
    open_rows = prefix_keys(flags.where(F.col("text").isNotNull()), TRIE_BYTES)
    met = open_rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_through_tries(last=True), FLAGS)
    return flags.where(F.col("text").isNull()).unionByName(saved(met, "filter-flags")).drop("text")


def _bit(letter: Column) -> Column:
    return F.get(F.lit([1 << i for i in range(len(FILTERS))]), F.instr(F.lit(FILTERS), letter) - 1)


def filter_interactions(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what the step's filter does.

    `flags` are those of `filter_failures`; `labels` (doc_id, quality, toxic) tell good and
    toxic documents. An id with several labels is good, or toxic, if one of them says so.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    count = lambda condition: F.sum(F.when(condition, F.col("copies")).otherwise(0))
    masks = flags.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.sum("copies").alias("all"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic")
    )
    # left[s]: documents that pass every filter of the set s; only[s]: those that fail just s.
    sets = masks.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(MASKS - 1))))
    passing = F.col("mask").bitwiseAND(F.col("set")) == 0
    sums = [F.sum(F.when(passing, F.col(c)).otherwise(0)).alias(c) for c in ("all", "good", "toxic")]
    sums.append(F.sum(F.when(F.col("mask") == F.col("set"), F.col("all")).otherwise(0)).alias("only"))
    by_set = sets.groupBy("part", "set").agg(*sums)
    table = by_set.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("set", "all", "good", "toxic", "only"))).alias("left"))

    orders = F.explode(F.lit(["".join(p) for p in permutations(FILTERS)]))
    steps = table.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letters = [F.substring("filter_order", i + 1, 1) for i in range(len(FILTERS))]
    before = sum((F.when(F.col("step") > i + 1, _bit(x)).otherwise(0) for i, x in enumerate(letters)), F.lit(0))
    own = _bit(F.expr("substring(filter_order, step, 1)"))
    steps = steps.withColumns({"before": before, "own": own})

    at = lambda which, field: F.get("left", which)[field]
    both = F.col("before").bitwiseOR(F.col("own"))
    lost = lambda field: at(F.col("before"), field) - at(both, field)
    # In how many orders a set of each size stands before a given filter.
    places = F.lit([factorial(n) * factorial(len(FILTERS) - 1 - n) for n in range(len(FILTERS))] + [0])
    share = lambda s: F.get(places, F.bit_count(s["set"])) * (s["all"] - at(s["set"].bitwiseOR(F.col("own")), "all"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        at(both, "all").alias("kept"),
        lost("all").alias("removed"),
        (at(F.lit(0), "all") - at(F.col("own"), "all") - lost("all")).alias("redundant"),
        at(F.col("own"), "only").alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        # A set that holds the filter itself loses nothing more to it.
        F.aggregate("left", F.lit(0).cast("bigint"), lambda total, s: total + share(s)).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters interact on the documents of each source."""
    docs = read_table(spark, folder, "documents")
    return filter_interactions(filter_failures(docs), read_table(spark, folder, "labels"))
