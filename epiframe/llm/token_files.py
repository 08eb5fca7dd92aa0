"""Token ids of a corpus in files: one id array with compact document boundaries.

A file holds blocks. A block has the ids of consecutive documents end to end,
two bytes each where the vocabulary allows, and where each document ends as an
Elias-Fano sequence: the low bits of every offset as they are, the high bits in
unary. That takes about two bits a document more than the low bits, and an
offset is still found directly, by a select on the unary part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from epiframe.llm.storage import slices
from epiframe.llm.tokens import by_size, tokenizer_path, word_encoder
from epiframe.session import new_work_dir
from epiframe.tables import read_table

BATCH_CHARS = 2_000_000
BLOCK_TOKENS = 1 << 20
#: Words whose ids a worker keeps from task to task, about 300 MB.
KEPT_WORDS = 1_500_000

BLOCK = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("low_bits", T.IntegerType()),
        T.StructField("low", T.BinaryType()),
        T.StructField("high", T.BinaryType()),
        T.StructField("id_bytes", T.IntegerType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


class EliasFano:
    """A rising sequence of whole numbers in near-minimal space."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, size: int):
        self.low_bits, self.low, self.high, self.size = low_bits, low, high, size
        self._bytes = np.frombuffer(high, np.uint8)
        #: Ones before each byte of the unary part, for select.
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._bytes), dtype=np.int64)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        size = len(values)
        bits = max(0, int(values[-1] // size).bit_length() - 1) if size else 0
        low = (values[:, None] >> np.arange(bits)) & 1
        high = np.zeros((int(values[-1] >> bits) + size if size else 0), np.uint8)
        high[(values >> bits) + np.arange(size)] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(bits, pack(low), pack(high), size)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        at = int(np.searchsorted(self._before, i, side="right")) - 1
        ones = np.flatnonzero(np.unpackbits(self._bytes[at : at + 1], bitorder="little"))
        value = at * 8 + int(ones[i - self._before[at]]) - i
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return value << self.low_bits | window >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(np.unpackbits(self._bytes, bitorder="little"))[: self.size]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.size * self.low_bits]
        low = bits.reshape(self.size, self.low_bits).astype(np.int64) << np.arange(self.low_bits)
        return (ones - np.arange(self.size) << self.low_bits) + low.sum(axis=1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, spaced: bool = False) -> None:
    """Write the ids of `docs` (doc_id, text) in ascending doc_id order to `path`.

    Each document ends with `end_id`; a null text is empty. Rows with a null id
    come first, rows that share an id follow each other. Ranges of ids go to
    shards that Spark balances; texts break ties, so that an id with very many
    rows is spread as well.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        encoder = word_encoder(tokenizer, spaced, KEPT_WORDS)
        keys: list = []
        arrays: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum([len(a) for a in arrays]))
            row = [shard, start, held, keys, ends.low_bits, ends.low, ends.high, encoder.dtype.itemsize, np.concatenate(arrays).tobytes()]
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, row, strict=True))], schema)

        end = np.array([end_id], encoder.dtype)
        for batch in slices(batches):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in by_size(texts, BATCH_CHARS):
                for key, tokens in zip(ids[a:b], encoder.encode(texts[a:b]), strict=True):
                    keys.append(key)
                    arrays.append(np.concatenate([tokens, end]))
                    held += len(tokens) + 1
                    if held >= BLOCK_TOKENS:
                        yield block()
                        start, held, keys, arrays = start + held, 0, [], []
        if keys:
            yield block()

    fields = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.BinaryType(): pa.binary()}
    schema = pa.schema([(f.name, fields.get(f.dataType, pa.list_(pa.int64()))) for f in BLOCK])
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).repartitionByRange("doc_id", F.xxhash64("text"))
    ordered = rows.sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(blocks, BLOCK).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per document: doc_id, start (ids before it in the corpus), n_tokens
    and ids (four bytes each, little-endian)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ends = EliasFano(b["low_bits"], b["low"], b["high"], len(b["doc_ids"])).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}").astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(starts + b["start"], pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([ids[4 * s : 4 * e] for s, e in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    stored = spark.read.schema(BLOCK).parquet(path)
    # A row per shard, that is per task of the writing job.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    bases = bases.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = stored.join(F.broadcast(bases), "shard").withColumn("start", F.col("start") + F.col("base"))
    return placed.select(*BLOCK.names).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files and list each document from them:
    where its ids start, how many they are, and their CRC-32."""
    path = f"{new_work_dir(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
