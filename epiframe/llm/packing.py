"""Documents packed into training sequences of one length, without padding.

Documents longer than a sequence fill whole ones; what is left of each waits in
a window. A sequence takes the longest waiting piece and the set of others that
comes closest to filling it (minimum bin slack). The reachable sums are the bits
of one integer, shifted once for each piece; stepping back through its earlier
states names the pieces. Any slack left is closed by cutting one more piece.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.storage import slices
from epiframe.llm.tokens import by_size, tokenizer_path, word_encoder
from epiframe.tables import read_table

BATCH_CHARS = 2_000_000
WINDOW = 128
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def closest_sum(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most `counts` times, whose sum is the largest up to `room`."""
    mask, reached = (1 << room + 1) - 1, 1
    states, lots = [], []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(lot, left)
            states.append(reached)
            lots.append((length, take))
            reached |= reached << length * take & mask
            left, lot = left - take, lot * 2
    total, chosen = reached.bit_length() - 1, []
    for before, (length, take) in zip(reversed(states), reversed(lots), strict=True):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


class Packer:
    """Places pieces (doc_id, start, doc_tokens, ids) into sequences."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.pieces = self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._place([(doc_id, start, len(ids), ids[start : start + self.size])])
        if whole < len(ids):
            self._wait((doc_id, whole, len(ids), ids[whole:]))
        while self.pieces > WINDOW and self.tokens >= self.size:
            self._fill(self.size)

    def close(self) -> None:
        """Place what waits. The last tokens form sequences whose lengths are
        powers of two, which need no padding either."""
        while self.tokens >= self.size:
            self._fill(self.size)
        while self.tokens:
            self._fill(1 << self.tokens.bit_length() - 1)

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[3])].append(piece)
        self.pieces += 1
        self.tokens += len(piece[3])

    def _take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.pieces -= 1
        self.tokens -= length
        return piece

    def _fill(self, room: int) -> None:
        placed = []
        if fitting := [n for n in self.waiting if n <= room]:
            placed.append(self._take(longest := max(fitting)))
            room -= longest
            for length in closest_sum({n: len(p) for n, p in self.waiting.items()}, room):
                placed.append(self._take(length))
                room -= length
        if room:  # every waiting piece is longer than the slack
            doc_id, start, total, ids = self._take(max(self.waiting))
            placed.append((doc_id, start, total, ids[:room]))
            self._wait((doc_id, start + room, total, ids[room:]))
        self._place(placed)

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.next_id, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.next_id += 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, spaced: bool = True) -> DataFrame:
    """Pieces of `docs` (doc_id, text) and their places in sequences.

    A document's ids are those of the tokenizer file and then `end_id`; a null
    text is empty. Each id is in one piece. A sequence holds exactly `size` ids,
    but for at most log2(size) at the end of each task, which hold a power of
    two. `ids` has four bytes an id, little-endian. Repeated rows are packed each
    for itself; tasks pack what they read, so no text is shuffled.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, spaced)
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], encoder.dtype)

        def rows() -> pa.RecordBatch:
            columns, packer.rows = list(zip(*packer.rows, strict=True)), []
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in slices(batches):
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in by_size(texts, BATCH_CHARS):
                for key, ids in zip(keys[a:b], encoder.encode(texts[a:b]), strict=True):
                    packer.add(key, np.concatenate([ids, end]))
                if packer.rows:
                    yield rows()
        encoder.forget()
        packer.close()
        if packer.rows:
            yield rows()

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Every piece of every document, its place, and the CRC-32 of its ids."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(docs, tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
