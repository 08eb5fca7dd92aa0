"""Removal of passages that occur more than once in a corpus, byte by byte.

A byte goes if a string of LENGTH bytes over it also starts anywhere else. Those
strings overlap so much that they are never listed. Each has an anchor, the gram
with the smallest hash in it, and strings in a row that share their anchor form a
segment; equal strings have equal anchors at equal distances.

- A segment that occurs twice is repeated throughout.
- A segment whose anchor text is in no other segment is not repeated at all.
- The rest, where a repeated passage begins or ends, are compared string by
  string with the other segments around the same anchor text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.hashing import Substrings, mixed
from epiframe.llm.storage import compressed, saved, slices, text_key
from epiframe.tables import read_table

LENGTH = 400
GRAM = 32
#: Segments around one anchor text that one task compares; the strings of larger
#: groups are counted across all tasks.
GROUP = 4_000
#: Segments compared at once.
CHUNK = 2_000
#: Texts are cut into parts of this size, overlapping so that no string is lost.
PART = 1 << 23
NO_ID = -(1 << 63)

SEGMENT = "key binary, anchor bigint, content bigint, start bigint, strings int, ahead int"


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start, number of strings and distance to the
    anchor, for each segment of the text."""
    gram = min(GRAM, length)
    count, width = len(data) - length + 1, length - gram + 1
    whole = Substrings(data)
    starts = np.arange(len(data) - gram + 1)
    hashes = whole.hashes(starts, starts + gram)
    # The low bits hold the position, so that the leftmost of equal grams wins.
    ranked = hashes >> np.uint64(24) << np.uint64(24) | starts.astype(np.uint64)
    rows = np.pad(ranked, (0, -len(ranked) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    onward = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:count], onward[width - 1 : width - 1 + count])
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    after = np.append(first[1:], count)
    content = whole.hashes(first, after - 1 + length)
    at = anchor[first]
    return hashes[at].view(np.int64), content.view(np.int64), first, after - first, at - first


def _segment_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SEGMENT.split(", ")]
        for batch in slices(batches):
            keys, found = [], []
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(text, np.uint8)
                for at in range(0, max(1, len(data) - length + 1), PART):
                    part = data[at : at + PART + length - 1]
                    if len(part) >= length:
                        anchor, content, start, strings, ahead = segments(part, length)
                        found.append((anchor, content, start + at, strings.astype(np.int32), ahead.astype(np.int32)))
                        keys += [key] * len(anchor)
            if keys:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *columns], names)

    return rows


def _string_hashes(text: bytes, strings: int, ahead: int, length: int) -> np.ndarray:
    """Hash of each string of a segment together with its distance to the anchor."""
    starts = np.arange(strings)
    hashes = Substrings(np.frombuffer(text, np.uint8)).hashes(starts, starts + length)
    return mixed(hashes + (ahead - starts).astype(np.uint64))


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.pad(flags.astype(np.int8), 1)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True))


def _compare(length: int):
    """Spans of segments that occur once whose strings other segments hold too.
    Rows come ordered by anchor."""

    def spans(rows: list[dict]) -> pa.RecordBatch:
        hashes = [_string_hashes(r["text"], r["strings"], r["ahead"], length) ^ np.uint64(r["anchor"] & 2**64 - 1) for r in rows]
        flat = np.concatenate(hashes)
        _, place, count = np.unique(flat, return_inverse=True, return_counts=True)
        repeated, at, out = count[place] > 1, 0, []
        for row, own in zip(rows, hashes, strict=True):
            if row["copies"] == 1:
                out += [(row["key"], row["start"] + a, row["start"] + b + length) for a, b in _runs(repeated[at : at + len(own)])]
            at += len(own)
        columns = zip(*out, strict=True) if out else [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], ["key", "start", "end"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= CHUNK and held[-1]["anchor"] != row["anchor"]:
                    yield spans(held)
                    held = []
                held.append(row)
        if held:
            yield spans(held)

    return compared


def _strings(length: int):
    """A row for each string of a segment."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                hashes = _string_hashes(r["text"], r["strings"], r["ahead"], length).view(np.int64)
                n = len(hashes)
                columns = [pa.array([r[name]] * n, kind) for name, kind in (("key", pa.binary()), ("anchor", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(hashes), pa.array(r["start"] + np.arange(n))], ["key", "anchor", "content", "copies", "string", "start"])

    return rows


def _segment_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted segments out of their texts."""
    codec = zstandard.ZstdDecompressor()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            text = codec.decompress(row["packed"])
            for wanted in row["wanted"]:
                end = wanted["start"] + wanted["strings"] + wanted.pop("length") - 1
                out.append({"key": row["key"], **wanted, "text": text[wanted["start"] : end]})
        kinds = [("key", pa.binary()), ("anchor", pa.int64()), ("content", pa.int64()), ("start", pa.int64()), ("strings", pa.int32()), ("ahead", pa.int32()), ("copies", pa.int64()), ("kinds", pa.int64()), ("text", pa.binary())]
        yield pa.RecordBatch.from_pylist(out, pa.schema(kinds))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans (key, spans of start and end) that repeated strings cover, for
    each distinct text of `texts` (doc_id, text) that has any."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = texts.select(text_key(F.col("text")).alias("key"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), content.alias("content"))
    found = saved(rows.select("key", "content").mapInArrow(_segment_rows(length), SEGMENT), "segments")
    counts = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"))
    around = counts.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("copies").alias("most"))
    around = around.where("kinds > 1 OR most > 1").drop("most")
    shared = counts.join(around, "anchor").where("kinds > 1 OR copies > 1")
    marked = saved(found.join(shared, ["anchor", "content"]), "shared-segments")
    end = F.col("start") + F.col("strings") - 1 + length
    whole = marked.where("copies > 1").select("key", "start", end.alias("end")).distinct()

    # One text of each segment whose strings must be compared, from one document.
    place = F.min(F.struct("key", "start", "strings", "ahead", "copies", "kinds")).alias("p")
    unclear = marked.where("kinds > 1").groupBy("anchor", "content").agg(place).select("anchor", "content", "p.*")
    wanted = F.collect_list(F.struct("anchor", "content", "start", "strings", "ahead", "copies", "kinds", F.lit(length).alias("length")))
    by_text = unclear.groupBy("key").agg(wanted.alias("wanted"))
    holders = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(by_text, "key")
    packed = rows.select("key", "doc_id", compressed(F.col("content")).alias("packed"))
    kind = "key binary, anchor bigint, content bigint, start bigint, strings int, ahead int, copies bigint, kinds bigint, text binary"
    cut = saved(packed.join(holders, ["key", "doc_id"]).select("key", "packed", "wanted").mapInArrow(_segment_texts, kind), "segment-texts")

    small = cut.where(F.col("kinds") <= GROUP).repartition("anchor").sortWithinPartitions("anchor")
    partly = small.mapInArrow(_compare(length), "key binary, start bigint, end bigint")
    strings = cut.where(F.col("kinds") > GROUP).mapInArrow(
        _strings(length), "key binary, anchor bigint, content bigint, copies bigint, string bigint, start bigint"
    )
    twice = strings.groupBy("anchor", "string").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b")
    single = strings.where("copies = 1").join(twice, ["anchor", "string"])
    single = single.select("key", "start", (F.col("start") + length).alias("end"))
    spans = whole.union(partly).union(single).groupBy("key")
    return spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(s) for s in out]


def _without_spans(packed: Column, spans: Column) -> Column:
    """Struct of the removed spans and the bytes that remain."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("removed array<struct<start:bigint,end:bigint>>, kept binary")
    def cut(packed: pa.Array, spans: pa.Array) -> pa.Array:
        codec, removed, kept = zstandard.ZstdDecompressor(), [], []
        for content, found in zip(packed.to_pylist(), spans.to_pylist(), strict=True):
            text, gone = codec.decompress(content), _merged(found)
            edges = [0, *(x for s in gone for x in s), len(text)]
            removed.append([{"start": a, "end": b} for a, b in gone])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return pa.StructArray.from_arrays([pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())], ["removed", "kept"])

    return cut(packed, spans)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Rows (row, removed, kept): all columns of a document but its text, the byte
    spans removed, and the bytes that remain.

    A null text is empty. Copies of a text of at least `length` bytes lose all of
    it, shorter texts nothing; an id plays no part in it.
    """
    rest = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    packed = compressed(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select(rest.alias("row"), text_key(F.col("text")).alias("key"), packed.alias("packed"))
    found = rows.join(repeated_spans(docs, length), "key", "left")
    return found.select("row", _without_spans(F.col("packed"), F.col("spans")).alias("r")).select("row", "r.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, removed bytes, removed runs and the digest of what remains, for every
    document."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        (F.length("kept") + gone).cast("bigint").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
