"""Web archives (WARC 1.1): writing pages as records, and reading them back.

Archives are text-format files of Spark, split among tasks like any other. The
reader cannot trust the words `WARC/1.1` alone, as a payload may hold them too.
Every place they occur is a candidate record, which states its own length and so
names its successor. Only what the chain of successors reaches from the start of
the file is a record. Tasks follow the chains within their split; pointer jumping
over the splits' ends then finds the one true entry of each split.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiframe.llm.storage import compressed, saved
from epiframe.session import new_work_dir
from epiframe.tables import read_table

MAGIC = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def page_record(row: dict) -> bytes:
    """One archive record, but for the empty lines that end it."""
    uri = lambda page: f"<urn:page:{'' if page is None else page}>"
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    body = zstandard.ZstdDecompressor().decompress(row["packed"]) if row["packed"] is not None else b""
    fields = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Record-ID": uri(row["page_id"]),
        "WARC-Target-URI": row["url"] and re.sub(r"[\r\n]", " ", row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": uri(row["original"]) if row["revisit"] else None,
        "X-Payload-Length": row["size"],
        "Content-Length": len(body),
    }
    head = "\r\n".join(f"{name}: {value}" for name, value in fields.items() if value is not None)
    return MAGIC + head.encode() + END + body


def write_archives(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write a record per row of `pages` (page_id, url, html) below `path`.

    Of pages with equal payloads of at least `least` bytes, the one with the
    largest page_id is a response and the others are revisits that refer to it.
    Rows that repeat that page_id, rows without a page_id and smaller payloads are
    responses. A null html is an empty payload; a null url is left out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    latest = rows.groupBy("digest").agg(F.max("page_id").alias("original"))
    # Payloads cross the network compressed.
    packed = rows.select("page_id", "url", "digest", F.length("payload").alias("size"), compressed(F.col("payload")).alias("packed"))
    revisit = F.coalesce((F.col("size") >= least) & (F.col("page_id") != F.col("original")), F.lit(False))
    found = packed.join(latest, "digest").withColumn("revisit", revisit)
    found = found.withColumn("packed", F.when(~F.col("revisit"), F.col("packed")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(page_record, batch.to_pylist()), pa.binary())], ["value"])

    text = found.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    text.write.option("lineSep", END.decode()).text(path)


def _candidates(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The text between one magic and the next, in file order within a split."""
    rows = spark.read.option("lineSep", MAGIC.decode()).text(path)
    return rows.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value"
    )


def _record_size(head: bytes) -> int | None:
    """Bytes from the end of a record's magic to the end of the next one's."""
    length = LENGTH.search(head)
    return length and len(head) + len(END) + int(length[1]) + len(END) + len(MAGIC)


def _split_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split its size, and for each candidate where its chain leaves the
    split and the last record on the way. Positions count from the split's start."""
    names = ["file", "split", "size", "chains"]
    chain = pa.list_(pa.struct([("start", pa.int64()), ("exit", pa.int64()), ("last", pa.int64())]))

    def ended(at, size, found):
        ways = {}
        for start in sorted(found, reverse=True):
            after = start + found[start]
            if after >= size:
                ways[start] = (after, start)
            elif after in ways:
                ways[start] = ways[after]
        rows = [{"start": s, "exit": e, "last": last} for s, (e, last) in ways.items()]
        return pa.RecordBatch.from_arrays([pa.array([at[0]]), pa.array([at[1]]), pa.array([size]), pa.array([rows], chain)], names)

    at, size, found = None, 0, {}
    for batch in batches:
        for file, split, head, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != (file, split):
                if at:
                    yield ended(at, size, found)
                at, size, found = (file, split), 0, {}
            if record := _record_size(head):
                found[size] = record
            size += length + len(MAGIC)
    if at:
        yield ended(at, size, found)


def _entries(spark: SparkSession, path: str) -> DataFrame:
    """For each split: its place in the file, where its first true record starts,
    and the record that reaches into the split from before (`owner`)."""
    rows = _candidates(spark, path)
    head = F.substring_index("value", END.decode(), 1).cast("binary")
    sizes = rows.select("file", "split", head.alias("head"), F.octet_length("value").alias("length"))
    kind = "file string, split bigint, size bigint, chains array<struct<start:bigint,exit:bigint,last:bigint>>"
    splits = saved(sizes.mapInArrow(_split_chains, kind), "archive-splits")
    in_file = Window.partitionBy("file").orderBy("split")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    bases = splits.select("file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    chains = splits.join(bases, ["file", "split"]).select("file", "split", "base", F.explode("chains").alias("c"))
    place = lambda name: (F.col(f"c.{name}") + F.col("base")).alias(name)
    chains = chains.select("file", "split", place("start"), place("exit"), place("last"))
    # A chain matters only from a file's start or from where another one ends.
    first = bases.select("file", F.lit(len(MAGIC)).cast("bigint").alias("start")).distinct()
    ends = chains.select("file", F.col("exit").alias("start")).union(first).distinct()
    links = saved(chains.join(ends, ["file", "start"]), "archive-links")
    most = splits.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    reached, jumps = first, links.select("file", "start", "exit")
    for _ in range(max(0, most - 1).bit_length()):
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("exit").alias("start"))
        reached = saved(reached.union(further).distinct(), "archive-reached")
        onward = jumps.select("file", F.col("start").alias("exit"), F.col("exit").alias("beyond"))
        jumps = saved(jumps.join(onward, ["file", "exit"]).select("file", "start", F.col("beyond").alias("exit")), "archive-jumps")
    true = links.join(reached, ["file", "start"]).select("file", "split", F.col("start").alias("entry"), "last")
    found = bases.join(true, ["file", "split"], "left")
    return found.select("file", "split", "base", "entry", F.last("last", True).over(before).alias("owner"))


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the splits, as (file, offset, part, content). A record that lies
    in one split has part null; others come in parts, numbered by position."""
    kinds = [("file", pa.string()), ("offset", pa.int64()), ("part", pa.int64()), ("content", pa.binary())]
    at = record = expected = wanted = None
    place = begun = 0
    held: list[bytes] = []
    out: list[tuple] = []

    def close():
        if record is not None:
            content = b"".join(held)
            whole = wanted is not None and len(content) >= wanted
            out.append((at[0], record - len(MAGIC), None if whole else begun, content[:wanted]))

    def written():
        columns = zip(*out, strict=True) if out else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds, strict=True)], [n for n, _ in kinds])

    for batch in batches:
        for file, split, base, entry, owner, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != (file, split):
                close()
                at, place, expected = (file, split), base, entry
                record, begun, wanted, held = owner, base, None, []
            if place == expected:
                if place > base or record is None:
                    close()
                size = _record_size(value.split(END, 1)[0])
                record, begun, held = (place if size else None), place, []
                expected = size and place + size
                wanted = size and size - len(MAGIC) - len(END)
            if record is not None:
                held += [value, MAGIC]
            place += len(value) + len(MAGIC)
        yield written()
        out.clear()
    close()
    yield written()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below `path`: file, offset, head (its fields as text) and payload.

    A file that does not start with a record has none; reading a file ends where
    the chain of records breaks, and a last record cut short is left out.
    """
    entries = saved(_entries(spark, path), "archive-entries")

    def parts(files: str | list[str]) -> DataFrame:
        # One row per split, far fewer than records.
        rows = _candidates(spark, files).join(F.broadcast(entries), ["file", "split"])
        rows = rows.select("file", "split", "base", "entry", "owner", F.col("value").cast("binary"))
        return rows.mapInArrow(_split_records, "file string, offset bigint, part bigint, content binary")

    records = parts(path).where("part IS NULL").select("file", "offset", "content")
    # Payloads that hold the magic can reach into further splits.
    crossing = entries.where("owner IS NOT NULL AND (entry IS NULL OR entry > base)")
    if files := [row.file for row in crossing.select("file").distinct().collect()]:
        pieces = parts(files).where("part IS NOT NULL").groupBy("file", "offset")
        joined = pieces.agg(F.array_sort(F.collect_list(F.struct("part", "content"))).alias("p"))
        whole = F.aggregate("p", F.lit(b""), lambda all, p: F.concat(all, p["content"]))
        records = records.union(joined.select("file", "offset", whole))
    head = F.substring_index(F.col("content").cast("string"), END.decode(), 1)
    start = F.octet_length("head") + len(END) + 1
    size = F.regexp_extract("head", r"(?imd)^content-length:[ \t]*(\d+)", 1).cast("int")
    found = records.withColumn("head", head).withColumn("payload", F.substring("content", start, size))
    return found.where(F.length("payload") == size).select("file", "offset", "head", "payload")


def head_field(name: str) -> Column:
    """A named field of a record's head; null if it has none. Only line feeds part fields:
    an address may hold other line ends of Unicode."""
    return F.nullif(F.regexp_extract("head", rf"(?imd)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def base32_sha1(content: Column) -> Column:
    """SHA-1 of a binary column in base 32, as archives state it."""
    digits = F.sha1(content)
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def described(records: DataFrame) -> DataFrame:
    """For each record of a page archive its page, size and digest of the full
    payload, type, and the page it refers to.

    Size and digest are those of the payload itself; only revisits, which carry
    none, are taken at their word.
    """
    page = lambda name: F.nullif(F.regexp_extract(head_field(name), r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("bigint")
    revisit = F.coalesce(head_field("WARC-Type") == "revisit", F.lit(False))
    stated = F.substring_index(head_field("WARC-Payload-Digest"), ":", -1)
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, head_field("X-Payload-Length").cast("bigint")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, stated).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        head_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, folder, "pages"), path)
    return described(read_archives(spark, path))
