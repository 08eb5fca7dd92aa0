"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder), works on all documents that the one before
it kept, and returns a DataFrame. Results are written between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.ngram_join import near_duplicates
from epiframe.llm.packing import pack_documents
from epiframe.llm.repeated_passages import remove_repeats
from epiframe.llm.simhash_leaks import find_leaks
from epiframe.llm.storage import BATCH_ROWS, saved, small_batches, text_key
from epiframe.llm.tokens import tokenizer_path
from epiframe.llm.toxicity import fit_toxicity, toxicity
from epiframe.tables import read_table

#: Bytes of the shortest passage cut for repeating: nearly all runs of fifty words are longer.
PASSAGE_BYTES = 250


def _whole_texts(spark: SparkSession) -> None:
    """Send few rows at once to Python until the stage's rows are written: texts are
    long, and workers keep the memory of their largest batch from stage to stage.
    `run` puts the session's own setting back; whoever calls a stage alone does that."""
    spark.conf.set(BATCH_ROWS, 500)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below 0.3 by a model learned from the labelled ones."""
    _whole_texts(spark)
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.3)


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, doc): each document under a number of its own, as ids can be
    missing or repeat. Written, so that the numbers stay."""
    return saved(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("doc")), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Copies of a text are a group too, whatever their ids. Empty texts all stay.
    """
    _whole_texts(spark)
    rows = _numbered(docs)
    # Texts without a word are like no other, but copies of them are still copies.
    group = F.when(F.col("n_links") > 0, F.col("class_id").cast("string").cast("binary")).otherwise(F.col("key"))
    found = near_duplicates(rows.select("doc_id", "doc.text")).where(F.col("key") != text_key(F.lit("")))
    found = found.select("doc_id", group.alias("group")).join(rows.select("doc_id", F.col("doc.doc_id").alias("id")), "doc_id")
    found = saved(found, "near-duplicate-groups")
    first = found.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first"))
    extra = found.join(first.select("first.doc_id"), "doc_id", "left_anti")
    return rows.join(extra, "doc_id", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that repeat; those left empty by it go.

    Characters cut in half at the edge of a passage go with it.
    """
    _whole_texts(spark)

    @F.udf("string", useArrow=True)
    def readable(kept):
        return bytes(kept).decode("utf-8", "ignore")

    found = remove_repeats(docs, PASSAGE_BYTES).withColumn("text", readable("kept"))
    whole = found.where((F.length("kept") > 0) | (F.size("removed") == 0))
    columns = [F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns]
    cut = whole.select(*columns)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    _whole_texts(spark)
    rows = _numbered(docs)
    leaks = find_leaks(rows.select("doc_id", "doc.text"), read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return rows.join(leaks, "doc_id", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents in sequences of 2,048."""
    _whole_texts(spark)
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of `folder`."""
    docs = read_table(spark, folder, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, folder), name)
    return docs
