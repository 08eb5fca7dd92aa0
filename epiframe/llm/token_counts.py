"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tokens import by_size, tokenizer_path
from epiframe.tables import read_table

BATCH_CHARS = 1_000_000
PIECE_CHARS = 50_000


@lru_cache(maxsize=2)
def _model(path: str):
    """The model, and whether a text may be cut before a space: no piece of the
    vocabulary may hold a space after another character."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model, not any(re.search("[^▁]▁", piece) for piece in pieces)


def cut_at_spaces(text: str, most: int) -> list[str]:
    """Parts of about `most` characters that encode as they do within the text.

    A cut replaces one space that follows another character. The model puts a
    space before each text by itself, so the part after the cut keeps its own.
    """
    parts, start = [], 0
    while len(text) - start > most:
        at = text.find(" ", start + most)
        while at > 0 and text[at - 1] in " ▁":
            at = text.find(" ", at + 1)
        if at < 0 or at + 1 == len(text):
            break
        parts.append(text[start:at])
        start = at + 1
    return [*parts, text[start:]]


def count_pieces(path: str, texts: list[str]) -> list[int]:
    """Token counts of the texts, encoded in batches of like size."""
    model, may_cut = _model(path)
    parts, owner = [], []
    for i, text in enumerate(texts):
        for part in cut_at_spaces(text, PIECE_CHARS) if may_cut else [text]:
            parts.append(part)
            owner.append(i)
    counts = [0] * len(texts)
    for start, end in by_size(parts, BATCH_CHARS):
        for i, ids in zip(owner[start:end], model.encode(parts[start:end], num_threads=1), strict=True):
            counts[i] += len(ids)
    return counts


def token_count(text: Column, path: str) -> Column:
    """Number of tokens that the sentencepiece model at `path` gives a text.

    No begin or end token is counted; special strings in a text are ordinary
    text. A null or empty text has none.
    """

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(count_pieces(path, batch.to_pylist()), pa.int64())

    return counted(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096, model: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds `limit` tokens.

    A null text counts as empty. Repeated rows are counted each for itself, and
    further columns of the table are ignored.
    """
    path = model or tokenizer_path("piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
