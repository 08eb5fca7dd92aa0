"""Toxicity scores from a linear model on character n-grams.

The features of a text are the distinct hashed n-grams of its lower-cased
characters. Each is scaled by its naive Bayes log-count ratio, how much more
often toxic texts hold it than clean ones, and a logistic regression weighs the
scaled features. Scoring looks up one weight for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.tables import read_table

BITS = 22
SIZES = (5, 6)
CHUNK = 1 << 18


def prepared(text: str) -> str:
    """The text in lower case. A space at either end makes words at the ends look like
    words within."""
    return f" {text.lower()} "


def hashed_ngrams(text: str) -> np.ndarray:
    """Bucket of every character n-gram of a prepared text, one after the other."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    out = []
    for size in SIZES:
        count = len(chars) - size + 1
        if count > 0:
            value = np.full(count, size, np.uint32)
            for i in range(size):
                value = (value ^ chars[i : i + count]) * np.uint32(0x9E3779B1)
                value ^= value >> np.uint32(15)
            out.append(value >> np.uint32(32 - BITS))
    return np.concatenate(out) if out else np.empty(0, np.uint32)


@dataclass
class ToxicityModel:
    """`weights` by bucket, zero where an n-gram tells nothing."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        """Probability that the text is toxic. Long texts go in chunks that
        overlap by an n-gram; each distinct n-gram counts once in all."""
        found, text = set(), prepared(text)
        for start in range(0, len(text), CHUNK):
            grams = hashed_ngrams(text[max(0, start - max(SIZES)) : start + CHUNK])
            found.update(grams[self.weights[grams] != 0].tolist())
        total = self.intercept + float(self.weights[sorted(found)].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(texts: list[str], toxic: list[int], least: int = 4, keep: int = 5_000, steps: int = 300, penalty: float = 1e-3) -> ToxicityModel:
    """Fit on labelled texts, both labels weighing the same.

    N-grams in fewer than `least` texts are left out, and of the rest the `keep`
    that separate the labels best stay. Labels of one kind only, or none, teach
    nothing: every text then scores near 1 if all are toxic, else near 0.
    """
    weights = np.zeros(1 << BITS, np.float32)
    labels = np.array(toxic, np.float64)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(weights, 10.0 if labels.sum() else -10.0)
    grams = [np.unique(hashed_ngrams(prepared(text))) for text in texts]
    of = lambda label: np.concatenate([g for g, y in zip(grams, toxic, strict=True) if y == label])
    held = [np.bincount(of(label), minlength=1 << BITS) for label in (0, 1)]
    common = np.flatnonzero(held[0] + held[1] >= least)
    rates = [(h[common] + 0.5) / (n + 1) for h, n in zip(held, np.bincount(toxic, minlength=2), strict=True)]
    ratio = np.log(rates[1] / rates[0])
    worth = np.abs(ratio) * np.abs(rates[1] - rates[0])
    best = np.sort(np.argsort(-worth, kind="stable")[:keep])
    best = best[worth[best] > 0]
    chosen, scale = common[best], ratio[best]
    place = np.full(1 << BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    columns = [place[g][place[g] >= 0] for g in grams]
    row = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    column = np.concatenate(columns)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    # Gradient steps with momentum; the step size follows the largest row.
    w, b, dw, db = np.zeros(len(chosen)), 0.0, 0.0, 0.0
    norms = np.bincount(row, scale[column] ** 2, len(labels))
    rate = 4 / (1 + np.mean(norms))
    for _ in range(steps):
        z = b + np.bincount(row, (w * scale)[column], len(labels))
        error = (1 / (1 + np.exp(-np.clip(z, -500, 500))) - labels) * balance / len(labels)
        dw = 0.9 * dw - rate * (np.bincount(column, error[row], len(chosen)) * scale + penalty * w)
        db = 0.9 * db - rate * error.sum()
        w, b = w + dw, b + db
    weights[chosen] = w * scale
    return ToxicityModel(weights, float(b))


def labelled_sample(docs: DataFrame, labels: DataFrame, each: int) -> tuple[list[str], list[int]]:
    """Texts and labels of at most `each` toxic and `each` clean documents.

    Documents are picked by a hash of their id. Labels that contradict each other
    count as toxic; documents without a text or label are not picked. Where rows
    repeat an id, the first of their texts in order stands for it.
    """
    by_id = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = [by_id.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(each) for kind in (0, 1)]
    chosen = picked[0].unionByName(picked[1])
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    found = rows.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toArrow().sort_by("doc_id")
    return found["text"].to_pylist(), found["toxic"].to_pylist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, each: int = 1_000) -> ToxicityModel:
    """A model learned from at most `each` documents (doc_id, text) of either label."""
    return fit(*labelled_sample(docs, labels, each))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The model's score of a whole text; a null text is empty."""
    weights = SparseWeights.of(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = weights.model()
        for batch in batches:
            yield pa.array([held.score(value.as_py()) for value in batch], pa.float64())

    return scored(F.coalesce(text, F.lit("")))


@dataclass
class SparseWeights:
    """A model as it travels to the tasks: its nonzero weights only."""

    buckets: np.ndarray
    values: np.ndarray
    intercept: float

    @classmethod
    def of(cls, model: ToxicityModel) -> SparseWeights:
        buckets = np.flatnonzero(model.weights)
        return cls(buckets, model.weights[buckets], model.intercept)

    def model(self) -> ToxicityModel:
        weights = np.zeros(1 << BITS, np.float32)
        weights[self.buckets] = self.values
        return ToxicityModel(weights, self.intercept)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score of every document; the model never sees labels of held-out ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        toxicity(F.col("text"), fit_toxicity(docs, labels)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
