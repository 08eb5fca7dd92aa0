"""Embeddings turned into uncorrelated components of variance 1.

The centred vectors A are factored as Q R by shifted Cholesky QR: one distributed pass
sums A'A, its Cholesky factor orthogonalises the rows by a triangular solve within the
next pass, and so on. The first factors get a small shift, so that nearly dependent
dimensions do no harm, and later passes mend what the shift left skewed. The singular
vectors of the composed R are then the principal directions, without the loss of
digits that comes from taking them from A'A itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.storage import saved, slices
from epiframe.tables import read_table

PASSES = 3
BATCH_ROWS = 5_000
LIMIT = float(1 << 53)  # larger entries are not exact as doubles
WHITENED = "vec_id bigint, component int, deviation string, whitened double"


def scaled(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """Rows (vec_id, embedding) with their entries as whole numbers `x`, rounded down.

    Vectors that are null, or hold null or non-finite entries or any that are 2^53 or
    more once scaled, are left out. Shorter vectors count as zero in the dimensions
    they lack.
    """
    entries = F.transform(F.col("embedding").cast("array<double>"), lambda c: c * scale)
    fits = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LIMIT))
    usable = vectors.select("vec_id", entries.alias("entries")).where(fits)
    return usable.select("vec_id", F.transform("entries", lambda c: F.floor(c)).alias("x"))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of whole numbers as the rows of an array, filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), dims), np.int64)
    rows[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def summed(rows: DataFrame, block: Callable[[pa.Array], np.ndarray], lots: int = 32) -> np.ndarray:
    """The sum of `block` over all batches of the first column. Sums of tasks are added in
    `lots` tasks and then in one, so the driver receives a single block."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(block(part.column(0)) for part in slices(batches, BATCH_ROWS))
        if isinstance(total, np.ndarray):
            lot = TaskContext.get().partitionId() % lots
            yield pa.RecordBatch.from_pydict({"lot": pa.array([lot], pa.int32()), "block": [total.astype("<f8").tobytes()]})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(b, "<f8") for batch in batches for b in batch.column(1).to_pylist())
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"lot": pa.array([0], pa.int32()), "block": [total.tobytes()]})

    kind = "lot int, block binary"
    few = rows.mapInArrow(partial, kind).repartition(lots, "lot").mapInArrow(added, kind)
    return np.frombuffer(few.repartition(1).mapInArrow(added, kind).first()["block"], "<f8")


@dataclass
class Whitening:
    """Principal directions (a column each), their variances, and what they rest on."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.count for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The components of the rows of `x`; zero where a component has no variance."""
        spread = np.sqrt(self.variances)
        return np.divide(self.centred(x) @ self.directions, spread, out=np.zeros((len(x), len(spread))), where=spread > 0)

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum of (n x - S)^2 over the dimensions of each row."""
        bound = max((abs(s) for s in self.sums), default=0) + self.count * int(np.abs(x).max(initial=0))
        kind = np.int64 if bound * bound * max(1, len(self.sums)) < 1 << 63 else object
        return ((self.count * x.astype(kind) - np.array(self.sums, kind)) ** 2).sum(axis=1).tolist()


def fit(distinct: DataFrame, components: int = 4) -> Whitening | None:
    """The whitening of a table of vectors `x`, each row counting once; None if it is empty."""
    totals = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("x")).alias("dims")).first()
    n, dims = totals["n"], totals["dims"] or 0
    if not n or not dims:
        return None
    # Halves of the entries are summed apart, so that no sum overflows.
    entries = distinct.select(F.posexplode("x").alias("i", "value")).groupBy("i")
    halves = entries.agg(F.sum(F.shiftright("value", 26)), F.sum(F.col("value").bitwiseAND((1 << 26) - 1))).collect()
    sums = [(high << 26) + low for _, high, low in sorted(halves)]
    means = np.array([s / n for s in sums])

    factors: list[np.ndarray] = []
    for step in range(PASSES):

        def gram(column: pa.Array, triangles=tuple(factors)) -> np.ndarray:
            rows = (_matrix(column, dims) - means).T
            for triangle in triangles:
                rows = np.linalg.solve(triangle.T, rows)
            return (rows @ rows.T).ravel()

        products = summed(distinct, gram).reshape(dims, dims)
        if step == 0:
            total = float(np.trace(products))
            if total == 0:
                break
        if step < PASSES - 1:
            shift = 11 * dims * (dims + 1) * np.finfo(float).eps * np.linalg.norm(products, 2)
            factors.append(np.linalg.cholesky(products + shift * np.eye(dims)).T)
        else:
            # Dimensions that depend on others keep nothing here: a root, not a factor.
            values, vectors = np.linalg.eigh(products)
            factors.append(np.sqrt(np.maximum(values, 0))[:, None] * vectors.T)
    size = min(components, dims)
    if not factors:
        return Whitening(n, sums, np.eye(dims)[:, :size], np.zeros(size), np.zeros(size), 0.0)
    composed = np.linalg.multi_dot(factors[::-1])
    _, spreads, directions = np.linalg.svd(composed)
    spreads[spreads < spreads[0] * dims * np.finfo(float).eps * 16] = 0
    variances = spreads**2 / n
    found = Whitening(n, sums, directions[:size].T, variances[:size], variances[:size] * n / total, 0.0)

    def products_of_components(column: pa.Array) -> np.ndarray:
        white = found.apply(_matrix(column, dims))
        return (white.T @ white).ravel()

    covariance = summed(distinct, products_of_components).reshape(size, size) / n
    found.identity_error = float(np.abs(covariance - np.diag(variances[:size] > 0)).max())
    return found


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """A row for each usable vector of `vectors` (vec_id, embedding) and component.

    The directions come from every distinct vector once. `n` is their number and
    `deviation` the sum of (n x - S)^2 over the dimensions, S being their sums;
    `explained` is the component's share of all variance. `identity_error` says how far
    the components' covariance is from the identity at most. Components without variance
    are 0. Repeated rows are repeated in the result.
    """
    rows = scaled(vectors)
    model = fit(saved(rows.select("x").distinct(), "distinct-vectors"), components)
    whole = "decimal(38,0)"
    if model is None:
        empty = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], empty)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BATCH_ROWS):
            x, size = _matrix(batch.column(1), len(model.sums)), len(model.variances)
            columns = {
                "vec_id": np.repeat(np.arange(len(x)), size),
                "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)),
                "deviation": [str(d) for d in model.deviations(x) for _ in range(size)],
                "whitened": model.apply(x).ravel(),
            }
            columns["vec_id"] = batch.column(0).take(pa.array(columns["vec_id"]))
            yield pa.RecordBatch.from_pydict(columns)

    shares = F.get(F.lit(model.explained.tolist()), F.col("component") - 1)
    return rows.select(F.col("vec_id").cast("bigint"), "x").mapInArrow(project, WHITENED).select(
        "vec_id",
        "component",
        F.lit(model.count).cast("bigint").alias("n"),
        F.col("deviation").cast(whole).alias("deviation"),
        "whitened",
        shares.alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    found = whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))
