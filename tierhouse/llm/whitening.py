"""Whitening of embeddings: projections on principal components, each scaled to variance 1.

Variances of single dimensions and of sums of two dimensions give all covariances, since
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``. Vectors are whole numbers and are centred before squaring,
so the variances are exact however far the values lie from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.tables import read_table, stored
from tierhouse.llm.vectors import whole_vectors

COMPONENTS = 16
SCALE = 64
#: Added to every component after scaling; whitening does not depend on it.
OFFSET = 1_000_000
LARGEST = 2**63 - 1
#: Rows whose squares are held at once.
BLOCK = 4096
#: Eigenvalues below this share of the largest are rounding errors of zero.
NO_VARIANCE = 1e-12


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _exact(numbers: np.ndarray, terms: int) -> np.ndarray:
    """``numbers``, as Python integers if the sum of ``terms`` of their squares might not fit 64 bits."""
    largest = max(abs(int(numbers.max(initial=0))), abs(int(numbers.min(initial=0))))
    return numbers if largest * largest * max(terms, 1) <= LARGEST else numbers.astype(object)


def _sum_squares(centre: np.ndarray):
    width = len(centre)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, seen = np.zeros((width, width), object), False
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                gaps = _matrix(frame["vector"].iloc[at : at + BLOCK], width) - centre
                gaps = _exact(gaps, 4 * len(gaps))
                for i in range(width):
                    sums = gaps[:, i:] + gaps[:, i : i + 1]
                    sums[:, 0] = gaps[:, i]
                    totals[i, i:] += (sums * sums).sum(0).astype(object)
                seen = True
        if seen:
            a, b = np.triu_indices(width)
            yield pd.DataFrame({"a": a, "b": b, "squares": [Decimal(int(v)) for v in totals[a, b]]})

    return run


@dataclass
class Whitening:
    """``n`` vectors were fitted; their sum is ``n * centre + rest``."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def gaps(self, vectors: pd.Series) -> np.ndarray:
        return _matrix(vectors, len(self.centre)) - self.centre

    def whiten(self, vectors: pd.Series) -> np.ndarray:
        """Projections on the axes over their standard deviations; 0 on an axis without variance."""
        scales = np.divide(1, np.sqrt(self.variances), out=np.zeros(len(self.variances)), where=self.variances > 0)
        return (self.gaps(vectors) - self.rest / self.n) @ (self.axes * scales)

    def deviations(self, vectors: pd.Series) -> list[int | None]:
        """Squared distance of each vector times ``n`` from the sum of all, exact; None beyond 64 bits."""
        gaps = self.gaps(vectors)
        largest = self.n * int(np.abs(gaps).max(initial=0)) + int(np.abs(self.rest).max(initial=0))
        if largest * largest * max(1, len(self.centre)) > LARGEST:
            gaps = gaps.astype(object)
        apart = self.n * gaps - self.rest
        return [int(d) if d <= LARGEST else None for d in (apart * apart).sum(1)]


def covariances(fit: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of rows of ``fit`` (vector), integer centre, the sums' rest beyond it, and the covariance matrix.

    Every task sums the squares of its rows; what reaches the driver is one number for each dimension and pair.
    """
    n, width = fit.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    if not n or not width:
        none = np.zeros(width, np.int64)
        return n, none, none, np.zeros((width, width))
    at = lambda i: F.coalesce(F.get("vector", F.lit(i)), F.lit(0))
    sums = fit.agg(*(F.sum(at(i).cast("decimal(38,0)")).alias(f"s{i}") for i in range(width))).first()
    centre = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([int(s) % n for s in sums], np.int64)
    parts = fit.select("vector").mapInPandas(_sum_squares(centre), "a int, b int, squares decimal(38,0)")
    # n times the sum of squares about the integer centre, less the square of what it is off, is n * n times the variance.
    spread = np.zeros((width, width), object)
    for a, b, squares in parts.groupBy("a", "b").agg(F.sum("squares")).collect():
        off = int(rest[a]) + (int(rest[b]) if a != b else 0)
        spread[a, b] = n * int(squares) - off * off
    found = np.zeros((width, width))
    for a in range(width):
        found[a, a] = spread[a, a] / (n * n)
        for b in range(a + 1, width):
            found[a, b] = found[b, a] = (spread[a, b] - spread[a, a] - spread[b, b]) / (2 * n * n)
    return n, centre, rest, found


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the leading ``components`` from the rows of ``fit`` (vector), each counted once.

    Axes are unit eigenvectors of the covariance matrix, by falling eigenvalue, signed so that
    the entry of largest size is positive. Shorter vectors count as if filled up with zeros.
    """
    n, centre, rest, matrix = covariances(fit)
    variances, axes = np.linalg.eigh(matrix) if len(matrix) else (np.zeros(0), np.zeros((0, 0)))
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    variances = np.where(variances > NO_VARIANCE * variances.max(initial=0), variances, 0.0)
    if axes.size:
        axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])] < 0, -1, 1)
    return Whitening(n, centre, rest, axes, variances, float(np.trace(matrix)))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the whitened rows' covariance matrix is from the identity, at most; measured on the rows.

    Axes without variance are left out.
    """
    kept = np.flatnonzero(model.variances > 0)
    if not len(kept):
        return 0.0
    size = len(kept) + 1

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for frame in frames:
            rows = np.column_stack([np.ones(len(frame)), model.whiten(frame["vector"])[:, kept]])
            total += rows.T @ rows
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"a": a, "b": b, "total": total.ravel()})

    products = np.zeros((size, size))
    parts = fit.select("vector").mapInPandas(run, "a int, b int, total double")
    for a, b, total in parts.groupBy("a", "b").agg(F.sum("total")).collect():
        products[a, b] = total / model.n
    means = products[0, 1:]
    return float(np.abs(products[1:, 1:] - np.outer(means, means) - np.eye(size - 1)).max())


def whitened(spark: SparkSession, model: Whitening, vector: Column) -> Column:
    """``places``, a vector's whitened components, and its ``deviation`` as a struct."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("places array<double>, deviation long")
    def run(vectors: pd.Series) -> pd.DataFrame:
        deviations = pd.Series(shared.value.deviations(vectors), dtype="Int64")
        return pd.DataFrame({"places": list(shared.value.whiten(vectors)), "deviation": deviations})

    return run(vector)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's first 16 whitened components, one to a row, and how well these describe all embeddings.

    Copies of a vector count once when the components are learned. Embeddings that are NULL or
    hold a component that is NULL or not finite are left out. ``deviation`` is NULL where it exceeds 64 bits.
    """
    rows = whole_vectors(read_table(spark, sf_dir, "embeddings"), SCALE)
    rows = stored(rows.withColumn("vector", F.transform("vector", lambda x: x + OFFSET)), "vectors")
    fit = stored(rows.select("vector").distinct(), "distinct-vectors")
    model = fit_whitening(fit)
    error = identity_error(fit, model)
    shares = [float(v / model.total_variance) if model.total_variance else 0.0 for v in model.variances]
    found = rows.select("vec_id", whitened(spark, model, F.col("vector")).alias("found"))
    return found.select("vec_id", "found.deviation", F.posexplode("found.places").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares).cast("array<double>"), "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
