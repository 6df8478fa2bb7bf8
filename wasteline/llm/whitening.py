"""Whitening of embeddings by shifted CholeskyQR.

Centred vectors are a tall matrix A that is never gathered. Each pass sums up small Gram matrices of its
rows, takes a Cholesky factor of the sum and turns the rows by its inverse, which makes their columns more
nearly orthogonal. The factors of all passes multiply to R of A = QR, and the singular vectors of the
small R are the principal components of A, without the loss of digits that one Gram matrix would bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.llm.tables import stored

#: Steps per unit of a component: vectors are compared and summed up as whole numbers of these.
STEPS = 256
#: Passes after which the factor is taken as it is; three are enough for any matrix of full rank.
PASSES = 5
_EPSILON = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """Principal components of `rows` vectors whose whole-number components sum up to `sums`."""

    rows: int
    sums: list[int]
    #: One column per component, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.rows for s in self.sums])

    def scales(self, count: int) -> np.ndarray:
        """What turns centred vectors into whitened ones; NaN where the vectors do not vary."""
        varies = self.variances[:count] > self.variances[0] * len(self.sums) * _EPSILON
        return self.components[:, :count] / np.sqrt(np.where(varies, self.variances[:count], np.nan))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distance of each row from the mean, times the square of `rows`, as exact integers."""
        largest = max(abs(int(x.min())), abs(int(x.max()))) * self.rows + max(map(abs, self.sums))
        small = largest < 2**31 / np.sqrt(x.shape[1])
        exact = x.astype(np.int64 if small else object)
        apart = exact * self.rows - np.array(self.sums, exact.dtype)
        return [int(v) for v in (apart * apart).sum(1)]


def whole_steps(vectors: DataFrame) -> DataFrame:
    """`vec_id, x` with each component rounded down to steps, for vectors that can be used.

    Null and empty vectors and those with null, NaN or infinite components take no part, nor do vectors
    of another length than most (the shorter, where two lengths are equally frequent).
    """
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    usable = vectors.where((F.size("embedding") > 0) & ~F.exists("embedding", bad)).select("vec_id", "embedding")
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    return usable.where(F.size("embedding") == (length.n if length else 0)).select("vec_id", steps.alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _gram(vectors: DataFrame, whitening: Whitening, turn: np.ndarray) -> np.ndarray:
    """Y'Y for the rows Y = centred vectors times `turn`: summed up per task, then per entry."""
    size = turn.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in (b for b in batches if b.num_rows):
            y = whitening.centred(_matrix(batch.column(0))) @ turn
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size**2)), pa.array(total.ravel())], names=["at", "value"])

    entries = vectors.select("x").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    gram = np.zeros(size**2)
    for entry in entries.toLocalIterator():
        gram[entry["at"]] = entry["value"]
    return gram.reshape(size, size)


def _factor(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = gram, plus a small shift where the matrix needs one."""
    size = len(gram)
    shift = 11 * (np.sqrt(rows) * size + size * (size + 1)) * _EPSILON * max(np.trace(gram), 1e-300)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit_whitening(distinct: DataFrame) -> Whitening | None:
    """Principal components of the vectors `x`, which are read once per pass; None without any."""
    sums = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")
    ).orderBy("at").collect()
    if not sums:
        return None
    size, rows = len(sums), sums[0].n
    fitted = Whitening(rows, [int(s.total) for s in sums], np.eye(size), np.ones(size), 0.0)
    r, turn = np.eye(size), np.eye(size)
    for step in range(PASSES):
        gram = _gram(distinct, fitted, turn)
        if step == 0:
            total = float(np.trace(gram)) / rows
        if not total or (step and np.abs(gram - np.eye(size)).max() < 1e-13 * size):
            break
        factor = _factor(gram, rows, shifted=step == 0)
        r = factor @ r
        turn = np.linalg.solve(r.T, np.eye(size)).T
    _, singular, components = np.linalg.svd(r)
    variances = singular**2 / rows if total else np.zeros(size)
    return Whitening(rows, fitted.sums, components.T, variances, total)


def whitened(steps: DataFrame, fitted: Whitening, count: int = 4) -> DataFrame:
    """`vec_id, component, deviation, whitened, explained` for each row and each of the first components.

    `deviation` is exact up to 38 digits and null beyond, `whitened` is null for components along which the vectors do not vary, and `explained` is null where
    they do not vary at all. Vectors of fewer dimensions than `count` have so many components.
    """
    scales = fitted.scales(count)
    explained = fitted.variances[:count] / fitted.total_variance if fitted.total_variance else np.full(scales.shape[1], np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            x, n = _matrix(batch.column(1)), scales.shape[1]
            rows = pa.array(np.repeat(np.arange(len(x)), n))
            values = (fitted.centred(x) @ scales).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows),
                    pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(x))),
                    pa.array([str(v) for v in fitted.deviations(x)]).take(rows),
                    pa.array(values, from_pandas=True),
                    pa.array(np.tile(explained, len(x)), from_pandas=True),
                ],
                names=["vec_id", "component", "deviation", "whitened", "explained"],
            )

    kind = steps.schema["vec_id"].dataType.simpleString()
    rows = steps.select("vec_id", "x").mapInArrow(
        project, f"vec_id {kind}, component int, deviation string, whitened double, explained double"
    )
    return rows.withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))


def identity_error(distinct: DataFrame, fitted: Whitening, count: int = 4) -> float:
    """Largest entry by which the covariance of the whitened vectors `x` differs from the identity."""
    scales = fitted.scales(count)
    scales = scales[:, np.isfinite(scales).all(0)]
    if not scales.size:
        return 0.0
    gram = _gram(distinct, fitted, scales)
    return float(np.abs(gram / fitted.rows - np.eye(len(gram))).max())


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first four whitened components of all usable `embeddings`, with the measured quality of the fit.

    Without usable vectors there are no rows.
    """
    steps = whole_steps(spark.read.parquet(f"{base}/embeddings.parquet"))
    distinct = stored(steps.select("x").distinct())
    fitted = fit_whitening(distinct)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    return whitened(steps, fitted).select(
        "vec_id",
        "component",
        F.lit(fitted.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        "explained",
        F.lit(identity_error(distinct, fitted)).alias("identity_error"),
    )
