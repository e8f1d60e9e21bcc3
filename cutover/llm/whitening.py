"""Whitening of embeddings by their principal components.

Spark sums up the vectors' centred scatter matrix. It is as large as the dimension squared,
whatever the number of vectors, and is factored in one place: a Cholesky factor with pivots, whose
columns are then rotated in pairs until all are at right angles (one-sided Jacobi). Their
squared lengths are the eigenvalues and their directions the components. Working on the factor keeps
small eigenvalues accurate that would drown in the rounding errors of the matrix itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_COMPONENTS = 8
LONGEST = float(2**63)


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor has a NULL, infinite or NaN entry."""
    finite = lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def as_matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, figures, keys: int) -> dict[tuple[int, ...], int | float]:
    """The sum over all batches of the array that ``figures`` makes of each, by its indices, of which there are ``keys``.

    Tasks add up their own batches; Spark adds up the tasks' arrays.
    """
    names = [f"i{at}" for at in range(keys)]

    def add_up(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = figures(as_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            places = np.indices(total.shape).reshape(keys, -1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(total.ravel().astype(np.float64))], names=[*names, "value"])

    added = vectors.select("x").mapInArrow(add_up, ", ".join(f"{name} long" for name in names) + ", value double")
    return {tuple(row[:keys]): row["value"] for row in added.groupBy(*names).agg(F.sum("value").alias("value")).collect()}


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T == matrix``, a column per rank; triangular once its rows are put in order of pivots."""
    rest, columns = matrix.astype(np.float64), []
    left = np.ones(len(rest), bool)
    least = len(rest) * np.finfo(np.float64).eps * max(rest.diagonal(), default=0.0)
    while left.any():
        pivot = int(np.argmax(np.where(left, rest.diagonal(), -1.0)))
        if rest[pivot, pivot] <= least:
            break
        column = np.where(left, rest[:, pivot], 0.0) / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        left[pivot] = False
        columns.append(column)
    return np.array(columns).T.reshape(len(rest), len(columns))


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that puts all its columns at right angles, longest first.

    Each round rotates disjoint pairs together; after a sweep every column has met every other.
    """
    rows = factor.T.copy()
    seats = np.arange(len(rows) + len(rows) % 2)  # a last seat stays empty if the number is odd
    for _ in range(sweeps):
        widest = 0.0
        for _ in range(len(seats) - 1):
            one, other = seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]
            both = (one < len(rows)) & (other < len(rows))
            one, other = one[both], other[both]
            a, b = rows[one], rows[other]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            turn = cosine > 1e-16
            widest = max(widest, cosine.max(initial=0.0))
            slope = (bb - aa) / np.where(turn, 2 * ab, 1.0)
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            c = 1 / np.hypot(1.0, tangent)
            s = c * tangent
            rows[one], rows[other] = c[:, None] * a - s[:, None] * b, s[:, None] * a + c[:, None] * b
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if widest < 1e-15:
            break
    return rows[np.argsort(-(rows * rows).sum(1), kind="stable")].T


@dataclass
class Whitening:
    """What ``fit`` learns: a vector's whitened values are ``(x - base - part) @ scaled``."""

    n: int
    base: np.ndarray  # the mean rounded to whole numbers
    rest: list[int]  # n times what rounding left over, exactly
    scaled: np.ndarray  # components as columns, each over the root of its eigenvalue
    explained: list[float]  # each component's share of the variance

    @property
    def part(self) -> np.ndarray:
        return np.array([value / self.n for value in self.rest])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base - self.part) @ self.scaled


def fit(vectors: DataFrame, most: int = MOST_COMPONENTS) -> Whitening | None:
    """Learn up to ``most`` components from all ``vectors`` (column ``x``, arrays of longs of one length); None without any variance."""
    n = vectors.count()
    sums = vectors.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("sum"))
    sums = [int(row["sum"]) for row in sums.orderBy("at").collect()]
    if not sums:
        return None
    base = np.array([round(Fraction(total, n)) for total in sums], np.int64)
    rest = [total - n * int(middle) for total, middle in zip(sums, base)]

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - base).astype(np.float64)  # whole numbers, so their products are exact
        return centred.T @ centred

    scatter = np.zeros((len(sums), len(sums)))
    for (row, column), value in summed(vectors, products, 2).items():
        scatter[row, column] = value
    part = np.array([value / n for value in rest])
    covariance = scatter / n - np.outer(part, part)
    rotated = rotate_columns(pivoted_cholesky(covariance))[:, :most]
    values = (rotated * rotated).sum(0)
    if not len(values):
        return None
    return Whitening(n, base, rest, rotated / values, [float(value / covariance.trace()) for value in values])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return white.T @ white

    return max(abs(value / model.n - (row == column)) for (row, column), value in summed(vectors, products, 2).items())


def whiten(rows: DataFrame, id_col: str, x: Column, most: int = MOST_COMPONENTS) -> DataFrame:
    """Each vector's values along the first ``most`` components, scaled to variance one; a row per vector and component.

    ``x`` is an array of longs. Rows where it is NULL are left out, and so are rows whose vectors have another
    length than most. Columns: the id, ``component`` (from 1), ``n`` (vectors), ``deviation`` (the sum of
    (n x - S)^2 over the dimensions, where S are the vectors' sums; NULL beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error``. Components without variance aren't given; if all vectors are
    equal, or there are none, there are no rows.
    """
    found = rows.select(rows[id_col].alias("id"), x.alias("x")).filter("x is not null")
    usual = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    found = found.filter(F.size("x") == (usual["size"] if usual else 0))
    model = fit(found, most)
    kind = dict(rows.dtypes)[id_col]
    if model is None:
        empty = "cast(0 as int) component, 0L n, 0L deviation, 0D whitened, 0D explained, 0D identity_error"
        return found.filter(F.lit(False)).select(F.col("id").alias(id_col), *[F.expr(part) for part in empty.split(", ")])
    rest = np.array(model.rest, np.int64)

    def project(batches):
        for batch in batches:
            x = as_matrix(batch.column("x"))
            white = model.apply(x)
            about = ((x - model.base - model.part) ** 2).sum(1) * float(model.n) ** 2
            exact = ((model.n * (x - model.base) - rest) ** 2).sum(1)
            deviation = pa.array(exact, mask=about > LONGEST * (1 - 1e-9))
            size = white.shape[1]
            each = np.repeat(np.arange(len(x)), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(each), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))), deviation.take(pa.array(each)), pa.array(white.ravel())],
                names=["id", "component", "deviation", "whitened"],
            )

    out = found.mapInArrow(project, f"id {kind}, component int, deviation long, whitened double")
    return out.select(
        F.col("id").alias(id_col),
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(model.explained), F.col("component")).alias("explained"),
        F.lit(identity_error(found, model)).alias("identity_error"),
    )
