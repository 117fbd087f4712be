"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

Spark sums the covariance of all distinct vectors. Its leading eigenvectors come from a
contour integral: solutions of complex shifted systems, taken at the nodes of a quadrature
rule on a circle around an interval, project onto the eigenvectors whose values lie
inside. A small eigenproblem in that subspace extracts them, and the inertia of the matrix
shifted to the interval's ends tells how many there are, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import stored, table

SCALE = 256
COMPONENTS = 4
NODES = 8  # of the quadrature rule on the upper half of the circle
LARGEST = 2**63 - 1
Map = Callable[[np.ndarray], np.ndarray]


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal of a tridiagonal matrix with the same eigenvalues, and the squares of the entries beside it."""
    rest = matrix.copy()
    for at in range(len(rest) - 2):
        mirror = rest[at + 1 :, at].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest[at + 1 :] -= 2 * np.outer(mirror, mirror @ rest[at + 1 :])
            rest[:, at + 1 :] -= 2 * np.outer(rest[:, at + 1 :] @ mirror, mirror)
    return np.diag(rest), np.diag(rest, 1) ** 2


def inertia(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: as many as the shifted matrix has positive pivots."""
    above, pivot = 0, 1.0
    for entry, square in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = entry - shift - square / pivot or 1e-300
        above += pivot > 0
    return above


def interval_of_largest(matrix: np.ndarray, count: int) -> tuple[float, float, int]:
    """An interval around the ``count`` largest eigenvalues of a covariance, and how many it holds.

    It ends in the gap below them. Values that are equal but for rounding have no gap between
    them, so then it holds more than ``count``.
    """
    parts, top = tridiagonal(matrix), float(np.abs(matrix).sum(axis=1).max()) * 1.01

    def value(place: int) -> float:
        low, high = -top, top
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if inertia(*parts, middle) >= place else (low, middle)
        return high

    largest, held, gap = value(1), count, 0.0
    while gap <= 1e-10 * top:
        last = value(held)
        held = inertia(*parts, last - 1e-10 * top)
        gap = last - value(held + 1) if held < len(matrix) else top
    spread = max(largest - last, gap / 10)
    return last - min(gap / 2, spread), largest + spread / 2, held


def eigenpairs_in(matrix: np.ndarray, low: float, high: float, held: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``held`` eigenvalues between ``low`` and ``high``, largest first, and their unit eigenvectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    angles = np.pi / 2 * (nodes + 1)
    space = np.random.default_rng(seed).standard_normal((size, min(size, held + max(4, held // 2))))
    for _ in range(100):
        projected = np.zeros_like(space)
        for angle, weight in zip(angles, weights):
            turn = np.exp(1j * angle)
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, space.astype(complex))
            projected += weight / 2 * np.real(radius * turn * solved)
        space, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ small
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        off = np.linalg.norm(matrix @ space[:, inside] - space[:, inside] * values[inside], axis=0)
        if len(inside) == held and off.max(initial=0) <= 1e-14 * size * np.abs(values).max():
            break
    if len(inside) != held:
        raise ArithmeticError(f"found {len(inside)} of {held} eigenvalues between {low} and {high}")
    return values[inside], space[:, inside]


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues of a covariance and their unit eigenvectors, fewer if its rank is lower."""
    largest = float(np.abs(matrix).max(initial=0))
    if not largest:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scaled = matrix / largest
    values, vectors = eigenpairs_in(scaled, *interval_of_largest(scaled, min(count, len(matrix))))
    real = values[:count] > len(matrix) * 1e-14 * values[0]
    return values[:count][real] * largest, vectors[:, :count][:, real]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) with each component c as floor(256 * c) in ``x``.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    usable = "embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    return vectors.where(usable).select("vec_id", whole.alias("x"))


def padded(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    if all(len(row) == width for row in rows):
        return np.stack(rows.to_list()) if len(rows) else np.zeros((0, width), np.int64)
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def sums(vectors: DataFrame, width: int, columns: int, of: Map) -> np.ndarray:
    """The sum over all rows of the matrix that ``of`` gives for a block of them, cell by cell.

    Each task sums its own rows; the cells of all tasks are then added up in a shuffle.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = of(padded(batch["x"].iloc[at : at + 4096], width))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    kind = "long" if columns == 1 else "double"
    cells = vectors.select("x").mapInPandas(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.orderBy("cell").toPandas()["value"].to_numpy()
    return found.reshape(-1, columns) if len(found) else np.zeros((width if columns == 1 else columns, columns))


@dataclass(frozen=True)
class Whitening:
    """What turns a vector x into its whitened components: ``(x - sums / n) @ components / sqrt(values)``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components / np.sqrt(self.values)


def covariance(vectors: DataFrame, width: int, n: int, of: Map, columns: int) -> np.ndarray:
    """The covariance of ``of(x)``, which must be centred, over all ``vectors``."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = of(x)
        return centred.T @ centred

    return sums(vectors, width, columns, products) / n


def fit(whole: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all distinct vectors in ``x``; None if there are none.

    The driver holds matrices of the vectors' width, whatever their number.
    """
    distinct = stored(whole.select("x").distinct(), "distinct-vectors")
    n, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not n or not width:
        return None
    total = sums(distinct, width, 1, lambda x: x.sum(axis=0)[:, None])[:, 0]
    matrix = covariance(distinct, width, n, lambda x: x - total / n, width)
    values, vectors = largest_eigenpairs((matrix + matrix.T) / 2, components)
    found = Whitening(n, total, values, vectors, float(np.trace(matrix)))
    if not len(values):
        return found
    reached = covariance(distinct, width, n, found.apply, len(values))
    return Whitening(n, total, values, vectors, found.variance, float(np.abs(reached - np.eye(len(values))).max()))


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """The exact sum of (n * x - sums)^2 of each row; None where it needs more than 64 bits."""
    if float(n) * float(np.abs(x).max(initial=0)) + float(np.abs(total).max()) < (LARGEST / x.shape[1]) ** 0.5 / 2:
        return ((n * x - total) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(axis=1)
    return [int(d) if d <= LARGEST else None for d in exact]


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, with the vector's whitened value in it.

    ``vectors`` has vec_id and embedding, whose components count as floor(256 * c); see
    ``whole_vectors`` for those left out. Copies are whitened each, but count once in the
    fit. Shorter vectors count as if they ended in zeros. Components without variance are left
    out, so equal vectors, or a single one, give no rows. ``deviation`` is n squared times the squared distance from
    the mean, null where it needs more than 64 bits.
    """
    whole = stored(whole_vectors(vectors), "whole-vectors")
    fitted = fit(whole, components)
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    count, width = len(fitted.values), len(fitted.sums)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at : at + 4096]
                x = padded(part["x"], width)
                deviation = pd.array(deviations(x, fitted.n, fitted.sums), "Int64")
                yield pd.DataFrame(
                    {
                        "vec_id": part["vec_id"].repeat(count).array,
                        "component": np.tile(np.arange(1, count + 1), len(part)),
                        "n": fitted.n,
                        "deviation": deviation.repeat(count),
                        "whitened": fitted.apply(x).ravel(),
                        "explained": np.tile(fitted.values / fitted.variance, len(part)),
                        "identity_error": fitted.identity_error,
                    }
                )

    return whole.select(F.col("vec_id").cast("long"), "x").mapInPandas(run, WHITENED)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All usable ``embeddings`` in their four leading components, whitened."""
    return whiten(table(spark, folder, "embeddings"))
