"""Whitening of embeddings along their leading principal components.

Every value becomes a whole number of steps, so that sums are exact and do not
depend on how Spark deals out the rows.  The leading eigenvalues of the
covariance are isolated by spectrum slicing: the inertia of a shifted matrix,
read off its LDL' factors, says how many eigenvalues lie above the shift.
Rayleigh quotient iteration then finds each one to double precision, and two
more counts certify its number in the falling order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS_PER_UNIT = 1024
OFFSET = 100_000
COMPONENTS = 8
# Pivots of one and of two rows grow the rest of the matrix alike at this ratio.
PIVOT_RATIO = (1 + 17 ** 0.5) / 8


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns: ``n`` vectors with the sums ``sums`` per dimension.

    ``values`` are the leading eigenvalues of their covariance, the columns of
    ``axes`` their unit eigenvectors and ``trace`` the sum of all eigenvalues.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    trace: float

    @property
    def centre(self) -> np.ndarray:
        """The mean, rounded: whole numbers less it lose no digit."""
        return np.rint(self.sums / max(self.n, 1)).astype(np.int64)

    def project(self, steps: np.ndarray) -> np.ndarray:
        """Whitened values of rows of steps, one column per component."""
        centre = self.centre
        rest = (self.sums - self.n * centre) / self.n
        return ((steps - centre) - rest) @ self.axes / np.sqrt(self.values)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    Eliminating a pivot leaves the signs of the eigenvalues as they are: a
    pivot of one row has that of its value, one of two rows has one of each.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        i, j = np.unravel_index(size.argmax(), size.shape)
        p = diagonal.argmax()
        if not max(diagonal[p], size[i, j]):
            break
        single = diagonal[p] >= PIVOT_RATIO * size[i, j]
        pivot = [p] if single else [i, j]
        above += int(rest[p, p] > 0) if single else 1
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return above


def _refine(matrix: np.ndarray, low: float, high: float, found: np.ndarray,
            error: float) -> tuple[float, np.ndarray] | None:
    """The eigenpair between two bounds by Rayleigh quotient iteration, if it stays there.

    ``found`` holds the eigenvectors so far as columns; the result is
    orthogonal to them, also where eigenvalues are equal.
    """
    shift, vector = (low + high) / 2, np.random.default_rng(len(found.T)).standard_normal(len(matrix))
    settled = False
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + error) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if settled:  # one step beyond the bound on the error gives the last digits
            return (value, vector) if low - error <= value <= high + error else None
        settled = np.linalg.norm(matrix @ vector - value * vector) <= error
        if step > 1:  # the first steps keep the shift, to turn towards the right vector
            shift = value
    return None


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues in falling order, and their eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out, so there may be
    fewer than ``most``.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    error = 8 * len(matrix) * np.finfo(float).eps * bound
    counts = {-bound - error: len(matrix), bound + error: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(matrix, shift)
        return counts[shift]

    values, vectors = [], np.empty((len(matrix), 0))
    while len(values) < min(most, above(error)):
        k = len(values) + 1
        low = max(s for s, n in counts.items() if n >= k)
        high = min(s for s, n in counts.items() if n < k)
        pair = None
        while pair is None:
            alone = above(low) == k and above(high) == k - 1
            if alone or high - low <= error:
                pair = _refine(matrix, low, high, vectors, error)
                if pair is None and high - low <= error / 4:
                    raise ArithmeticError(f"eigenvalue {k} does not converge")
            if pair is None:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= k else (low, middle)
        value, vector = pair
        if not above(value - 2 * error) >= k > above(value + 2 * error):
            raise ArithmeticError(f"eigenvalue {k} is not the one of that number")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector holds finite numbers only."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", finite))


def _steps(column: pa.Array) -> np.ndarray:
    """A block of vectors as whole numbers, one row each."""
    lengths = pc.unique(pc.list_value_length(column)).to_pylist()
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths: {sorted(lengths)}")
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(STEPS_PER_UNIT * values).astype(np.int64) + OFFSET).reshape(len(column), -1)


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``measure`` makes of each block of them.

    Every task sends one number per position; Spark adds them up, so that the
    driver gets as many numbers as one block gives.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = measure(_steps(batch.column(1)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"at": np.arange(len(total), dtype=np.int64), "value": total})

    found = rows.mapInArrow(work, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(found.collect())])


def _covariance(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance, with divisor n, of what ``centred`` makes of the rows.

    Its mean should be near zero; what is left of it is taken out here.
    """

    def measure(steps: np.ndarray) -> np.ndarray:
        values = np.column_stack([np.ones(len(steps)), centred(steps)])
        return (values.T @ values).ravel()

    total = _total(rows, measure, "double")
    moments = total.reshape(int(len(total) ** 0.5), -1)
    mean = moments[0, 1:] / moments[0, 0]
    return moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The leading components of all rows of ``usable``, in two passes over them.

    The covariance matrix is the largest thing on the driver: the square of a
    vector's length, whatever the number of vectors.
    """
    total = _total(rows, lambda steps: np.append(steps.sum(axis=0), len(steps)), "long")
    if not len(total):
        return Whitening(0, np.empty(0, np.int64), np.empty(0), np.empty((0, 0)), 0.0)
    n, sums = int(total[-1]), total[:-1]
    centre = np.rint(sums / n).astype(np.int64)
    covariance = _covariance(rows, lambda steps: (steps - centre).astype(np.float64))
    return Whitening(n, sums, *leading_eigenpairs(covariance, components), float(covariance.trace()))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at most in any entry."""
    if not len(model.values):
        return 0.0
    return float(np.abs(_covariance(rows, model.project) - np.eye(len(model.values))).max())


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``component`` (from 1), ``whitened`` and ``deviation`` of every row of ``usable``.

    ``deviation`` is the squared distance from the mean times the square of
    ``n``, a whole number.
    """
    n, centre = model.n, model.centre
    rest = model.sums - n * centre
    constant = sum(int(r) ** 2 for r in rest)
    kind = rows.schema["id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            steps = _steps(batch.column(1))
            gaps, k = steps - centre, len(model.values)
            squares, along = (gaps ** 2).sum(axis=1), gaps @ rest
            deviations = [n * n * a - 2 * n * b + constant for a, b in zip(squares.tolist(), along.tolist())]
            each = np.repeat(np.arange(len(batch)), k)
            yield pa.record_batch([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(model.project(steps).ravel()),
                pa.array(deviations, pa.decimal128(38, 0)).take(pa.array(each)),
            ], ["id", "component", "whitened", "deviation"])

    return rows.mapInArrow(work, f"id {kind}, component int, whitened double, deviation decimal(38,0)")


def whiten_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                      components: int = COMPONENTS) -> DataFrame:
    """Whitened values of every vector along the leading components.

    One row per input row and component: the id column, ``component`` (1 has
    the greatest variance), ``n``, ``deviation``, ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error``.  Rows
    whose vector is null or holds null, NaN or infinite entries are left out;
    a null id and repeated rows are kept like any other.  Components without
    variance cannot be whitened and have no rows, so equal vectors, or an
    empty table, give none.  Vectors of different lengths raise an error.
    """
    rows = usable(vectors, id_column, vector_column)
    model = fit(rows, components)
    shares = [float(value / model.trace) for value in model.values]
    explained = F.element_at(F.array(*map(F.lit, shares)), F.col("component")) if shares else F.lit(0.0)
    return whiten(rows, model).select(
        F.col("id").alias(id_column), "component", F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", explained.alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"))
