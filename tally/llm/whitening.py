"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have uncorrelated entries of variance 1.  The directions come from the triangular
factor R of the centred vectors.  A pass over the data adds up their Gram matrix, its Cholesky factor
turns them into nearly orthonormal columns by a triangular solve, and the next pass
starts from those, until the columns are orthonormal up to a factor that is easily
computed.  The product of the factors is R, and its singular value decomposition gives the components.
Unlike the Gram matrix alone, this keeps directions of very small variance accurate.  The first
factors are shifted by a trifle, so that the Cholesky step also works for columns that depend on each other.

Only sums of the size of the squared dimension leave the tasks.  Vectors are first rounded down to
steps of 1/``grid``, which makes their sums and deviations exact integers, whatever the order of the rows.

Vectors that are null or empty, or hold a null, a non-finite entry or one beyond 2**40 steps, are left out, and so
are those whose length is not the most frequent one (of several, the longest).  Repeated rows each count.
Directions without variance give no component, so equal vectors, or none, give an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.batches import quoted, slices

LARGEST_STEP = 2.0**40
#: Variance, as a share of that of an orthonormal column, below which a direction counts as empty.
EMPTY = 1e-8
#: Columns whose variances lie within this factor of 1 need no further pass.
NEARLY_ORTHONORMAL = 4.0


def _grid_rows(vectors: pa.Array, grid: int, size: int | None = None) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """For each length (or ``size`` alone): places of the complete vectors, and their entries in steps as a matrix."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for n in [size] if size is not None else np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == n)
        entries = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        steps = np.floor(entries.reshape(len(places), int(n)) * grid)
        with np.errstate(invalid="ignore"):
            complete = (np.abs(steps) < LARGEST_STEP).all(axis=1)
        yield places[complete], steps[complete]


def _added_up(df: DataFrame, vector: str, start: Callable[[], Callable[[pa.Array], Iterable[tuple[int, np.ndarray]]]], kind: T.DataType) -> dict[int, np.ndarray]:
    """Sum up, by key, the arrays that a function returns for slices of the vectors.  Keys and arrays must be few."""

    def run(batches):
        totals, work = {}, start()
        for part in slices(batches):
            for key, values in work(part.column(0)):
                totals[key] = totals[key] + values if key in totals else values
        if totals:
            yield pa.RecordBatch.from_pydict({"key": list(totals), "sums": [x.ravel() for x in totals.values()]})

    parts = df.select(quoted(vector)).mapInArrow(run, T.StructType([T.StructField("key", T.LongType()), T.StructField("sums", T.ArrayType(kind))]))
    sums = parts.select("key", F.posexplode("sums").alias("at", "x")).groupBy("key", "at").agg(F.sum("x").alias("x"))
    found: dict[int, dict[int, float]] = {}
    for row in sums.collect():
        found.setdefault(row["key"], {})[row["at"]] = row["x"]
    return {key: np.array([x[i] for i in range(len(x))]) for key, x in found.items()}


@dataclass(frozen=True)
class Whitening:
    """Components of a set of vectors, by falling variance.

    ``centre`` is the mean in whole steps and ``rest`` what the sum of all vectors has beyond ``n`` times that.
    """

    grid: int
    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.centre) - self.rest / self.n

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.directions / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Squared distance of ``n`` times each vector from the sum of all, exactly; None beyond 64 bits."""
        near = (steps - self.centre).astype(np.int64)
        if np.abs(near).max(initial=0) >= 1 << 20 or self.n >= 1 << 30:
            near = near.astype(object)
        squares, products = (near * near).sum(axis=1), (near * self.rest.astype(np.int64)).sum(axis=1)
        n, rest = self.n, sum(int(x) ** 2 for x in self.rest)
        exact = (n * n * int(a) - 2 * n * int(b) + rest for a, b in zip(squares, products, strict=True))
        return [x if x < 1 << 63 else None for x in exact]


def fit_whitening(df: DataFrame, vector: str, grid: int = 64, components: int | None = None) -> Whitening | None:
    """Find the first ``components`` (default: all) of the vectors of a column; None if there is no vector."""

    def sums():
        return lambda column: ((rows.shape[1], np.append(rows.sum(axis=0), len(rows)).astype(np.int64)) for at, rows in _grid_rows(column, grid) if len(at))

    by_length = _added_up(df, vector, sums, T.LongType())
    if not by_length:
        return None
    size = max(by_length, key=lambda d: (by_length[d][-1], d))
    *total, n = (int(x) for x in by_length[size])
    centre = [(2 * s + n) // (2 * n) for s in total]
    rest = np.array([s - n * c for s, c in zip(total, centre, strict=True)], dtype=np.float64)
    blank = Whitening(grid, n, np.array(centre, dtype=np.float64), rest, np.eye(size), np.ones(size), 0.0)

    def gram(change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def products(column):
            for _, rows in _grid_rows(column, grid, size):
                columns = change(rows)
                yield 0, columns.T @ columns

        found = _added_up(df, vector, lambda: products, T.DoubleType())[0]
        return found.reshape(int(len(found) ** 0.5), -1) / n

    upper, trace = np.eye(size), 0.0
    for passes in itertools.count():
        solve = np.linalg.inv(upper)
        spread = gram(lambda rows, solve=solve: blank.centred(rows) @ solve)
        if not passes:
            trace = np.trace(spread)
        if trace == 0:
            return Whitening(grid, n, blank.centre, rest, np.empty((size, 0)), np.empty(0), 0.0)
        values, axes = np.linalg.eigh(spread)
        filled = values > EMPTY * values[-1]
        if passes and values[-1] <= NEARLY_ORTHONORMAL * values[filled][0]:
            break
        shift = 11 * size * (size + 1) * np.finfo(float).eps * np.trace(spread)
        upper = np.linalg.cholesky(spread + shift * np.eye(size)).T @ upper
    root = np.sqrt(np.where(filled, values, 0.0))[:, None] * axes.T
    _, lengths, directions = np.linalg.svd(root @ upper)
    count = min(int(filled.sum()), components or size)
    model = Whitening(grid, n, blank.centre, rest, directions[:count].T, lengths[:count] ** 2, float(trace))
    error = float(np.abs(gram(model.whitened) - np.eye(count)).max())
    return Whitening(**{**vars(model), "identity_error": error})


def whiten(df: DataFrame, vector: str, model: Whitening | None, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every complete vector, its ``deviation`` and its ``whitened`` entries.

    A kept column that is named like a result gives way.
    """
    results = T.StructType([T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    keep = [c for c in keep if c not in results.fieldNames()]
    schema = T.StructType([df.schema[c] for c in keep] + results.fields)

    def run(batches):
        for part in slices(batches):
            for at, rows in _grid_rows(part.column(part.num_columns - 1), model.grid, len(model.centre)):
                made = model.whitened(rows)
                ends = pa.array(np.arange(len(at) + 1) * made.shape[1], type=pa.int32())
                columns = [pa.array(model.deviations(rows), type=pa.int64()), pa.ListArray.from_arrays(ends, pa.array(made.ravel()))]
                kept = part.take(pa.array(at)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, *columns], names=[*keep, *results.fieldNames()])

    if model is None:
        return df.sparkSession.createDataFrame([], schema)
    return df.select(*(F.col(quoted(c)) for c in keep), F.col(quoted(vector)).alias("__vector")).mapInArrow(run, schema)
