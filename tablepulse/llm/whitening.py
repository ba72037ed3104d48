"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The leading principal components come from products with the centred vectors
alone, never from a full covariance matrix.  A few random directions start the
process; each step maps them through all rows (``X v``), makes the result
orthogonal to every earlier one, maps it back (``X'u``), and makes that
orthogonal to every earlier direction.  The singular vectors of the small
matrix between the two bases are the components, and its singular values their
deviations.  As many directions go through a step as components are wanted, so
equal variances are told apart.

Left vectors are as long as the table.  They are never stored: each one is the
rows' product with a short vector of coefficients, which is all that the
session keeps.  Both products are sums over rows, added up by every task for
itself and then by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.llm.components import ensure_checkpoint_dir

#: A component is final once what it lacks to be a singular vector is below this share of all variation.
TOLERANCE = 1e-13
#: Directions whose image is smaller than this share of the largest one are rounding errors.
NOISE = 1e-12
#: Tasks that add up what the tasks over the rows have found.
SUMMING_TASKS = 16


@dataclass(frozen=True)
class Whitening:
    """Principal axes (one per column) of ``count`` distinct vectors with the given sums, and each axis' variance.

    ``explained`` is each axis' share of the whole variance; ``identity_error``
    the largest entry by which the whitened vectors' covariance misses the identity.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part(vectors)`` over all batches of rows: within each task, then within ``SUMMING_TASKS``, then here."""

    def summed(part: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(part(_matrix(batch.column(0))).ravel() for batch in batches if batch.num_rows)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(total)], pa.array(total))], ["total"])

        return add

    schema = f"total array<{kind}>"
    per_task = rows.mapInArrow(summed(part), schema).repartition(SUMMING_TASKS)
    return _matrix(per_task.mapInArrow(summed(lambda x: x.sum(axis=0)), schema).toArrow()["total"].combine_chunks()).sum(axis=0)


def _orthonormal(block: np.ndarray, basis: np.ndarray, least: float) -> np.ndarray:
    """Orthonormal directions of ``block`` outside ``basis``, without those shorter than ``least``."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left, lengths, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, lengths > least]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def _leading_axes(rows: DataFrame, mean: np.ndarray, spread: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors of the centred rows (one per column) and their singular values.

    ``spread`` is the root of the sum of all squared centred entries.
    """
    size = len(mean)
    # Right vectors v; of each left vector u its coefficients (u = X c) and its way back (X'u).
    right, known, back = np.zeros((3, size, 0))
    block = _orthonormal(np.random.default_rng(11).normal(size=(size, min(wanted, size))), right, 0)
    while True:
        right = np.hstack([right, block])
        # X v without what earlier left vectors hold of it, scaled to unit length.
        ask = block - known @ (back.T @ block)
        inner = _total(rows, lambda x: _inner(x - mean, ask, known)).reshape(-1, ask.shape[1])
        ask, inner = ask - known @ inner[ask.shape[1] :], inner[: ask.shape[1]] - inner[ask.shape[1] :].T @ inner[ask.shape[1] :]
        lengths, turn = np.linalg.eigh(inner)
        ask = ask @ (turn / np.sqrt(np.maximum(lengths, max(1e-15 * lengths[-1], (NOISE * spread) ** 2))))
        # X'u, with the same correction once more, as the first one was only as good as its rounding.
        inner = _total(rows, lambda x: np.vstack([_inner(x - mean, ask, known), _back(x - mean, ask)])).reshape(-1, ask.shape[1])
        inner, held, pull = np.split(inner, [ask.shape[1], ask.shape[1] + known.shape[1]])
        ask, pull = ask - known @ held, pull - back @ held
        lengths, turn = np.linalg.eigh(inner - held.T @ held)
        turn = turn[:, lengths > 0.01] / np.sqrt(lengths[lengths > 0.01])
        known, back = np.hstack([known, ask @ turn]), np.hstack([back, pull @ turn])
        # The small matrix U'XV holds all that both bases know of X.
        left, values, turned = np.linalg.svd(back.T @ right, full_matrices=False)
        found = np.flatnonzero(values[:wanted] > NOISE * spread)
        axes = right @ turned[found].T
        missing = np.linalg.norm(back @ left[:, found] - axes * values[found], axis=0)
        block = _orthonormal(pull @ turn, right, NOISE * spread)
        if not block.shape[1] or (len(found) == min(wanted, size) and missing.max() <= TOLERANCE * spread):
            return axes, values[found]


def _inner(x: np.ndarray, ask: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Inner products of the images of ``ask`` with themselves and with those of ``known``."""
    images = x @ np.hstack([ask, known])
    return images.T @ images[:, : ask.shape[1]]


def _back(x: np.ndarray, ask: np.ndarray) -> np.ndarray:
    return x.T @ (x @ ask)


def _grid(vectors: DataFrame, id_col: str, vector_col: str, steps: int) -> DataFrame:
    """``(id, x)``: every sound vector in whole steps of ``1 / steps``."""
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("v")).where(sound)
    return rows.select("id", F.transform("v", lambda c: F.floor(c * steps)).alias("x"))


def fit_whitening(grid: DataFrame, components: int = 4) -> Whitening:
    """Axes of the distinct vectors of ``grid(x)``, whole numbers and equally many of them each.

    The distinct vectors are written to the checkpoint folder once, as every
    step reads them.  Axes without variance are left out.
    """
    ensure_checkpoint_dir(grid.sparkSession)
    rows = grid.select("x").distinct().checkpoint()
    exact = _total(rows, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    sums, count = exact[:-1], int(exact[-1])
    mean = sums / count
    spread = float(_total(rows, lambda x: ((x - mean) ** 2).sum(keepdims=True))[0])
    if not spread:
        return Whitening(count, sums, np.zeros((len(mean), 0)), np.zeros(0), np.zeros(0), 0.0)
    axes, values = _leading_axes(rows, mean, spread**0.5, components)
    variances = values**2 / count

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ (axes / np.sqrt(variances))
        return np.vstack([white.sum(axis=0), white.T @ white])

    first, *second = _total(rows, moments).reshape(-1, len(values)) / count
    error = np.abs(np.array(second) - np.outer(first, first) - np.eye(len(values))).max()
    return Whitening(count, sums, axes, variances, variances / (spread / count), float(error))


def _deviations(x: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """Exact sum of ``(count * x - sums) ** 2`` of each row, in 64 bits where they suffice."""
    largest = float(np.abs(x * float(count) - sums).max())
    if largest**2 * len(sums) < 2**62:
        exact = pa.array(((x * count - sums) ** 2).sum(axis=1))
    else:
        exact = pa.array([str(total) for total in ((x.astype(object) * count - sums.astype(object)) ** 2).sum(axis=1)])
    return exact.cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(<id_col>, component, n, deviation, whitened, explained, identity_error)``: each vector along each leading component.

    Entries are first rounded down to whole steps of ``1 / steps``; vectors that
    are then equal count once in the fit, ``n`` in all.  ``component`` counts
    from 1 by falling variance; ``whitened`` is the centred vector along it in
    standard deviations and ``deviation`` its exact squared distance from the
    mean in steps, times ``n`` squared.

    Vectors that are NULL, empty, or hold a NULL or non-finite entry give no
    rows, nor do those of another length than the most common one (of two, the
    shorter).  Repeated rows and rows without an id are returned as they come.
    Fewer than ``components`` directions with variance give fewer rows, so a
    table of equal vectors gives none.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    grid = _grid(vectors, id_col, vector_col, steps)
    common = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    grid = grid.where(F.size("x") == common["size"])
    fit = fit_whitening(grid, components)
    mean, scaled, found = fit.sums / fit.count, fit.axes / np.sqrt(fit.variances), len(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not found:
                continue
            x = _matrix(batch.column(1))
            row, axis = np.divmod(np.arange(len(x) * found), found)
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(axis + 1, pa.int32()),
                pa.array(np.full(len(row), fit.count)),
                _deviations(x, fit.count, fit.sums).take(pa.array(row)),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(fit.explained[axis]),
                pa.array(np.full(len(row), fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(project, schema)
