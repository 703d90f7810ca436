"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

``X`` holds every distinct vector once, less the mean.  Starting from a random
direction, products with ``X`` and its transpose, each summed over all
executors, give orthonormal directions in which ``X`` is a small bidiagonal
matrix.  That matrix's singular values and vectors are the deviations and
principal components.

A left vector is as long as the table, so it is never stored: each one is
``X p`` for a short ``p``, which is kept instead.  One pass over the vectors
computes ``X p`` block by block and multiplies it by the transpose at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.operators.iteration import written
from graphlens.session import run_dir

#: Tasks of a pass, at most: each sends one short vector to the driver.
PASS_TASKS = 4096
#: Deviations below this share of the largest count as none.
TINY = 1e-10


@dataclass
class Whitening:
    """Principal components of ``n`` distinct vectors with entries in steps of ``1 / steps``."""

    steps: int
    n: int
    sums: np.ndarray
    #: One column for each component, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    #: Share of each component in the variance of all dimensions.
    explained: np.ndarray
    #: Largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float


def _whole_steps(vectors: pa.Array, steps: int, width: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with complete, finite vectors, and these in whole steps; one pair for each width."""
    widths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for w in np.unique(widths[widths > 0]) if width is None else [width]:
        rows = np.flatnonzero(widths == w)
        entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, w)
        finite = np.isfinite(entries).all(axis=1)
        yield rows[finite], np.floor(np.clip(entries[finite] * steps, -2.0**53, 2.0**53)).astype(np.int64)


def _distinct_blocks(vectors: DataFrame, steps: int, folder: str) -> DataFrame:
    """``(width, n, data)``: all distinct vectors, many in a row as the bytes of 64-bit numbers."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, whole in _whole_steps(batch.column(0), steps):
                size = whole.shape[1] * 8
                rows = pa.Array.from_buffers(pa.binary(size), len(whole), [None, pa.py_buffer(np.ascontiguousarray(whole))])
                yield pa.RecordBatch.from_arrays([rows.cast(pa.binary())], ["x"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.column(0).take(pa.array(np.flatnonzero(sizes == size))).to_pylist()
                yield pa.RecordBatch.from_pylist([{"width": int(size) // 8, "n": len(rows), "data": b"".join(rows)}],
                                                 pa.schema([("width", pa.int32()), ("n", pa.int64()), ("data", pa.binary())]))
    return written(vectors.mapInArrow(keys, "x binary").distinct().mapInArrow(blocks, "width int, n long, data binary"), folder)


def _total(blocks: DataFrame, width: int, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of a short vector over all blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column(0):
                part = of_block(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["total"])
    return np.sum([r.total for r in blocks.select("data").coalesce(PASS_TASKS).mapInArrow(run, f"total array<{kind}>").collect()], axis=0)


def bidiagonal_svd(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int, variance: float, wanted: int,
                   seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors and singular values of ``X``, largest first.

    ``product`` maps ``p`` to the transpose of ``X`` times ``X p``, and the
    squared length of ``X p``.  ``variance`` is the sum of all squared singular
    values.  The search ends when the ``wanted`` largest are exact and what is left of
    ``variance`` leaves no room for another as large.
    """
    draw, largest = np.random.default_rng(seed), np.sqrt(variance)
    right, left, images = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))
    diagonal, above = [], []
    v, beta = np.zeros(width), 0.0
    while len(right) < width:
        if not v.any():  # nothing leads on from here: start again at right angles to all directions so far
            v, beta = draw.standard_normal(width), 0.0
            for _ in range(2):
                v -= right.T @ (right @ v)
            v /= np.linalg.norm(v)
        right = np.vstack([right, v])
        p = v - beta * left[-1] if beta else v
        image, square = product(p)
        along = left @ image  # full reorthogonalisation of the left vector
        p, image, square = p - left.T @ along, image - images.T @ along, square - along @ along
        alpha = np.sqrt(max(square, 0.0))
        if alpha > TINY * largest:
            p, image = p / alpha, image / alpha
            v = image - alpha * v
            for _ in range(2):  # and of the next right one
                v -= right.T @ (right @ v)
        else:
            alpha, p, image, v = 0.0, np.zeros(width), np.zeros(width), np.zeros(width)
        left, images = np.vstack([left, p]), np.vstack([images, image])
        diagonal.append(alpha)
        length = np.linalg.norm(v)
        v, beta = (v / length, length) if length > TINY * largest else (np.zeros(width), 0.0)
        u, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        above.append(beta)
        off = np.abs(beta * u[-1, :wanted]).max()
        if len(right) >= wanted and off <= np.finfo(float).eps * largest and variance - values @ values < values[wanted - 1] ** 2:
            break
    return right.T @ turned.T, values


def fit_whitening(vectors: DataFrame, steps: int = 64, wanted: int = 16) -> Whitening | None:
    """Fit the ``wanted`` largest components to the single column of ``vectors``.

    Entries are rounded down to whole ``1 / steps``.  Null vectors and those with null or non-finite
    entries are left out, and of equal vectors all but one.  Vectors should
    have one width; of several, the commonest counts.  Without vectors there is no model; without variance it
    has no components.
    """
    blocks = _distinct_blocks(vectors, steps, f"{run_dir(vectors.sparkSession, 'whitening')}/blocks")
    common = blocks.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "width").first()
    if common is None:
        return None
    width, n = common.width, common.n
    blocks = blocks.where(F.col("width") == width)
    sums = _total(blocks, width, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    variance = float(_total(blocks, width, lambda x: np.array([np.square(x - mean).sum()]))[0])

    def product(p: np.ndarray) -> tuple[np.ndarray, float]:
        def of_block(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            along = centred @ p
            return np.append(along @ centred, along @ along)
        total = _total(blocks, width, of_block)
        return total[:-1], float(total[-1])
    wanted = min(wanted, width)
    components, values = bidiagonal_svd(product, width, variance, wanted) if variance else (np.zeros((width, 0)), np.zeros(0))
    kept = np.flatnonzero(values[:wanted] > TINY * np.sqrt(variance))
    components, squares = components[:, kept], values[kept] ** 2
    scaled = components / np.sqrt(squares / n)
    error = 0.0
    if len(kept):
        def covariance(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ scaled
            return (white.T @ white).ravel()
        error = float(np.abs(_total(blocks, width, covariance).reshape(len(kept), -1) / n - np.eye(len(kept))).max())
    return Whitening(steps, n, sums, components, squares / n, squares / variance if variance else squares, error)


def whiten(model: Whitening) -> Callable[[Column], Column]:
    """A column function from vectors to ``deviation`` and the ``whitened`` values of all components.

    ``deviation`` is the squared distance to the mean, in steps and times the
    squared number of distinct vectors: a whole number, null beyond 64 bits.
    Vectors that ``fit_whitening`` leaves out give null.
    """
    mean, scaled = model.sums / model.n, model.components / np.sqrt(model.variances)

    def run(vectors: pa.Array) -> pa.Array:
        rows, whole = next(_whole_steps(vectors, model.steps, len(mean)))
        apart = model.n * whole - model.sums
        fits = np.square(apart.astype(float)).sum(axis=1) < 2.0**63
        white = (whole - mean) @ scaled
        values = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1], white.ravel())
        found = pa.StructArray.from_arrays([pa.array(np.square(apart).sum(axis=1), mask=~fits), values], ["deviation", "whitened"])
        place = np.full(len(vectors), -1)
        place[rows] = np.arange(len(rows))
        return found.take(pa.array(place, mask=place < 0))
    return F.arrow_udf(run, "deviation long, whitened array<double>")
