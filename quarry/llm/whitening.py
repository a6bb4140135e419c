"""Whitening of embeddings by a Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed. Products of X
with a vector, and of its transpose with the result, take turns and build two sets
of orthonormal vectors between which X is a small bidiagonal matrix. Its singular
value decomposition gives the components with the largest variance.

The long vectors of the left set have an entry for each row. They are never stored:
each is X times a short vector, so tasks make their entries again when needed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Directions with a smaller part of all variance than this, squared, count as constant.
CONSTANT = 1e-7


class Whitening(NamedTuple):
    """``n`` vectors' sums, total variance, and components (columns) with their standard deviations."""
    n: int
    sums: np.ndarray
    variance: float
    components: np.ndarray
    deviations: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened ``rows``: centred, projected on each component, divided by its deviation."""
        return (rows - self.sums / max(1, self.n)) @ self.components / self.deviations


def sound_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows of ``vectors`` whose ``column`` is whole: not null, without null, infinite or NaN entries.

    A vector shorter than the longest whole one lacks entries, so it goes too.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(F.col(column).isNotNull() & finite)
    width = whole.agg(F.max(F.size(column))).first()[0] or 0
    return whole.filter((F.size(column) == width) & (F.size(column) > 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(len(column), -1)


def _sum(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of rows. It gives an array of one size, whatever the number of rows."""
    def add(batches):
        total = sum(part(_matrix(x.column(0))) for x in batches if x.num_rows)
        if np.ndim(total):
            yield pa.record_batch({"at": np.arange(len(total)), "value": total})

    rows = vectors.select(column).mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value")).collect()
    return np.array([x for _, x in sorted(rows)])


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32, seed: int = 1) -> Whitening:
    """Components and deviations of ``vectors``, whose ``column`` holds whole vectors of one length.

    The vectors are read once for each step, so store them first. Steps go on until
    the components no longer change and what lies outside them is too little to hide
    another as large; with about equal variance everywhere that takes as many steps as
    dimensions. Constant directions have no component. An empty table, and one whose
    rows are all alike, give none.
    """
    sums = _sum(vectors, column, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(sums):
        return Whitening(0, sums, 0.0, np.zeros((0, 0)), np.zeros(0))
    sums, n = sums[:-1], int(sums[-1])
    mean, width = sums / n, len(sums)
    variance = float(_sum(vectors, column, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    random, small = np.random.default_rng(seed), CONSTANT * np.sqrt(variance)

    def orthogonal(x: np.ndarray, known: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - known @ (known.T @ x)
        return x

    # right vectors; short vectors whose products with X are the left ones; the transpose of X times these
    right, short, back = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    small_matrix = np.zeros((width, width))
    following, beta = random.standard_normal(width), 0.0
    following /= np.linalg.norm(following)
    for step in range(width if variance else 0):
        current = following
        ask = current - beta * short[:, -1] if step else current

        def products(x: np.ndarray, ask=ask, short=short) -> np.ndarray:
            x = (x - mean) / np.sqrt(n)
            long = x @ ask
            return np.concatenate([[long @ long], x.T @ long, (x @ short).T @ long])

        found = _sum(vectors, column, products)
        square, transposed, overlap = found[0], found[1:width + 1], found[width + 1:]
        alpha = np.sqrt(max(0.0, square - overlap @ overlap))
        if alpha <= small:
            alpha, own, own_back = 0.0, np.zeros(width), np.zeros(width)
        else:
            own, own_back = (ask - short @ overlap) / alpha, (transposed - back @ overlap) / alpha
        right, short, back = (np.column_stack(x) for x in ((right, current), (short, own), (back, own_back)))
        small_matrix[step, step] = alpha
        following = orthogonal(own_back - alpha * current, right)
        beta = float(np.linalg.norm(following))
        left, deviations, turned = np.linalg.svd(small_matrix[:step + 1, :step + 1])
        kept = min(components, step + 1)
        outside = variance - (small_matrix ** 2).sum()
        if beta * np.abs(left[-1, :kept]).max() <= 1e-14 * deviations[0] and kept == components and outside < deviations[kept - 1] ** 2 / 2:
            break
        if step + 1 == width:
            break
        if beta <= small:  # what these vectors reach is done; go on from elsewhere
            beta, following = 0.0, orthogonal(random.standard_normal(width), right)
        following = following / np.linalg.norm(following)
        small_matrix[step, step + 1] = beta
    else:
        return Whitening(n, sums, variance, np.zeros((width, 0)), np.zeros(0))
    kept = min(components, int((deviations > small).sum()))
    return Whitening(n, sums, variance, right @ turned[:kept].T, deviations[:kept])


def identity_error(vectors: DataFrame, model: Whitening, column: str = "vector") -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    size = len(model.deviations)
    if not size:
        return 0.0
    mean = _sum(vectors, column, lambda x: model.apply(x).sum(axis=0)) / model.n

    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x) - mean
        return (white.T @ white).ravel()

    return float(np.abs(_sum(vectors, column, products).reshape(size, size) / model.n - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``, an array with an entry for each component."""
    @F.pandas_udf("array<double>")
    def apply(x: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(x.to_numpy()))), dtype=object) if len(x) else x

    return vectors.withColumn("whitened", apply(F.col(column)))
