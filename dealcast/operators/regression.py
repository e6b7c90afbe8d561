"""Least squares with several predictors from second moments.

One pass over the rows gives every group's means and covariances, whatever its size; what remains is a small linear
system per group. Predictors are compared on the scale of their own spread, so a price in the tens of thousands and a
sequence number don't disturb the decision whether the rows determine a fit.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SINGULAR = 1e-10


def moments(xs: list[str], y: str) -> Column:
    """An aggregate: the rows' number, the means of ``y`` and ``xs``, and the covariances among them, upper triangle by row. A
    constant column has no variance at all, without rounding errors."""
    columns = [y, *xs]
    spread = [F.when(F.min(a) < F.max(a), F.var_pop(a)).otherwise(0.0) if a == b else F.covar_pop(a, b)
              for a, b in combinations_with_replacement(columns, 2)]
    return F.array(F.count(F.lit(1)).cast("double"), *[F.avg(c) for c in columns], *spread)


def unpack(values, k: int):
    """(n, means, covariances) of the label, at 0, and ``k`` predictors."""
    values = np.array([np.nan if v is None else v for v in values], dtype=float)
    cov = np.zeros((k + 1, k + 1))
    cov[np.triu_indices(k + 1)] = values[k + 2 :]
    return values[0], values[1 : k + 2], cov + np.triu(cov, 1).T


def determined(cov: np.ndarray) -> bool:
    """Whether no predictor is a combination of the others (and the intercept)."""
    spread = np.sqrt(np.diag(cov))
    if not len(cov) or (spread > 0).all():
        return not len(cov) or np.linalg.eigvalsh(cov / np.outer(spread, spread))[0] > SINGULAR
    return False


def least_squares(means: np.ndarray, cov: np.ndarray) -> np.ndarray | None:
    """Intercept and coefficients, or None where the rows don't determine them."""
    if not determined(cov[1:, 1:]):
        return None
    scale = np.sqrt(np.diag(cov)[1:])
    b = np.linalg.solve(cov[1:, 1:] / np.outer(scale, scale), cov[0, 1:] / scale) / scale
    return np.array([means[0] - b @ means[1:], *b])


def r_squared(fit: np.ndarray | None, means: np.ndarray, cov: np.ndarray) -> float | None:
    """R2 of any fit on the rows that the moments describe; None for a constant label."""
    if fit is None or not cov[0, 0] > 0:
        return None
    b = fit[1:]
    bias = means[0] - fit[0] - b @ means[1:]
    return float(1 - (cov[0, 0] - 2 * b @ cov[0, 1:] + b @ cov[1:, 1:] @ b + bias**2) / cov[0, 0])


def grouped_fits(rows: DataFrame, by: str, xs: list[str], y: str) -> DataFrame:
    """Per value of ``by``: ``n``, ``fit`` (intercept, then coefficients), its ``r2``, and ``r2_pooled``, the R2 that one fit over
    all rows reaches on the group's rows. ``by`` must not be null."""
    sums = rows.rollup(by).agg(moments(xs, y).alias("m")).checkpoint()
    total = sums.filter(F.col(by).isNull()).first()
    n, means, cov = unpack(total["m"], len(xs)) if total else (0, None, None)
    pooled = least_squares(means, cov) if n else None

    @F.arrow_udf("struct<fit: array<double>, r2: double, r2_pooled: double>")
    def solve(groups: pa.Array) -> pa.Array:
        out = []
        for values in groups.to_pylist():
            _, means, cov = unpack(values, len(xs))
            fit = least_squares(means, cov)
            out.append({"fit": None if fit is None else fit.tolist(), "r2": r_squared(fit, means, cov), "r2_pooled": r_squared(pooled, means, cov)})
        return pa.array(out, pa.struct([("fit", pa.list_(pa.float64())), ("r2", pa.float64()), ("r2_pooled", pa.float64())]))

    groups = sums.filter(F.col(by).isNotNull())
    return groups.select(by, F.col("m")[0].cast("long").alias("n"), solve("m").alias("s")).select(by, "n", "s.*")


def lasso(means: np.ndarray, cov: np.ndarray, alpha: float, tolerance: float = 1e-13) -> np.ndarray | None:
    """Intercept and coefficients that minimise half the mean squared error plus ``alpha`` times the sum of absolute
    coefficients, by coordinate descent on the covariances; None where several fits reach the minimum."""
    c, cxx = cov[0, 1:], cov[1:, 1:]
    if alpha == 0:
        return least_squares(means, cov)
    b = np.zeros(len(c))
    spread = np.sqrt(np.diag(cxx))
    moved = np.inf
    while moved > tolerance * (np.sqrt(cov[0, 0]) or 1.0):
        moved = 0.0
        for j in np.flatnonzero(spread):
            pull = c[j] - cxx[j] @ b + cxx[j, j] * b[j]
            new = np.sign(pull) * (abs(pull) - alpha) / cxx[j, j] if abs(pull) > alpha else 0.0
            moved = max(moved, abs(new - b[j]) * spread[j])
            b[j] = new
    # Predictors at the limit of the penalty share the fit; if they depend on each other, weight can move between them.
    gradient = c - cxx @ b
    tied = np.abs(gradient) >= alpha * (1 - 1e-9)
    if not determined(cxx[np.ix_(tied, tied)]):
        shares = cxx[np.ix_(tied, tied)] / np.outer(spread[tied], spread[tied])
        values, vectors = np.linalg.eigh(shares)
        free = vectors[:, values <= SINGULAR] / spread[tied, None] * np.sign(gradient[tied])[:, None]
        resting = free[b[tied] == 0]
        if free.shape[1] > 1 or (resting >= 0).all() or (resting <= 0).all():
            return None
    return np.array([means[0] - b @ means[1:], *b])
