"""Linear mixed models with random slopes per group, fitted by restricted maximum likelihood.

The model is ``y = X b + Z u_g + e`` with ``u_g ~ N(0, s2 L L')`` and ``e ~ N(0, s2)``, where ``Z`` holds some
columns of ``X``. A group's likelihood needs only its cross-products, so the rows are read once and become one
row of sums a group. Each step of the search sends a few trial values of ``L`` to these rows; what comes back
is their total over all groups, whose size depends on the number of terms alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixwright.session import cut_lineage


class MixedFit(NamedTuple):
    """``beta``: fixed effects, NaN for a term that the terms before it explain. ``covariance``: of the random
    slopes. ``variance``: of the residuals. ``slopes``: (grp, term, beta). ``deviance``: minus twice the restricted
    log-likelihood, without its constant."""

    beta: np.ndarray
    covariance: np.ndarray
    variance: float
    slopes: DataFrame
    deviance: float


def cross_products(rows: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """(grp, n, moments): for each group, its rows and the sums of products of every two of ``cols``."""
    sums = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(cols) for b in cols[i:]]
    return rows.groupBy(F.col(group).cast("string").alias("grp")).agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("moments"))


def _matrices(moments: pa.Array, k: int) -> np.ndarray:
    """One symmetric matrix a group."""
    flat = moments.flatten().to_numpy(zero_copy_only=False).reshape(len(moments), -1)
    out = np.empty((len(flat), k, k))
    rows, cols = np.triu_indices(k)
    out[:, rows, cols] = out[:, cols, rows] = flat
    return out


def _random_part(m: np.ndarray, slopes: Sequence[int], root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``I + L'Z'ZL`` and ``L'Z'[X y]`` of each group."""
    inner = np.eye(len(slopes)) + root.T @ m[:, slopes][:, :, slopes] @ root
    return inner, root.T @ m[:, slopes]


def _totals(groups: DataFrame, k: int, slopes: Sequence[int], roots: Sequence[np.ndarray]) -> list[tuple[float, np.ndarray]]:
    """For each trial ``L``, over all groups: the log-determinant and the cross-products weighted by inverse variance."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(roots), k * k + 1))
        for batch in batches:
            m = _matrices(batch.column(0), k)
            for i, root in enumerate(roots):
                inner, outer = _random_part(m, slopes, root)
                weighted = m - outer.transpose(0, 2, 1) @ np.linalg.solve(inner, outer)
                sums[i] += [np.linalg.slogdet(inner)[1].sum(), *weighted.sum(axis=0).ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["at", "value"])

    found = groups.select("moments").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros(len(roots) * (k * k + 1))
    for r in found:
        sums[r["at"]] = r["value"]
    return [(line[0], line[1:].reshape(k, k)) for line in sums.reshape(len(roots), -1)]


def independent_columns(products: np.ndarray, tolerance: float = 1e-9) -> list[int]:
    """The columns that those before them don't explain, found from their cross-products."""
    kept: list[int] = []
    for i in range(len(products)):
        rest = products[i, i]
        if kept:
            rest -= products[i, kept] @ np.linalg.solve(products[np.ix_(kept, kept)], products[kept, i])
        if rest > tolerance * products[i, i]:
            kept.append(i)
    return kept


def fit_mixed(rows: DataFrame, group: str, terms: Sequence[str], target: str, random: Sequence[str], steps: int = 100) -> MixedFit:
    """Fits ``target`` on ``terms`` with a slope of its own in each ``group`` for the terms in ``random``.

    Rows must have no nulls. Newton steps use differences between nearby trial values, all evaluated in one
    pass over the groups. Raises ``RuntimeError`` when the search has not converged after ``steps``.
    """
    slopes, k, q = [list(terms).index(t) for t in random], len(terms) + 1, len(random)
    groups = cut_lineage(cross_products(rows, group, [*terms, target]))
    n = groups.agg(F.sum("n")).collect()[0][0] or 0
    kept = independent_columns(_totals(groups, k, slopes, [np.zeros((q, q))])[0][1][:-1, :-1])
    free = n - len(kept)
    if free <= 0 or not kept:
        raise ValueError(f"{n} rows are too few for {len(kept)} terms")
    lower = np.tril_indices(q)

    def root(theta: np.ndarray) -> np.ndarray:
        out = np.zeros((q, q))
        out[lower] = theta
        return out

    def solved(total: tuple[float, np.ndarray]) -> tuple[float, np.ndarray, float]:
        products, toward = total[1][np.ix_(kept, kept)], total[1][kept, -1]
        beta = np.linalg.solve(products, toward)
        variance = max(total[1][-1, -1] - toward @ beta, np.finfo(float).tiny) / free
        return free * np.log(variance) + total[0] + np.linalg.slogdet(products)[1], beta, variance

    def deviances(points: Sequence[np.ndarray]) -> np.ndarray:
        return np.array([solved(t)[0] for t in _totals(groups, k, slopes, [root(p) for p in points])])

    theta = np.eye(q)[lower]
    size, pairs = len(theta), list(combinations(range(len(theta)), 2))
    for _ in range(steps):
        h = np.diag(1e-3 * np.maximum(np.abs(theta), 1e-2))
        near = [s * h[i] for i in range(size) for s in (1, -1)] + [s * (h[i] + h[j]) for i, j in pairs for s in (1, -1)]
        here, *around = deviances([theta, *(theta + d for d in near)])
        up, down = np.array(around[0:2 * size:2]), np.array(around[1:2 * size:2])
        width = np.diag(h)
        slope, curve = (up - down) / (2 * width), np.diag((up - 2 * here + down) / width**2)
        for at, (i, j) in enumerate(pairs):
            both = around[2 * size + 2 * at] + around[2 * size + 2 * at + 1]
            curve[i, j] = curve[j, i] = (both - up[i] - down[i] - up[j] - down[j] + 2 * here) / (2 * width[i] * width[j])
        values, vectors = np.linalg.eigh(curve)
        along = vectors.T @ slope
        step = -vectors @ (along / np.maximum(np.abs(values), 1e-6))
        if np.abs(slope @ step) < 1e-7 + 1e-12 * abs(here):
            break
        trials = [theta + step * 0.5**i for i in range(12)]
        reached = deviances(trials)
        if not reached.min() < here:
            break  # what is left to gain is below rounding
        theta = trials[int(reached.argmin())]
    else:
        raise RuntimeError(f"the mixed model did not converge in {steps} steps")

    final = root(theta)
    deviance, found, variance = solved(_totals(groups, k, slopes, [final])[0])
    beta = np.full(len(terms), np.nan)
    beta[kept] = found
    residual = np.append(-np.nan_to_num(beta), 1.0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inner, outer = _random_part(_matrices(batch.column(1), k), slopes, final)
            u = np.linalg.solve(inner, (outer @ residual)[..., None])[..., 0] @ final.T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(u)), q))),
                                              pa.array(list(random) * len(u), pa.string()), pa.array(u.ravel())], names=["grp", "term", "beta"])

    slopes_found = groups.select("grp", "moments").mapInArrow(predict, "grp string, term string, beta double")
    return MixedFit(beta, variance * final @ final.T, float(variance), slopes_found, float(deviance))
