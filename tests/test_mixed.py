"""Mixed models against a direct restricted likelihood on dense matrices."""

from __future__ import annotations

import numpy as np
import pytest

from mixwright.operators.mixed import fit_mixed


def dense(groups, x, y, random, covariance, variance):
    """Minus twice the restricted log-likelihood without its constant, and the fixed effects."""
    v = variance * np.eye(len(y))
    for g in set(groups):
        at = np.flatnonzero(groups == g)
        z = x[np.ix_(at, random)]
        v[np.ix_(at, at)] += z @ covariance @ z.T
    weight = np.linalg.inv(v)
    products = x.T @ weight @ x
    beta = np.linalg.solve(products, x.T @ weight @ y)
    rest = y - x @ beta
    return np.linalg.slogdet(v)[1] + np.linalg.slogdet(products)[1] + rest @ weight @ rest, beta


@pytest.mark.parametrize("random", [[1], [0, 1]])
def test_fit_is_the_least_restricted_deviance(spark, random):
    rng = np.random.default_rng(5)
    groups = np.repeat(np.arange(12), rng.integers(3, 12, 12))
    x = np.column_stack([np.ones(len(groups)), rng.normal(size=(len(groups), 2))])
    own = rng.normal(size=(12, 3)) * [0.8, 1.5, 0]
    y = ((np.array([2.0, -1.0, 0.5]) + own[groups]) * x).sum(axis=1) + rng.normal(size=len(groups)) * 0.7
    rows = spark.createDataFrame([(f"g{g}", *map(float, line), float(t)) for g, line, t in zip(groups, x, y)], "g string, a double, b double, c double, y double")
    fit = fit_mixed(rows, "g", ["a", "b", "c"], "y", ["abc"[i] for i in random])

    least, beta = dense(groups, x, y, random, fit.covariance, fit.variance)
    assert fit.beta == pytest.approx(beta, abs=1e-6)
    for change in np.eye(len(random) ** 2).reshape(-1, len(random), len(random)):
        for size in (0.03, -0.03):
            other = fit.covariance + size * (change + change.T)
            assert dense(groups, x, y, random, other, fit.variance)[0] > least
    assert min(dense(groups, x, y, random, fit.covariance, fit.variance * f)[0] for f in (0.95, 1.05)) > least

    slopes = {(r["grp"], r["term"]): r["beta"] for r in fit.slopes.collect()}
    at = groups == 3
    z = x[np.ix_(at, random)]
    expected = fit.covariance @ z.T @ np.linalg.solve(z @ fit.covariance @ z.T + fit.variance * np.eye(at.sum()), y[at] - x[at] @ beta)
    assert [slopes["g3", "abc"[i]] for i in random] == pytest.approx(expected, abs=1e-6)


def test_equal_groups_have_no_variance_and_repeated_terms_no_effect(spark):
    rows = [(g, float(v), 2.0 * v, 3.0 * v + 0.1 * (-1) ** i) for g in "uvw" for i, v in enumerate((1, 1, 2, 2))]
    fit = fit_mixed(spark.createDataFrame(rows, "g string, a double, twice double, y double"), "g", ["a", "twice"], "y", ["a"])
    assert fit.covariance[0, 0] == pytest.approx(0, abs=1e-6)
    assert fit.beta[0] == pytest.approx(3) and np.isnan(fit.beta[1])


def test_too_few_rows_fail(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_mixed(spark.createDataFrame([], "g string, a double, y double"), "g", ["a"], "y", ["a"])
