"""The regression from covariances equals a plain solver."""

import numpy as np
import pytest

from countylens.operators.models import standardized_least_squares

COLUMNS = "y double, z double, a double, b double, c double"


def solved(rows, target):
    data = np.array([r for r in rows if None not in r and not np.isnan(r).any()])
    data = (data - data.mean(axis=0)) / data.std(axis=0, ddof=1)
    x, y = np.c_[np.ones(len(data)), data[:, 2:]], data[:, target]
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ beta
    errors = np.sqrt(left @ left / (len(x) - 4) * np.diag(np.linalg.inv(x.T @ x)))
    return beta[1:], errors[1:], 1 - left @ left / (y @ y)


def test_fit_equals_a_plain_solver_in_any_unit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3))
    rows = np.c_[x @ [1, -2, 0.5] + rng.normal(size=60), rng.normal(size=60), x].tolist()
    rows += [[None, 1.0, 1.0, 1.0, 1.0], [1.0, 1.0, float("nan"), 1.0, 1.0]]
    for scale in (1.0, 1e6):
        df = spark.createDataFrame([[*r[:4], r[4] * scale + scale] for r in rows], COLUMNS)
        found = {(r.target, r.feature): r for r in standardized_least_squares(df, ["y", "z"], ["a", "b", "c"]).collect()}
        for at, target in enumerate("yz"):
            beta, errors, r2 = solved(rows, at)
            own = [found[target, f] for f in "abc"]
            assert [r.beta for r in own] == pytest.approx(beta)
            assert [r.std_error for r in own] == pytest.approx(errors)
            assert all(r.r2 == pytest.approx(r2) and r.n == 60 for r in own)


@pytest.mark.parametrize("rows", [
    [],
    [(float(i % 3), 1.0 * i, float(i), float(i * i), 2.0 * i) for i in range(20)],  # c follows from a
    [(float(i % 3), 1.0 * i, float(i), float(i * i), 7.0) for i in range(20)],  # c is constant
    [(float(i % 3), 1.0 * i, float(i), float(i * i), float(i % 5)) for i in range(4)],  # too few rows
])
def test_no_coefficients_without_a_unique_fit(spark, rows):
    found = standardized_least_squares(spark.createDataFrame(rows, COLUMNS), ["y"], ["a", "b", "c"]).collect()
    assert [(r.beta, r.std_error, r.r2, r.n) for r in found] == [(None, None, None, len(rows))] * 3
