"""Per-series least-squares autoregression: forecasting, unit-root tests and ARMA order selection."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from featloom.operators.series import SeriesKeys, fit_per_series, with_windows

MIN_RSS = 1e-12
ROWS_PER_FACTORISATION = 16_384
# Dickey-Fuller critical values with a constant, by significance level (%), as polynomials in 1 / n (MacKinnon 2010).
CRITICAL_VALUES = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.04),
    10: (-2.56677, -1.5384, -2.809),
}
TESTED = "tested"
TOO_SHORT = "too_short"
CONSTANT = "constant"
DEGENERATE = "degenerate"


class _Fit(NamedTuple):
    coefficients: np.ndarray
    standard_errors: np.ndarray
    rss: float


class _SubsetRegression:
    """Regress one target on any subset of the regressors, reusing a single QR factorisation."""

    def __init__(self, target: np.ndarray, *regressors: np.ndarray):
        self.rows = len(target)
        factors = []
        for start in range(0, self.rows, ROWS_PER_FACTORISATION):
            block = np.column_stack(
                [
                    array[start : start + ROWS_PER_FACTORISATION]
                    for array in (*regressors, target)
                ]
            )
            factors = [np.linalg.qr(np.vstack([*factors, block]), mode="r")]
        self._factor = factors[0]

    def fit(self, columns: Sequence[int], min_rss: float = MIN_RSS) -> _Fit | None:
        """Fit on the given regressor columns. Return None if they are collinear or the RSS is below ``min_rss``."""
        design = self._factor[:, list(columns)]
        target = self._factor[:, -1]
        u, sigma, vt = np.linalg.svd(design, full_matrices=False)
        if np.count_nonzero(
            sigma > sigma.max(initial=0) * self.rows * np.finfo(float).eps
        ) < len(columns):
            return None
        scaled_v = vt.T / sigma
        coefficients = scaled_v @ (u.T @ target)
        rss = float(np.sum((target - design @ coefficients) ** 2))
        variance = rss / max(self.rows - len(columns), 1)
        return (
            _Fit(coefficients, np.sqrt(variance * np.sum(scaled_v**2, axis=1)), rss)
            if rss >= min_rss
            else None
        )


def fit_autoregressions(series: DataFrame, keys: SeriesKeys, window: int) -> DataFrame:
    """Fit an AR model of order ``window`` per series, returning its ``intercept`` and ``weights`` (oldest lag first).

    Series without a unique least-squares solution are omitted.
    """

    def fit_series(values: np.ndarray) -> Iterator[tuple]:
        if len(values) > window:
            labels = values[window:]
            windows = sliding_window_view(values[:-1], window)
            if fit := _SubsetRegression(labels, np.ones(len(labels)), windows).fit(
                range(window + 1), min_rss=0
            ):
                yield fit.coefficients[0], fit.coefficients[1:]

    return fit_per_series(
        series, keys, fit_series, "intercept DOUBLE, weights ARRAY<DOUBLE>"
    )


def with_window_forecasts(
    series: DataFrame, keys: SeriesKeys, models: DataFrame, window: int, start: int
) -> DataFrame:
    """Return rows from ``start`` onward with a one-step-ahead ``forecast``, which is null for series with no model."""
    t = col(keys.t)
    windows = with_windows(series.filter(t >= start - window), keys, window).filter(
        t >= start
    )
    forecast = expr(
        " + ".join(
            [
                "intercept",
                *[f"weights[{i}] * window_values[{i}]" for i in range(window)],
            ]
        )
    )
    return windows.join(models, list(keys.ids), "left").select(
        *series.columns, forecast.alias("forecast")
    )


def dickey_fuller(
    series: DataFrame,
    keys: SeriesKeys,
    min_length: int = 30,
    steps_per_lag: int = 1,
    min_noise: float = 0.0,
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series, selecting the lag order by AIC.

    The maximum lag follows Schwert's rule, ``12 (n / 100) ** 0.25``. This leaves too few degrees of freedom below
    about 30 steps, so ``steps_per_lag`` can lower it. ``stationary`` is true if a unit root is rejected at 5%.

    Results are null unless ``status`` is ``tested``. The other statuses are ``too_short`` (below ``min_length``),
    ``constant`` and ``degenerate``. A series is degenerate if any candidate regression is rank-deficient or its
    fraction of unexplained variance is below ``min_noise``, which would make the statistic unreliable.
    """

    def run_adf(values: np.ndarray) -> Iterator[tuple]:
        if len(values) < min_length or np.ptp(values) == 0:
            yield TOO_SHORT if len(values) < min_length else CONSTANT, None, None, None
        else:
            max_lag = min(
                math.ceil(12 * (len(values) / 100) ** 0.25),
                len(values) // steps_per_lag,
            )
            result = _unit_root_test(
                values, max_lag, max(MIN_RSS, min_noise * len(values) * values.var())
            )
            yield (TESTED, *result) if result else (DEGENERATE, None, None, None)

    results = fit_per_series(
        series,
        keys,
        run_adf,
        "status STRING, used_lag INT, n_obs INT, statistic DOUBLE",
    )
    critical_values = {
        f"critical_{level}": sum(
            coef / F.pow("n_obs", power) for power, coef in enumerate(coefficients)
        )
        for level, coefficients in CRITICAL_VALUES.items()
    }
    return results.withColumns(
        {
            **critical_values,
            "stationary": col("statistic") < critical_values["critical_5"],
        }
    )


def select_arma_orders(
    series: DataFrame,
    keys: SeriesKeys,
    max_order: int = 4,
    long_order: int = 20,
    min_length: int = 100,
) -> DataFrame:
    """Return the ARMA orders ``p`` and ``q`` with the lowest ``aic``, and their coefficients, per zero-mean series.

    Following Hannan and Rissanen (1982), innovations are estimated as the residuals of a high-order
    autoregression, which reduces each candidate to a linear regression. Failed fits are skipped.
    """

    def search_orders(values: np.ndarray) -> Iterator[tuple]:
        if len(values) < min_length:
            return
        lagged = _lag_matrix(values, long_order)
        long_ar_fit = _SubsetRegression(values[long_order:], lagged).fit(
            range(long_order)
        )
        if long_ar_fit is None:
            return
        target = values[long_order:]
        innovations = target - lagged @ long_ar_fit.coefficients
        regression = _SubsetRegression(
            target[max_order:],
            _lag_matrix(target, max_order),
            _lag_matrix(innovations, max_order),
        )
        candidates = []
        for p, q in product(range(max_order + 1), repeat=2):
            if fit := regression.fit([*range(p), *range(max_order, max_order + q)]):
                aic = _aic(fit.rss, regression.rows, p + q + 1)
                candidates.append(
                    (p, q, aic, fit.coefficients[:p], fit.coefficients[p:])
                )
        if candidates:
            yield min(candidates, key=lambda candidate: candidate[2])

    return fit_per_series(
        series,
        keys,
        search_orders,
        "p INT, q INT, aic DOUBLE, ar ARRAY<DOUBLE>, ma ARRAY<DOUBLE>",
    )


def _unit_root_test(values: np.ndarray, max_lag: int, min_rss: float) -> tuple | None:
    diffs = np.diff(values)

    def build_regression(lags: int) -> _SubsetRegression:
        target = diffs[lags:]
        return _SubsetRegression(
            target, values[lags:-1], np.ones(len(target)), _lag_matrix(diffs, lags)
        )

    max_lag_regression = build_regression(max_lag)
    fits = [
        max_lag_regression.fit(range(lags + 2), min_rss) for lags in range(max_lag + 1)
    ]
    if not all(fits):
        return None
    used_lag = min(
        range(max_lag + 1),
        key=lambda lags: _aic(fits[lags].rss, max_lag_regression.rows, lags),
    )
    final_regression = build_regression(used_lag)
    fit = final_regression.fit(range(used_lag + 2), min_rss)
    return (
        (used_lag, final_regression.rows, fit.coefficients[0] / fit.standard_errors[0])
        if fit
        else None
    )


def _lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Return a view with one row per time step from ``lags`` onward and one column per lag in 1..``lags``."""
    return sliding_window_view(values, lags + 1)[:, :lags][:, ::-1]


def _aic(rss: float, n_obs: int, n_params: int) -> float:
    return n_obs * math.log(rss / n_obs) + 2 * n_params
