"""Seasonal ARIMA order selection for many short series, using conditional least squares (Box and Jenkins 1970).

Each candidate is (1 - ar B)(1 - seasonal_ar B^s) w = (1 + ma B)(1 + seasonal_ma B^s) e, where w is the
series after d non-seasonal and seasonal_d seasonal differences. Each of the six orders is 0 or 1. Within a
task, series of similar length are batched as the columns of a size-limited matrix and fitted together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number, size
from pyspark.sql.types import StructType

from featloom.operators.series import SeriesKeys, collect_series_arrays

ORDERS = ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q")
COEFFICIENTS = {
    "p": "ar",
    "q": "ma",
    "seasonal_p": "seasonal_ar",
    "seasonal_q": "seasonal_ma",
}
# Bound on coefficient magnitude that keeps the model stationary and invertible.
MAX_COEFFICIENT = 0.99
# A fit that ends within this margin of MAX_COEFFICIENT is treated as having hit the bound.
LIMIT_MARGIN = 0.005
MIN_VARIANCE = 1e-12
# A fit that needs more damping than this to make progress has stalled.
MAX_DAMPING = 1e6
# Limits memory use: a fit holds dozens of copies of its matrix, and each series produces up to 64 rows.
MAX_MATRIX_VALUES = 1 << 16

# One (lag, is_autoregressive) pair per coefficient.
Factors = Sequence[tuple[int, bool]]


def rank_seasonal_arima(
    series: DataFrame,
    keys: SeriesKeys,
    season: int,
    tolerance: float = 1e-6,
    max_iterations: int = 100,
) -> DataFrame:
    """Return one row per gap-free series and successfully fitted order, with ``rank_no`` by ascending ``aic``.

    Each row includes the coefficients (null for terms not in the model), the innovation ``variance`` and the
    one-step-ahead ``forecast``. All orders are scored on the ``n_obs`` observations left after non-seasonal and
    seasonal differencing, so their AICs are comparable.

    A fit converges when a full Gauss-Newton step would give a relative reduction in RSS below ``tolerance``.
    Fits are skipped if they do not converge within ``max_iterations``, hit the stationarity or invertibility
    bounds, have too few observations or have near-zero residual variance.
    """
    ids = list(keys.ids)
    value_cols = ("aic", "variance", "forecast", *COEFFICIENTS.values())
    ddl = ", ".join(
        [
            *[f"{name} INT" for name in (*ORDERS, "n_obs")],
            *[f"{name} DOUBLE" for name in value_cols],
        ]
    )
    schema = StructType([*series.select(*ids).schema, *StructType.fromDDL(ddl)])

    def search_orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bucket in _batch_series_by_length(batch):
                values = np.full((max(map(len, bucket["values"])), len(bucket)), np.nan)
                for column, series_values in zip(values.T, bucket["values"]):
                    column[-len(series_values) :] = series_values
                orders = [
                    dict(zip(ORDERS, combination))
                    for combination in product((0, 1), repeat=len(ORDERS))
                ]
                fits = [
                    order | _fit(values, order, season, tolerance, max_iterations)
                    for order in orders
                ]
                results = pd.concat(
                    pd.DataFrame({**bucket[ids], **fit}) for fit in fits
                )
                yield results.loc[results["succeeded"], schema.names]

    fits = (
        collect_series_arrays(series, keys)
        .where(size("values") > season + 2)
        .mapInPandas(search_orders, schema)
    )
    rank = row_number().over(Window.partitionBy(*ids).orderBy("aic", *ORDERS))
    return fits.select(*ids, rank.alias("rank_no"), *ORDERS, "n_obs", *value_cols)


def _batch_series_by_length(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Bucket series by power-of-two length and yield batches of up to ``MAX_MATRIX_VALUES`` values, or one series."""
    for bits, bucket in batch.groupby(
        batch["values"].map(lambda values: len(values).bit_length())
    ):
        batch_size = max(MAX_MATRIX_VALUES >> bits, 1)
        yield from (
            bucket.iloc[start : start + batch_size]
            for start in range(0, len(bucket), batch_size)
        )


def _fit(
    values: np.ndarray,
    order: dict[str, int],
    season: int,
    tolerance: float,
    max_iterations: int,
) -> dict[str, np.ndarray]:
    """Fit one order to each column of ``values``, where shorter series are left-padded with NaN."""
    terms = [name for name in COEFFICIENTS if order[name]]
    factors = [
        (season if name.startswith("seasonal") else 1, name.endswith("p"))
        for name in terms
    ]
    score_mask = _backshift(~np.isnan(values), season + 1)
    n_obs = score_mask.sum(axis=0)

    def apply_differencing(levels: np.ndarray) -> np.ndarray:
        for lag in [1] * order["d"] + [season] * order["seasonal_d"]:
            levels = levels[lag:] - levels[:-lag]
        return np.nan_to_num(levels)

    diffs = apply_differencing(values)
    score_mask = score_mask[-len(diffs) :]
    coefs, converged = _minimise(diffs, score_mask, factors, tolerance, max_iterations)
    variance = (
        np.sum((_innovations(diffs, factors, coefs) * score_mask) ** 2, axis=0) / n_obs
    )
    return {
        "succeeded": converged & (variance > MIN_VARIANCE) & (n_obs > len(terms) + 1),
        "n_obs": n_obs,
        "aic": n_obs * (np.log(2 * np.pi * np.maximum(variance, MIN_VARIANCE)) + 1)
        + 2 * (len(terms) + 1),
        "variance": variance,
        # Append 0 as the next value, so that its innovation equals the negated forecast.
        "forecast": -_innovations(
            apply_differencing(np.pad(values, ((0, 1), (0, 0)))), factors, coefs
        )[-1],
        **{COEFFICIENTS[name]: coef for name, coef in zip(terms, coefs)},
    }


def _minimise(
    diffs: np.ndarray,
    score_mask: np.ndarray,
    factors: Factors,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise each column's RSS with damped Gauss-Newton steps. Return the coefficients and a convergence mask."""
    n_series = diffs.shape[1]
    coefs = np.zeros((len(factors), n_series))
    damping = np.full(n_series, 1e-3)
    converged = np.full(n_series, not factors)
    for _ in range(max_iterations):
        if not len(active := np.flatnonzero(~converged & (damping < MAX_DAMPING))):
            break
        active_diffs, mask, current = (
            diffs[:, active],
            score_mask[:, active],
            coefs[:, active],
        )
        residuals = _innovations(active_diffs, factors, current)
        rss = np.sum((residuals * mask) ** 2, axis=0)
        filtered = [
            _apply_inverse_filter(residuals, -coef if is_ar else coef, lag)
            for (lag, is_ar), coef in zip(factors, current)
        ]
        jacobian = (
            np.stack(
                [_backshift(values, lag) for values, (lag, _) in zip(filtered, factors)]
            )
            * mask
        )
        gradient = np.einsum("kts,ts->sk", jacobian, residuals)
        hessian = np.einsum("kts,jts->skj", jacobian, jacobian)
        within_tolerance = (
            np.sum(gradient * _damped_step(hessian, gradient, 1e-10), axis=1)
            <= tolerance * rss
        )

        trial = current + _damped_step(hessian, gradient, damping[active]).T
        trial = np.where(
            (np.abs(trial) < MAX_COEFFICIENT).all(axis=0) & ~within_tolerance,
            trial,
            current,
        )
        improved = (
            np.sum((_innovations(active_diffs, factors, trial) * mask) ** 2, axis=0)
            < rss
        )
        coefs[:, active], converged[active] = (
            np.where(improved, trial, current),
            within_tolerance,
        )
        damping[active] = np.where(
            improved, np.maximum(damping[active] / 3, 1e-8), damping[active] * 10
        )
    return coefs, converged & (np.abs(coefs) < MAX_COEFFICIENT - LIMIT_MARGIN).all(
        axis=0
    )


def _damped_step(
    hessian: np.ndarray, gradient: np.ndarray, damping: np.ndarray | float
) -> np.ndarray:
    ridge = np.multiply.outer(
        damping * (np.einsum("skk->s", hessian) + MIN_VARIANCE),
        np.eye(gradient.shape[1]),
    )
    return np.linalg.solve(hessian + ridge, gradient[..., None])[..., 0]


def _innovations(diffs: np.ndarray, factors: Factors, coefs: np.ndarray) -> np.ndarray:
    for (lag, is_ar), coef in zip(factors, coefs):
        diffs = (
            diffs - coef * _backshift(diffs, lag)
            if is_ar
            else _apply_inverse_filter(diffs, coef, lag)
        )
    return diffs


def _backshift(values: np.ndarray, lag: int) -> np.ndarray:
    """Apply the backshift operator B^lag, padding the start with zeros."""
    shifted = np.zeros_like(values)
    shifted[lag:] = values[:-lag]
    return shifted


def _apply_inverse_filter(values: np.ndarray, coef: np.ndarray, lag: int) -> np.ndarray:
    """Apply the inverse of the lag polynomial 1 + coef B^lag."""
    result = values.copy()
    for step in range(lag, len(values)):
        result[step] -= coef * result[step - lag]
    return result
