"""Per-series additive model with a piecewise linear trend and Fourier seasonality (Taylor and Letham 2018)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from featloom.operators.series import SeriesKeys, fill_gaps, fit_per_series

COMPONENTS = ("trend", "seasonal", "yhat", "yhat_lower", "yhat_upper")


@dataclass(frozen=True)
class TrendSeasonModel:
    """Hyperparameters of the trend and seasonality model.

    Ridge penalties apply to changepoints (``bends``) and harmonics but not the base trend, so the fit is never
    worse than a linear one. Changepoints lie in the first 80% of the history to keep the final slope stable.
    """

    season: int = 12
    harmonics: int = 6
    bends: int = 8
    bend_penalty: float = 0.1
    season_penalty: float = 1.0
    coverage: float = 0.8

    def forecast(
        self, series: DataFrame, keys: SeriesKeys, start: int, end: int, horizon: int
    ) -> DataFrame:
        """Fit each series independently on steps ``start..end``, zero-filling gaps, and forecast ``horizon`` steps.

        Each row has the observed value (null for future steps) and the ``COMPONENTS``. The bounds form a
        prediction interval that accounts for both residual noise and coefficient uncertainty.
        """
        ddl = ", ".join(
            ["_offset INT", *[f"{name} DOUBLE" for name in (keys.y, *COMPONENTS)]]
        )
        fitted = fit_per_series(
            fill_gaps(series, keys, start, end),
            keys,
            lambda values: self._fit(values, horizon),
            ddl,
        )
        return fitted.select(
            *keys.ids, (col("_offset") + start).alias(keys.t), keys.y, *COMPONENTS
        )

    def _fit(self, values: np.ndarray, horizon: int) -> Iterator[tuple]:
        n = len(values)
        steps = np.arange(n + horizon)
        scaled_time = steps / max(n - 1, 1)
        changepoint_basis = np.maximum(
            scaled_time[:, None] - np.linspace(0, 0.8, self.bends + 1)[1:], 0
        )
        angles = (
            2 * np.pi * np.outer(steps, np.arange(1, self.harmonics + 1)) / self.season
        )
        design = np.column_stack(
            [
                np.ones_like(scaled_time),
                scaled_time,
                changepoint_basis,
                np.sin(angles),
                np.cos(angles),
            ]
        )
        penalties = np.repeat(
            [0, self.bend_penalty, self.season_penalty],
            [2, self.bends, 2 * self.harmonics],
        )

        train_design = design[:n]
        covariance = np.linalg.pinv(
            train_design.T @ train_design + np.diag(penalties), hermitian=True
        )
        terms = design * (covariance @ train_design.T @ values)
        trend = terms[:, : 2 + self.bends].sum(axis=1)
        seasonal = terms[:, 2 + self.bends :].sum(axis=1)
        fitted = trend + seasonal

        leverage = np.sum(design @ covariance * design, axis=1)
        residual_variance = np.sum((values - fitted[:n]) ** 2) / max(
            n - leverage[:n].sum(), 1
        )
        margin = NormalDist().inv_cdf(0.5 + self.coverage / 2) * np.sqrt(
            residual_variance * (1 + leverage)
        )
        return zip(
            steps,
            [*values, *[None] * horizon],
            trend,
            seasonal,
            fitted,
            fitted - margin,
            fitted + margin,
        )
