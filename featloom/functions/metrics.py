"""Evaluation metrics as aggregate expressions, for use with any ``groupBy``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, log, sqrt, var_pop, when

from featloom.functions.numeric import clip

MIN_PROBABILITY = 1e-7
MIN_VARIANCE = 1e-12


def mse(label: Column, prediction: Column) -> Column:
    """Mean squared error."""
    error = label - prediction
    return avg(error * error)


def rmse(label: Column, prediction: Column) -> Column:
    """Root mean squared error."""
    return sqrt(mse(label, prediction))


def mae(label: Column, prediction: Column) -> Column:
    """Mean absolute error."""
    return avg(F.abs(label - prediction))


def r2(label: Column, prediction: Column) -> Column:
    """Coefficient of determination (R-squared); null for constant labels."""
    variance = var_pop(when(prediction.isNotNull(), label))
    return when(variance >= MIN_VARIANCE, 1 - mse(label, prediction) / variance)


def huber(label: Column, prediction: Column, delta: float = 1.0) -> Column:
    """Mean Huber loss: quadratic up to an error of ``delta`` and linear beyond it."""
    error = F.abs(label - prediction)
    return avg(
        when(error <= delta, error * error / 2).otherwise(delta * (error - delta / 2))
    )


def regression_metrics(label: Column, prediction: Column) -> list[Column]:
    """Return ``n``, ``mse``, ``rmse``, ``mae``, ``r2`` and ``huber`` over rows where both values are non-null."""
    metric_cols = [
        metric(label, prediction).alias(metric.__name__)
        for metric in (mse, rmse, mae, r2, huber)
    ]
    return [count(label - prediction).alias("n"), *metric_cols]


def accuracy(label: Column, prediction: Column) -> Column:
    """Fraction of labelled rows that are predicted correctly."""
    return avg((label == prediction).cast("int"))


def log_loss(label_probability: Column) -> Column:
    """Mean negative log probability of the true label, clipped to stay finite."""
    return avg(-log(clip(label_probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY)))


def binary_log_loss(is_positive: Column, probability: Column) -> Column:
    """Log loss computed from positive-class probabilities."""
    return log_loss(when(is_positive, probability).when(~is_positive, 1 - probability))
