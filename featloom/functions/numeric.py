"""Numeric expressions that preserve nulls and never raise under ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    exp,
    isnotnull,
    least,
    lit,
    log,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

# A range this small, relative to the magnitude of the values, is floating-point summation error.
ROUNDING_TOLERANCE = 1e-13

# Numerators and denominators of the normal quantile (Wichura 1988, algorithm AS 241), highest power first.
CENTRE_POLYNOMIALS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.3871328727963666080,
    ),
    (
        5226.4952788528545610,
        28729.085735721942674,
        39307.895800092710610,
        21213.794301586595867,
        5394.1960214247511077,
        687.18700749205790830,
        42.313330701600911252,
        1.0,
    ),
)
TAIL_POLYNOMIALS = (
    (
        7.7454501427834140764e-4,
        2.2723844989269184583e-2,
        0.24178072517745061177,
        1.2704582524523683826,
        3.6478483247632046050,
        5.7694972214606914055,
        4.6303378461565452959,
        1.4234371107496835773,
    ),
    (
        1.0507500716444168432e-9,
        5.4759380849953449460e-4,
        1.5198666563616457197e-2,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.0531916266377588219,
        1.0,
    ),
)
FAR_TAIL_POLYNOMIALS = (
    (
        2.0103343992922881327e-7,
        2.7115555687434875782e-5,
        1.2426609473880784386e-3,
        2.6532189526576123093e-2,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.0442631033899397856e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        1.4875361290850614853e-2,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp to ``low..high``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the change from ``baseline`` to ``value`` as a fraction of the baseline; null if the baseline is 0."""
    return try_divide(value - baseline, baseline)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: the sum of the non-null values, 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def varies(value: Column | str) -> Column:
    """Aggregate: whether the values differ by more than rounding error."""
    return F.max(value) - F.min(value) > ROUNDING_TOLERANCE * F.max(F.abs(value))


def pearson(a: Column | str, b: Column | str) -> Column:
    """Aggregate: the Pearson correlation over non-null pairs, null if either column is constant over those rows."""
    both_non_null = isnotnull(a) & isnotnull(b)
    x, y = (
        when(both_non_null, col(value) if isinstance(value, str) else value)
        for value in (a, b)
    )
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(varies(x) & varies(y), correlation)


def sigmoid(score: Column) -> Column:
    """Convert a log-odds score to a probability."""
    return 1 / (1 + exp(-score))


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile at a probability strictly between 0 and 1, to double precision."""
    offset = probability - 0.5
    tail_arg = sqrt(-log(least(probability, 1 - probability)))
    return (
        when(
            F.abs(offset) <= 0.425,
            offset * _evaluate_rational(CENTRE_POLYNOMIALS, 0.180625 - offset * offset),
        )
        .when(
            tail_arg <= 5,
            signum(offset) * _evaluate_rational(TAIL_POLYNOMIALS, tail_arg - 1.6),
        )
        .otherwise(
            signum(offset) * _evaluate_rational(FAR_TAIL_POLYNOMIALS, tail_arg - 5)
        )
    )


def _evaluate_rational(polynomials: Sequence[Sequence[float]], x: Column) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coeff: acc * x + coeff, coeffs) for coeffs in polynomials
    )
    return numerator / denominator
