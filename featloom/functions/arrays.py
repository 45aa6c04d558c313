"""Expressions over id sequences and score vectors. Pass plain columns: most evaluate their argument twice."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    concat,
    exp,
    greatest,
    lit,
    size,
    transform,
    zip_with,
)

Side = Literal["pre", "post"]


def truncate(values: Column, length: Column | int, side: Side) -> Column:
    """Truncate to at most ``length`` elements, dropping from the start (``pre``) or the end (``post``)."""
    length = lit(length)
    start = (
        greatest(size(values) - length + 1, lit(1)) if _is_pre_side(side) else lit(1)
    )
    return F.slice(values, start, length)


def pad(
    ids: Column, length: Column | int, padding: Side = "pre", truncating: Side = "pre"
) -> Column:
    """Return exactly ``length`` ids, zero-padded on the ``padding`` side or truncated on the ``truncating`` side."""
    truncated = truncate(ids, length, truncating)
    zeros = array_repeat(lit(0), lit(length) - size(ids))
    return (
        concat(zeros, truncated) if _is_pre_side(padding) else concat(truncated, zeros)
    )


def array_sum(values: Column, dtype: str = "double") -> Column:
    """Return the sum of an array's elements, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(dtype), lambda acc, value: acc + value)


def softmax(scores: Column) -> Column:
    """Return probabilities proportional to ``exp(score)``, subtracting the maximum score to avoid overflow."""
    weights = zip_with(
        scores,
        array_repeat(array_max(scores), size(scores)),
        lambda score, max_score: exp(score - max_score),
    )
    return aggregate(
        weights,
        lit(0.0),
        lambda acc, weight: acc + weight,
        lambda total: transform(weights, lambda weight: weight / total),
    )


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the first maximum score."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _is_pre_side(side: Side) -> bool:
    if side not in ("pre", "post"):
        raise ValueError(f"side must be 'pre' or 'post', not {side!r}")
    return side == "pre"
