"""Test column expressions against known values."""

from statistics import NormalDist

import pytest
from pyspark.sql.functions import lit

from featloom.functions.arrays import argmax, pad, softmax
from featloom.functions.metrics import regression_metrics
from featloom.functions.numeric import clip, normal_quantile, pearson
from featloom.functions.text import name_field
from tests.support import assert_close


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_pad_supports_pre_and_post_padding_and_truncation(evaluate):
    ids = lit([1, 2, 3])
    results = evaluate(
        pad(ids, 5),
        pad(ids, 5, padding="post"),
        pad(ids, 2),
        pad(ids, 2, truncating="post"),
        pad(ids, 0),
    )
    assert results == [[0, 0, 1, 2, 3], [1, 2, 3, 0, 0], [2, 3], [1, 2], []]
    with pytest.raises(ValueError, match="side"):
        pad(ids, 2, padding="left")


def test_softmax_is_numerically_stable(evaluate):
    scores = lit([-1e6, 9e5, 9e5])
    assert evaluate(softmax(scores), argmax(scores)) == [[0, 0.5, 0.5], 1]


def test_clip_preserves_nulls(evaluate):
    assert evaluate(
        *[clip(lit(value).cast("int"), 0, 20) for value in (-1, 5, 21, None)]
    ) == [0, 5, 20, None]


def test_name_field_extracts_field_or_falls_back_to_name(evaluate):
    assert evaluate(
        *[name_field(lit(name), 1) for name in ("Film - Blu-Ray", "Delivery")]
    ) == ["Blu", "Delivery"]


def test_normal_quantile_is_accurate_in_extreme_tails(evaluate):
    probs = [1e-200, 1e-20, 1e-9, 0.01, 0.075, 0.5, 0.9, 1 - 1e-13]
    assert_close(
        evaluate(*[normal_quantile(lit(p)) for p in probs]),
        [NormalDist().inv_cdf(p) for p in probs],
        1e-13,
    )


def test_metrics_handle_constant_columns(spark):
    row = (
        spark.range(5)
        .agg(*regression_metrics(lit(0.0), lit(3.0)), pearson(lit(0.1), "id"))
        .first()
    )
    assert list(row) == [5, 9, 3, 3, None, 2.5, None]
