"""Test the panel operator against known values and across its execution paths."""

import pytest

from featloom.operators import panel
from featloom.operators.history import with_lags
from featloom.operators.panel import PanelKeys, densify
from featloom.session import create_small_dataframe
from tests.support import assert_same_rows

KEYS = PanelKeys("period", "shop", "item")


@pytest.fixture
def cells(spark):
    rows = [
        (0, "A", "x", 5),
        (0, "B", "y", 1),
        (1, "A", "x", 6),
        (1, "A", "y", 2),
        (3, "A", "x", 7),
    ]
    return create_small_dataframe(
        spark, rows, "period INT, shop STRING, item STRING, units INT"
    )


def test_lags_distinguish_missing_from_zero_filled_cells(cells):
    assert sorted(
        map(tuple, densify(cells, KEYS, lags={"units": [1, 2]}).collect())
    ) == [
        (0, "A", "x", 5, None, None),
        (0, "A", "y", 0, None, None),
        (0, "B", "x", 0, None, None),
        (0, "B", "y", 1, None, None),
        (1, "A", "x", 6, 5, None),
        (1, "A", "y", 2, 0, None),
        (3, "A", "x", 7, None, 6),
    ]


def test_densify_lags_match_lags_computed_on_dense_panel(cells):
    lags = {"units": [1, 3]}
    assert_same_rows(
        densify(cells, KEYS, lags=lags),
        with_lags(densify(cells, KEYS), KEYS.history, lags),
    )
