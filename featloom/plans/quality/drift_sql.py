"""DuckDB reference queries for ``drift``."""

from itertools import combinations

from featloom.plans.retail.sales_sql import PANEL, PRICED_CELLS, lag_joins_sql

_SPLIT_SALES = "sides AS (SELECT *, date_block_num = max(date_block_num) OVER () AS is_new FROM daily_sales)"


def _is_outlier(column: str) -> str:
    q1, q3 = (
        f"(SELECT quantile_cont({column}, {p}) FROM sides WHERE NOT is_new)"
        for p in (0.25, 0.75)
    )
    margin = f"(1.5 * ({q3} - {q1}) + 1e-9)"
    return f"coalesce({column} NOT BETWEEN {q1} - {margin} AND {q3} + {margin}, false)"


OUT_OF_DISTRIBUTION = f"""
WITH {_SPLIT_SALES}, flagged AS (
    SELECT * EXCLUDE (is_new), {_is_outlier("item_price")} AS price_outside, {_is_outlier("item_cnt_day")} AS count_outside,
           shop_id NOT IN (SELECT shop_id FROM sides WHERE NOT is_new) AS new_shop,
           item_id NOT IN (SELECT item_id FROM sides WHERE NOT is_new) AS new_item
    FROM sides WHERE is_new
)
SELECT * FROM flagged WHERE price_outside OR count_outside OR new_shop OR new_item
"""

_SPLIT_STATS = ", ".join(
    f"count({split}_x) AS {split}_n, avg({split}_x) AS {split}_mean, stddev_samp({split}_x) AS {split}_sd, "
    f"quantile_cont({split}_x, 0.25) AS {split}_q1, quantile_cont({split}_x, 0.5) AS {split}_median, "
    f"quantile_cont({split}_x, 0.75) AS {split}_q3"
    for split in ("base", "new")
)

NUMERIC_DRIFT = f"""
WITH {_SPLIT_SALES}, observations AS (
    SELECT item_category_id, is_new, unnest(['item_price', 'item_cnt_day']) AS feature,
           unnest([item_price, item_cnt_day]) AS x
    FROM sides JOIN catalog_items USING (item_id) WHERE item_category_id IS NOT NULL
)
SELECT item_category_id, feature, {_SPLIT_STATS},
       CASE WHEN base_sd >= 1e-9 THEN (new_mean - base_mean) / base_sd END AS mean_shift
FROM (SELECT *, if(is_new, NULL, x) AS base_x, if(is_new, x, NULL) AS new_x FROM observations)
GROUP BY item_category_id, feature
"""

_CELL_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, is_new, {a}::DOUBLE AS a, {b}::DOUBLE AS b FROM cells"
    for a, b in combinations(("mean_price", "n_rows", "revenue", "units"), 2)
)

CORRELATION_DRIFT = f"""
WITH {PRICED_CELLS}, by_side AS (
    SELECT column_a, column_b, is_new, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
    FROM ({_CELL_PAIRS}) GROUP BY ALL
)
SELECT column_a, column_b, max(r) FILTER (NOT is_new) AS base_corr, max(r) FILTER (is_new) AS new_corr,
       new_corr - base_corr AS change,
       CASE WHEN abs(base_corr) >= 0.9 THEN if(column_b = 'units', 'leak', 'redundant') ELSE 'none' END AS flag
FROM by_side GROUP BY column_a, column_b
"""

RESIDUAL_DRIFT = f"""
WITH {PANEL}, forecast AS (
    SELECT cell.date_block_num, cell.y, coalesce(back_1.y, 0) AS prediction, cell.y - prediction AS residual
    FROM panel cell {lag_joins_sql("panel", (1,))} WHERE cell.date_block_num >= 1
), baseline AS (SELECT residual FROM forecast WHERE date_block_num <= 12)
SELECT *,
       (residual_mean - (SELECT avg(residual) FROM baseline)) / (SELECT nullif(stddev_samp(residual), 0) FROM baseline)
           AS residual_shift,
       rmse / (SELECT nullif(sqrt(avg(residual * residual)), 0) FROM baseline) AS rmse_ratio
FROM (
    SELECT date_block_num, count(*) AS n_cells, avg(y) AS label_mean, avg(prediction) AS prediction_mean,
           avg(residual) AS residual_mean, stddev_samp(residual) AS residual_sd, sqrt(avg(residual * residual)) AS rmse
    FROM forecast GROUP BY ALL
)
"""
