"""DuckDB SQL equivalents of the ``features`` jobs, computing lags with self-joins instead of window frames."""

from featloom.plans.retail.preparation_sql import CLEAN_SALES, DIMENSION_CODES
from featloom.plans.retail.sales_sql import CELL_KEYS, PANEL, lag_joins_sql, panel_cte

_LAGS = (1, 2, 3, 6, 12)
_LEVEL_LAGS = (1, 2, 3, 4, 5, 12)
_PRICE_LAGS = (1, 2, 3, 4, 5, 6)
_GROUPS = {
    "date": (),
    "date_item": ("item_id",),
    "date_shop": ("shop_id",),
    "date_cat": ("item_category_id",),
    "date_shop_cat": ("shop_id", "item_category_id"),
    "date_shop_type": ("shop_id", "type_code"),
    "date_shop_subtype": ("shop_id", "subtype_code"),
    "date_city": ("city_code",),
    "date_item_city": ("item_id", "city_code"),
    "date_type": ("type_code",),
    "date_subtype": ("subtype_code",),
}
_GROUP_LAGS = [
    (group, k)
    for group in _GROUPS
    for k in (_LAGS if group in ("date_item", "date_shop") else (1,))
]
_CALENDAR = """
(date_block_num % 12)::INT AS month, day(last_day(make_date(2013, date_block_num % 12 + 1, 1)))::INT AS days
"""


def _lags_sql(panel: str) -> str:
    lag_cols = ", ".join(f"back_{k}.y AS item_cnt_month_lag_{k}" for k in _LAGS)
    return f"SELECT {CELL_KEYS}, cell.y AS item_cnt_month, {lag_cols} FROM {panel} cell {lag_joins_sql(panel, _LAGS)}"


def _group_means_sql(panel: str) -> str:
    mean_cols = ", ".join(
        f"CASE WHEN {' AND '.join(f'{key} IS NOT NULL' for key in ('date_block_num', *keys))}"
        f" THEN avg(y) OVER (PARTITION BY {', '.join(('date_block_num', *keys))}) END AS {group}_mean"
        for group, keys in _GROUPS.items()
    )
    lag_cols = ", ".join(
        f"back_{k}.{group}_mean AS {group}_avg_item_cnt_lag_{k}"
        for group, k in _GROUP_LAGS
    )
    return f"""
WITH codes AS ({DIMENSION_CODES}), described AS (
    SELECT cell.*, item_category_id, city.code AS city_code, kind.code AS type_code, subkind.code AS subtype_code
    FROM {panel} cell
    LEFT JOIN catalog_items USING (item_id)
    LEFT JOIN codes city ON city.attribute = 'city' AND city.source_id = shop_id
    LEFT JOIN codes kind ON kind.attribute = 'type' AND kind.source_id = item_category_id
    LEFT JOIN codes subkind ON subkind.attribute = 'subtype' AND subkind.source_id = item_category_id
), means AS (SELECT *, {mean_cols} FROM described)
SELECT {CELL_KEYS}, cell.city_code, cell.item_category_id, cell.type_code, cell.subtype_code, {lag_cols}
FROM means cell {lag_joins_sql("means", _LAGS)}
"""


def _price_trend_sql(panel: str, sales: str) -> str:
    return f"""
WITH deltas AS (
    SELECT date_block_num, shop_id, item_id, (monthly - overall) / overall AS delta
    FROM {panel}
    JOIN (SELECT date_block_num, item_id, avg(item_price) AS monthly FROM {sales} GROUP BY ALL)
        USING (date_block_num, item_id)
    JOIN (SELECT item_id, nullif(avg(item_price), 0) AS overall FROM {sales} GROUP BY ALL) USING (item_id)
    WHERE abs(delta) > 1e-9
)
SELECT {CELL_KEYS}, coalesce({", ".join(f"back_{k}.delta" for k in _PRICE_LAGS)}, 0) AS delta_price_lag,
       cell.date_block_num - coalesce({", ".join(f"back_{k}.date_block_num" for k in _PRICE_LAGS)}) AS lag_used
FROM {panel} cell {lag_joins_sql("deltas", _PRICE_LAGS)}
"""


def _recency_sql(panel: str) -> str:
    return f"""
SELECT {CELL_KEYS},
       coalesce(cell.date_block_num - pair_sale.date_block_num, -1) AS item_shop_last_sale,
       coalesce(cell.date_block_num - item_sale.date_block_num, -1) AS item_last_sale,
       cell.date_block_num - min(cell.date_block_num) OVER (PARTITION BY cell.shop_id, cell.item_id)
           AS item_shop_first_sale,
       cell.date_block_num - min(cell.date_block_num) OVER (PARTITION BY cell.item_id) AS item_first_sale
FROM {panel} cell
ASOF LEFT JOIN (SELECT * FROM {panel} WHERE y > 0) pair_sale
    ON cell.shop_id = pair_sale.shop_id AND cell.item_id = pair_sale.item_id
    AND cell.date_block_num > pair_sale.date_block_num
ASOF LEFT JOIN (SELECT DISTINCT date_block_num, item_id FROM {panel} WHERE y > 0) item_sale
    ON cell.item_id = item_sale.item_id AND cell.date_block_num > item_sale.date_block_num
"""


def _extended_panel_cte(keys_table: str) -> str:
    return f"""
extended AS (
    SELECT date_block_num, shop_id, item_id, y FROM panel
    UNION ALL
    SELECT DISTINCT (SELECT max(date_block_num) + 1 FROM panel), shop_id, item_id, 0 FROM {keys_table}
)"""


MONTHLY_PANEL = f"""
WITH {PANEL}, {_extended_panel_cte("scoring_keys")}
SELECT date_block_num, shop_id, item_id, y AS item_cnt_month, {_CALENDAR},
       ['train', 'validation', 'test'][2 + sign(date_block_num - (SELECT max(date_block_num) FROM panel))] AS split
FROM extended
"""

PANEL_LAGS = f"WITH {PANEL} {_lags_sql('panel')}"

LAGGED_GROUP_MEANS = f"""
WITH {PANEL}
SELECT * EXCLUDE (city_code, item_category_id, type_code, subtype_code) FROM ({_group_means_sql("panel")})
"""

PRICE_TREND = f"WITH {PANEL} SELECT * FROM ({_price_trend_sql('panel', 'daily_sales')})"

REVENUE_TREND = f"""
WITH {PANEL}, monthly AS (
    SELECT date_block_num, shop_id, coalesce(sum(item_price * item_cnt_day), 0) AS revenue
    FROM daily_sales GROUP BY ALL
), deltas AS (
    SELECT date_block_num, shop_id, item_id, (revenue - mean) / nullif(mean, 0) AS delta
    FROM panel
    JOIN monthly USING (date_block_num, shop_id)
    JOIN (SELECT shop_id, avg(revenue) AS mean FROM monthly GROUP BY ALL) USING (shop_id)
)
SELECT {CELL_KEYS}, back_1.delta AS delta_revenue_lag_1 FROM panel cell {lag_joins_sql("deltas", (1,))}
"""

SALE_RECENCY = f"WITH {PANEL} {_recency_sql('panel')}"

_LEVEL_LAG_COLUMNS = ", ".join(
    f"coalesce(back_{k}.{level}, 0) AS {level}_lag_{k}"
    for level in ("target", "target_shop", "target_item")
    for k in _LEVEL_LAGS
)

MULTI_LEVEL_LAGS = f"""
WITH {PANEL}, levels AS (
    SELECT date_block_num, shop_id, item_id, item_category_id, units AS target,
           sum(units) OVER (PARTITION BY date_block_num, shop_id) AS target_shop,
           sum(units) OVER (PARTITION BY date_block_num, item_id) AS target_item
    FROM panel LEFT JOIN catalog_items USING (item_id)
)
SELECT cell.*, {_LEVEL_LAG_COLUMNS}
FROM levels cell {lag_joins_sql("levels", _LEVEL_LAGS)}
WHERE cell.date_block_num >= 12
"""

SCORING_FULL_GRID = """
WITH cells AS (
    SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units, avg(item_price) AS price
    FROM daily_sales
    WHERE shop_id IN (SELECT shop_id FROM scoring_keys) AND item_id IN (SELECT item_id FROM scoring_keys)
    GROUP BY ALL
), pairs AS (
    SELECT item_id, unnest((SELECT list(DISTINCT shop_id) FROM scoring_keys)) AS shop_id
    FROM (SELECT DISTINCT item_id FROM scoring_keys)
), grid AS (
    SELECT date_block_num, shop_id, item_id, least(greatest(coalesce(units, 0), 0), 20) AS item_cnt_month,
           coalesce(price, 0) AS mean_price
    FROM (SELECT *, unnest((SELECT list(DISTINCT date_block_num) FROM cells)) AS date_block_num FROM pairs)
    LEFT JOIN cells USING (date_block_num, shop_id, item_id)
)
SELECT *, lead(item_cnt_month) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) AS target FROM grid
"""

_COUNT_LAG_COLUMNS = ", ".join(
    f"coalesce({name}, 0)::FLOAT AS {name}"
    for name in (
        *(f"item_cnt_month_lag_{k}" for k in _LAGS),
        *(
            f"{group}_avg_item_cnt_lag_{k}"
            for group, k in _GROUP_LAGS
            if "type" not in group
        ),
    )
)

FEATURE_MATRIX = f"""
WITH clean AS ({CLEAN_SALES}), {panel_cte("clean")}, merged_keys AS (
    SELECT CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 ELSE shop_id END AS shop_id, item_id
    FROM scoring_keys
), {_extended_panel_cte("merged_keys")}
SELECT date_block_num, shop_id, item_id, item_cnt_month::FLOAT AS item_cnt_month,
       city_code, item_category_id, type_code, subtype_code, {_COUNT_LAG_COLUMNS},
       delta_price_lag::FLOAT AS delta_price_lag, {_CALENDAR},
       item_shop_last_sale, item_last_sale, item_shop_first_sale, item_first_sale
FROM ({_lags_sql("extended")})
JOIN ({_group_means_sql("extended")}) USING (date_block_num, shop_id, item_id)
JOIN ({_price_trend_sql("extended", "clean")}) USING (date_block_num, shop_id, item_id)
JOIN ({_recency_sql("extended")}) USING (date_block_num, shop_id, item_id)
WHERE date_block_num >= 12
"""
