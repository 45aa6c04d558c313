"""DuckDB reference queries for ``checks``."""

from featloom.plans.retail.sales_sql import SOLD_ON

ROW_RULES = {
    "bad_date": "sold_on IS NULL",
    "wrong_period": "date_diff('month', DATE '2013-01-01', sold_on) <> date_block_num",
    "missing_price": "item_price IS NULL",
    "price_range": "item_price < 0 OR item_price >= 100000",
    "missing_count": "item_cnt_day IS NULL",
    "count_range": "item_cnt_day >= 1001",
}
_TABLE_RULES = {
    **ROW_RULES,
    "unknown_shop": "shop_id NOT IN (SELECT shop_id FROM shops)",
    "unknown_item": "item_id NOT IN (SELECT item_id FROM catalog_items)",
    "repeated_row": "copy_no > 1",
}

RULE_FAILURES = f"""
WITH numbered AS (
    SELECT *, {SOLD_ON} AS sold_on,
           row_number() OVER (PARTITION BY sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day)
               AS copy_no
    FROM daily_sales
)
SELECT date_block_num, rule, count(*) AS n_rows, count(*) FILTER (broken) AS n_failed, n_failed / n_rows AS share
FROM (
    SELECT date_block_num, unnest({list(_TABLE_RULES)}) AS rule, unnest([{", ".join(_TABLE_RULES.values())}]) AS broken
    FROM numbered
)
GROUP BY date_block_num, rule
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
       count(DISTINCT {name}) AS n_distinct, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
FROM (SELECT * REPLACE (strftime({SOLD_ON}, '%Y%m%d')::INT AS sale_date) FROM daily_sales)
"""
    for name in (
        "sale_date",
        "date_block_num",
        "shop_id",
        "item_id",
        "item_price",
        "item_cnt_day",
    )
)

BOX_STATS = """
WITH observations AS (
    SELECT unnest(['item_price', 'item_cnt_day']) AS column_name, unnest([item_price, item_cnt_day]) AS x
    FROM daily_sales
), boxes AS (
    SELECT column_name, count(x) AS n,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM observations GROUP BY column_name
)
SELECT boxes.*,
       min(x) FILTER (x BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9) AS lower_whisker,
       max(x) FILTER (x BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9) AS upper_whisker,
       count(x) FILTER (x NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9) AS n_outliers
FROM boxes JOIN observations USING (column_name) GROUP BY ALL
"""
