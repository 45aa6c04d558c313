"""DuckDB SQL equivalents of the ``reports`` jobs."""

from featloom.plans.retail.sales_sql import SOLD_ON

REVENUE_REPORT = f"""
WITH in_shops AS (
    SELECT *, {SOLD_ON} AS sold_on, item_price * item_cnt_day AS revenue FROM daily_sales JOIN shops USING (shop_id)
), catalogued AS (
    SELECT * FROM in_shops JOIN catalog_items USING (item_id)
)
SELECT 'top_shop' AS question, max(shop_name) AS subject, max(total) AS answer
FROM (
    SELECT shop_name, round(sum(revenue), 2) AS total FROM in_shops
    WHERE sold_on BETWEEN '2014-09-01' AND '2014-09-30' AND revenue IS NOT NULL
    GROUP BY ALL ORDER BY total DESC, shop_name LIMIT 1
)
UNION ALL
SELECT 'top_category', max(item_category_id)::VARCHAR, max(total)
FROM (
    SELECT item_category_id, round(sum(revenue), 2) AS total FROM catalogued
    WHERE sold_on BETWEEN '2014-06-01' AND '2014-08-31' AND revenue IS NOT NULL AND item_category_id IS NOT NULL
    GROUP BY ALL ORDER BY total DESC, item_category_id LIMIT 1
)
UNION ALL
SELECT 'constant_price_items', NULL, count(*)
FROM (SELECT item_id FROM catalogued GROUP BY item_id HAVING count(DISTINCT item_price) = 1)
UNION ALL
SELECT 'daily_variance', NULL, var_samp(units)
FROM (
    SELECT sum(item_cnt_day) AS units FROM catalogued
    WHERE shop_id = 25 AND sold_on BETWEEN '2014-12-01' AND '2014-12-31' GROUP BY sold_on
)
"""

_GROUPED_SALES = """
grouped AS (
    SELECT sales.*, unnest(['period', 'shop', 'item', 'category']) AS dimension,
           unnest([date_block_num, shop_id, item_id, item_category_id]) AS group_id
    FROM daily_sales sales LEFT JOIN catalog_items USING (item_id)
)"""

SALES_BY_DIMENSION = f"""
WITH {_GROUPED_SALES}
SELECT dimension, group_id, count(*) AS n_rows, count(item_cnt_day) AS n_counts,
       sum(item_cnt_day) AS total_units, avg(item_cnt_day) AS mean_units
FROM grouped WHERE dimension <> 'item' GROUP BY ALL
"""

TOP_REVENUE_GROUPS = f"""
WITH {_GROUPED_SALES}, totals AS (
    SELECT dimension, group_id, round(sum(item_price * item_cnt_day), 2) AS revenue
    FROM grouped
    WHERE dimension <> 'period' AND group_id IS NOT NULL AND item_price * item_cnt_day IS NOT NULL
      AND {SOLD_ON} BETWEEN '2014-06-01' AND '2014-08-31'
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, group_id) AS rank_no
FROM totals
QUALIFY rank_no <= 5 OR rank_no > count(*) OVER (PARTITION BY dimension) - 5
"""

SHOP_MONTH_PIVOT = """
WITH periods AS (
    SELECT unnest(generate_series(min(date_block_num), max(date_block_num)))::INT AS date_block_num FROM daily_sales
)
SELECT date_block_num, (DATE '2013-01-01' + to_months(date_block_num))::DATE AS month_start,
       list(shop_id ORDER BY shop_id) AS shop_ids, list(coalesce(sold, 0) ORDER BY shop_id) AS units
FROM (SELECT date_block_num, unnest((SELECT list(DISTINCT shop_id) FROM daily_sales)) AS shop_id FROM periods)
LEFT JOIN (SELECT date_block_num, shop_id, sum(item_cnt_day) AS sold FROM daily_sales GROUP BY ALL)
    USING (date_block_num, shop_id)
GROUP BY date_block_num
"""
