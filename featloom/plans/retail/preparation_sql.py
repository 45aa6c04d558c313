"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from featloom.plans.retail.sales_sql import SOLD_ON

ENRICHED_SALES = f"""
SELECT date_block_num, shop_id, item_id, {SOLD_ON} AS sold_on,
       year(sold_on)::INT AS sale_year, month(sold_on)::INT AS sale_month, day(sold_on)::INT AS sale_day,
       item_price, item_cnt_day, item_price * item_cnt_day AS revenue,
       nullif(shop_name, '') AS shop_name, nullif(item_name, '') AS item_name,
       item_category_id, nullif(item_category_name, '') AS item_category_name
FROM daily_sales
LEFT JOIN shops USING (shop_id)
LEFT JOIN catalog_items USING (item_id)
LEFT JOIN item_categories USING (item_category_id)
"""

CLEAN_SALES = """
SELECT sale_date, date_block_num,
       CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 ELSE shop_id END AS shop_id,
       item_id, price AS item_price, item_cnt_day, price * item_cnt_day AS revenue, price_replaced
FROM (
    SELECT *, item_price < 0 AS price_replaced,
           CASE WHEN item_price >= 0 THEN item_price
                ELSE median(item_price) FILTER (item_price > 0) OVER (PARTITION BY date_block_num, shop_id, item_id)
           END AS price
    FROM daily_sales
    WHERE item_price < 100000 AND item_cnt_day < 1001
)
"""

DIMENSION_CODES = """
SELECT *, (dense_rank() OVER (PARTITION BY attribute ORDER BY attribute_value) - 1)::INT AS code
FROM (
    SELECT 'city' AS attribute, shop_id AS source_id, ltrim(split_part(shop_name, ' ', 1), '!') AS attribute_value
    FROM shops
    UNION ALL
    SELECT 'type', item_category_id, trim(split_part(item_category_name, '-', 1), ' ') FROM item_categories
    UNION ALL
    SELECT 'subtype', item_category_id,
           trim(split_part(item_category_name, '-', if(contains(item_category_name, '-'), 2, 1)), ' ')
    FROM item_categories
)
"""
