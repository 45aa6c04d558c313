"""DuckDB SQL equivalents of the ``seasonality`` jobs."""

SEASONAL_DECOMPOSITION = """
WITH monthly AS (
    SELECT dimension, series_id, date_block_num, coalesce(sum(item_cnt_day), 0) AS y
    FROM (SELECT *, unnest(['total', 'shop', 'item']) AS dimension, unnest([0, shop_id, item_id]) AS series_id
          FROM daily_sales)
    GROUP BY ALL
), kept AS (
    SELECT dimension, series_id FROM monthly GROUP BY ALL
    HAVING count(*) >= 24 AND count(*) = max(date_block_num) - min(date_block_num) + 1 AND min(y) > 0
), trends AS (
    SELECT dimension, series_id, centre.date_block_num, centre.date_block_num % 12 AS month, centre.y,
           CASE WHEN count(*) = 13
                THEN sum(near.y / if(abs(near.date_block_num - centre.date_block_num) = 6, 24, 12)) END AS trend
    FROM kept JOIN monthly centre USING (dimension, series_id) JOIN monthly near USING (dimension, series_id)
    WHERE abs(near.date_block_num - centre.date_block_num) <= 6
    GROUP BY ALL
), indices AS (
    SELECT dimension, series_id, month,
           avg(y / trend) / avg(avg(y / trend)) OVER (PARTITION BY dimension, series_id) AS seasonal
    FROM trends GROUP BY dimension, series_id, month
)
SELECT dimension, series_id, date_block_num, y, trend, seasonal, y / (trend * seasonal) AS residual
FROM trends JOIN indices USING (dimension, series_id, month)
"""
