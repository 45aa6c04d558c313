"""DuckDB SQL equivalents of the ``encodings`` jobs."""

from featloom.plans.retail.sales_sql import PANEL, PRICED_CELLS

TARGET_ENCODINGS = f"""
WITH {PANEL}, folded AS (
    SELECT date_block_num, shop_id, item_id, units AS y, avg(units) OVER () AS prior,
           (ntile(5) OVER (ORDER BY date_block_num, shop_id, item_id) - 1)::INT AS fold
    FROM panel
)
SELECT date_block_num, shop_id, item_id, y, fold,
       avg(y) OVER item AS enc_plain,
       coalesce((sum(y) OVER item - sum(y) OVER item_fold) / nullif(count(*) OVER item - count(*) OVER item_fold, 0),
                prior) AS enc_kfold,
       coalesce((sum(y) OVER item - y) / nullif(count(*) OVER item - 1, 0), prior) AS enc_loo,
       (sum(y) OVER item + 100 * prior) / (count(*) OVER item + 100) AS enc_smooth,
       coalesce(avg(y) OVER earlier, prior) AS enc_expanding
FROM folded
WINDOW item AS (PARTITION BY item_id),
       item_fold AS (PARTITION BY item_id, fold),
       earlier AS (
           PARTITION BY item_id ORDER BY date_block_num, shop_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )
"""

ENCODING_CORRELATIONS = f"""
SELECT scheme, count(*) AS n_rows, avg(y) AS prior,
       CASE WHEN min(encoded) < max(encoded) AND min(y) < max(y) THEN corr(encoded, y) END AS correlation
FROM (
    SELECT y, unnest(['plain', 'kfold', 'loo', 'smooth', 'expanding']) AS scheme,
           unnest([enc_plain, enc_kfold, enc_loo, enc_smooth, enc_expanding]) AS encoded
    FROM ({TARGET_ENCODINGS})
)
GROUP BY scheme
"""

_SCALED_COLUMNS = ", ".join(
    f"({name} - (SELECT min({name}) FROM train))"
    f" / (SELECT coalesce(nullif(max({name}) - min({name}), 0), 1) FROM train) AS {name}_scaled"
    for name in ("mean_price", "n_rows", "revenue", "units")
)

SCALED_CELLS = f"""
WITH {PRICED_CELLS}, train AS (SELECT * FROM cells WHERE NOT is_new)
SELECT date_block_num, shop_id, item_id, if(is_new, 'validation', 'train') AS split, {_SCALED_COLUMNS} FROM cells
"""
