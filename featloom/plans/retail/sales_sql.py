"""Common table expressions shared by the retail SQL queries."""

SOLD_ON = r"""
CASE WHEN regexp_full_match(sale_date, '\d\d\.\d\d\.\d{4}') THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END
"""


def panel_cte(sales: str) -> str:
    """Build the ``panel`` CTE: active shops x active items per period, with raw ``units`` and clipped ``y``."""
    return f"""
panel AS (
    SELECT date_block_num, shop_id, item_id, coalesce(sold, 0) AS units, least(greatest(units, 0), 20) AS y
    FROM (SELECT DISTINCT date_block_num, shop_id FROM {sales})
    JOIN (SELECT DISTINCT date_block_num, item_id FROM {sales}) USING (date_block_num)
    LEFT JOIN (SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS sold FROM {sales} GROUP BY ALL)
        USING (date_block_num, shop_id, item_id)
)"""


def lag_joins_sql(table: str, lags: tuple[int, ...]) -> str:
    """Build a left join per lag k from ``cell`` to ``table`` (as ``back_<k>``) on shop, item and period - k."""
    return "\n".join(
        f"LEFT JOIN {table} back_{k} ON back_{k}.date_block_num = cell.date_block_num - {k}"
        f" AND back_{k}.shop_id = cell.shop_id AND back_{k}.item_id = cell.item_id"
        for k in lags
    )


CELL_KEYS = "cell.date_block_num, cell.shop_id, cell.item_id"
PANEL = panel_cte("daily_sales")

PRICED_CELLS = """
cells AS (
    SELECT date_block_num, shop_id, item_id, avg(item_price) AS mean_price, count(*) AS n_rows,
           sum(item_price * item_cnt_day) AS revenue, sum(item_cnt_day) AS units,
           date_block_num = max(date_block_num) OVER () AS is_new
    FROM daily_sales
    WHERE item_price IS NOT NULL AND item_cnt_day IS NOT NULL
    GROUP BY date_block_num, shop_id, item_id
)"""
