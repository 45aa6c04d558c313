"""DuckDB reference queries for the final output of the ``sales`` streaming jobs."""

from featloom.plans.quality.checks_sql import ROW_RULES
from featloom.plans.retail.sales_sql import SOLD_ON

_RULE_NAMES = ", ".join(
    f"CASE WHEN {condition} THEN '{name}' END" for name, condition in ROW_RULES.items()
)

CHECKED_SALES = f"""
SELECT * EXCLUDE (sold_on), concat_ws(',', {_RULE_NAMES}) AS failed_rules,
       if(failed_rules = '', 'accepted', 'quarantined') AS verdict
FROM (SELECT *, {SOLD_ON} AS sold_on FROM daily_sales)
"""

MONTHLY_FEATURES = """
SELECT date_block_num, shop_id, item_id, count(*) AS n_rows, coalesce(sum(item_cnt_day), 0) AS units,
       coalesce(sum(item_price * item_cnt_day), 0) AS revenue, avg(item_price) AS mean_price,
       least(greatest(units, 0), 20) AS item_cnt_month
FROM daily_sales GROUP BY date_block_num, shop_id, item_id
"""
