"""DuckDB SQL reference queries for the ``forecasts`` jobs."""

from featloom.plans.series.stations_sql import SERIES

BASELINE_FORECASTS = f"""
WITH {SERIES}, differenced AS (
    SELECT *, y - lag(y) OVER in_order AS diff_1, y - lag(y, 365) OVER in_order AS diff_365
    FROM series WINDOW in_order AS (PARTITION BY station_id ORDER BY t)
)
SELECT *, lag(y) OVER steps AS naive,
       CASE WHEN t >= 30 THEN avg(y) OVER (steps ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS moving_average,
       CASE WHEN t >= 415 THEN avg(diff_365) OVER (steps ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
                               + lag(y, 365) OVER steps END AS seasonal,
       CASE WHEN t >= 415 THEN avg(diff_365) OVER (steps ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
                               + avg(y) OVER (steps ROWS BETWEEN 370 PRECEDING AND 361 PRECEDING) END AS smoothed
FROM differenced WINDOW steps AS (PARTITION BY station_id ORDER BY t)
"""

BASELINE_ERRORS = f"""
SELECT station_id, method, count(*) AS n, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN var_pop(y) >= 1e-12 THEN 1 - mse / var_pop(y) END AS r2,
       avg(if(abs(e) <= 1, e * e / 2, abs(e) - 0.5)) AS huber
FROM (
    SELECT station_id, y, unnest(['naive', 'moving_average', 'seasonal', 'smoothed']) AS method,
           y - unnest([naive, moving_average, seasonal, smoothed]) AS e
    FROM ({BASELINE_FORECASTS}) WHERE t >= 1100
)
GROUP BY station_id, method
"""
