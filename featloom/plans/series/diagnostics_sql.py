"""DuckDB SQL equivalents of the ``diagnostics`` jobs."""

from featloom.plans.series.stations_sql import SERIES

LINEAR_TREND = f"""
WITH {SERIES}
SELECT station_id, count(*) AS n,
       CASE WHEN n > 1 THEN regr_slope(y, t) END AS slope,
       CASE WHEN n > 1 THEN regr_intercept(y, t) END AS intercept
FROM series GROUP BY station_id
"""
